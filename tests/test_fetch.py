import io
import os
import threading
import time
import urllib.error
import urllib.request
import urllib.response
from datetime import datetime

import pytest

from shelftrace.jobs import fetch
from shelftrace.sources.service import FetchLimits, HttpClient, fetch_products
from shelftrace.sources.tables import read_table
from tests.support import assert_same_rows, make_df

# Dummy credential used only in these tests.
ACCESS_KEY = "not/a real key"


def make_requests_df(spark, asins):
    rows = [("CA", 6, asin) for asin in asins]
    return make_df(spark, "marketplace string, domain_id long, asin string", rows)


def test_failures_and_timeouts_are_landed_and_reported(spark, target):
    secret = ACCESS_KEY

    def client(request, timeout):
        if request["asin"] == "raises":
            raise ConnectionError(secret)
        if request["asin"] == "hangs":
            time.sleep(3 * timeout)
        return (
            (429, "later")
            if request["asin"] == "refused"
            else (200, str(request["domain_id"]))
        )

    requests_df = make_requests_df(
        spark, ["fine", "fine", "raises", "hangs", "refused"]
    )
    responses_df = fetch.run_fetch(
        requests_df, client, target, FetchLimits(tasks=2, timeout=1)
    )

    failed = [("raises", None, None), ("hangs", None, None), ("refused", 429, "later")]
    succeeded = [("fine", 200, "6")] * 2
    assert_same_rows(
        responses_df.select("asin", "status_code", "body"), succeeded + failed
    )
    failures_df = spark.read.parquet(f"{target}/failed_requests.parquet")
    assert_same_rows(
        failures_df.select("asin", "status_code"), [row[:2] for row in failed]
    )


def test_requests_in_flight_are_bounded(spark):
    in_flight = set()

    def client(request, timeout):
        in_flight.add(threading.get_ident())
        time.sleep(0.05)
        concurrency = len(in_flight)
        in_flight.remove(threading.get_ident())
        return 200, str(concurrency)

    limits = FetchLimits(tasks=2, requests_per_task=3)
    responses_df = fetch_products(
        make_requests_df(spark, map(str, range(40))), client, limits
    )
    assert responses_df.rdd.getNumPartitions() == 2
    assert max(int(row.body) for row in responses_df.collect()) == 3


def test_slow_requests_do_not_cause_queued_requests_to_time_out(spark):
    calls, in_flight = [], set()

    def client(request, timeout):
        calls.append(request["asin"])
        in_flight.add(request["asin"])
        concurrency = len(in_flight)
        time.sleep(3 * timeout if request["asin"].startswith("slow") else 0)
        in_flight.remove(request["asin"])
        return 200, f"{calls.count(request['asin'])} {concurrency <= 4}"

    healthy = [f"fine{n}" for n in range(36)]
    slow = [f"slow{n}" for n in range(9)]
    limits = FetchLimits(tasks=1, requests_per_task=4, timeout=0.3)
    responses_df = fetch_products(
        make_requests_df(spark, slow + healthy), client, limits
    )
    expected = [(asin, 200, "1 True") for asin in healthy] + [
        (asin, None, None) for asin in slow
    ]
    assert_same_rows(responses_df.select("asin", "status_code", "body"), expected)


def test_http_client_times_out_on_slow_streaming_response(monkeypatch):
    class SlowResponse(io.BytesIO):
        def read1(self):
            time.sleep(0.01)
            return b" "

    monkeypatch.setattr(urllib.request, "urlopen", lambda url, timeout: SlowResponse())
    with pytest.raises(TimeoutError):
        HttpClient("https://example.com", ACCESS_KEY)(
            {"domain_id": 6, "asin": "A"}, 0.1
        )


def test_resumed_run_fetches_each_pending_request_once(spark, tmp_path, target):
    request_log = tmp_path / "bill"

    def client(request, timeout):
        with request_log.open("a") as log_file:
            log_file.write(request["asin"])
        return (
            503 if request["asin"] in "BD" and "attempts" not in request else 200
        ), "{}"

    requests_df = make_requests_df(spark, "ABCDE")
    limits = FetchLimits(tasks=2)
    first_run_df = fetch.run_fetch(requests_df, client, target, limits)
    pending_df = fetch.save_pending_requests(
        requests_df, first_run_df, datetime(2024, 1, 1), target
    )
    second_run_df = fetch.run_fetch(pending_df, client, target, limits)

    assert_same_rows(
        second_run_df.select("asin", "status_code"), [("B", 200), ("D", 200)]
    )
    assert (
        read_table(spark, target, "responses").select("response_id").distinct().count()
        == 7
    )
    assert sorted(request_log.read_text()) == list("ABBCDDE")


def make_crashing_client(request_log, deaths: int):
    """Return a client that logs each call and crashes ``deaths`` times after three responses."""

    def client(request, timeout):
        logged_calls = request_log.read_text() if request_log.exists() else ""
        should_crash = len(logged_calls) >= 3 and logged_calls.count("!") < deaths
        request_log.write_text(
            logged_calls + ("!" if should_crash else request["asin"])
        )
        if should_crash:
            os._exit(1)
        return 200, request["asin"]

    return client


SEQUENTIAL_LIMITS = FetchLimits(tasks=1, requests_per_task=1, journal_every=0)


def test_retried_task_skips_journaled_responses(spark, tmp_path, target):
    client = make_crashing_client(tmp_path / "bill", deaths=1)
    responses_df = fetch.run_fetch(
        make_requests_df(spark, "AABCDE"), client, target, SEQUENTIAL_LIMITS
    )
    assert_same_rows(responses_df.select("body"), "AABCDE")
    assert sorted((tmp_path / "bill").read_text()) == list("!AABCDE")


def test_interrupted_run_resumes_from_journal(spark, tmp_path, target, monkeypatch):
    def run():
        client = make_crashing_client(tmp_path / "bill", deaths=2)
        return fetch.run_fetch(
            make_requests_df(spark, "AABCDE"), client, target, SEQUENTIAL_LIMITS
        )

    def interrupt(*_):
        raise InterruptedError

    with pytest.raises(Exception, match="exited unexpectedly"):
        run()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(fetch._FetchRun, "_record", interrupt)
        run()
    assert_same_rows(run().select("body"), "AABCDE")
    assert sorted((tmp_path / "bill").read_text()) == list("!!AABCDE")
    assert not list(tmp_path.rglob("run-*"))
    assert run().count() == 6
    assert (
        read_table(spark, target, "responses").select("response_id").distinct().count()
        == 12
    )


def test_interrupted_run_is_landed_before_fetching_new_requests(
    spark, tmp_path, target
):
    client = make_crashing_client(tmp_path / "bill", deaths=2)
    with pytest.raises(Exception, match="exited unexpectedly"):
        fetch.run_fetch(
            make_requests_df(spark, "ABCDE"), client, target, SEQUENTIAL_LIMITS
        )
    assert (
        fetch.run_fetch(
            make_requests_df(spark, "Z"), client, target, SEQUENTIAL_LIMITS
        ).count()
        == 1
    )
    fetched_asins = (tmp_path / "bill").read_text().replace("!", "")
    assert_same_rows(
        read_table(spark, target, "responses").select("body"), fetched_asins
    )


def test_http_client_sends_access_key_but_redacts_it_from_output(monkeypatch):
    calls = []

    def urlopen(url, timeout):
        calls.append((url, timeout))
        if url.endswith("gone"):
            raise urllib.error.HTTPError(
                url, 404, "Not Found", {}, io.BytesIO(url.encode())
            )
        return urllib.response.addinfourl(io.BytesIO("é".encode()), {}, url, 200)

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    client = HttpClient("https://example.com/p", ACCESS_KEY)

    assert client({"domain_id": 6, "asin": "A 1"}, 2.0) == (200, "é")
    assert calls == [
        ("https://example.com/p?key=not%2Fa+real+key&domain=6&asin=A+1", 2.0)
    ]
    error_response = client({"domain_id": 2, "asin": "gone"}, 2.0)
    assert error_response == (404, "https://example.com/p?key=***&domain=2&asin=gone")
    assert "real" not in repr(client)


def test_http_client_works_inside_spark_task(spark, tmp_path):
    (tmp_path / "product?key=k&domain=6&asin=A").write_text("{}")
    client = HttpClient((tmp_path / "product").as_uri(), "k")
    responses_df = fetch_products(
        make_requests_df(spark, "AB"), client, FetchLimits(tasks=1)
    )
    assert_same_rows(responses_df.select("asin", "body"), [("A", "{}"), ("B", None)])
