"""Tests for the version log, incremental loads and expiry under failures and concurrent writes."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from shelftrace import storage
from shelftrace.jobs import expiry, ingest, loads
from shelftrace.operators import relational
from shelftrace.operators.validation import HISTORIES
from shelftrace.plans import AS_OF
from shelftrace.sinks.versioned import get_versioned_table
from shelftrace.sources.tables import read_table, stream_table
from shelftrace.streaming.runner import start_foreach_batch
from shelftrace.versions import UnknownVersionError, VersionLog
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    make_response_body,
    make_df,
    minute,
    count_rows_written,
    write_tables,
)

RANK_TABLE = "sales_rank"
LAST_YEAR = datetime(2023, 12, 31, 23, 59)
STORED = [
    ("CA", "A", at("01-01"), 1),
    ("CA", "B", at("01-01"), 2),
    ("IT", "A", at("01-01"), 3),
]


def response(
    response_id: int, asin: str, fetched_at: str, *ranks, marketplace: str = "CA"
) -> tuple:
    series = [value for time, rank in ranks for value in (minute(time), rank)]
    body = make_response_body(csv=[None, series, None, series] + [None] * 5)
    return response_id, marketplace, asin, 200, body, at(fetched_at)


def read_ranks(spark, folder: str, version: int | None = None) -> list[int]:
    return sorted(
        row.rank for row in read_table(spark, folder, RANK_TABLE, version).collect()
    )


@pytest.fixture
def store(tmp_path) -> str:
    """Create a directory of unversioned history tables, which serve as version 0."""
    return write_tables(
        tmp_path / "store", **dict.fromkeys(HISTORIES, []) | {RANK_TABLE: STORED}
    )


@pytest.fixture
def before_publishing(monkeypatch):
    """Register a callback to run once, after data is written but before it is published."""

    def register_hook(callback, version_number: int = 1):
        original_create = storage.create_once
        pending_callbacks = [callback]

        def create_with_hook(spark, folder, *args):
            if pending_callbacks and folder.endswith(f"{version_number:010}"):
                pending_callbacks.pop()()
            return original_create(spark, folder, *args)

        monkeypatch.setattr(storage, "create_once", create_with_hook)

    return register_hook


def stop():
    raise InterruptedError


def test_concurrent_writers_get_distinct_versions(spark, target):
    def publish_writer_id(writer_id: int) -> int:
        def append_writer_id(latest):
            return latest.changed(
                {}, {"seen": [*latest.notes.get("seen", []), writer_id]}
            )

        return VersionLog(spark, target).publish(append_writer_id).number

    with ThreadPoolExecutor(6) as pool:
        assert sorted(pool.map(publish_writer_id, range(18))) == list(range(1, 19))
    assert sorted(VersionLog(spark, target).latest().notes["seen"]) == list(range(18))


def test_retire_deletes_only_unreferenced_managed_parts(spark, store):
    table = get_versioned_table(spark, store, RANK_TABLE)
    version_log = VersionLog(spark, store)
    for marketplace, rank in (("CA", 4), ("CA", 5), ("IT", 6)):
        table.replace_if_nonempty(
            make_df(spark, RANK_TABLE, [(marketplace, "A", at("02-01"), rank)])
        )
    assert [read_ranks(spark, store, n) for n in range(4)] == [
        [1, 2, 3],
        [3, 4],
        [3, 5],
        [5, 6],
    ]

    assert version_log.retire(keep=2) == []
    assert len(list(Path(store, "sales_rank.parts").iterdir())) == 2
    assert [read_ranks(spark, store, n) for n in (2, 3)] == [[3, 5], [5, 6]]
    for version_number in (0, 1, 4):
        with pytest.raises(UnknownVersionError):
            version_log.get(version_number)
    assert (
        version_log.retire(keep=1)
        == version_log.retire(keep=9)
        == [f"{store}/sales_rank.parquet"]
    )
    assert Path(store, "sales_rank.parquet").exists() and read_ranks(spark, store) == [
        5,
        6,
    ]


@pytest.mark.parametrize("is_large", [False, True])
def test_load_replaces_only_listings_with_incoming_data_points(
    spark, store, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(relational, "MAX_BROADCAST_KEYS", 0)
        monkeypatch.setattr(loads, "MAX_PARTS", 2)
    first_batch = [
        response(9, "A", "04-10", ("02-01", 10)),
        response(1, "A", "04-11", ("02-01", 11)),
        *[response(2, "A", "04-11", ("02-01", 12), ("04-16", 13), ("04-16 00:01", 14))]
        * 2,
        response(3, "A", "04-12", ("04-17", 15)),
        (4, "CA", "B", 500, None, at("04-16")),
        response(5, "B", "04-16 00:00:01", ("02-01", 16)),
    ]
    files_before = list_data_files(store)
    assert (
        loads.publish_load(
            make_df(spark, "responses", first_batch), store, at("04-16")
        ).number
        == 1
    )
    assert count_rows_written(f"{store}/sales_rank.parts", files_before) == 2
    snapshot_df = read_table(spark, store, RANK_TABLE)

    late_response = response(6, "A", "04-01", ("02-01", 17), marketplace="IT")
    responses_df = make_df(spark, "responses", [*first_batch, late_response])
    for as_of in ("04-23", "04-23", "04-16"):
        assert loads.publish_load(responses_df, store, at(as_of)).number == 2
    expected = [[1, 2, 3], [2, 3, 12, 13], [12, 13, 16, 17]]
    assert [read_ranks(spark, store, version) for version in range(3)] == expected
    assert sorted(row.rank for row in snapshot_df.collect()) == expected[1]
    assert_same_rows(
        read_table(spark, store, "rejects")["response_id", "stage"], [(4, "fetch")]
    )


def test_initial_load_skips_response_id_lookup(spark, target, monkeypatch):
    monkeypatch.setattr(
        loads, "only_keys", lambda *_: pytest.fail("the ids were looked up")
    )
    # Synthetic responses: one is duplicated and one has a null ID.
    response_rows = [response(1, "A", "04-10", ("02-01", 7))] * 2
    response_rows.append(response(None, "B", "04-10", ("02-01", 8)))
    version = loads.publish_load(
        make_df(spark, "responses", response_rows), target, AS_OF
    )
    assert read_ranks(spark, target) == [7]
    assert [part.rows for part in version.tables[loads.TAKEN]] == [1]


def test_summary_reads_managed_parts_of_a_table_in_one_scan(spark, tmp_path, target):
    assert loads.summarize_versions(spark, target).isEmpty()
    store = write_tables(tmp_path / "store", sales_rank=STORED[:1])
    for marketplace, ranks in ((None, [4, 4, None]), ("007", [-1]), ("", [6])):
        df = make_df(
            spark,
            RANK_TABLE,
            [(marketplace, None, at("02-01"), rank) for rank in ranks],
        )
        get_versioned_table(spark, store, RANK_TABLE).replace_if_nonempty(df)

    summary_df = loads.summarize_versions(spark, store)
    assert (
        summary_df._jdf.queryExecution().executedPlan().toString().count("FileScan")
        == 2
    )
    expected = [
        *[(version, "CA", "A", 1, 1.0) for version in range(4)],
        *[(1, "", None, 3, 4.0), (2, "", None, 3, 4.0), (3, "", None, 1, 6.0)],
        *[(2, "007", None, 1, None), (3, "007", None, 1, None)],
    ]
    assert_same_rows(
        summary_df["version", "marketplace", "asin", "row_count", "mean_value"],
        expected,
    )


def test_interrupted_load_is_not_visible_and_retry_publishes_once(
    spark, store, before_publishing
):
    responses_df = make_df(
        spark, "responses", [response(1, "A", "04-10", ("02-01", 700))]
    )
    before_publishing(stop)
    with pytest.raises(InterruptedError):
        loads.publish_load(responses_df, store, AS_OF)
    assert ingest.read_histories(spark, store).count() == len(STORED)
    assert loads.publish_load(responses_df, store, AS_OF).number == 1
    assert read_ranks(spark, store) == [2, 3, 700]
    assert read_table(spark, store, "new_price_history").first().price == 7.0


def test_load_preserves_concurrent_partition_overwrite(spark, store, before_publishing):
    concurrent_df = make_df(spark, RANK_TABLE, [("IT", "Z", at("02-01"), 50)])
    before_publishing(
        lambda: get_versioned_table(spark, store, RANK_TABLE).replace_if_nonempty(
            concurrent_df
        )
    )
    responses_df = make_df(
        spark, "responses", [response(1, "A", "04-10", ("02-01", 7))]
    )
    assert loads.publish_load(responses_df, store, AS_OF).number == 2
    assert read_ranks(spark, store) == [2, 7, 50]


def test_stale_load_does_not_overwrite_newer_concurrent_load(
    spark, store, before_publishing
):
    response_rows = [
        response(1, "A", "04-10", ("02-01", 7)),
        response(2, "A", "04-20", ("02-01", 8)),
    ]
    responses_df = make_df(spark, "responses", response_rows)
    before_publishing(lambda: loads.publish_load(responses_df, store, AS_OF))
    assert loads.publish_load(responses_df, store, at("04-16")).number == 1
    assert read_ranks(spark, store) == [2, 3, 8]
    assert len(list(Path(store, "sales_rank.parts").iterdir())) == 1


def test_stream_reads_latest_snapshot_then_newly_published_rows(spark, store, target):
    def run_stream() -> list[int]:
        rows = []
        ranks_df = stream_table(spark, store, RANK_TABLE)
        query = start_foreach_batch(
            ranks_df,
            target,
            lambda batch_df, _: rows.extend(batch_df.collect()),
            every=None,
        )
        query.awaitTermination()
        return sorted(row.rank for row in rows)

    for response_id, (asin, expected) in enumerate([("A", [2, 3, 10]), ("B", [11])]):
        response_rows = [
            response(response_id, asin, "04-10", ("02-01", 10 + response_id))
        ]
        loads.publish_load(make_df(spark, "responses", response_rows), store, AS_OF)
        assert run_stream() == expected
    get_versioned_table(spark, store, RANK_TABLE).replace(
        make_df(spark, RANK_TABLE, [])
    )
    assert run_stream() == []


EXPIRY_CASES = [
    *[("CA", "A", at("01-01"), "kept"), ("CA", "A", AS_OF, "kept")],
    *[("CA", "A", LAST_YEAR, "outside_year")] * 2,
    *[("CA", "a", at("05-01"), "unwatched"), ("IT", "A", at("05-01"), "kept")],
]


class ExpiryScenario:
    """Runs expiry on an unversioned history of ``EXPIRY_CASES``, with only ASIN A in CA watched."""

    def __init__(self, spark, folder: Path):
        rank_rows = [(*row[:3], 1) for row in EXPIRY_CASES]
        self.spark = spark
        self.archive = str(folder / "archive")
        self.store = write_tables(folder / "store", sales_rank=rank_rows)

    def run(self) -> expiry.ExpiryResult:
        watched_df = make_df(
            self.spark, "marketplace string, asin string", [("CA", "A")] * 2
        )
        return expiry.expire_histories(watched_df, self.store, self.archive, AS_OF)[
            RANK_TABLE
        ]

    def fates(self):
        retained_df = read_table(self.spark, self.store, RANK_TABLE).selectExpr(
            "*", "'kept' AS status"
        )
        archived_df = (
            expiry.get_archive_table(self.spark, self.archive, RANK_TABLE)
            .read()
            .select(retained_df.columns)
        )
        return retained_df.union(archived_df).drop("rank")

    def ingest(self) -> None:
        response_rows = [
            response(n, asin, "04-20", ("03-01", 9)) for n, asin in enumerate("AB")
        ]
        landing_dir = write_tables(
            Path(self.store).with_name("landing"), responses=response_rows
        )
        ingest.run_ingest(self.spark, landing_dir, self.store, AS_OF, [RANK_TABLE])


INGESTED = [("CA", "A", at("03-01"), "kept"), ("CA", "B", at("03-01"), "unwatched")]


@pytest.fixture
def job(spark, tmp_path, monkeypatch) -> ExpiryScenario:
    monkeypatch.setattr(expiry, "HISTORIES", [RANK_TABLE])
    return ExpiryScenario(spark, tmp_path)


def test_expiry_scans_twice_and_writes_retained_rows_once(spark, job, monkeypatch):
    rows_scanned = spark.sparkContext.accumulator(0)
    original_parquet = DataFrameReader.parquet

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    def counting_parquet(reader, path):
        df = original_parquet(reader, path)
        return (
            df.mapInArrow(count_scanned_rows, df.schema)
            if path.endswith("rank.parquet")
            else df
        )

    monkeypatch.setattr(DataFrameReader, "parquet", counting_parquet)
    assert job.run() == (3, 3)
    assert (rows_scanned.value, count_rows_written(job.store, {})) == (
        2 * len(EXPIRY_CASES),
        2,
    )
    assert job.run() == (3, 0) and VersionLog(spark, job.store).latest().number == 1
    assert_same_rows(job.fates(), EXPIRY_CASES)


@pytest.mark.parametrize("is_ingested", [False, True])
@pytest.mark.parametrize("stopped_in", ["store", "archive"])
def test_interrupted_expiry_does_not_lose_or_duplicate_rows(
    job, monkeypatch, stopped_in, is_ingested
):
    original_create = storage.create_once

    def failing_create(spark, folder, *args):
        return (
            stop()
            if f"/{stopped_in}/" in folder
            else original_create(spark, folder, *args)
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "create_once", failing_create)
        job.run()
    if is_ingested:
        job.ingest()
    job.run()
    # The ingest overwrites any rows remaining in the history's CA partition.
    preserved_rows = EXPIRY_CASES[2:] if stopped_in == "archive" else EXPIRY_CASES[-1:]
    assert_same_rows(
        job.fates(), preserved_rows + INGESTED if is_ingested else EXPIRY_CASES
    )


def test_expiry_retries_after_concurrent_ingest(job, before_publishing, monkeypatch):
    monkeypatch.setattr(relational, "MAX_BROADCAST_KEYS", 0)
    before_publishing(job.ingest)
    assert job.run() == (2, 1)
    assert_same_rows(job.fates(), EXPIRY_CASES[-1:] + INGESTED)
