"""Tests that streaming results are independent of batch boundaries, restarts and replays."""

import os
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelftrace.plans import streams, streams_sql
from shelftrace.plans.catalog import get_named_queries
from shelftrace.plans.ingestion_sql import QUARANTINE_BAD_RESPONSES
from shelftrace.schemas import TABLE_SCHEMAS
from shelftrace.sources.tables import read_table, stream_table
from shelftrace.streaming import histories
from tests.support import (
    INPUT_TABLES,
    make_arrow_table,
    assert_same_rows,
    at,
    list_data_files,
    day,
    count_rows_written,
    run_sql,
)

STREAMS = [
    name
    for name, query in get_named_queries().items()
    if query.__module__ == streams.__name__
]


def land_file(landing: Path, name: str, table) -> None:
    table_dir = landing / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(table, table_dir / f"{file_index}.parquet")
    os.utime(table_dir / f"{file_index}.parquet", (file_index, file_index))


def land_half(data_dir: str, landing: Path, half: int) -> None:
    for name in INPUT_TABLES:
        table = pq.read_table(Path(data_dir, f"{name}.parquet"))
        if name == "staged_prices":
            table = table.sort_by(
                [("received_at", "ascending"), ("staged_id", "ascending")]
            )
        split_index = len(table) if name == "top_categories" else len(table) // 2
        land_file(
            landing,
            name,
            table.slice(split_index) if half else table.slice(0, split_index),
        )


def delete_last_commits(target: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash after a batch is written."""
    commit_dirs = list(Path(target).glob("*.checkpoint/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(path.name) for path in commit_dir.iterdir() if path.name.isdigit()
        )
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink()


@pytest.mark.parametrize("name", STREAMS)
def test_restart_handles_late_rows_and_batch_replay(
    spark, awkward_data, tmp_path, target, name
):
    landing = tmp_path / "landing"
    run_stream = getattr(streams, name)
    for half in (0, 1):
        land_half(awkward_data, landing, half)
        result_df = run_stream(spark, str(landing), target)
        expected = run_sql(str(landing), getattr(streams_sql, name.upper()))
        assert_same_rows(result_df, expected)

    delete_last_commits(target)
    assert_same_rows(run_stream(spark, str(landing), target), expected)
    if run_stream is streams.stream_ingest_histories:
        expected_rejects = run_sql(awkward_data, QUARANTINE_BAD_RESPONSES)
        assert_same_rows(read_table(spark, target, "rejects"), expected_rejects)


@pytest.mark.parametrize("name", STREAMS)
def test_processes_out_of_order_backlog_one_file_per_batch(
    spark, small_data, tmp_path, monkeypatch, name
):
    for table_name in INPUT_TABLES:
        table = pq.read_table(Path(small_data, f"{table_name}.parquet"))
        land_file(tmp_path, table_name, table[1::2])
        land_file(tmp_path, table_name, table[::2])
    monkeypatch.setattr(streams, "FILES_PER_BATCH", 1)
    result_df = getattr(streams, name)(spark, str(tmp_path))
    assert_same_rows(result_df, run_sql(small_data, getattr(streams_sql, name.upper())))


def test_late_offer_is_evaluated_in_received_at_order(spark, tmp_path, target):
    def process_offers(*offers):
        rows = [
            (n, "CA", "A", f"2024-03-0{d} 00:00:00", p, at(f"04-0{n}"))
            for n, d, p in offers
        ]
        land_file(
            tmp_path,
            "staged_prices",
            make_arrow_table(TABLE_SCHEMAS["staged_prices"], rows),
        )
        return streams.stream_price_drop_alerts(spark, str(tmp_path), target)

    assert process_offers((3, 3, 8.0)).isEmpty()
    first_alert = (3, "CA", "A", at("03-03"), 10.0, 8.0)
    assert_same_rows(process_offers((1, 1, 10.0)), [first_alert])
    assert_same_rows(
        run_sql(str(tmp_path), streams_sql.STREAM_PRICE_DROP_ALERTS), [first_alert]
    )

    # In received_at order, offer 2 invalidates offer 3, whose emitted alert must be retained.
    later_alerts = [
        (2, "CA", "A", at("03-04"), 10.0, 9.0),
        (4, "CA", "A", at("03-05"), 9.0, 8.0),
    ]
    assert_same_rows(
        process_offers((2, 4, 9.0), (4, 5, 8.0)), [first_alert, *later_alerts]
    )
    assert_same_rows(process_offers((2, 4, 9.0)), [first_alert, *later_alerts])
    outdated_df = spark.read.parquet(f"{target}/outdated_alerts.parquet")
    assert_same_rows(outdated_df.drop("batch"), [first_alert])
    assert_same_rows(
        run_sql(str(tmp_path), streams_sql.STREAM_PRICE_DROP_ALERTS), later_alerts
    )


def test_late_price_rewrites_only_affected_days(spark, tmp_path, target):
    initial_prices = [
        (f"P{n}", at(time), 5.0) for n in range(50) for time in ("01-01", "01-13")
    ]
    land_prices(tmp_path, *initial_prices)
    assert streams.stream_price_panel(spark, str(tmp_path), target).count() == 50 * 121
    files_before = list_data_files(target)
    land_prices(tmp_path, ("P7", at("01-10"), 6.0))
    panel_df = streams.stream_price_panel(spark, str(tmp_path), target)
    assert_same_rows(panel_df, run_sql(str(tmp_path), streams_sql.STREAM_PRICE_PANEL))
    assert count_rows_written(target, files_before) == 1 + 3


def land_prices(landing: Path, *points) -> None:
    rows = [("CA", *point) for point in points]
    land_file(
        landing,
        "new_price_history",
        make_arrow_table(TABLE_SCHEMAS["new_price_history"], rows),
    )


def test_panel_extends_to_new_end_date_and_forward_fills_prices(
    spark, tmp_path, target
):
    def run_stream(last_day):
        prices_df = stream_table(spark, str(tmp_path), "new_price_history")
        return histories.price_panel(prices_df, target, last_day).result()

    land_prices(tmp_path, ("A", at("01-20"), 5.0), ("A", at("03-20"), 6.0))
    assert run_stream(day("02-10")).count() == 22
    land_prices(tmp_path, ("B", at("04-29"), 7.0))
    assert_same_rows(
        run_stream(day("04-30")), run_sql(str(tmp_path), streams_sql.STREAM_PRICE_PANEL)
    )


def test_late_price_merges_bursts_across_week_boundary(spark, tmp_path, target):
    monday, gap = at("04-22"), timedelta(hours=2)
    land_prices(tmp_path, ("A", monday - gap, 1.0), ("A", monday + gap, 3.0))
    land_prices(tmp_path, ("A", monday, 2.0))
    prices_df = stream_table(
        spark, str(tmp_path), "new_price_history", files_per_batch=1
    )
    job = histories.repricing_bursts(prices_df, target, every="1 second")
    try:
        job.queries[0].processAllAvailable()
    finally:
        job.stop()
    assert_same_rows(job.read(), [("CA", "A", monday - gap, monday + gap, 3, 1.0, 3.0)])
