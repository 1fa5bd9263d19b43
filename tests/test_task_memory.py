"""Tests that history and panel writes limit task memory use and still produce correct output."""

import csv
from pathlib import Path

import pytest

from shelftrace.jobs import ingest, panels
from shelftrace.session import default_settings
from shelftrace.sources.tables import read_table
from tests import example
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    make_response_body,
    minute,
    write_tables,
)

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def untuned(spark):
    """Yield the session with the file writer limit unset, as if ``build_session`` were not used."""
    original_max_writers = spark.conf.get(MAX_FILE_WRITERS_KEY)
    spark.conf.unset(MAX_FILE_WRITERS_KEY)
    yield spark
    spark.conf.set(MAX_FILE_WRITERS_KEY, original_max_writers)


def get_write_plan(spark, output_dir: str) -> str:
    """Return the physical plan of the last write under ``output_dir``, excluding cached inputs."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(n).physicalPlanDescription()
        for n in range(executions.size())[::-1]
    )
    plan = next(plan for plan in plans if "WriteFiles" in plan and output_dir in plan)
    return plan.split("\n\n")[0].split("InMemoryTableScan")[0]


def test_table_writes_do_not_sort(untuned, tmp_path, target):
    responses = example.responses("CA") + example.responses("IT", 10)
    landing = write_tables(tmp_path / "landing", responses=responses)
    panels.run_ingest_and_panels(untuned, landing, target, example.AS_OF)
    for name in (*ingest.INGESTED_TABLES, *panels.PANELS):
        assert "Sort" not in get_write_plan(untuned, f"{target}/{name}.parts"), name
    assert untuned.conf.get(MAX_FILE_WRITERS_KEY, None) is None


def test_no_rows_lost_when_partitions_exceed_max_file_writers(
    untuned, tmp_path, target
):
    body = make_response_body(
        csv=[None, None, None, [minute("01-02"), None]] + [None] * 5
    )
    marketplaces = [None, "", *"ABCDEFGHIJ"] * 2
    responses = [
        (1, marketplace, "A", 200, body, at("01-03")) for marketplace in marketplaces
    ]
    landing = write_tables(tmp_path / "landing", responses=responses)
    ingest.run_ingest(untuned, landing, target, example.AS_OF, ["sales_rank"])
    expected = [
        (marketplace or "", "A", at("01-02"), None) for marketplace in marketplaces
    ]
    assert_same_rows(read_table(untuned, target, "sales_rank"), expected)


def write_edge_case_histories(data_dir: Path, marketplaces) -> str:
    """Write test histories with gaps, duplicates, null values and same-day null categories."""
    ranks = [
        *[("Zips", "01-02", 5), (None, "01-04", 7), ("Axes", "01-04", None)],
        *[(None, "01-07", 9), ("Axes", "01-07", 2), ("Axes", "02-01", 1)],
        *[("Baby Products", "01-03", None), ("Automotive", "01-03", 4)],
    ]
    listings = [
        (marketplace, asin) for marketplace in marketplaces for asin in ("B", "", "A")
    ]
    return write_tables(
        data_dir,
        new_price_history=[
            (*listing, at(time), price)
            for listing in listings
            for time, price in (("01-05", 2.5), ("01-01", None))
        ],
        category_rank_history=[
            (*listing, category, at(time), rank)
            for listing in listings
            for category, time, rank in ranks * 2
        ],
    )


def test_exports_do_not_sort_exploded_rows(untuned, tmp_path, target):
    panels.run_panels(
        untuned,
        write_edge_case_histories(tmp_path / "in", ["CA", "IT"]),
        target,
        at("01-10"),
    )
    for name in panels.PANELS:
        post_explode_plan, _ = get_write_plan(untuned, f"{target}/{name}.csv").split(
            "Generate", 1
        )
        assert "Sort" not in post_explode_plan, name


@pytest.mark.parametrize("marketplaces", ["AB", "ABCDEFGHIJ"])
def test_exports_are_sorted_by_listing_date_and_values(
    untuned, tmp_path, target, marketplaces
):
    source = write_edge_case_histories(tmp_path / "in", marketplaces)
    with default_settings(
        untuned, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        panels.run_panels(untuned, source, target, at("01-10"))
    for name in panels.PANELS:
        panel_df = read_table(untuned, target, name)
        rows = panel_df.orderBy(
            "marketplace", "asin", "date", *panel_df.columns[3:]
        ).collect()
        expected = [
            ["" if value is None else str(value) for value in row[1:]] for row in rows
        ]
        files = sorted(list_data_files(f"{target}/{name}.csv"))
        lines = [line for path in files for line in path.read_text().splitlines()[1:]]
        assert lines and list(csv.reader(lines)) == expected, name
