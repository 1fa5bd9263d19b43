"""Tests for the ingest and panel stages: expected output, reruns and failure recovery."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from shelftrace.jobs import ingest, panels
from shelftrace.operators.validation import HISTORIES
from shelftrace.plans import AS_OF
from shelftrace.plans.panels import (
    daily_price_panel,
    export_panel_csv,
    read_panel_sources,
)
from shelftrace.plans.panels_sql import EXTEND_PRICE_PANEL
from shelftrace.plans.prices import weekly_price_bars
from shelftrace.plans.streams import stream_price_panel
from shelftrace.schemas import TABLE_SCHEMAS
from shelftrace.session import default_settings
from shelftrace.sinks.versioned import VersionedTable, get_versioned_table
from shelftrace.sources.tables import read_table, read_tables, read_top_categories
from tests import example
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    list_data_files,
    day,
    make_response_body,
    make_df,
    minute,
    count_rows_written,
    run_sql,
    write_tables,
)


def source(data_dir: Path, responses) -> str:
    return write_tables(
        data_dir, responses=responses, top_categories=example.TOP_CATEGORIES
    )


@pytest.fixture(scope="module")
def finished_run(spark, tmp_path_factory):
    run_dir = tmp_path_factory.mktemp("run")
    landing = source(run_dir / "landing", example.responses())
    target = str(run_dir / "target")
    return (
        landing,
        target,
        panels.run_ingest_and_panels(spark, landing, target, example.AS_OF),
    )


def make_daily_rows(asin: str, *values) -> list[tuple]:
    return [(day(f"01-0{n}"), asin, *value) for n, value in enumerate(values, 1)]


HOME = "Home & Kitchen"
TOP = "Category"
SUB = "Sub_category"

EXPECTED = {
    "coupon_history": [
        ("A", at("01-01"), "15%", None),
        ("A", at("01-02"), "$2.50", "5%"),
        ("A", at("01-03"), None, None),
    ],
    "lightning_deal": [("A", at("01-03"), 14.99), ("A", at("01-04"), -0.01)],
    "new_price_history": [
        ("A", at("01-02"), 21.99),
        ("A", at("01-02 10:00"), 19.99),
        ("A", at("01-04"), -0.01),
        ("B", at("01-01"), 5.0),
    ],
    "sales_history": [("A", at("01-01"), 20.99), ("A", at("01-02"), -1.0)],
    "sales_rank": [("A", at("01-01"), 500), ("A", at("01-05 12:00"), 450)],
    "category_rank_history": [
        ("A", HOME, at("01-02"), 500),
        ("A", HOME, at("01-02 10:00"), 300),
        ("A", HOME, at("01-04"), -1),
        ("A", "Storage", at("01-03"), 40),
        ("A", "Shelves", at("01-03"), 7),
        ("C", "Storage", at("01-04"), 12),
    ],
    "price_panel": [
        *make_daily_rows("A", [None], [21.99], [21.99], [-0.01], [-0.01]),
        *make_daily_rows("C", *[[None]] * 5),
    ],
    "category_panel": [
        *make_daily_rows(
            "A", (TOP, None, None), *[(TOP, HOME, 300.0)] * 2, *[(TOP, HOME, -1.0)] * 2
        ),
        *make_daily_rows("C", *[(TOP, None, None)] * 5),
    ],
    "sub_category_panel": [
        *make_daily_rows("A", *[(SUB, None, None)] * 2, *[(SUB, "Storage", 40.0)] * 3),
        (day("01-03"), "A", SUB, "Shelves", 7.0),
        *make_daily_rows("C", *[(SUB, None, None)] * 3, *[(SUB, "Storage", 12.0)] * 2),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_output_tables_match_expected_rows(spark, finished_run, name):
    _, target, report = finished_run
    assert_same_rows(
        read_table(spark, target, name), [("CA", *row) for row in EXPECTED[name]]
    )
    assert report[name].rows == len(EXPECTED[name])


def test_rerun_skips_ingest_and_produces_same_panels(spark, finished_run, capsys):
    landing, target, _ = finished_run
    report = panels.run_ingest_and_panels(spark, landing, target, example.AS_OF)
    assert not report.keys() & set(ingest.INGESTED_TABLES)
    assert capsys.readouterr().out.count("row_no") == len(panels.PANELS)
    for name in panels.PANELS:
        expected = [("CA", *row) for row in EXPECTED[name]]
        assert_same_rows(read_table(spark, target, name), expected)
        assert_same_rows(panels.get_csv_table(spark, target, name).read(), expected)


def test_failed_ingest_publishes_nothing_and_resumes(
    spark, tmp_path, target, monkeypatch
):
    landing = source(tmp_path / "landing", example.responses())
    original_write = VersionedTable.write

    def fail_on_sales_rank(table, df):
        if table.name == "sales_rank":
            raise OSError("the disk is full")
        return original_write(table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "write", fail_on_sales_rank)
        ingest.run_ingest(spark, landing, target, example.AS_OF)
    for name in HISTORIES:
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            read_table(spark, target, name)

    files_before = list_data_files(target)
    assert list(ingest.run_ingest(spark, landing, target, example.AS_OF)) == [
        "sales_rank"
    ]
    assert files_before.items() < list_data_files(target).items()
    expected_count = sum(len(EXPECTED[name]) for name in HISTORIES)
    assert ingest.read_histories(spark, target).count() == expected_count


def test_reports_and_panels_read_previous_version_during_ingest(
    spark, small_data, target
):
    def interrupt_write(name):
        if name != "new_price_history":
            raise InterruptedError

    ingest.run_ingest(spark, small_data, target, at("04-01"))
    queries = (weekly_price_bars, daily_price_panel, stream_price_panel)
    results_before = [query(spark, target).toArrow() for query in queries]
    with pytest.raises(InterruptedError):
        ingest.run_ingest(
            spark, small_data, target, AS_OF, before_write=interrupt_write
        )
    for query, expected in zip(queries, results_before):
        assert_same_rows(query(spark, target), expected)


def test_dataframes_keep_snapshot_when_both_stages_rerun(spark, tmp_path, target):
    panels.run_ingest_and_panels(
        spark, source(tmp_path, example.responses()), target, example.AS_OF
    )
    snapshots = dict(zip(EXPECTED, read_tables(spark, target, *EXPECTED)))
    panels.run_ingest_and_panels(spark, str(tmp_path), target, at("01-03"))
    for name, df in snapshots.items():
        assert_same_rows(df, [("CA", *row) for row in EXPECTED[name]])
    assert read_table(spark, target, "price_panel").count() == 3


def test_modified_landing_file_with_same_size_is_reingested(spark, tmp_path, target):
    landing_file = tmp_path / "responses.parquet" / "landed.parquet"
    sizes = set()
    landing_file.parent.mkdir()
    for cents in (1999, 2999):
        body = make_response_body(csv=[None, [minute("02-01"), cents]] + [None] * 7)
        table = make_arrow_table(
            TABLE_SCHEMAS["responses"], [(1, "CA", "A", 200, body, at("04-20"))]
        )
        pq.write_table(table, landing_file, compression="none")
        sizes.add(landing_file.stat().st_size)
        assert ingest.run_ingest(spark, str(tmp_path), target, AS_OF)
        assert (
            read_table(spark, target, "new_price_history").first().price == cents / 100
        )
    assert len(sizes) == 1
    assert ingest.run_ingest(spark, str(tmp_path), target, AS_OF) == {}


def test_failed_fetch_preserves_marketplace_history(spark, tmp_path, target):
    tables = ["sales_rank", "rejects"]
    landing = source(
        tmp_path / "landing", example.responses("CA") + example.responses("IT", 10)
    )
    ingest.run_ingest(spark, landing, target, example.AS_OF, tables)

    source(
        tmp_path / "landing",
        example.responses("CA") * 2 + [(9, "IT", "A", 500, "", AS_OF)],
    )
    report = ingest.run_ingest(spark, landing, target, example.AS_OF, tables)

    assert report["sales_rank"] == (4, ["IT"])
    counts_df = read_table(spark, target, "sales_rank").groupBy("marketplace").count()
    assert_same_rows(counts_df, [("CA", 4), ("IT", 2)])
    rejects_df = read_table(spark, target, "rejects").select(
        "marketplace", "asin", "stage"
    )
    assert_same_rows(rejects_df, [("IT", "A", "fetch")])


def test_fetched_since_excludes_earlier_responses(spark, tmp_path, target):
    earlier_responses = [
        (*response[:-1], at("01-04")) for response in example.responses(first_id=10)
    ]
    landing = source(tmp_path / "landing", earlier_responses + example.responses())
    for since, expected_count in ((None, 4), (example.AS_OF, 2)):
        options = {"tables": ["sales_rank"], "fetched_since": since}
        report = ingest.run_ingest(spark, landing, target, example.AS_OF, **options)
        assert report["sales_rank"].rows == expected_count


def test_missing_top_categories_table_falls_back_to_defaults(spark, small_data, target):
    expected_df = read_table(spark, small_data, "top_categories")
    assert_same_rows(read_top_categories(spark, target), expected_df)


def test_panels_overwrite_only_selected_marketplaces_even_when_empty(
    spark, tmp_path, target
):
    def build_panels(ranked_marketplaces, **options):
        ranks = [
            (marketplace, "A", HOME, at("01-05"), 1)
            for marketplace in ranked_marketplaces
        ]
        tables = {"new_price_history": [], "top_categories": example.TOP_CATEGORIES}
        history_dir = write_tables(
            tmp_path / "histories", category_rank_history=ranks, **tables
        )
        panels.run_panels(spark, history_dir, target, example.AS_OF, **options)

    build_panels(["CA", "IT", "UK"])
    build_panels(["CA"], marketplaces=["CA", "IT"])
    for name in panels.PANELS:
        for table in (
            get_versioned_table(spark, target, name),
            panels.get_csv_table(spark, target, name),
        ):
            assert_same_rows(table.read().select("marketplace"), [("CA",), ("UK",)])


def test_export_failure_fails_the_run(spark, finished_run, tmp_path):
    _, history_dir, _ = finished_run
    (tmp_path / "price_panel.csv").write_text("a file where the folder should be")
    top_categories_df = make_df(spark, "top_categories", example.TOP_CATEGORIES)
    with pytest.raises(Py4JJavaError):
        panels.run_panels(
            spark, history_dir, str(tmp_path), example.AS_OF, top_categories_df
        )


def test_csv_export_is_sorted_and_readable_by_csv_module(spark, awkward_data, target):
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        exported_df = export_panel_csv(spark, awkward_data, target)
    files = sorted(
        list_data_files(Path(target, "sub_category_panel.csv", "marketplace=CA"))
    )
    records = []
    for path in files:
        with path.open(encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert ["marketplace", *header] == TABLE_SCHEMAS["sub_category_panel"].names
        records += rows

    assert len(files) > 1
    assert records == sorted(records, key=lambda record: (record[1], record[0]))
    names_df = exported_df.filter("marketplace = 'CA'").select("sub_category_name")
    assert_same_rows(names_df, [(record[3] or None,) for record in records])


def test_extend_price_panel_is_append_only_and_idempotent(spark, awkward_data, target):
    table = panels.growing_price_panel(spark, target)
    history_dfs = read_panel_sources(spark, awkward_data)
    panels.extend_price_panel(table, *history_dfs, day("01-31"))
    files_before = list_data_files(target)
    for last_day in (day("04-25"), AS_OF.date()):
        assert panels.extend_price_panel(table, *history_dfs, last_day).rows > 0

    assert panels.extend_price_panel(table, *history_dfs, AS_OF.date()).rows == 0
    assert files_before.items() < list_data_files(target).items()
    expected = run_sql(awkward_data, EXTEND_PRICE_PANEL)
    assert_same_rows(table.read().drop("loaded_on"), expected.drop("loaded_on"))


def test_restate_price_panel_updates_only_forward_filled_days(spark, target):
    prices = [("CA", "A", at("01-01"), 5.0), ("CA", "A", at("01-04"), 6.0)]
    published_rows = [
        ("CA", *row) for row in make_daily_rows("A", [5.0], [5.0], [5.0], [6.0])
    ]
    unaffected_rows = [("CA", day("01-02"), "B", 1.0), ("IT", day("01-02"), "A", 2.0)]
    table = panels.published_price_panel(spark, target)
    table.replace(make_df(spark, "price_panel", published_rows + unaffected_rows))
    files_before = list_data_files(table.path)

    late_prices = [("CA", "A", at("01-02"), 4.0), ("CA", "A", at("01-04"), 1.0)]
    input_dfs = [
        make_df(spark, "new_price_history", rows) for rows in (prices, late_prices)
    ]
    corrections_df = panels.restate_price_panel(table, *input_dfs, day("01-04"))

    assert_same_rows(
        corrections_df, [("CA", day(f"01-0{n}"), "A", 5.0, 4.0) for n in (2, 3)]
    )
    restated_rows = [
        ("CA", *row) for row in make_daily_rows("A", [5.0], [4.0], [4.0], [6.0])
    ]
    assert_same_rows(table.read(), restated_rows + unaffected_rows)
    assert count_rows_written(table.path, files_before) == 2
    assert panels.restate_price_panel(table, *input_dfs, day("01-04")).isEmpty()
