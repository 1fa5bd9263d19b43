"""Check the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrameReader

from shelftrace.jobs import fetch
from shelftrace.jobs.panels import run_panels
from shelftrace.operators import daily
from shelftrace.operators.histories import unpack_history
from shelftrace.operators.relational import broadcast_if_small, prefilter_by_keys
from shelftrace.operators.time_range import year_to_date
from shelftrace.operators.validation import HISTORIES, validate_responses
from shelftrace.plans import AS_OF, ingestion, panels, prices, ranks, steps
from shelftrace.session import default_settings
from shelftrace.sinks.tables import Table
from shelftrace.sinks.versioned import VersionedTable
from shelftrace.sources.tables import read_table
from tests.support import assert_same_rows


@pytest.fixture(autouse=True)
def as_if_large(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with default_settings(spark, settings):
        yield


def get_physical_plan(df) -> str:
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


@pytest.mark.parametrize("history", HISTORIES)
def test_decoding_parses_once_in_the_jvm_and_never_shuffles(spark, small_data, history):
    validated_df = validate_responses(read_table(spark, small_data, "responses"))
    plan = get_physical_plan(year_to_date(unpack_history(validated_df, history), AS_OF))
    assert plan.count("from_json") == 1
    assert not re.search("Exchange|Python", plan)
    assert re.search(r"\*\(\d+\) Generate explode\(CASE WHEN .*sequence", plan)


@pytest.mark.parametrize("ordered", [False, True])
def test_dense_panel_rows_are_never_shuffled(spark, small_data, ordered):
    plan = get_physical_plan(panels.price_panel(spark, small_data, ordered=ordered))
    assert plan.index("Generate explode") < plan.index("Exchange")
    assert "SortMergeJoin" not in plan
    assert "ReadSchema: struct<marketplace:string,asin:string>" in plan


def test_panel_and_export_share_cached_forward_fill(
    spark, small_data, target, monkeypatch
):
    plans = []

    def capture_plans(write):
        def wrapper(table, df, *scope):
            plans.append(get_physical_plan(df).split("InMemoryTableScan", 1))
            return write(table, df, *scope)

        return wrapper

    monkeypatch.setattr(Table, "replace", capture_plans(Table.replace))
    monkeypatch.setattr(VersionedTable, "write", capture_plans(VersionedTable.write))
    run_panels(spark, small_data, target, AS_OF)
    assert len(plans) == 6
    for output_plan, cached_plan in plans:
        assert "Generate explode" in output_plan and not re.search(
            "Window|Exchange", output_plan
        )
        assert "Window" in cached_plan


def test_rolling_prices_reuse_forward_fill_partitioning(spark, small_data):
    plan = get_physical_plan(prices.rolling_30_day_prices(spark, small_data))
    assert plan.index("Generate explode") < plan.index("Exchange")


def test_year_filter_is_pushed_down_to_scan(spark, small_data):
    plan = get_physical_plan(steps.ranks_this_year(spark, small_data))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(date", plan)


def test_fetch_priority_pushes_down_date_range_filters(spark, small_data, monkeypatch):
    monkeypatch.setattr(fetch, "numbered", lambda df, *_: df)
    monkeypatch.setattr(ingestion, "store", lambda df, *_: df)
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(ingestion.fetch_priority(spark, small_data))
    pushdown_pattern = (
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(date[^\]]*LessThanOrEqual\(date"
    )
    assert len(re.findall(pushdown_pattern, plan)) == len(HISTORIES)


def test_category_filter_runs_before_panel_shuffle(spark, small_data):
    plan = get_physical_plan(
        daily.filter_category_type(
            panels.daily_best_rank(spark, small_data), daily.TOP_LEVEL
        )
    )
    assert plan.index("Exchange") < plan.index("Filter")


def test_long_top_category_list_falls_back_to_join(spark, awkward_data, monkeypatch):
    inlined_df = steps.category_types(spark, awkward_data)
    monkeypatch.setattr(daily, "MAX_LISTED_NAMES", 1)
    joined_df = steps.category_types(spark, awkward_data)
    assert "Join" in get_physical_plan(joined_df) and "Join" not in get_physical_plan(
        inlined_df
    )
    assert_same_rows(joined_df, inlined_df)


def test_category_leaders_apply_window_group_limit_before_shuffle(spark, small_data):
    plan = get_physical_plan(ranks.category_daily_leaders(spark, small_data))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "query", [prices.unavailable_spells, prices.monthly_time_weighted_price]
)
def test_timelines_use_time_sliced_windows_and_aggregate_points_once(
    spark, small_data, query
):
    plan = get_physical_plan(query(spark, small_data))
    assert all("_slice" in line for line in plan.splitlines() if " Window [" in line)
    assert plan.count("- Exchange hashpartitioning(marketplace, asin, date,") == 1


@pytest.mark.parametrize(
    "query", [prices.price_validity_intervals, prices.unavailable_spells]
)
def test_interval_queries_scan_source_table_once(spark, small_data, query):
    assert get_physical_plan(query(spark, small_data)).count("FileScan") == 1


def test_lookup_is_broadcast_only_within_row_limit(spark):
    def join_lookup(max_rows):
        return spark.range(100).join(broadcast_if_small(spark.range(5), max_rows), "id")

    assert "BroadcastHashJoin" in get_physical_plan(join_lookup(5))
    assert "Broadcast" not in get_physical_plan(join_lookup(4))
    assert join_lookup(5).count() == join_lookup(4).count() == 5


def test_prefilter_applies_only_within_key_limit(spark):
    df, keys_df = spark.range(100), spark.range(5)
    assert prefilter_by_keys(df, keys_df, max_keys=5).count() == 5
    assert prefilter_by_keys(df, keys_df, max_keys=4) is df


@pytest.mark.parametrize(
    "query, history, passes",
    [
        (panels.daily_price_panel, "new_price_history", 1),
        (panels.daily_price_panel, "category_rank_history", 1),
        (panels.daily_category_panel, "category_rank_history", 1),
        (panels.daily_sub_category_panel, "new_price_history", 1),
        (panels.export_panel_csv, "category_rank_history", 1),
        (ranks.price_at_rank_observation, "sales_rank", 2),
        (ingestion.fetch_priority, "category_rank_history", 1),
    ],
)
def test_table_scan_count_per_job(
    spark, small_data, monkeypatch, query, history, passes
):
    row_count = read_table(spark, small_data, history).count()
    original_parquet = DataFrameReader.parquet
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def counting_parquet(reader, path):
        df = original_parquet(reader, path)
        return (
            df.mapInArrow(count_rows, df.schema)
            if path.endswith(f"/{history}.parquet")
            else df
        )

    monkeypatch.setattr(DataFrameReader, "parquet", counting_parquet)
    query(spark, small_data).collect()
    assert rows_read.value == passes * row_count
