"""Tests for table fault tolerance and the maintenance jobs that rewrite tables."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, raise_error, when

from shelftrace import storage
from shelftrace.jobs import maintenance
from shelftrace.plans import AS_OF
from shelftrace.schemas import PRICE_HISTORY_SCHEMA
from shelftrace.sinks import keyed
from shelftrace.sinks.tables import Table
from shelftrace.sinks.versioned import VersionedTable, get_versioned_table
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    make_df,
    collect_sorted_rows,
    count_rows_written,
)

STORED = [
    ("CA", "A", at("01-01"), 1.0),
    ("CA", "A", at("02-01"), 2.0),
    ("IT", "A", at("02-01"), 3.0),
]
STAGED = [
    (1, "CA", "A", "2024-02-01 00:00:00", 9.0, at("04-01")),
    (2, "CA", "B", "2024-02-02 00:00:00", 8.0, at("04-01")),
    (3, "IT", "A", "yesterday", 7.0, at("04-01")),
]
MERGED = [
    STORED[0],
    STORED[2],
    ("CA", "A", at("02-01"), 9.0),
    ("CA", "B", at("02-02"), 8.0),
]


@pytest.fixture
def staged(spark):
    return make_df(spark, "staged_prices", STAGED)


@pytest.fixture(params=["plain", "versioned"])
def table(spark, target, request) -> Table | VersionedTable:
    plain_table = Table(spark, target, PRICE_HISTORY_SCHEMA)
    table = (
        plain_table
        if request.param == "plain"
        else get_versioned_table(spark, target, "new_price_history")
    )
    table.replace(make_df(spark, "new_price_history", STORED))
    return table


def test_failed_write_task_leaves_table_unchanged(spark, table):
    failing_price = when(
        col("marketplace") == "IT", raise_error("no such luck")
    ).otherwise(0.0)
    df = make_df(spark, "new_price_history", STORED).repartition(3)
    with pytest.raises(Exception, match="no such luck"):
        table.replace(df.withColumn("price", failing_price))
    assert_same_rows(table.read(), STORED)


def test_task_retries_do_not_duplicate_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    df = make_df(spark, "new_price_history", STORED).repartition(2)
    assert table.replace(df.mapInArrow(fail_first_attempt, df.schema)) == (
        len(STORED),
        [],
    )
    assert_same_rows(table.read(), STORED)


def test_replace_history_preserves_partitions_without_new_rows(table, target, staged):
    (partition_dir,) = Path(target).rglob("marketplace=IT")
    files_before = list_data_files(partition_dir)
    for _ in range(2):
        assert maintenance.replace_history(table, staged, AS_OF) == (2, ["IT"])
        assert_same_rows(table.read(), MERGED[1:])
    assert [
        list_data_files(partition_dir)
        for partition_dir in Path(target).rglob("marketplace=IT")
    ] == [files_before]


def price_points(spark, target) -> keyed.KeyedTable:
    table = maintenance.price_points(spark, target)
    table.replace(make_df(spark, "new_price_history", STORED))
    return table


def test_upsert_writes_only_changed_rows_and_is_idempotent(spark, target, staged):
    table = price_points(spark, target)
    files_before = list_data_files(table.path)
    changes_df = maintenance.upsert_prices(table, staged, target)
    assert_same_rows(
        changes_df.select("asin", "action"), [("A", "updated"), ("B", "inserted")]
    )
    assert_same_rows(table.read(), MERGED)
    quarantined_df = spark.read.parquet(f"{target}/unusable_prices.parquet")
    assert_same_rows(quarantined_df.select("staged_id"), [(3,)])
    assert count_rows_written(table.path, files_before) == 2

    files_before = list_data_files(table.path)
    assert collect_sorted_rows(maintenance.upsert_prices(table, staged, target)) == []
    assert count_rows_written(table.path, files_before) == 0


def test_upsert_interrupted_during_commit_loses_no_data(
    spark, target, staged, monkeypatch
):
    table = price_points(spark, target)
    original_write_text = storage.write_text

    def interrupt_mid_write(spark, path, text):
        original_write_text(spark, path, text[: len(text) // 2])
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "write_text", interrupt_mid_write)
        table.upsert(make_df(spark, "new_price_history", MERGED[2:]))
    assert_same_rows(table.read(), STORED)

    maintenance.upsert_prices(table, staged, target)
    assert_same_rows(table.read(), MERGED)


def test_delta_compaction_preserves_updates_deletes_and_null_keys(
    spark, target, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_DELTAS", 1)
    expected = dict.fromkeys([None, *range(7)], 0)
    df = make_df(spark, "key long, value long", expected.items())
    table = keyed.KeyedTable(
        spark, target, df.schema, ["key"], keep_replaced=timedelta(0)
    )
    table.replace(df)
    for step in range(1, 6):
        changes = {None: step, 10 + step: step}
        deletes_df = make_df(spark, "key long", [(step,)])
        table.upsert(
            make_df(spark, "key long, value long", changes.items()), deletes_df
        )
        expected |= changes
        del expected[step]
        assert_same_rows(table.read(), expected.items())
    assert len(list(Path(target).glob("rows_*"))) <= 4


def test_dataframe_keeps_snapshot_across_upserts_and_compaction(spark, target):
    table = price_points(spark, target)
    snapshot_df = table.read()
    for price in (4.0, 5.0, 6.0):
        table.upsert(snapshot_df.withColumn("price", lit(price)))
    assert_same_rows(snapshot_df, STORED)
    assert_same_rows(table.read(), [(*row[:3], 6.0) for row in STORED])


def test_unparseable_dates_are_quarantined(spark, target, staged):
    assert maintenance.parse_and_filter_dates(staged, AS_OF, target).count() == 2
    quarantined_df = spark.read.parquet(f"{target}/invalid_dates.parquet")
    assert_same_rows(quarantined_df.select("staged_id", "date"), [(3, "yesterday")])
    for passthrough_df in (staged.drop("date"), staged.limit(0)):
        assert (
            maintenance.parse_and_filter_dates(passthrough_df, AS_OF, target)
            is passthrough_df
        )


def test_compaction_publishes_only_if_row_counts_reconcile(spark, target, monkeypatch):
    ranks_df = make_df(
        spark, "category_rank_history", [("CA", "A", None, at("02-03"), 5)] * 3
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="0 of 3 rows"
    ):
        patch.setattr(maintenance, "materialize", lambda df: df.limit(0))
        maintenance.compact_rank_history(ranks_df, target)
    assert not list_data_files(target)

    assert maintenance.compact_rank_history(ranks_df, target).first().copies == 3
    assert Path(
        target, "compact_rank_history.parquet/marketplace=CA/month=2024-02-01"
    ).is_dir()


def test_materialize_writes_to_shared_folder(spark):
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_shared_folder_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(storage, "SHARED_FOLDER_SETTING", "a.setting.without.value")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        storage.get_shared_folder(spark)


def test_shared_folder_uses_env_var_or_warehouse_dir_in_local_mode(
    spark, monkeypatch, target
):
    monkeypatch.setattr(storage, "SHARED_FOLDER_SETTING", "a.setting.without.value")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.delenv(storage.LOCAL_FOLDER_VARIABLE, raising=False)
    assert storage.get_shared_folder(spark) == spark.conf.get("spark.sql.warehouse.dir")
    monkeypatch.setenv(storage.LOCAL_FOLDER_VARIABLE, target)
    assert storage.get_shared_folder(spark) == target


def test_materialize_steps_deletes_only_its_intermediate_results(spark):
    existing_df = storage.materialize(spark.range(2))
    intermediate_dfs = []

    def run_steps():
        intermediate_dfs.append(storage.materialize(existing_df))
        return intermediate_dfs[0].union(existing_df)

    assert storage.materialize_steps(spark, run_steps).count() == 4
    assert not any(
        storage.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
    )
    assert existing_df.count() == 2
