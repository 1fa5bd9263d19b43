"""Plans for loading, merging, validating and compacting the history tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from shelftrace.analytics import quality
from shelftrace.functions.times import day_bucket
from shelftrace.jobs import expiry, maintenance
from shelftrace.operators.histories import (
    STACKED_COLUMNS,
    to_observations,
    pack_prices,
    stack_histories,
)
from shelftrace.operators.relational import union_all
from shelftrace.operators.validation import COUPONS, HISTORIES
from shelftrace.plans import AS_OF
from shelftrace.plans.ingestion import watchlist_requests
from shelftrace.plans.panels import read_panel_sources
from shelftrace.schemas import LISTING_KEY, TIMESTAMP
from shelftrace.sinks.tables import store
from shelftrace.sinks.versioned import initialize_from_source, get_versioned_table
from shelftrace.sources.tables import read_table, read_tables
from shelftrace.storage import create_scratch_folder


def convert_and_cut_staged_rows(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Parse staged timestamps and return the year-to-date rows, quarantining unparseable ones."""
    staged = read_table(spark, data_dir, "staged_prices")
    valid = maintenance.parse_and_filter_dates(
        staged, as_of, target or create_scratch_folder(spark)
    )
    # Empty input is returned unparsed, so cast to keep the output schema independent of the data.
    timestamp = col("date").cast(TIMESTAMP)
    return valid.select(
        "staged_id",
        *LISTING_KEY,
        timestamp,
        day_bucket(timestamp).alias("day"),
        "price",
    )


def replace_history_unless_empty(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Copy the price history, then overwrite the marketplaces with year-to-date staged rows."""
    prices, staged = read_tables(spark, data_dir, "new_price_history", "staged_prices")
    table = get_versioned_table(
        spark, target or create_scratch_folder(spark), "new_price_history"
    )
    table.replace(prices)
    maintenance.replace_history(table, staged, as_of)
    return table.read()


def upsert_staged_prices(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert staged prices into a deduplicated history copy and return each row's merge action."""
    target = target or create_scratch_folder(spark)
    prices, staged = read_tables(spark, data_dir, "new_price_history", "staged_prices")
    table = maintenance.price_points(spark, target)
    table.replace(maintenance.deduplicate_prices(prices))
    changes = maintenance.upsert_prices(table, staged, target)
    merged = table.read().join(changes.drop("price"), maintenance.POINT, "left")
    return merged.withColumn("action", coalesce("action", lit("unchanged")))


def compact_rank_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the category ranks and write them clustered for downstream reads."""
    ranks = read_table(spark, data_dir, "category_rank_history")
    return maintenance.compact_rank_history(
        ranks, target or create_scratch_folder(spark)
    )


def expire_stored_histories(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Copy the histories, archive unwatched and out-of-year rows, and return each row's status."""
    target = target or create_scratch_folder(spark)
    archive_dir = f"{target}/archive"
    initialize_from_source(spark, data_dir, target, HISTORIES)
    expiry.expire_histories(
        watchlist_requests(spark, data_dir), target, archive_dir, as_of
    )
    histories = {
        name: union_all(
            [retained, expiry.get_archive_table(spark, archive_dir, name).read()]
        )
        for name, retained in zip(HISTORIES, read_tables(spark, target, *HISTORIES))
    }
    return (
        stack_histories(histories)
        .select(*STACKED_COLUMNS, "status")
        .fillna(expiry.KEPT, "status")
    )


def pack_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each listing's prices in the API's format, a flat array of minutes and cents."""
    return pack_prices(read_table(spark, data_dir, "new_price_history"))


def _read_numeric_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    table_names = [name for name in HISTORIES if name != COUPONS]
    return stack_histories(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def union_histories(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all prices and ranks to one table, mapping their sentinel values to a single flag."""
    observations = to_observations(_read_numeric_histories(spark, data_dir))
    partition_cols = ["history", "marketplace"]
    return store(
        observations,
        target or create_scratch_folder(spark),
        "observations",
        partition_cols,
    )


def history_quality_profile(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count nulls, sentinels, duplicates, conflicts and out-of-range dates per numeric history."""
    return quality.profile_histories(_read_numeric_histories(spark, data_dir), as_of)


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report panel coverage of watched listings and flag listings no longer on the watchlist."""
    requests = watchlist_requests(spark, data_dir)
    return quality.audit_watchlist_coverage(
        requests, *read_panel_sources(spark, data_dir)
    )


def stale_panel_listings(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find listings whose panel values have all been forward-filled for over two weeks."""
    return quality.find_stale_listings(
        *read_panel_sources(spark, data_dir), as_of.date()
    )


def merge_refetched_prices(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge overlapping fetches into one stored price history, preferring the latest fetch."""
    merged = quality.merge_fetches(read_table(spark, data_dir, "responses"))
    return store(merged, target or create_scratch_folder(spark), "merged_prices")


def history_refresh_diff(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the prices that a refresh from the latest fetches would add, remove or change."""
    tables = read_tables(spark, data_dir, "responses", "new_price_history")
    return quality.diff_latest_prices(*tables, as_of)
