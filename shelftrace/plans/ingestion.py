"""Queries that fetch product documents and ingest them into history tables."""

from contextlib import suppress
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelftrace.analytics.drift import profile_schema_drift
from shelftrace.jobs import fetch, ingest, loads
from shelftrace.operators.histories import unpack_all_slots
from shelftrace.operators.validation import (
    HISTORIES,
    get_rejected_responses,
    validate_responses,
)
from shelftrace.plans import AS_OF
from shelftrace.sinks.tables import store
from shelftrace.sinks.versioned import initialize_from_source
from shelftrace.sources.service import (
    FetchLimits,
    replay_client,
    with_recorded_responses,
)
from shelftrace.sources.tables import read_table, read_tables
from shelftrace.storage import create_scratch_folder


def watchlist_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the requests for a full fetch: one per watched ASIN and marketplace using its list."""
    return fetch.build_watchlist_requests(
        *read_tables(spark, data_dir, "watchlist", "marketplaces")
    )


def fetch_watchlist_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Simulate a full fetch by replaying recorded responses instead of calling the service."""
    responses_df = read_table(spark, data_dir, "responses")
    requests_df = with_recorded_responses(
        watchlist_requests(spark, data_dir), responses_df
    )
    limits = FetchLimits(tasks=spark.sparkContext.defaultParallelism)
    fetched_df = fetch.run_fetch(
        requests_df, replay_client, target or create_scratch_folder(spark), limits
    )
    return fetched_df.drop("response_id", "fetched_at")


def resume_stopped_fetch(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write the pending requests of the fetch that started at midnight as the next fetch queue."""
    return fetch.save_pending_requests(
        watchlist_requests(spark, data_dir),
        read_table(spark, data_dir, "responses"),
        started_at=datetime.combine(as_of, time.min),
        target=target or create_scratch_folder(spark),
    )


def fetch_priority(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write the watchlist as the next fetch queue, prioritizing the listings that changed most."""
    histories = dict(zip(HISTORIES, read_tables(spark, data_dir, *HISTORIES)))
    requests_df = watchlist_requests(spark, data_dir)
    responses_df = read_table(spark, data_dir, "responses")
    prioritized_df = fetch.prioritized_requests(
        requests_df, responses_df, histories, as_of
    )
    return store(
        prioritized_df, target or create_scratch_folder(spark), "prioritized_requests"
    )


def response_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift: each field and value type in the responses, and when it was seen."""
    return profile_schema_drift(read_table(spark, data_dir, "responses"))


def ingest_histories(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the ingest stage and return the union of its six history tables."""
    target = target or create_scratch_folder(spark)
    ingest.run_ingest(spark, data_dir, target, as_of)
    return ingest.read_histories(spark, target)


def resume_stopped_ingest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Test failure recovery: interrupt an ingest halfway, rerun it and audit the result."""
    target = target or create_scratch_folder(spark)

    def inject_failure(table: str) -> None:
        if table not in HISTORIES[:3]:
            raise InterruptedError(f"the drill stops this run as it begins {table}")

    with suppress(InterruptedError):
        ingest.run_ingest(spark, data_dir, target, as_of, before_write=inject_failure)
    ingest.run_ingest(spark, data_dir, target, as_of)
    return ingest.audit_histories(ingest.read_histories(spark, target))


def publish_history_versions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish three weekly loads to a copy of the history tables and summarize each version."""
    target = target or create_scratch_folder(spark)
    responses_df = read_table(spark, data_dir, "responses")
    initialize_from_source(spark, data_dir, target, HISTORIES)
    for weeks_ago in (2, 1, 0):
        loads.publish_load(responses_df, target, as_of - timedelta(weeks=weeks_ago))
    return loads.summarize_versions(spark, target)


def _ingest_single_history(
    history: str,
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    as_of: datetime,
) -> DataFrame:
    target = target or create_scratch_folder(spark)
    ingest.run_ingest(spark, data_dir, target, as_of, tables=[history])
    return read_table(spark, target, history)


def ingest_coupon_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Ingest year-to-date coupons for standard products, as labels like ``15%`` and ``$2.50``."""
    return _ingest_single_history("coupon_history", spark, data_dir, target, as_of)


def ingest_lightning_deals(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Ingest year-to-date deal prices; -0.01 marks the end of a deal."""
    return _ingest_single_history("lightning_deal", spark, data_dir, target, as_of)


def ingest_new_prices(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Ingest year-to-date prices of new items; -0.01 means that there is no offer."""
    return _ingest_single_history("new_price_history", spark, data_dir, target, as_of)


def ingest_sales_prices(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Ingest year-to-date sales prices; in this table, -1 means that there is no offer."""
    return _ingest_single_history("sales_history", spark, data_dir, target, as_of)


def ingest_sales_ranks(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Ingest year-to-date overall sales ranks; -1 means unranked."""
    return _ingest_single_history("sales_rank", spark, data_dir, target, as_of)


def ingest_category_ranks(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Ingest year-to-date ranks for each category in a product's category path."""
    return _ingest_single_history(
        "category_rank_history", spark, data_dir, target, as_of
    )


def quarantine_bad_responses(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine fully or partially rejected responses, including their bodies.

    Returns the failure stage and reason for each response.
    """
    validated_df = validate_responses(read_table(spark, data_dir, "responses"))
    rejected_df = get_rejected_responses(validated_df, "fetched_at", "body")
    return get_rejected_responses(
        store(
            rejected_df, target or create_scratch_folder(spark), "quarantined_responses"
        )
    )


def backfill_all_series(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive every series in each listing's latest document, across all years."""
    points_df = unpack_all_slots(read_table(spark, data_dir, "responses"))
    return store(
        points_df,
        target or create_scratch_folder(spark),
        "series_archive",
        ["marketplace", "year"],
    )
