"""Streaming jobs for landed responses."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, window

from shelftrace.functions.times import year_start
from shelftrace.operators.documents import is_successful
from shelftrace.operators.histories import (
    STACKED_COLUMNS,
    series_between,
    stack_histories,
    unpack_history,
)
from shelftrace.operators.relational import only_keys
from shelftrace.operators.time_range import year_to_date
from shelftrace.operators.validation import (
    HISTORIES,
    get_rejected_responses,
    validate_responses,
)
from shelftrace.schemas import LISTING_KEY, LONG, TABLE_SCHEMAS, extended
from shelftrace.session import run_concurrently
from shelftrace.sinks.keyed import KeyedTable
from shelftrace.sinks.tables import Table
from shelftrace.sources.tables import get_table_path
from shelftrace.storage import materialize
from shelftrace.streaming.runner import StreamJob, start_foreach_batch


def ingest_histories(
    responses: DataFrame, target: str, as_of: datetime, every: str | None = None
) -> StreamJob:
    """Append new year-to-date points to the six history tables.

    Every fetch returns a product's full history, so most points are duplicates. Each batch is
    parsed once and deduplicated against the stored rows of its listings. It writes its own
    partitions, which a replay of the batch overwrites. Invalid responses go to ``rejects``. Points
    after ``as_of`` are dropped, so set it to the end of the year for a long-running job.
    """
    spark = responses.sparkSession
    partition_cols = ["marketplace", "batch"]
    tables = {
        name: Table(
            spark,
            get_table_path(target, name),
            extended(TABLE_SCHEMAS[name], batch=LONG),
            partition_cols,
        )
        for name in (*HISTORIES, "rejects")
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        ytd_series = [
            series_between(name, year_start(as_of), as_of).alias(name)
            for name in HISTORIES
        ]
        validated = materialize(
            validate_responses(batch).select(
                *TABLE_SCHEMAS["rejects"].names, *ytd_series
            )
        )
        listings = validated.select(LISTING_KEY).distinct()

        def get_new_points(name: str) -> DataFrame:
            stored = only_keys(tables[name].read(col("batch") < batch_id), listings)
            points = year_to_date(unpack_history(validated, name), as_of)
            return points.subtract(stored.drop("batch"))

        def write(name: str) -> None:
            df = (
                get_new_points(name)
                if name in HISTORIES
                else get_rejected_responses(validated).hint("rebalance")
            )
            tables[name].replace_if_nonempty(df.withColumn("batch", lit(batch_id)))

        run_concurrently(spark, write, tables)

    def read() -> DataFrame:
        stored = {name: tables[name].read() for name in HISTORIES}
        return stack_histories(stored).select(STACKED_COLUMNS)

    return StreamJob(
        [start_foreach_batch(responses, f"{target}/histories", process_batch, every)],
        read,
    )


def fetch_health(
    responses: DataFrame,
    target: str,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
    every: str | None = None,
) -> StreamJob:
    """Maintain deduplicated request and failure counts per marketplace and sliding window."""
    request_count = count("*")
    failed_count = count_if(~is_successful())
    window_start = window("fetched_at", window_duration, slide_duration)["start"]
    metrics = (
        responses.drop("asin", "body")
        .dropDuplicates(["response_id"])
        .groupBy("marketplace", window_start.alias("period_start"))
        .agg(
            request_count.alias("requests"),
            failed_count.alias("failed"),
            count_if(col("status_code").isNull()).alias("transport_errors"),
            (failed_count / request_count).alias("failed_share"),
        )
    )
    key_cols = ["period_start", "marketplace"]
    table = KeyedTable(
        responses.sparkSession, f"{target}/fetch_health", metrics.schema, key_cols
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        table.upsert(updates)

    return StreamJob(
        [start_foreach_batch(metrics, table.path, process_batch, every)], table.read
    )
