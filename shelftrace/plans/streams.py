"""Streaming jobs that each run until all available input has been processed.

Rerunning a job with the same ``target`` processes only the files added since the last run.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelftrace.plans import AS_OF
from shelftrace.sources.tables import read_table, stream_table
from shelftrace.storage import create_scratch_folder
from shelftrace.streaming import histories, responses, staged

# Split a backlog into micro-batches of this many files, so a restart redoes at most one batch.
FILES_PER_BATCH = 1000


def _read_input_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_table(spark, data_dir, name, FILES_PER_BATCH)


def stream_ingest_histories(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Append new points from incoming responses to the six history tables; return their union."""
    response_stream = _read_input_stream(spark, data_dir, "responses")
    return responses.ingest_histories(
        response_stream, target or create_scratch_folder(spark), as_of
    ).result()


def stream_fetch_health(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute the request failure rate per marketplace over a one-hour sliding window."""
    response_stream = _read_input_stream(spark, data_dir, "responses")
    return responses.fetch_health(
        response_stream, target or create_scratch_folder(spark)
    ).result()


def stream_route_staged_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate staged rows and route each as on time, late or invalid."""
    staged_prices = _read_input_stream(spark, data_dir, "staged_prices")
    return staged.route_rows(
        staged_prices, target or create_scratch_folder(spark)
    ).result()


def stream_latest_price(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest price per listing, handling late-arriving rows and corrections."""
    staged_prices = _read_input_stream(spark, data_dir, "staged_prices")
    return staged.upsert_latest_prices(
        staged_prices, target or create_scratch_folder(spark)
    ).result()


def stream_price_drop_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Emit an alert for each incoming price at least 10% below the last known price."""
    staged_prices = _read_input_stream(spark, data_dir, "staged_prices")
    return staged.price_drop_alerts(
        staged_prices, target or create_scratch_folder(spark)
    ).result()


def stream_daily_best_rank(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally maintain the minimum rank per listing, day and category."""
    return histories.daily_best_ranks(
        _read_input_stream(spark, data_dir, "category_rank_history"),
        read_table(spark, data_dir, "top_categories"),
        target or create_scratch_folder(spark),
    ).result()


def stream_price_panel(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Maintain forward-filled daily prices, restating them when late data arrives."""
    prices = _read_input_stream(spark, data_dir, "new_price_history")
    return histories.price_panel(
        prices, target or create_scratch_folder(spark), as_of.date()
    ).result()


def stream_repricing_bursts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find sessions of three or more price points per listing, with gaps of at most two hours."""
    prices = _read_input_stream(spark, data_dir, "new_price_history")
    return histories.repricing_bursts(
        prices, target or create_scratch_folder(spark)
    ).result()


def stream_ranks_after_deals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join each deal price to the sales ranks observed in the following 24 hours."""
    return histories.ranks_after_deals(
        _read_input_stream(spark, data_dir, "lightning_deal"),
        _read_input_stream(spark, data_dir, "sales_rank"),
        target or create_scratch_folder(spark),
    ).result()
