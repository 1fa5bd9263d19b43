"""Load staged price points into the history tables and compact the rank history."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, zeroifnull

from shelftrace.functions.times import month_bucket, parse_timestamp
from shelftrace.operators.relational import latest_per_key
from shelftrace.operators.staged import ARRIVAL_ORDER, split_staged
from shelftrace.operators.time_range import year_to_date
from shelftrace.schemas import LISTING_KEY, PRICE_HISTORY_SCHEMA, STRING
from shelftrace.sinks.keyed import KeyedTable, get_keyed_table
from shelftrace.sinks.tables import Table, WriteResult, store
from shelftrace.storage import materialize

log = logging.getLogger(__name__)

POINT = [*LISTING_KEY, "date"]


def parse_and_filter_dates(
    staged: DataFrame, as_of: datetime, target: str
) -> DataFrame:
    """Parse string dates as timestamps and filter the staged rows to the year to date.

    Rows with unparseable dates are written to the ``invalid_dates`` table under ``target``. An
    input that is empty or has no ``date`` column is returned unchanged.
    """
    if "date" not in staged.columns or staged.isEmpty():
        log.warning("the staged rows have no dates to convert")
        return staged
    if staged.schema["date"].dataType == STRING:
        store(staged.filter(parse_timestamp("date").isNull()), target, "invalid_dates")
    return year_to_date(staged, as_of)


def replace_history(table: Table, staged: DataFrame, as_of: datetime) -> WriteResult:
    """Overwrite only the marketplace partitions that have staged rows in the year to date."""
    result = table.replace_if_nonempty(year_to_date(staged, as_of))
    if result.skipped:
        log.warning(
            "loaded %d rows; kept the old rows of %s", result.rows, result.skipped
        )
    return result


def deduplicate_prices(prices: DataFrame) -> DataFrame:
    """Deduplicate by listing and timestamp, keeping the highest price (null if all are null)."""
    return prices.groupBy(POINT).agg(F.max("price").alias("price"))


def price_points(spark: SparkSession, target: str) -> KeyedTable:
    """Return the price history table keyed by listing and timestamp."""
    return get_keyed_table(spark, target, "price_points", PRICE_HISTORY_SCHEMA, "date")


def upsert_prices(table: KeyedTable, staged: DataFrame, target: str) -> DataFrame:
    """Upsert staged prices into :func:`price_points`.

    The latest arrival for each key is kept. Only rows whose price changes are written, so the
    upsert is idempotent. Invalid rows are written to the ``unusable_prices`` table under
    ``target``. Returns the changed rows, with ``action`` set to ``inserted`` or ``updated``.
    """
    valid, invalid = split_staged(staged)
    store(invalid, target, "unusable_prices")

    incoming = materialize(
        latest_per_key(valid, POINT, ARRIVAL_ORDER).select(*POINT, "price")
    )
    existing = table.read(among=incoming.select(LISTING_KEY).distinct())
    existing = existing.select(*POINT, struct("price").alias("stored"))
    action = when(col("stored").isNull(), "inserted").otherwise("updated")
    changes = materialize(
        incoming.join(existing, POINT, "left")
        .filter(~col("price").eqNullSafe(col("stored.price")))
        .select(*POINT, "price", action.alias("action"))
    )
    table.upsert(changes.drop("action"))
    return changes


def compact_rank_history(category_ranks: DataFrame, target: str) -> DataFrame:
    """Write the minimum rank and row count (``copies``) per listing, category and timestamp.

    Rows are clustered by product within each month to improve compression and file skipping.
    Nothing is published unless the sum of ``copies`` matches the input row count.
    """
    compacted = materialize(
        category_ranks.groupBy(*LISTING_KEY, "category", "date").agg(
            F.min("rank").alias("rank"), count("*").alias("copies")
        )
    )
    (total_copies,) = compacted.agg(zeroifnull(F.sum("copies"))).first()
    if total_copies != (expected := category_ranks.count()):
        raise RuntimeError(
            f"the compacted history accounts for {total_copies} of {expected} rows"
        )
    clustered = compacted.withColumn("month", month_bucket("date")).orderBy(
        "marketplace", "month", "asin", "category", "date"
    )
    return store(
        clustered, target, "compact_rank_history", ["marketplace", "month"]
    ).drop("month")
