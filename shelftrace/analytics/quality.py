"""Data quality checks that profile histories and reconcile them with the watchlist and fetches."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from shelftrace.functions.money import price_to_cents
from shelftrace.functions.times import day_bucket, timestamp_ntz_literal, year_start
from shelftrace.operators.documents import (
    FETCH_ORDER,
    latest_per_listing,
    split_by_status,
)
from shelftrace.operators.histories import extract_packed_series, unpack_points
from shelftrace.operators.relational import salted_join, union_all
from shelftrace.operators.time_range import year_to_date
from shelftrace.operators.validation import validate_responses
from shelftrace.schemas import LISTING_KEY
from shelftrace.storage import materialize

NEW_PRICES = "new_price_history"


def profile_histories(histories: DataFrame, as_of: datetime) -> DataFrame:
    """Count nulls, sentinels, duplicates, conflicts and out-of-range dates in unioned histories."""
    point_keys = ["history", *LISTING_KEY, "category", "date"]
    value = coalesce("price", "rank")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    point_stats = (
        histories.groupBy(*point_keys, "price", "rank")
        .agg(count("*").alias("rows"))
        .groupBy(point_keys)
        .agg(
            count_rows_where(value.isNull()).alias("nulls"),
            count_rows_where(value < 0).alias("markers"),
            F.sum("rows").alias("rows"),
            count("*").alias("distinct_rows"),
            count(value).alias("values"),
        )
    )
    is_year_to_date = col("date").between(
        timestamp_ntz_literal(year_start(as_of)), timestamp_ntz_literal(as_of)
    )
    return point_stats.groupBy("history", "marketplace").agg(
        F.sum("rows").alias("row_count"),
        count_distinct("asin").alias("listings"),
        F.sum("nulls").alias("null_values"),
        F.sum("markers").alias("markers"),
        count_rows_where(~is_year_to_date).alias("outside_year"),
        F.sum(col("rows") - col("distinct_rows")).alias("repeated_rows"),
        count_if(col("values") > 1).alias("clashing_points"),
    )


def audit_watchlist_coverage(
    requests: DataFrame, prices: DataFrame, category_ranks: DataFrame
) -> DataFrame:
    """Report row counts and a coverage ``status`` for each listing that is watched or has history.

    Only ``in_panels`` listings are both watched and in the panels. ``price_only`` and ``no_data``
    listings are missing from the panels, and ``unwatched`` listings will not be refreshed.
    """
    sources = {
        "times_listed": requests,
        "price_rows": prices,
        "rank_rows": category_ranks,
    }
    tagged_rows = union_all(
        df.withColumn("source", lit(name)) for name, df in sources.items()
    )
    counts = [count_if(col("source") == name).alias(name) for name in sources]
    status = (
        when(col("times_listed") == 0, "unwatched")
        .when(col("rank_rows") > 0, "in_panels")
        .when(col("price_rows") > 0, "price_only")
        .otherwise("no_data")
    )
    listings = tagged_rows.groupBy(LISTING_KEY).agg(
        *counts, F.max("date").alias("last_date")
    )
    return listings.withColumn("status", status)


def find_stale_listings(
    prices: DataFrame,
    category_ranks: DataFrame,
    last_day: date,
    max_idle_days: int = 14,
) -> DataFrame:
    """Find panel listings whose latest price and rank are both over ``max_idle_days`` days old.

    Panels forward-fill indefinitely, so these listings still appear active there. ``idle_days`` is
    null for listings with no value on or before ``last_day``.
    """
    day = day_bucket("date")

    def last_observed_day(column: str) -> Column:
        return F.max(when(col(column).isNotNull() & (day <= last_day), day))

    price_day = last_observed_day("price")
    rank_day = last_observed_day("rank")
    listings = (
        union_all([prices, category_ranks.withColumn("in_panels", lit(True))])
        .groupBy(LISTING_KEY)
        .agg(
            price_day.alias("last_price_day"),
            rank_day.alias("last_rank_day"),
            date_diff(lit(last_day), greatest(price_day, rank_day)).alias("idle_days"),
            bool_or("in_panels").alias("in_panels"),
        )
    )
    is_stale = col("idle_days").isNull() | (col("idle_days") > max_idle_days)
    return listings.filter(col("in_panels") & is_stale).drop("in_panels")


def _extract_price_series(responses: DataFrame) -> DataFrame:
    successful, _ = split_by_status(responses)
    return extract_packed_series(
        validate_responses(successful), NEW_PRICES, [*LISTING_KEY, *FETCH_ORDER]
    )


def merge_fetches(responses: DataFrame) -> DataFrame:
    """Merge all fetches into one price history, keeping the latest fetched value for each point.

    ``fetches`` counts the responses containing the point, and ``revised`` flags conflicting prices.
    """
    # Deduplicate responses before unpacking. This leaves each response in a single partition, so
    # its duplicate points are resolved without another shuffle.
    series = _extract_price_series(responses).dropDuplicates(["response_id"])
    per_fetch = (
        unpack_points(series, NEW_PRICES)
        .groupBy(*LISTING_KEY, *FETCH_ORDER, "date")
        .agg(
            max_by("price", "point_no").alias("price"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
    )
    latest_fetch = F.max(struct(*FETCH_ORDER, "price"))
    return per_fetch.groupBy(*LISTING_KEY, "date").agg(
        latest_fetch["price"].alias("price"),
        latest_fetch["response_id"].alias("response_id"),
        count("*").alias("fetches"),
        (F.min("low") != F.max("high")).alias("revised"),
    )


def diff_latest_prices(
    responses: DataFrame, prices: DataFrame, as_of: datetime
) -> DataFrame:
    """Find year-to-date points added, removed or changed by each listing's latest price series."""
    latest_series = materialize(latest_per_listing(_extract_price_series(responses)))
    combined_prices = union_all(
        [
            prices.withColumnRenamed("price", "old_price"),
            unpack_points(latest_series, NEW_PRICES).withColumnRenamed(
                "price", "new_price"
            ),
        ]
    )
    change_type = (
        when(col("old_price").isNull(), "added")
        .when(col("new_price").isNull(), "removed")
        .otherwise("changed")
    )
    differences = materialize(
        year_to_date(combined_prices, as_of)
        .groupBy(*LISTING_KEY, "date")
        .agg(
            F.max("old_price").alias("old_price"), F.max("new_price").alias("new_price")
        )
        .filter(~price_to_cents("old_price").eqNullSafe(price_to_cents("new_price")))
        .select(
            *LISTING_KEY, "date", change_type.alias("change"), "old_price", "new_price"
        )
    )
    return salted_join(differences, latest_series.select(LISTING_KEY), LISTING_KEY)
