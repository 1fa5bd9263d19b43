"""Aggregate raw observations to one value per minute, day or week.

These aggregations run first in nearly every job. They partially aggregate before the shuffle and
hash-partition by time as well as listing, so a skewed listing is spread across the cluster and its
output size is bounded by the number of time buckets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelftrace.functions.money import round_price
from shelftrace.functions.times import day_bucket, week_bucket
from shelftrace.schemas import LISTING_KEY

# The two values of category_type.
TOP_LEVEL = "Category"
SUB_LEVEL = "Sub_category"

MAX_LISTED_NAMES = 500


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    """Keep rows with a positive price, dropping nulls, zeros and no-offer sentinels."""
    return prices.filter(col("price") > 0)


def filter_valid_ranks(ranks: DataFrame) -> DataFrame:
    """Keep rows with a positive rank, dropping nulls and unranked sentinels."""
    return ranks.filter(col("rank") > 0)


def price_points(prices: DataFrame) -> DataFrame:
    """Deduplicate to one non-null price per listing and timestamp, keeping the highest."""
    non_null_prices = prices.dropna(subset="price")
    return non_null_prices.groupBy(*LISTING_KEY, "date").agg(
        F.max("price").alias("price")
    )


def daily_max_price(prices: DataFrame) -> DataFrame:
    """Return each listing's highest price per day. Valid prices override the no-offer sentinel."""
    return prices.groupBy("marketplace", day_bucket("date").alias("date"), "asin").agg(
        round_price(F.max("price")).alias("price")
    )


def daily_min_rank(ranks: DataFrame, *group_cols: str) -> DataFrame:
    """Return the minimum rank per listing, day and any additional ``group_cols``.

    The unranked sentinel, -1, is lower than any valid rank; apply :func:`filter_valid_ranks` first
    to exclude it.
    """
    day = day_bucket("date").alias("date")
    return ranks.groupBy(*LISTING_KEY, *group_cols, day).agg(
        F.min("rank").alias("rank")
    )


def weekly_best_rank(ranks: DataFrame) -> DataFrame:
    """Return each listing's best valid rank per week."""
    week = week_bucket("date").alias("week")
    return (
        filter_valid_ranks(ranks)
        .groupBy("marketplace", week, "asin")
        .agg(F.min("rank").alias("best_rank"))
    )


def classify_category(rows: DataFrame, top_categories: DataFrame) -> DataFrame:
    """Add ``category_type``: top level for exact matches in ``top_categories``, else sub level.

    The names in ``top_categories`` must be distinct.
    """
    names = [
        name for (name,) in top_categories.select("category").take(MAX_LISTED_NAMES + 1)
    ]
    if len(names) <= MAX_LISTED_NAMES:
        # Unlike a join, isin() lets Spark push a filter on category_type down to the scan.
        df, is_top = rows, col("category").isin(names)
    else:
        top_lookup = top_categories.select("category", lit(True).alias("is_top"))
        df = rows.join(top_lookup, "category", "left")
        is_top = col("is_top")
    category_type = when(is_top, TOP_LEVEL).otherwise(SUB_LEVEL)
    return df.select(*rows.columns, category_type.alias("category_type"))


def filter_category_type(rows: DataFrame, category_type: str) -> DataFrame:
    """Keep the classified rows with the given ``category_type``."""
    return rows.filter(col("category_type") == category_type)


def daily_best_rank(category_ranks: DataFrame, top_categories: DataFrame) -> DataFrame:
    """Return each listing's minimum rank per day and classified category.

    The column is named ``avg_rank`` for compatibility with consumers of the daily table.
    """
    daily = classify_category(
        daily_min_rank(category_ranks, "category"), top_categories
    )
    return daily.select(
        "marketplace",
        "date",
        "category_type",
        "category",
        "asin",
        col("rank").alias("avg_rank"),
    )
