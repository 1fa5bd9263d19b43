"""Reports on sales ranks and category ranks."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    date_sub,
    desc,
    grouping,
    lag,
    when,
)

from shelftrace.functions.times import month_bucket
from shelftrace.operators.daily import (
    classify_category,
    daily_min_rank,
    price_points,
    filter_valid_ranks,
    weekly_best_rank,
)
from shelftrace.operators.gapfill import forward_fill_daily, to_daily_spans
from shelftrace.operators.relational import top_n_per_key
from shelftrace.operators.timeline import as_of_join
from shelftrace.schemas import LISTING_KEY

# A listing has one series of ranks per category.
RANK_SERIES_KEYS = [*LISTING_KEY, "category"]


def join_prices_as_of(ranks: DataFrame, prices: DataFrame) -> DataFrame:
    """As-of join each rank observation to the listing's latest price and that price's timestamp."""
    points = price_points(prices).withColumn("price_date", col("date"))
    return as_of_join(ranks, points, LISTING_KEY)


def build_panel_per_category(
    category_ranks: DataFrame, last_day: date, max_age_days: int = 7
) -> DataFrame:
    """Forward-fill daily ranks per listing and category for up to ``max_age_days`` days."""
    daily = daily_min_rank(category_ranks.dropna(subset="rank"), "category")
    return forward_fill_daily(daily, RANK_SERIES_KEYS, last_day, max_age_days)


def find_daily_top_products(category_ranks: DataFrame, top_n: int = 10) -> DataFrame:
    """Find the ``top_n`` best-ranked products per marketplace, non-null category and day."""
    daily = daily_min_rank(
        filter_valid_ranks(category_ranks).dropna(subset="category"), "category"
    )
    group_keys = ["marketplace", "category", "date"]
    top_products = top_n_per_key(daily, group_keys, ["rank", "asin"], top_n)
    return top_products.select(
        *group_keys, "place", "asin", col("rank").alias("best_rank")
    )


def find_weekly_top_movers(ranks: DataFrame, top_n: int = 20) -> DataFrame:
    """Find the listings whose best rank improved by the largest factor week over week."""
    window = Window.partitionBy(LISTING_KEY).orderBy("week")
    is_consecutive = lag("week").over(window) == date_sub("week", 7)
    improved_listings = (
        weekly_best_rank(ranks)
        .withColumn(
            "previous_rank", when(is_consecutive, lag("best_rank").over(window))
        )
        .filter(col("best_rank") < col("previous_rank"))
        .withColumn("gain", col("previous_rank") / col("best_rank"))
    )
    group_keys = ["marketplace", "week"]
    top_movers = top_n_per_key(
        improved_listings, group_keys, [desc("gain"), "asin"], top_n
    )
    return top_movers.select(
        *group_keys, "place", "asin", "previous_rank", "best_rank", "gain"
    )


def find_top_rank_streaks(
    category_ranks: DataFrame, last_day: date, top_n: int = 100
) -> DataFrame:
    """Find streaks of days in the ``top_n`` of a non-null category, using forward-filled ranks."""
    daily = daily_min_rank(
        category_ranks.dropna(subset=["category", "rank"]), "category"
    )
    in_top_n = col("rank").between(1, top_n)
    # Gaps and islands: the running count of days outside the top N is constant within a streak.
    streak_id = count_if(~in_top_n).over(
        Window.partitionBy(RANK_SERIES_KEYS).orderBy("date")
    )
    return (
        to_daily_spans(daily, RANK_SERIES_KEYS, last_day)
        .withColumn("streak", streak_id)
        .filter(in_top_n)
        .groupBy(*RANK_SERIES_KEYS, "streak")
        .agg(
            F.min("date").alias("first_day"),
            F.max("until").alias("last_day"),
            (date_diff(F.max("until"), F.min("date")) + 1).alias("days"),
            F.min("rank").alias("best_rank"),
        )
        .drop("streak")
    )


def summarize_monthly_ranks(
    category_ranks: DataFrame, top_categories: DataFrame
) -> DataFrame:
    """Roll up daily best ranks per month at the category, category type and marketplace levels."""
    per_listing = (
        daily_min_rank(filter_valid_ranks(category_ranks), "category")
        .groupBy(*RANK_SERIES_KEYS, month_bucket("date").alias("month"))
        .agg(
            count("*").alias("days"),
            F.min("rank").alias("best"),
            F.sum(col("rank").cast("double")).alias("total"),
        )
    )
    keys = ["marketplace", "month", "category_type", "category"]
    level = (
        when(grouping("category") == 0, "category")
        .when(grouping("category_type") == 0, "type")
        .otherwise("marketplace")
    )
    summary = (
        classify_category(per_listing, top_categories)
        .groupingSets([keys, keys[:3], keys[:2]], *keys)
        .agg(
            level.alias("level"),
            count_distinct("asin").alias("listings"),
            F.sum("days").alias("daily_ranks"),
            F.min("best").alias("best_rank"),
            (F.sum("total") / F.sum("days")).alias("mean_rank"),
        )
    )
    return summary.select(
        *keys[:2],
        "level",
        *keys[2:],
        "listings",
        "daily_ranks",
        "best_rank",
        "mean_rank"
    )
