"""Statistics for large groups, using histograms and sketches that merge before the shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    size,
    unix_date,
    xxhash64,
)

from shelftrace.functions.times import day_bucket
from shelftrace.operators.daily import (
    filter_valid_prices,
    filter_valid_ranks,
    weekly_best_rank,
)
from shelftrace.operators.histograms import cumulative_counts, min_price_where
from shelftrace.operators.relational import salted_join
from shelftrace.schemas import LISTING_KEY
from shelftrace.storage import materialize

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# HyperLogLog with 2^14 buckets estimates distinct counts with a standard error below 1%.
DISTINCT_PRECISION = 14


def compute_category_price_percentiles(
    prices: DataFrame, category_ranks: DataFrame
) -> DataFrame:
    """Compute the 10th, 50th and 90th price percentiles of the distinct offers in each category.

    Prices are whole cents, so a histogram of distinct prices is both compact and exact. Each
    listing is aggregated to a histogram before the join fans it out to its categories.
    """
    category_keys = ["marketplace", "category"]
    memberships = category_ranks.select(*LISTING_KEY, "category").dropna().distinct()
    per_listing = materialize(
        filter_valid_prices(prices).distinct().groupBy(*LISTING_KEY, "price").count()
    )
    histograms = (
        salted_join(per_listing, memberships, LISTING_KEY)
        .groupBy(*category_keys, "price")
        .agg(F.sum("count").alias("count"))
    )

    def percentile(percent: int) -> Column:
        is_reached = 100 * col("reached") >= percent * col("points")
        return min_price_where(is_reached).alias(f"p{percent}")

    cumulative = cumulative_counts(histograms, category_keys)
    return cumulative.groupBy(*category_keys, "points").agg(
        *map(percentile, (10, 50, 90))
    )


def estimate_rank_percentiles(ranks: DataFrame, num_quantiles: int = 200) -> DataFrame:
    """Estimate the ``share`` of a marketplace's listings with an equal or better weekly best rank.

    Ranks are compared with ``num_quantiles`` approximate quantiles to avoid sorting a whole
    marketplace, so the error is at most slightly above ``1 / num_quantiles``.
    """
    group_keys = ["marketplace", "week"]
    weekly = materialize(weekly_best_rank(ranks))
    probabilities = expr(
        f"array({', '.join(f'{i / num_quantiles}D' for i in range(1, num_quantiles + 1))})"
    )
    quantiles = weekly.groupBy(group_keys).agg(
        percentile_approx("best_rank", probabilities, QUANTILE_ACCURACY).alias(
            "quantiles"
        )
    )
    quantile_rank = size(
        F.filter("quantiles", lambda quantile: quantile <= col("best_rank"))
    )
    return salted_join(weekly, materialize(quantiles), group_keys).select(
        *group_keys, "asin", "best_rank", (quantile_rank / num_quantiles).alias("share")
    )


def active_listings(category_ranks: DataFrame, days: int = 7) -> DataFrame:
    """Estimate the distinct products ranked per category and day over the last ``days`` days."""
    # Hash the ids first, because the HLL sketch ignores empty strings.
    product_sketch = hll_sketch_agg(xxhash64("asin"), DISTINCT_PRECISION)
    daily = (
        filter_valid_ranks(category_ranks)
        .dropna(subset="category")
        .groupBy("marketplace", "category", day_bucket("date").alias("date"))
        .agg(product_sketch.alias("products"))
    )
    trailing_window = (
        Window.partitionBy("marketplace", "category")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - days, 0)
    )
    estimate = hll_sketch_estimate(hll_union_agg("products").over(trailing_window))
    return daily.withColumn("active_listings", estimate).drop("products")
