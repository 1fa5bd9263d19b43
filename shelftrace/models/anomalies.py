"""Multivariate anomaly detection on each listing's daily price and ranks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lit,
    log,
    sqrt,
    when,
    zeroifnull,
)

from shelftrace.models.linear import clip
from shelftrace.operators.daily import (
    daily_max_price,
    daily_min_rank,
    filter_valid_prices,
    filter_valid_ranks,
)
from shelftrace.operators.gapfill import forward_fill
from shelftrace.operators.relational import union_all
from shelftrace.schemas import LISTING_KEY

# Lower bound on each measure's log-scale spread. Without it, the first small change in a
# previously constant listing would have an infinite z-score.
MIN_SPREAD = {"price": 0.05, "sales_rank": 0.1, "category_rank": 0.1}

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826

# Shrink correlations toward zero as if this many uncorrelated days had also been observed.
_PRIOR_DAYS = 10


def _daily_deviations(
    ranks: DataFrame, prices: DataFrame, category_ranks: DataFrame
) -> DataFrame:
    """Return each measure's forward-filled log deviation from its median, per observed day."""
    daily = {
        "price": daily_max_price(filter_valid_prices(prices)),
        "sales_rank": daily_min_rank(filter_valid_ranks(ranks)),
        "category_rank": daily_min_rank(filter_valid_ranks(category_ranks), "category"),
    }
    stacked = union_all(
        df.withColumn("measure", lit(name)) for name, df in daily.items()
    )
    log_value = log(coalesce("price", "rank"))
    # Categories have different scales, so centre each one before averaging.
    median = F.median(log_value).over(
        Window.partitionBy(*LISTING_KEY, "measure", "category")
    )
    means = [avg(when(col("measure") == name, col("deviation"))) for name in daily]
    deviations = (
        stacked.repartition(*LISTING_KEY)
        .withColumn("deviation", log_value - median)
        .groupBy(*LISTING_KEY, "date")
        .agg(*means)
        .toDF(*LISTING_KEY, "date", *daily)
    )
    return forward_fill(deviations, LISTING_KEY, ["date"], list(daily))


def _residual(value: Column, predictor: Column, correlation: Column) -> Column:
    """Return the standardized residual of regressing a standardized value on ``predictor``."""
    return (value - correlation * predictor) / sqrt(1 - correlation**2)


def anomaly_scores(
    ranks: DataFrame,
    prices: DataFrame,
    category_ranks: DataFrame,
    threshold: float = 5.0,
) -> DataFrame:
    """Score each listing's observed days by their Mahalanobis distance from its baseline.

    Location, scale and correlations are estimated per listing with outlier-robust statistics. A day
    scores high when one measure is extreme or when normally correlated measures diverge. The ``_z``
    columns hold each measure's z-score, which is null until the measure is first observed.
    """
    listing_window = Window.partitionBy(LISTING_KEY)

    def z_score(name: str) -> Column:
        spread = F.median(F.abs(name)).over(listing_window) * _MAD_TO_SIGMA
        return (col(name) / greatest(spread, lit(MIN_SPREAD[name]))).alias(f"{name}_z")

    z_scores = _daily_deviations(ranks, prices, category_ranks).select(
        *LISTING_KEY, "date", *map(z_score, MIN_SPREAD)
    )
    price, overall, category = (zeroifnull(f"{name}_z") for name in MIN_SPREAD)

    def correlation(x: Column, y: Column) -> Column:
        x, y = clip(x, 3.0), clip(y, 3.0)
        sum_squares = [
            F.sum(value * value).over(listing_window) + _PRIOR_DAYS for value in (x, y)
        ]
        return F.sum(x * y).over(listing_window) / sqrt(sum_squares[0] * sum_squares[1])

    with_correlations = z_scores.withColumns(
        {
            "price_overall": correlation(price, overall),
            "price_category": correlation(price, category),
            "overall_category": correlation(overall, category),
        }
    )
    # Regress each measure on the preceding ones; the three residuals are uncorrelated.
    price_overall = col("price_overall")
    price_category = col("price_category")
    partial_corr = _residual(
        col("overall_category"), price_category, price_overall
    ) / sqrt(1 - price_category**2)
    overall_residual = _residual(overall, price, price_overall)
    category_residual = _residual(
        _residual(category, price, price_category), overall_residual, partial_corr
    )
    score = sqrt(price**2 + overall_residual**2 + category_residual**2)
    return with_correlations.select(*z_scores.columns, score.alias("score")).withColumn(
        "is_anomaly", col("score") > threshold
    )
