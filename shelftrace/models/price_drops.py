"""Predict the probability that a listing's price drops within a week."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    log,
    log1p,
    sqrt,
    weekday,
)

from shelftrace.functions.money import price_to_cents
from shelftrace.models.linear import clip, fit_logistic_regression
from shelftrace.operators.daily import filter_valid_prices
from shelftrace.operators.panels import forward_fill_prices
from shelftrace.schemas import LISTING_KEY
from shelftrace.storage import materialize

HORIZON_DAYS = 7
MIN_DROP_PERCENT = 5


def _is_price_drop(before: Column, after: Column) -> Column:
    return after * 100 <= before * (100 - MIN_DROP_PERCENT)


def _build_weekly_examples(prices: DataFrame, last_day: date) -> DataFrame:
    """Build one row per listing and Monday, with point-in-time features and next week's label."""
    listing_window = Window.partitionBy(LISTING_KEY).orderBy("date")
    expanding_window = listing_window.rowsBetween(Window.unboundedPreceding, 0)
    four_week_window = listing_window.rowsBetween(-27, 0)
    cents, log_price = col("cents"), col("level")

    daily = (
        forward_fill_prices(filter_valid_prices(prices), last_day)
        .withColumns({"cents": price_to_cents("price"), "level": log("price")})
        .withColumn("was_cut", _is_price_drop(lag(cents).over(listing_window), cents))
    )
    history_days = count("*").over(expanding_window)
    return daily.select(
        *LISTING_KEY,
        "date",
        "price",
        _is_price_drop(
            cents, F.min(cents).over(listing_window.rowsBetween(1, HORIZON_DAYS))
        ).alias("dropped"),
        clip(log_price - F.min(log_price).over(four_week_window), 0.15).alias(
            "above_recent_low"
        ),
        clip(F.max(log_price).over(four_week_window) - log_price, 0.15).alias(
            "below_recent_high"
        ),
        clip(log_price - avg(log_price).over(expanding_window), 0.15).alias(
            "above_usual"
        ),
        log(count_if(col("age_days") == 0).over(expanding_window) / history_days).alias(
            "activity"
        ),
        sqrt(
            count_if("was_cut").over(expanding_window) / (history_days + HORIZON_DAYS)
        ).alias("cut_rate"),
        log1p("age_days").alias("staleness"),
    ).filter(weekday("date") == 0)


def score_price_drops(prices: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Predict drop probabilities for Mondays from ``first_day`` whose horizon ends by ``last_day``.

    ``dropped`` is the ground-truth label: whether the price fell by 5% or more. The model is
    trained only on weeks that ended before ``first_day``.
    """
    horizon = timedelta(days=HORIZON_DAYS)
    examples = materialize(_build_weekly_examples(prices, last_day))
    output_columns = [*LISTING_KEY, "date", "price", "dropped"]
    probability = fit_logistic_regression(
        examples.filter(col("date") < first_day - horizon).dropna(subset="dropped"),
        features=examples.drop(*output_columns).columns,
        label=col("dropped"),
    )
    holdout = examples.filter(col("date").between(first_day, last_day - horizon))
    return holdout.select(*output_columns, probability.alias("probability"))
