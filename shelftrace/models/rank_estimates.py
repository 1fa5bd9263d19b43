"""Forecast daily sales ranks and impute missing ones.

Rank changes are multiplicative, so both models work in log space. Both learn a correction to the
last known rank, and fall back to that rank when there is no training data.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    date_diff,
    date_sub,
    exp,
    first,
    greatest,
    last,
    least,
    lit,
    log,
    struct,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from shelftrace.functions.times import day_bucket
from shelftrace.models.linear import clip, fit_linear_regression
from shelftrace.operators.daily import (
    daily_min_rank,
    filter_valid_prices,
    filter_valid_ranks,
)
from shelftrace.operators.gapfill import explode_spans
from shelftrace.operators.relational import union_all
from shelftrace.schemas import LISTING_KEY
from shelftrace.storage import materialize

WEDNESDAY = 2

_UNBOUNDED_PRECEDING = Window.unboundedPreceding


def _listing_window(start: int, end: int) -> WindowSpec:
    """Return a date-ordered window per listing over row offsets ``start`` through ``end``."""
    return Window.partitionBy(LISTING_KEY).orderBy("date").rowsBetween(start, end)


def _is_weekend() -> Column:
    return (weekday("date") >= 5).cast("double")


def _apply_log_correction(rank_col: str, correction: Column) -> Column:
    return greatest(col(rank_col) * exp(clip(correction, 20.0)), lit(1.0))


def _forecast_features(
    ranks: DataFrame, prices: DataFrame, deals: DataFrame
) -> DataFrame:
    """Build one row per ranked day after the first, with features that use earlier days only."""
    deals = deals.withColumnRenamed("price", "deal")
    observations = union_all(
        [filter_valid_ranks(ranks), filter_valid_prices(prices), deals]
    )
    daily = observations.groupBy(*LISTING_KEY, day_bucket("date").alias("date")).agg(
        F.min("rank").alias("actual_rank"),
        log(F.max("price")).alias("log_price"),
        F.max(when(col("deal") > 0, col("date"))).alias("deal_seen"),
        F.max(when(col("deal") <= 0, col("date"))).alias("deal_ended"),
    )
    history_window = _listing_window(_UNBOUNDED_PRECEDING, -1)
    lagged_cols = ("log_price", "deal_seen", "deal_ended")
    lagged = daily.withColumns(
        {name: last(name, True).over(history_window) for name in lagged_cols}
    )
    lagged = lagged.dropna(subset="actual_rank")

    last_rank = last("actual_rank").over(history_window)
    window_starts = {
        "level_3": -3,
        "level_7": -7,
        "level_21": -21,
        "level_all": _UNBOUNDED_PRECEDING,
    }
    price_move = col("log_price") - avg("log_price").over(_listing_window(-7, -1))
    deal_yesterday = date_diff("date", day_bucket("deal_seen")).eqNullSafe(1)
    deal_is_active = col("deal_seen") == greatest("deal_seen", "deal_ended")
    return lagged.select(
        *LISTING_KEY,
        "date",
        "actual_rank",
        last_rank.alias("last_rank"),
        *[
            (
                avg(log("actual_rank")).over(_listing_window(start, -1))
                - log(last_rank)
            ).alias(name)
            for name, start in window_starts.items()
        ],
        clip(price_move, 0.5).alias("price_move"),
        deal_yesterday.cast("double").alias("deal_yesterday"),
        (deal_yesterday & deal_is_active).cast("double").alias("deal_running"),
        _is_weekend().alias("weekend"),
    ).dropna(subset="last_rank")


def forecast_ranks(
    ranks: DataFrame,
    prices: DataFrame,
    deals: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Forecast each ranked day from ``first_day`` through ``last_day``, one day ahead.

    The model uses recent rank levels, price changes and deals, and is trained only on days before
    ``first_day``. ``actual_rank`` and the naive baseline ``last_rank`` are included for evaluation.
    """
    examples = materialize(_forecast_features(ranks, prices, deals))
    output_cols = [*LISTING_KEY, "date", "actual_rank", "last_rank"]
    correction = fit_linear_regression(
        examples.filter(col("date") < first_day),
        features=examples.drop(*output_cols).columns,
        label=log(col("actual_rank") / col("last_rank")),
    )
    return examples.filter(col("date").between(first_day, last_day)).select(
        *output_cols,
        _apply_log_correction("last_rank", correction).alias("predicted_rank"),
    )


_CONTEXT_WINDOW_SIZES = {"near": 3, "wide": 7, "far": 21}


def _gap_context(prev_offset: int) -> Column:
    """Return a struct of the ranks around a gap between the row at ``prev_offset`` and the next row.

    With ``prev_offset=-1``, the current row is excluded and treated as the gap (leave-one-out).
    """
    log_rank = log("rank")
    prev_row = _listing_window(prev_offset, prev_offset)
    next_row = _listing_window(1, 1)

    def mean_around(days: int) -> Column:
        windows = _listing_window(prev_offset - days + 1, prev_offset), _listing_window(
            1, days
        )
        log_rank_sum = sum(
            zeroifnull(F.sum(log_rank).over(window)) for window in windows
        )
        return try_divide(
            log_rank_sum, sum(count(log_rank).over(window) for window in windows)
        )

    return struct(
        first("rank").over(prev_row).alias("carried_rank"),
        first("date").over(prev_row).alias("carried_from"),
        first("rank").over(next_row).alias("next_rank"),
        first("date").over(next_row).alias("next_day"),
        *[
            mean_around(days).alias(name)
            for name, days in _CONTEXT_WINDOW_SIZES.items()
        ],
    )


def _gap_features() -> dict[str, Column]:
    log_change = zeroifnull(log(col("next_rank") / col("carried_rank")))
    gap_fraction = date_diff("date", "carried_from") / date_diff(
        "next_day", "carried_from"
    )
    return {
        "step": log_change,
        "interpolated": log_change * zeroifnull(gap_fraction),
        "weekend": _is_weekend(),
        **{name: col(name) - log("carried_rank") for name in _CONTEXT_WINDOW_SIZES},
    }


def impute_ranks(
    ranks: DataFrame, last_day: date, holdout_weekday: int | None = WEDNESDAY
) -> DataFrame:
    """Impute each missing daily rank from the observed days before and after it.

    The model is trained on leave-one-out examples. Ranks observed on ``holdout_weekday``
    (Monday is 0) are held out and returned as ``actual_rank``, to evaluate ``imputed_rank``
    against the forward-fill baseline ``carried_rank``.
    """
    is_holdout = weekday("date").eqNullSafe(holdout_weekday)
    daily = daily_min_rank(filter_valid_ranks(ranks))
    observed = materialize(
        daily.filter(~is_holdout).withColumns(
            {"without": _gap_context(-1), "after": _gap_context(0)}
        )
    )

    features = _gap_features()
    examples = observed.select("date", "rank", "without.*").dropna(
        subset="carried_rank"
    )
    correction = fit_linear_regression(
        examples.withColumns(features),
        list(features),
        log(col("rank") / col("carried_rank")),
    )

    spans = observed.select(*LISTING_KEY, date_add("date", 1).alias("date"), "after.*")
    gap_end = least(date_sub("next_day", 1), lit(last_day))
    gaps = explode_spans(spans.withColumn("until", gap_end))
    estimates = gaps.withColumns(features).withColumn(
        "imputed_rank", _apply_log_correction("carried_rank", correction)
    )
    holdout = daily.filter(is_holdout).withColumnRenamed("rank", "actual_rank")
    return estimates.join(holdout, [*LISTING_KEY, "date"], "left").select(
        *LISTING_KEY, "date", "carried_rank", "actual_rank", "imputed_rank"
    )
