"""Estimate the effect of promotions on sales ranks using difference-in-differences.

A promoted listing's change in log rank is compared with the drift, over the same days, of similar
listings that ran no promotion. Controls are aggregated into a chained index per group and day, and
are never joined pairwise to individual promotions.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    exp,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    log2,
    max_by,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from shelftrace.analytics.promotions import get_promotion_events
from shelftrace.functions.times import day_bucket
from shelftrace.operators import timeline
from shelftrace.operators.daily import filter_valid_prices, filter_valid_ranks
from shelftrace.operators.gapfill import forward_fill_daily
from shelftrace.operators.relational import salted_join, union_all
from shelftrace.schemas import LISTING_KEY, TIMESTAMP
from shelftrace.storage import materialize

PRE_PROMOTION_WINDOW = timedelta(days=14)

# Ranks lag sales, so ranks observed up to this long after a promotion are still attributed to it.
POST_PROMOTION_WINDOW = timedelta(hours=24)

_PROMOTION_KEYS = [*LISTING_KEY, "kind", "started_at"]

# Join keys, besides the day, that match controls to a promoted listing; most specific first.
CONTROL_MATCH_KEYS = {
    "price_band": ["marketplace", "category", "price_band"],
    "category": ["marketplace", "category"],
    "marketplace": ["marketplace"],
}


def extract_promotions(deal_prices: DataFrame, coupons: DataFrame) -> DataFrame:
    """Return each continuous deal or coupon with its ``kind``, start and end (null if ongoing)."""
    series_keys = [*LISTING_KEY, "kind"]
    events = (
        get_promotion_events(deal_prices, coupons)
        .unpivot([*LISTING_KEY, "date"], ["deal", "coupon"], "kind", "running")
        .dropna()
    )
    return (
        timeline.number_runs(events, series_keys, state="running")
        .filter("running")
        .groupBy(*series_keys, "run")
        .agg(F.min("date").alias("started_at"), F.max("after.date").alias("ended_at"))
        .drop("run")
    )


def _broadest_category(category_ranks: DataFrame) -> DataFrame:
    """Return each listing's largest category, using its mean rank as a proxy for category size."""
    return (
        filter_valid_ranks(category_ranks)
        .dropna(subset="category")
        .groupBy(*LISTING_KEY, "category")
        .agg(avg("rank").alias("rivals"))
        .groupBy(LISTING_KEY)
        .agg(max_by("category", struct("rivals", "category")).alias("category"))
    )


def _assign_control_groups(
    promotions: DataFrame,
    observations: DataFrame,
    prices: DataFrame,
    category_ranks: DataFrame,
) -> DataFrame:
    """Return the :data:`CONTROL_MATCH_KEYS` columns for every promoted or ranked listing."""
    price_band = floor(avg(log2("price"))).alias("price_band")
    listings = (
        promotions.select(LISTING_KEY)
        .union(observations.select(LISTING_KEY))
        .distinct()
    )
    with_band = listings.join(
        filter_valid_prices(prices).groupBy(LISTING_KEY).agg(price_band),
        LISTING_KEY,
        "left",
    )
    return with_band.join(_broadest_category(category_ranks), LISTING_KEY, "left")


def _explode_promotion_days(
    promotions: DataFrame, start: Column, end: Column
) -> DataFrame:
    days = explode(sequence(day_bucket(start), day_bucket(end))).alias("day")
    return promotions.filter(start <= end).select(
        *_PROMOTION_KEYS, start.alias("from"), end.alias("to"), days
    )


def _control_rank_changes(
    observations: DataFrame, promoted_days: DataFrame, last_day: date
) -> DataFrame:
    """Return each listing's day-over-day log rank change as ``step``, if both days are unpromoted."""
    daily = observations.groupBy(*LISTING_KEY, col("day").alias("date")).agg(
        avg("level").alias("level")
    )
    excluded_days = promoted_days.select(
        *LISTING_KEY, col("day").alias("date")
    ).distinct()
    daily = daily.join(
        excluded_days.withColumn("busy", lit(True)), [*LISTING_KEY, "date"], "full"
    )
    log_rank = when(col("busy").isNull(), col("level"))
    log_change = log_rank - lag(log_rank).over(
        Window.partitionBy(LISTING_KEY).orderBy("date")
    )
    dense = forward_fill_daily(daily, LISTING_KEY, last_day)
    return dense.select(
        *LISTING_KEY, col("date").alias("day"), log_change.alias("step")
    ).dropna()


def _control_index(
    rank_changes: DataFrame, keys: list[str], last_day: date
) -> DataFrame:
    """Compute the cumulative mean change (``index``) and count of ``controls`` per group and day."""
    daily = rank_changes.groupBy(*keys, col("day").alias("date")).agg(
        avg("step").alias("step"),
        count("*").alias("controls"),
        F.stddev("step").alias("spread"),
    )
    index = F.sum("step").over(Window.partitionBy(keys).orderBy("date"))
    dense = forward_fill_daily(daily.withColumn("index", index), keys, last_day)
    control_count = when(col("age_days") == 0, col("controls")).alias("controls")
    return dense.select(
        *keys, col("date").alias("day"), struct("index", control_count, "spread")
    )


def _ranks_by_phase(
    promotions: DataFrame, observations: DataFrame, promoted_days: DataFrame
) -> DataFrame:
    """Return each promotion's ranks by ``phase`` (before or during), plus a row for its start."""

    def select_ranks_in_window(days: DataFrame, ranks: DataFrame) -> DataFrame:
        joined = days.join(ranks, [*LISTING_KEY, "day"])
        joined = joined.filter(col("date").between(col("from"), col("to")))
        return joined.select(*_PROMOTION_KEYS, "date", "level")

    start = col("started_at")
    during = select_ranks_in_window(promoted_days, observations)
    unpromoted = materialize(
        observations.join(during, [*LISTING_KEY, "date"], "left_anti")
    )
    recent = select_ranks_in_window(
        _explode_promotion_days(promotions, start - lit(PRE_PROMOTION_WINDOW), start),
        unpromoted,
    )
    starts = promotions.select(*_PROMOTION_KEYS, start.alias("date"))
    points = unpromoted.select(
        *LISTING_KEY, "date", struct("date", "level").alias("last")
    )
    fallback = timeline.attach_latest_point(
        starts.join(recent, _PROMOTION_KEYS, "left_anti"), points, LISTING_KEY
    )
    before = recent.union(fallback.select(*_PROMOTION_KEYS, "last.*").dropna())
    phases = {"before": before, "during": during, "start": starts}
    phase_ranks = union_all(
        df.withColumn("phase", lit(name)) for name, df in phases.items()
    )
    return phase_ranks.withColumn("day", day_bucket("date"))


def promotion_uplift(
    deal_prices: DataFrame,
    coupons: DataFrame,
    ranks: DataFrame,
    prices: DataFrame,
    category_ranks: DataFrame,
    last_day: date,
    min_controls: int = 5,
    post_window: timedelta = POST_PROMOTION_WINDOW,
) -> DataFrame:
    """Return one row per promotion with its observed rank and the rank expected without it.

    ``rank_after`` is the geometric mean rank from its start until ``post_window`` after its end.
    ``rank_before`` is the geometric mean of the unpromoted ranks in the preceding two weeks, falling
    back to the last unpromoted rank. ``uplift`` is the expected rank divided by the observed rank,
    so 1.25 means the rank number would have been 25% higher. ``z_score`` scales the log uplift by
    the controls' standard deviation. ``matched_on`` names the control group used: the most specific
    one with at least ``min_controls`` controls on the first day. When ``uplift`` is null,
    ``missing`` gives the reason.
    """
    promotions = materialize(extract_promotions(deal_prices, coupons))
    log_ranks = (
        filter_valid_ranks(ranks)
        .groupBy(*LISTING_KEY, "date")
        .agg(log(F.min("rank")).alias("level"))
    )
    observations = materialize(
        log_ranks.withColumn("day", day_bucket("date")).filter(col("day") <= last_day)
    )
    cutoff = date_add(lit(last_day), 1).cast(TIMESTAMP)
    end = least(col("ended_at") + lit(post_window), cutoff)
    promoted_days = _explode_promotion_days(promotions, col("started_at"), end)

    groups = materialize(
        _assign_control_groups(promotions, observations, prices, category_ranks)
    )
    rank_changes = materialize(
        _control_rank_changes(observations, promoted_days, last_day).join(
            groups, LISTING_KEY
        )
    )
    per_day = _ranks_by_phase(promotions, observations, promoted_days).groupBy(
        *_PROMOTION_KEYS, "phase", "day"
    )
    per_day = materialize(per_day.agg(avg("level").alias("level")))
    phase_ranks = materialize(salted_join(per_day, groups, LISTING_KEY))
    for name, keys in CONTROL_MATCH_KEYS.items():
        index = materialize(
            _control_index(rank_changes, keys, last_day).toDF(
                *keys, "day", f"by_{name}"
            )
        )
        phase_ranks = salted_join(phase_ranks, index, [*keys, "day"], "left")

    def phase_mean(value: Column, phase: str) -> Column:
        return avg(when(col("phase") == phase, value))

    def phase_diff(value: Column) -> Column:
        return phase_mean(value, "during") - phase_mean(value, "before")

    def match_controls(name: str) -> Column:
        group = col(f"by_{name}")
        control_count = phase_mean(group["controls"], "start").cast("long")
        drift = phase_diff(zeroifnull(group["index"]))
        stddev = phase_mean(group["spread"], "start")
        control_stats = struct(lit(name), control_count, drift, stddev)
        schema = "struct<matched_on: string, controls: bigint, drift: double, spread: double>"
        return when(control_count >= min_controls, control_stats.cast(schema))

    metrics = phase_ranks.groupBy(_PROMOTION_KEYS).agg(
        phase_mean(col("level"), "before").alias("before"),
        phase_mean(col("level"), "during").alias("after"),
        greatest(phase_diff(unix_date("day")), lit(1)).alias("days"),
        coalesce(*map(match_controls, CONTROL_MATCH_KEYS)).alias("match"),
    )
    expected_log_rank = col("before") + col("match.drift")
    log_uplift = expected_log_rank - col("after")
    missing_reason = (
        when(col("after").isNull(), "a rank during the promotion or its tail")
        .when(col("before").isNull(), "an unpromoted rank before the promotion")
        .when(col("match").isNull(), "enough unpromoted listings")
    )
    return promotions.join(metrics, _PROMOTION_KEYS).select(
        *promotions.columns,
        "match.matched_on",
        zeroifnull("match.controls").alias("controls"),
        exp("before").alias("rank_before"),
        exp("after").alias("rank_after"),
        exp(expected_log_rank).alias("expected_rank"),
        exp(log_uplift).alias("uplift"),
        try_divide(log_uplift, col("match.spread") * sqrt("days")).alias("z_score"),
        missing_reason.alias("missing"),
    )
