"""Reports on deals and coupons."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from shelftrace.functions.money import compute_coupon_discount, price_to_cents
from shelftrace.functions.times import (
    day_bucket,
    minutes_between,
    timestamp_ntz_literal,
)
from shelftrace.operators import timeline
from shelftrace.operators.daily import (
    filter_valid_prices,
    price_points,
    filter_valid_ranks,
)
from shelftrace.operators.gapfill import forward_fill_daily, forward_fill
from shelftrace.operators.relational import prefilter_by_keys, union_all
from shelftrace.schemas import LISTING_KEY
from shelftrace.storage import materialize


def get_promotion_events(deal_prices: DataFrame, coupons: DataFrame) -> DataFrame:
    """Return ``deal`` and ``coupon`` active flags per listing and time. Null means no update."""
    has_coupon = coalesce("one_time_coupon", "subscribe_and_save_coupon").isNotNull()
    events = [
        deal_prices.select(*LISTING_KEY, "date", (col("price") > 0).alias("deal")),
        coupons.select(*LISTING_KEY, "date", has_coupon.alias("coupon")),
    ]
    return (
        union_all(events)
        .groupBy(*LISTING_KEY, "date")
        .agg(bool_or("deal").alias("deal"), bool_or("coupon").alias("coupon"))
    )


def find_deal_periods(deal_prices: DataFrame) -> DataFrame:
    """Return one row per continuous deal period, starting at ``date``, with its lowest price."""
    is_active = col("price") > 0
    return (
        timeline.number_runs(price_points(deal_prices), LISTING_KEY, state=is_active)
        .filter(is_active)
        .groupBy(*LISTING_KEY, "run")
        .agg(
            F.min("date").alias("date"),
            F.max("after.date").alias("ended_at"),
            F.min("price").alias("deal_price"),
        )
        .drop("run")
    )


def compute_deal_discounts(deal_prices: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the ratio of each deal's price to the last valid regular price before it started."""
    deals = materialize(find_deal_periods(deal_prices))
    offers = prefilter_by_keys(filter_valid_prices(prices), deals.select(LISTING_KEY))
    regular_prices = price_points(offers).withColumnRenamed("price", "regular_price")
    return (
        timeline.attach_latest_point(
            deals, regular_prices, LISTING_KEY, strictly_before=True
        )
        .withColumnRenamed("date", "started_at")
        .withColumn("price_ratio", col("deal_price") / col("regular_price"))
    )


def compute_deal_rank_lift(
    deal_prices: DataFrame, ranks: DataFrame, period: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Compare the mean rank in the ``period`` before each deal and the one starting with it.

    A ``lift`` above 1 means that the rank improved. To avoid a range join between deals and ranks,
    running totals are read at each deal's three period boundaries and subtracted. This scales
    linearly even when periods overlap.
    """
    start = col("date")
    bounds = posexplode(array(start - lit(period), start, start + lit(period)))
    deals = materialize(find_deal_periods(deal_prices).select(*LISTING_KEY, "date"))
    boundary_rows = deals.select(
        *LISTING_KEY, start.alias("started_at"), bounds.alias("bound", "date")
    )
    rank_points = (
        prefilter_by_keys(filter_valid_ranks(ranks), deals.select(LISTING_KEY))
        .distinct()
        .groupBy(*LISTING_KEY, "date")
        .agg(
            count("*").alias("points"),
            F.sum(col("rank").cast("decimal(19)")).alias("ranks"),
        )
    )
    running_totals = timeline.scan(
        union_all([boundary_rows, rank_points]),
        LISTING_KEY,
        {name: timeline.total(name) for name in ("points", "ranks")},
        ties=[asc_nulls_last("bound")],
    )

    def period_sum(name: str, bound: int) -> Column:
        """Return the difference in a running total between boundary ``bound`` and the next."""
        sign = when(col("bound") == bound, -1).when(col("bound") == bound + 1, 1)
        return F.sum(sign * col(name))

    def mean_rank(bound: int) -> Column:
        return try_divide(
            period_sum("ranks", bound).cast("double"), period_sum("points", bound)
        )

    return (
        running_totals.dropna(subset="bound")
        .groupBy(*LISTING_KEY, "started_at")
        .agg(
            period_sum("points", 0).alias("points_before"),
            period_sum("points", 1).alias("points_after"),
            mean_rank(0).alias("rank_before"),
            mean_rank(1).alias("rank_after"),
        )
        .withColumn("lift", col("rank_before") / col("rank_after"))
    )


def apply_coupons(prices: DataFrame, coupons: DataFrame, last_day: date) -> DataFrame:
    """Compute the net price in cents after the one-time coupon, for each day with an offer."""
    # Wrap in a struct so a withdrawn coupon (a null label) is forward-filled like any other update.
    updates = coupons.select(
        *LISTING_KEY, "date", struct("date", "one_time_coupon").alias("notice")
    )
    day = day_bucket("date").alias("date")
    daily_prices = prices.groupBy(*LISTING_KEY, day).agg(F.max("price").alias("price"))
    daily_coupons = updates.groupBy(*LISTING_KEY, day).agg(
        F.max("notice").alias("notice")
    )
    daily = (
        union_all([daily_prices, daily_coupons])
        .repartition(*LISTING_KEY)
        .groupBy(*LISTING_KEY, "date")
        .agg(F.max("price").alias("price"), F.max("notice").alias("notice"))
    )
    cents = price_to_cents("price")
    coupon = col("notice.one_time_coupon")
    net_prices = forward_fill(daily, LISTING_KEY, ["date"], ["price", "notice"]).select(
        *LISTING_KEY,
        "date",
        cents.alias("price_cents"),
        coupon.alias("coupon"),
        (cents - compute_coupon_discount(cents, coupon)).alias("net_cents"),
    )
    return (
        forward_fill_daily(net_prices, LISTING_KEY, last_day)
        .filter(col("price_cents") > 0)
        .drop("age_days")
    )


def find_deal_coupon_overlaps(
    deal_prices: DataFrame, coupons: DataFrame, as_of: datetime
) -> DataFrame:
    """Find the intervals before ``as_of`` in which a deal and a coupon were both active."""
    cutoff = timestamp_ntz_literal(as_of)
    states = timeline.scan(
        get_promotion_events(deal_prices, coupons).filter(col("date") < cutoff),
        LISTING_KEY,
        {
            "deal_on": timeline.latest("deal"),
            "coupon_on": timeline.latest("coupon"),
            "deal_was_on": timeline.previous("deal"),
            "coupon_was_on": timeline.previous("coupon"),
        },
    ).fillna(False)
    is_stacked = col("deal_on") & col("coupon_on")
    was_stacked = col("deal_was_on") & col("coupon_was_on")
    transitions = materialize(
        states.filter(is_stacked != was_stacked).select(
            *LISTING_KEY, "date", is_stacked.alias("stacked")
        )
    )
    ended_at = coalesce("until", cutoff)
    return (
        timeline.scan(transitions, LISTING_KEY, {"until": timeline.following("date")})
        .filter("stacked")
        .select(
            *LISTING_KEY,
            col("date").alias("started_at"),
            ended_at.alias("ended_at"),
            minutes_between("date", ended_at).alias("minutes"),
        )
    )
