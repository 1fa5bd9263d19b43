"""Reports on price changes over time."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    months_between,
    posexplode,
    rint,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from shelftrace.functions.columns import positive_or_null
from shelftrace.functions.money import price_to_cents
from shelftrace.functions.times import (
    minutes_between,
    month_bucket,
    timestamp_ntz_literal,
    week_bucket,
)
from shelftrace.operators import timeline
from shelftrace.operators.daily import (
    daily_max_price,
    filter_valid_prices,
    price_points,
)
from shelftrace.operators.gapfill import forward_fill_daily
from shelftrace.operators.histograms import cumulative_counts, min_price_where
from shelftrace.operators.panels import forward_fill_prices
from shelftrace.operators.relational import salted_join, union_all
from shelftrace.schemas import LISTING_KEY, TIMESTAMP
from shelftrace.storage import materialize


def build_validity_intervals(prices: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history in which each version is valid until the next price change."""
    runs = timeline.number_runs(price_points(prices), LISTING_KEY, state="price")
    return runs.groupBy(
        *LISTING_KEY, col("run").cast("int").alias("version"), "price"
    ).agg(
        F.min("date").alias("valid_from"),
        F.max("after.date").alias("valid_to"),
        count("*").alias("points"),
    )


def find_out_of_stock_periods(prices: DataFrame) -> DataFrame:
    """Find out-of-stock periods and the prices before and after. Ongoing ones have a null end."""
    is_out_of_stock = col("price") < 0
    runs = timeline.number_runs(
        price_points(prices), LISTING_KEY, state=is_out_of_stock
    )
    started_at = F.min("date")
    ended_at = F.max("after.date")
    return (
        runs.filter(is_out_of_stock)
        .groupBy(*LISTING_KEY, "run")
        .agg(
            started_at.alias("started_at"),
            ended_at.alias("ended_at"),
            minutes_between(started_at, ended_at).alias("minutes"),
            F.max("before.price").alias("price_before"),
            F.max("after.price").alias("price_after"),
        )
        .drop("run")
    )


def compute_monthly_time_weighted_prices(
    prices: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the time-weighted mean price and out-of-stock minutes per listing and month."""
    cutoff = timestamp_ntz_literal(as_of)
    points = price_points(prices.filter(col("date") < cutoff))
    intervals = timeline.scan(
        points, LISTING_KEY, {"until": timeline.following("date")}
    )
    intervals = intervals.withColumn("until", coalesce("until", cutoff))

    max_offset = months_between(month_bucket("until"), month_bucket("date")).cast("int")
    monthly = intervals.withColumn("offset", explode(sequence(lit(0), max_offset)))
    month = add_months(month_bucket("date"), "offset")
    minutes = minutes_between(
        greatest("date", month.cast(TIMESTAMP)),
        least("until", add_months(month, 1).cast(TIMESTAMP)),
    )
    monthly = monthly.select(
        *LISTING_KEY, "price", month.alias("month"), minutes.alias("minutes")
    )

    offered_minutes = when(col("price") > 0, col("minutes")).otherwise(0)
    cent_minutes = F.sum(rint(col("price") * 100) * offered_minutes)
    return (
        monthly.filter(col("minutes") > 0)
        .groupBy(*LISTING_KEY, "month")
        .agg(
            F.sum(offered_minutes).alias("offered_minutes"),
            F.sum(col("minutes") - offered_minutes).alias("unavailable_minutes"),
            try_divide(cent_minutes, F.sum(offered_minutes) * 100).alias("mean_price"),
        )
    )


def compute_weekly_ohlc(prices: DataFrame) -> DataFrame:
    """Compute open, high, low and close prices for each week in which a listing had an offer."""
    points = (
        filter_valid_prices(prices)
        .groupBy(*LISTING_KEY, "date")
        .agg(F.max("price").alias("high"), F.min("price").alias("low"))
    )
    return points.groupBy(*LISTING_KEY, week_bucket("date").alias("week")).agg(
        min_by("high", "date").alias("open_price"),
        F.max("high").alias("high_price"),
        F.min("low").alias("low_price"),
        max_by("high", "date").alias("close_price"),
        count("*").alias("points"),
    )


def compute_rolling_price_stats(
    prices: DataFrame, last_day: date, days: int = 30
) -> DataFrame:
    """Return forward-filled daily prices with offer statistics over the preceding ``days`` days."""
    trailing_window = (
        Window.partitionBy(LISTING_KEY).orderBy("date").rowsBetween(-days, -1)
    )
    daily = forward_fill_prices(prices, last_day).withColumn(
        "offer", positive_or_null("price")
    )
    return daily.select(
        *LISTING_KEY,
        "date",
        "price",
        count("offer").over(trailing_window).alias(f"days_{days}"),
        F.min("offer").over(trailing_window).alias(f"low_{days}"),
        F.max("offer").over(trailing_window).alias(f"high_{days}"),
        avg("offer").over(trailing_window).alias(f"mean_{days}"),
    )


def compute_cross_market_ratios(prices: DataFrame, last_day: date) -> DataFrame:
    """Summarize the daily ratio of each product's ``market_b`` price to its ``market_a`` price.

    Only days with an offer in both marketplaces are included. Currencies are not converted.
    """
    # Repartition by product while the rows are still sparse. All later steps reuse this
    # partitioning, so the dense rows are generated, paired and aggregated within one task.
    daily = daily_max_price(prices.dropna(subset="price")).repartition("asin")
    window = Window.partitionBy("asin")
    is_multi_market = F.min("marketplace").over(window) != F.max("marketplace").over(
        window
    )
    multi_market_prices = daily.withColumn("shared", is_multi_market).filter("shared")

    offer = struct("marketplace", "price")
    offer_pairs = (
        filter_valid_prices(
            forward_fill_daily(multi_market_prices, LISTING_KEY, last_day)
        )
        .groupBy("asin", "date")
        .agg(sort_array(collect_list(offer)).alias("offers"))
        .select("asin", "offers", posexplode("offers").alias("position", "a"))
        .withColumn(
            "b", explode(F.slice("offers", col("position") + 2, size("offers")))
        )
    )
    ratio = col("b.price") / col("a.price")
    markets = [
        col("a.marketplace").alias("market_a"),
        col("b.marketplace").alias("market_b"),
    ]
    return offer_pairs.groupBy("asin", *markets).agg(
        count("*").alias("days"),
        avg(ratio).alias("mean_ratio"),
        F.min(ratio).alias("min_ratio"),
        F.max(ratio).alias("max_ratio"),
    )


def find_price_outliers(
    prices: DataFrame, factor: int = 5, min_points: int = 5
) -> DataFrame:
    """Find distinct price points more than ``factor`` times above or below their listing's median.

    The median is exact. It is computed from a histogram of distinct prices, which avoids sorting
    all of a listing's points in one partition.
    """
    points = prices.filter(col("price") >= 0)
    cumulative = cumulative_counts(
        points.distinct().groupBy(*LISTING_KEY, "price").count(), LISTING_KEY
    )
    lower_median = min_price_where(2 * col("reached") >= col("points"))
    upper_median = min_price_where(2 * col("reached") > col("points"))
    medians = materialize(
        cumulative.filter(col("points") >= min_points)
        .groupBy(LISTING_KEY)
        .agg(
            (price_to_cents(lower_median) + price_to_cents(upper_median)).alias(
                "twice_median"
            )
        )
    )
    cents = price_to_cents("price")
    twice_median = col("twice_median")
    return (
        salted_join(points, medians, LISTING_KEY)
        .filter(
            (2 * cents > factor * twice_median) | (2 * factor * cents < twice_median)
        )
        .select(
            *LISTING_KEY, "date", "price", (twice_median / 200).alias("median_price")
        )
        .distinct()
    )


def _union_price_series(**series: DataFrame) -> DataFrame:
    """Union price series, renaming each ``price`` column to the name of its series."""
    return union_all(df.withColumnRenamed("price", name) for name, df in series.items())


def build_best_offer_timeline(
    new: DataFrame, sales: DataFrame, deals: DataFrame
) -> DataFrame:
    """Return the current new, sales, deal and lowest price whenever any of the three is observed.

    Ties for ``best_source`` are broken in the order new, sales, deal.
    """
    sources = {"new_price": "new", "sales_price": "sales", "deal_price": "deal"}
    points = (
        _union_price_series(new_price=new, sales_price=sales, deal_price=deals)
        .dropna(how="all", subset=list(sources))
        .groupBy(*LISTING_KEY, "date")
        .agg(*[F.max(name).alias(name) for name in sources])
    )
    filled = timeline.scan(
        points, LISTING_KEY, {name: timeline.latest(name) for name in sources}
    )
    best_price = least(*sources)
    best_sources = [
        when(col(name) == best_price, source) for name, source in sources.items()
    ]
    return filled.withColumns(
        {name: positive_or_null(name) for name in sources}
    ).withColumns({"best_price": best_price, "best_source": coalesce(*best_sources)})


def get_latest_snapshot(
    new: DataFrame,
    sales: DataFrame,
    deals: DataFrame,
    ranks: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return each listing's latest prices and rank at ``as_of``, with sentinel values as null."""
    offers = _union_price_series(new_price=new, sales_price=sales, deal_price=deals)

    def latest_value(name: str, tiebreaker: Column) -> Column:
        value = max_by(name, when(col(name).isNotNull(), struct("date", tiebreaker)))
        return when(value >= 0, value)

    price_cols = ["new_price", "sales_price", "deal_price"]
    return (
        union_all([offers, ranks])
        .filter(col("date") <= timestamp_ntz_literal(as_of))
        .groupBy(LISTING_KEY)
        .agg(
            *[latest_value(name, col(name)).alias(name) for name in price_cols],
            latest_value("rank", -col("rank")).alias("overall_rank"),
            F.max("date").alias("last_seen"),
        )
    )
