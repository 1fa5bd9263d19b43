"""Reports on prices, deals and coupons."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelftrace.analytics import prices, promotions
from shelftrace.plans import AS_OF
from shelftrace.sources.tables import read_table, read_tables

PRICE_SERIES = ("new_price_history", "sales_history", "lightning_deal")


def _read_new_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "new_price_history")


def price_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's prices as SCD Type 2 intervals, which are far smaller than a panel."""
    return prices.build_validity_intervals(_read_new_prices(spark, data_dir))


def unavailable_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's out-of-stock periods, with durations and the prices before and after."""
    return prices.find_out_of_stock_periods(_read_new_prices(spark, data_dir))


def monthly_time_weighted_price(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute monthly mean prices, weighted by how long each price was in effect."""
    return prices.compute_monthly_time_weighted_prices(
        _read_new_prices(spark, data_dir), as_of
    )


def weekly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly open, high, low and close, for charts."""
    return prices.compute_weekly_ohlc(_read_new_prices(spark, data_dir))


def rolling_30_day_prices(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each daily price with the minimum, maximum and mean of the preceding 30 days."""
    return prices.compute_rolling_price_stats(
        _read_new_prices(spark, data_dir), as_of.date(), days=30
    )


def cross_market_price_ratio(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize each product's daily price ratios for every pair of marketplaces that sell it."""
    return prices.compute_cross_market_ratios(
        _read_new_prices(spark, data_dir), as_of.date()
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices above five times, or below one fifth of, their listing's median."""
    return prices.find_price_outliers(_read_new_prices(spark, data_dir))


def best_offer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the new, sales and deal prices on one timeline, with the lowest at each timestamp."""
    return prices.build_best_offer_timeline(
        *read_tables(spark, data_dir, *PRICE_SERIES)
    )


def latest_listing_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each listing's latest prices, deal and sales rank at ``as_of``."""
    return prices.get_latest_snapshot(
        *read_tables(spark, data_dir, *PRICE_SERIES, "sales_rank"), as_of
    )


def deal_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deal's start, end and discount relative to the regular price."""
    tables = read_tables(spark, data_dir, "lightning_deal", "new_price_history")
    return promotions.compute_deal_discounts(*tables)


def deal_rank_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean sales rank in the three days before and after each deal started."""
    return promotions.compute_deal_rank_lift(
        *read_tables(spark, data_dir, "lightning_deal", "sales_rank")
    )


def daily_price_after_coupon(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each daily price net of the active one-time coupon."""
    tables = read_tables(spark, data_dir, "new_price_history", "coupon_history")
    return promotions.apply_coupons(*tables, as_of.date())


def deal_coupon_overlaps(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the intervals in which a deal and a coupon were both active."""
    tables = read_tables(spark, data_dir, "lightning_deal", "coupon_history")
    return promotions.find_deal_coupon_overlaps(*tables, as_of)
