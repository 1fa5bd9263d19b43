"""Queries for sketches, statistical estimates and machine learning models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelftrace.analytics import sketches
from shelftrace.models import (
    anomalies,
    price_drops,
    price_effects,
    pricing_styles,
    rank_estimates,
    rank_shapes,
    uplift,
)
from shelftrace.plans import AS_OF
from shelftrace.plans.panels import read_panel_sources
from shelftrace.sources.tables import read_table, read_tables


def approx_category_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the low, middle and high price percentiles for each category."""
    return sketches.compute_category_price_percentiles(
        *read_panel_sources(spark, data_dir)
    )


def approx_rank_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert weekly best ranks to per-marketplace percentiles so marketplaces are comparable."""
    return sketches.estimate_rank_percentiles(read_table(spark, data_dir, "sales_rank"))


def approx_active_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct product count per category over a trailing 7-day window."""
    return sketches.active_listings(
        read_table(spark, data_dir, "category_rank_history")
    )


def repricing_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings that are repriced together, such as a product's variants, into families."""
    return pricing_styles.repricing_families(
        read_table(spark, data_dir, "new_price_history")
    )


def cluster_pricing_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into four pricing styles, from stable to constantly repriced."""
    return pricing_styles.cluster_styles(
        read_table(spark, data_dir, "new_price_history")
    )


def weekly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly price index per marketplace, controlling for listing churn."""
    return price_effects.weekly_price_index(
        read_table(spark, data_dir, "new_price_history")
    )


def price_rank_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of rank in each category."""
    return price_effects.rank_elasticity(*read_panel_sources(spark, data_dir))


def similar_rank_curves(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find each listing's five nearest neighbours by year-to-date sales rank curve."""
    return rank_shapes.find_similar_curves(
        read_table(spark, data_dir, "sales_rank"), as_of.date()
    )


def rank_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the dates of level shifts in each listing's sales rank."""
    return rank_shapes.detect_level_shifts(read_table(spark, data_dir, "sales_rank"))


def forecast_sales_rank(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast day-ahead ranks for the current month with a model trained on earlier months."""
    tables = read_tables(
        spark, data_dir, "sales_rank", "new_price_history", "lightning_deal"
    )
    return rank_estimates.forecast_ranks(
        *tables, as_of.date().replace(day=1), as_of.date()
    )


def impute_rank_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Impute missing daily ranks with a trained model, holding out Wednesdays for evaluation."""
    return rank_estimates.impute_ranks(
        read_table(spark, data_dir, "sales_rank"), as_of.date()
    )


def predict_price_drop(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict the price drop probability for the week after each Monday of the current month."""
    prices_df = read_table(spark, data_dir, "new_price_history")
    return price_drops.score_price_drops(
        prices_df, as_of.date().replace(day=1), as_of.date()
    )


def promotion_uplift(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the sales rank uplift of each deal and coupon versus similar unpromoted listings."""
    tables = read_tables(
        spark, data_dir, "lightning_deal", "coupon_history", "sales_rank"
    )
    return uplift.promotion_uplift(
        *tables, *read_panel_sources(spark, data_dir), as_of.date()
    )


def history_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily anomaly scores against each listing's own price and rank baseline."""
    ranks_df = read_table(spark, data_dir, "sales_rank")
    return anomalies.anomaly_scores(ranks_df, *read_panel_sources(spark, data_dir))
