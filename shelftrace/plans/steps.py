"""Intermediate results of both pipeline stages, for tracing row lineage and dropped rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, map_keys, size

from shelftrace.functions import times
from shelftrace.operators import (
    daily,
    documents,
    gapfill,
    grid,
    histories,
    time_range,
    unnest,
    validation,
)
from shelftrace.plans import AS_OF
from shelftrace.plans.panels import daily_best_rank, read_panel_sources, price_panel
from shelftrace.schemas import LISTING_KEY
from shelftrace.sources.tables import read_table, read_tables

RESPONSE = ["response_id", *LISTING_KEY]


def _read_validated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_responses(read_table(spark, data_dir, "responses"))


def failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses that lack a success status, without reading their bodies."""
    _, failed = documents.split_by_status(read_table(spark, data_dir, "responses"))
    return failed.select(*RESPONSE, "status_code")


def document_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product type and collection sizes of each parseable document."""
    return documents.parse_valid_products(
        read_table(spark, data_dir, "responses")
    ).select(
        *RESPONSE,
        col("product.productType").alias("product_type"),
        array_size("product.csv").alias("slots"),
        array_size("product.categoryTree").alias("path_entries"),
        array_size(map_keys("product.salesRanks")).alias("rank_series"),
    )


def usable_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series that pass validation, per response and history table."""
    series_counts = [size(name).alias(name) for name in validation.HISTORIES]
    return _read_validated_responses(spark, data_dir).select(
        *RESPONSE, "stage", *series_counts
    )


def responses_with_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses for standard products with a valid, non-empty coupon series to ingest."""
    return validation.filter_has_series(
        _read_validated_responses(spark, data_dir), validation.COUPONS
    ).select(RESPONSE)


def raw_coupon_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each document's coupon series into indexed triples, unvalidated and undecoded."""
    products = documents.parse_valid_products(read_table(spark, data_dir, "responses"))
    packed = products.select(*RESPONSE, col("product.couponHistory").alias("series"))
    return unnest.unnest_strided(
        packed, "series", ["minute", "one_time", "subscribe_and_save"]
    )


def matched_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category path entries whose ranks are ingested, with all-time point counts."""
    validated = _read_validated_responses(spark, data_dir)
    matches = histories.extract_packed_series(
        validated, validation.CATEGORY_RANKS, RESPONSE
    )
    return matches.select(
        *RESPONSE, "category", (size("series") / 2).cast("int").alias("points")
    )


def ranks_this_year(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the stored year-to-date sales ranks."""
    return time_range.year_to_date(read_table(spark, data_dir, "sales_rank"), as_of)


def prices_as_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored prices with timestamps in the staging table's string format."""
    prices = read_table(spark, data_dir, "new_price_history")
    return prices.withColumn("date", times.format_timestamp("date"))


def category_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each marketplace's distinct categories by the panel they belong to."""
    ranks, top_categories = read_tables(
        spark, data_dir, "category_rank_history", "top_categories"
    )
    categories = ranks.select("marketplace", "category").distinct()
    return daily.classify_category(categories, top_categories)


def daily_max_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum price per listing for each day with observations."""
    return daily.daily_max_price(read_table(spark, data_dir, "new_price_history"))


def calendar_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel start date for each marketplace."""
    return grid.earliest_day(*read_panel_sources(spark, data_dir))


def panel_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct listings covered by the panels."""
    return grid.distinct_products(read_table(spark, data_dir, "category_rank_history"))


def panel_days(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the date spine of each marketplace's panels."""
    return grid.build_daily_calendar(calendar_starts(spark, data_dir), as_of.date())


def panel_cells(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the panel grid, with one row per listing and day."""
    return grid.build_daily_calendar(
        grid.build_panel_frame(*read_panel_sources(spark, data_dir)), as_of.date()
    )


def unfilled_price_panel(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the price panel before gap filling."""
    return grid.join_grid(
        panel_cells(spark, data_dir, as_of), daily_max_price(spark, data_dir)
    )


def unfilled_category_panel(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top-level category ranks joined to the panel grid, before gap filling."""
    cells = panel_cells(spark, data_dir, as_of)
    ranks = daily_best_rank(spark, data_dir)
    return grid.join_grid(cells, ranks, category_type=daily.TOP_LEVEL)


def filled_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices for observed days, forward-filling days that have only null prices."""
    return gapfill.forward_fill(
        daily_max_price(spark, data_dir), LISTING_KEY, ["date"], ["price"]
    )


def filled_daily_sub_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sub-category ranks for observed days, forward-filling name and rank independently."""
    sub_level = daily.filter_category_type(
        daily_best_rank(spark, data_dir), daily.SUB_LEVEL
    )
    return gapfill.forward_fill(
        sub_level, LISTING_KEY, ["date", "category"], ["category", "avg_rank"]
    )


def sorted_price_panel(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the price panel sorted in CSV export order."""
    return price_panel(spark, data_dir, as_of, ordered=True)
