"""Reports on ranks and categories."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelftrace.analytics import categories, competition, ranks
from shelftrace.plans import AS_OF
from shelftrace.sinks.tables import store
from shelftrace.sources.tables import read_table, read_tables
from shelftrace.storage import create_scratch_folder


def _read_category_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_rank_history")


def price_at_rank_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each sales rank observation to the price in effect at its timestamp."""
    tables = read_tables(spark, data_dir, "sales_rank", "new_price_history")
    return ranks.join_prices_as_of(*tables)


def rank_panel_per_category(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return daily ranks per listing and category, forward-filled for at most seven days."""
    return ranks.build_panel_per_category(
        _read_category_ranks(spark, data_dir), as_of.date()
    )


def category_daily_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-ranked products per category and day."""
    return ranks.find_daily_top_products(_read_category_ranks(spark, data_dir))


def undercutting_rivals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count cheaper, better-ranked category competitors daily and find the closest in price."""
    tables = read_tables(spark, data_dir, "category_rank_history", "new_price_history")
    return competition.find_undercutting_competitors(*tables, as_of.date())


def equate_category_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the equivalent overall sales rank for each daily category rank."""
    tables = read_tables(spark, data_dir, "category_rank_history", "sales_rank")
    return competition.estimate_overall_ranks(*tables)


def weekly_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each marketplace's top 20 listings by relative week-over-week rank improvement."""
    return ranks.find_weekly_top_movers(read_table(spark, data_dir, "sales_rank"))


def top_rank_streaks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find streaks of consecutive days that listings spent in a category's top 100."""
    return ranks.find_top_rank_streaks(
        _read_category_ranks(spark, data_dir), as_of.date()
    )


def monthly_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ranks by month and category, with subtotals by category type and marketplace."""
    top_categories = read_table(spark, data_dir, "top_categories")
    return ranks.summarize_monthly_ranks(
        _read_category_ranks(spark, data_dir), top_categories
    )


def map_categories_to_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each localized, misspelled or lower-level category to its likeliest top-level one."""
    top_categories = read_table(spark, data_dir, "top_categories")
    return categories.map_to_top_level_categories(
        _read_category_ranks(spark, data_dir), top_categories
    )


def latest_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's latest product type, root category and leaf category."""
    return categories.build_product_catalog(read_table(spark, data_dir, "responses"))


def category_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the category IDs in each response's category path with those in its ranks."""
    return categories.audit_category_matches(read_table(spark, data_dir, "responses"))


def category_path_versions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each listing's category path."""
    versions = categories.build_category_path_history(
        read_table(spark, data_dir, "responses")
    )
    return store(
        versions, target or create_scratch_folder(spark), "category_path_versions"
    )


def category_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a closure table of each category's ancestors and their distances, per marketplace."""
    return categories.build_category_closure(read_table(spark, data_dir, "responses"))
