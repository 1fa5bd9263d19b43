"""Plans for building, exporting and updating the daily panels."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelftrace.functions.times import year_start
from shelftrace.jobs import panels as jobs
from shelftrace.operators import daily, panels
from shelftrace.operators.grid import first_observations, build_panel_frame
from shelftrace.operators.time_range import filter_time_range
from shelftrace.plans import AS_OF
from shelftrace.session import run_concurrently
from shelftrace.sinks.tables import store
from shelftrace.sources.tables import read_table, read_tables
from shelftrace.storage import materialize, create_scratch_folder


def read_panel_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the price and category rank histories used to build the panels."""
    return read_tables(spark, data_dir, "new_price_history", "category_rank_history")


def daily_best_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's minimum rank per day and category, labeled with the category type."""
    tables = read_tables(spark, data_dir, "category_rank_history", "top_categories")
    return daily.daily_best_rank(*tables)


def price_panel(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, ordered: bool = False
) -> DataFrame:
    """Build the forward-filled daily price panel for all ranked listings without writing it."""
    prices, ranks = read_panel_sources(spark, data_dir)
    # Materialize the small aggregates the panel needs so each history is scanned only once.
    aggregates = [daily.daily_max_price(prices), first_observations(ranks)]
    daily_prices, listings = run_concurrently(spark, materialize, aggregates).values()
    frame = build_panel_frame(daily_prices, listings)
    return panels.price_panel(frame, daily_prices, as_of.date(), ordered)


def _build_rank_panel(
    category_type: str,
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    ordered: bool = False,
) -> DataFrame:
    daily_ranks = materialize(daily_best_rank(spark, data_dir))
    frame = build_panel_frame(
        read_table(spark, data_dir, "new_price_history"), daily_ranks
    )
    return panels.build_rank_panel(
        frame, daily_ranks, as_of.date(), category_type, ordered
    )


def daily_price_panel(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write each ranked listing's daily price, forward-filling missing days."""
    panel = price_panel(spark, data_dir, as_of)
    return store(panel, target or create_scratch_folder(spark), "price_panel")


def daily_category_panel(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write each ranked listing's daily top-level category and rank."""
    panel = _build_rank_panel(daily.TOP_LEVEL, spark, data_dir, as_of)
    return store(panel, target or create_scratch_folder(spark), "category_panel")


def daily_sub_category_panel(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write each ranked listing's daily sub-categories and their ranks."""
    panel = _build_rank_panel(daily.SUB_LEVEL, spark, data_dir, as_of)
    return store(panel, target or create_scratch_folder(spark), "sub_category_panel")


def refresh_daily_panels(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the panel stage and return the union of its three panels."""
    target = target or create_scratch_folder(spark)
    jobs.run_panels(spark, data_dir, target, as_of)
    return panels.stack_panels(*read_tables(spark, target, *jobs.PANELS))


def responses_to_panels(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the ingestion and panel stages on the raw responses and return the price panel."""
    target = target or create_scratch_folder(spark)
    jobs.run_ingest_and_panels(spark, data_dir, target, as_of)
    return read_table(spark, target, "price_panel")


def export_panel_csv(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Export the sub-category panel as sorted CSV files and read them back."""
    panel = _build_rank_panel(daily.SUB_LEVEL, spark, data_dir, as_of, ordered=True)
    csv_table = jobs.get_csv_table(
        spark, target or create_scratch_folder(spark), "sub_category_panel"
    )
    csv_table.replace(panel)
    return csv_table.read()


def panel_preview(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the first five rows of each marketplace's price panel."""
    return panels.preview_price_panel(
        *read_panel_sources(spark, data_dir), as_of.date()
    )


def listing_day_facts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write each listing's daily price, price age and best top-level and sub-category ranks."""
    top_categories = read_table(spark, data_dir, "top_categories")
    facts = panels.listing_day_facts(
        *read_panel_sources(spark, data_dir), top_categories, as_of.date()
    )
    return store(facts, target or create_scratch_folder(spark), "listing_day_facts")


def extend_price_panel(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load the price panel as of a week before ``as_of``, then append new rows incrementally."""
    table = jobs.growing_price_panel(spark, target or create_scratch_folder(spark))
    for load_date in (as_of.date() - timedelta(weeks=1), as_of.date()):
        jobs.extend_price_panel(table, *read_panel_sources(spark, data_dir), load_date)
    return table.read()


def restate_price_panel(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish the price panel, restate it with this year's staged prices and return the changes."""
    table = jobs.published_price_panel(spark, target or create_scratch_folder(spark))
    table.replace(price_panel(spark, data_dir, as_of))
    prices, staged = read_tables(spark, data_dir, "new_price_history", "staged_prices")
    late_prices = filter_time_range(staged, year_start(as_of), datetime.max)
    return jobs.restate_price_panel(table, prices, late_prices, as_of.date())
