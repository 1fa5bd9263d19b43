"""Build the calendar and the set of listings covered by the daily panels."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelftrace.functions.times import day_bucket
from shelftrace.operators.gapfill import explode_spans
from shelftrace.operators.relational import broadcast_if_small, union_all
from shelftrace.schemas import LISTING_KEY


def earliest_day(*histories: DataFrame) -> DataFrame:
    """Return each marketplace's ``first_day`` across all histories, including null-valued rows."""
    dates = union_all(df.select("marketplace", "date") for df in histories)
    return dates.groupBy("marketplace").agg(
        day_bucket(F.min("date")).alias("first_day")
    )


def distinct_products(history: DataFrame) -> DataFrame:
    return history.select(LISTING_KEY).distinct()


def first_observations(history: DataFrame) -> DataFrame:
    """Return each listing's earliest ``date``, which is all :func:`build_panel_frame` needs."""
    return history.groupBy(LISTING_KEY).agg(F.min("date").alias("date"))


def build_panel_frame(prices: DataFrame, category_ranks: DataFrame) -> DataFrame:
    """Return the panel listings, each with the ``first_day`` of its marketplace.

    Only listings in the rank history are included. Price-only listings are excluded, but can still
    determine the marketplace's ``first_day``.
    """
    start_dates = broadcast_if_small(earliest_day(prices, category_ranks))
    return distinct_products(category_ranks).join(start_dates, "marketplace")


def build_daily_calendar(start_dates: DataFrame, last_day: date) -> DataFrame:
    """Expand each row to one row per ``date`` from its ``first_day`` through ``last_day``.

    Applied to the output of :func:`build_panel_frame`, this produces the listing-by-day grid.
    """
    spans = start_dates.withColumnRenamed("first_day", "date").withColumn(
        "until", lit(last_day)
    )
    return explode_spans(spans).drop("age_days")


def join_grid(grid: DataFrame, daily: DataFrame, **tags: str) -> DataFrame:
    """Left join daily rows onto a grid, leaving gaps null so that only observed values appear.

    ``tags`` are literal columns added to the grid and the join keys, so gap rows have them too.
    """
    tagged_grid = grid.select(
        "*", *[lit(value).alias(name) for name, value in tags.items()]
    )
    return tagged_grid.join(daily, tagged_grid.columns, "left")
