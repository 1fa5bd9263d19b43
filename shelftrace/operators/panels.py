"""Build dense daily panels of prices, top-level ranks and sub-category ranks.

Gaps are forward-filled with the last observed day's extreme value, not its final observation. Days
before a listing's first observation are included with null values.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_diff, lit, when

from shelftrace.functions.money import round_price
from shelftrace.functions.times import day_bucket
from shelftrace.operators.daily import (
    TOP_LEVEL,
    classify_category,
    daily_max_price,
    filter_category_type,
)
from shelftrace.operators.gapfill import (
    forward_fill_daily,
    to_dense_rows,
    fill_frame,
    build_filled_spans,
)
from shelftrace.operators.grid import build_panel_frame
from shelftrace.operators.relational import broadcast_if_small, top_n_per_key, union_all
from shelftrace.schemas import LISTING_KEY

HEAD_ROWS = 5


def price_panel(
    frame: DataFrame, daily_prices: DataFrame, last_day: date, ordered: bool = False
) -> DataFrame:
    """Return the forward-filled daily price for every listing in ``frame`` and every day."""
    return fill_frame(frame, daily_prices, last_day, ordered=ordered)


def build_rank_panel(
    frame: DataFrame,
    daily_ranks: DataFrame,
    last_day: date,
    category_type: str,
    ordered: bool = False,
) -> DataFrame:
    """Forward-fill the daily category and rank of ``category_type`` for each listing in ``frame``.

    An observed day has one row per ranked category. Only the last of these rows is carried into a
    gap; they are ordered by category name to make that choice deterministic.
    """
    spans = rank_spans(frame, daily_ranks, last_day, category_type, ordered)
    return to_dense_rows(spans, LISTING_KEY if ordered else ())


def rank_spans(
    frame: DataFrame,
    daily_ranks: DataFrame,
    last_day: date,
    category_type: str,
    ordered: bool = False,
) -> DataFrame:
    """Return the sparse form of :func:`build_rank_panel`.

    Each row is valid from ``date`` through ``until``.
    """
    ranks = filter_category_type(daily_ranks, category_type).drop("category_type")
    prefix = category_type.lower()
    return build_filled_spans(
        frame, ranks, last_day, ties=["category"], ordered=ordered
    ).select(
        "marketplace",
        "date",
        "asin",
        lit(category_type).alias("category_type"),
        col("category").alias(f"{prefix}_name"),
        col("avg_rank").cast("double").alias(f"{prefix}_rank"),
        "until",
    )


def forward_fill_prices(prices: DataFrame, last_day: date) -> DataFrame:
    """Forward-fill each listing's daily price from its first price onwards, adding ``age_days``."""
    return forward_fill_daily(
        daily_max_price(prices.dropna(subset="price")), LISTING_KEY, last_day
    )


def listing_day_facts(
    prices: DataFrame,
    category_ranks: DataFrame,
    top_categories: DataFrame,
    last_day: date,
) -> DataFrame:
    """Build a fact table with one row per panel listing and day.

    Each row has the price, its age in days, and the best top-level and sub-category ranks.
    """
    observations = union_all(
        [prices, classify_category(category_ranks, top_categories)]
    )
    is_top_level = col("category_type") == TOP_LEVEL
    daily = observations.groupBy(
        "marketplace", day_bucket("date").alias("date"), "asin"
    ).agg(
        round_price(F.max("price")).alias("price"),
        F.min(when(is_top_level, col("rank"))).alias("category_rank"),
        F.min(when(~is_top_level, col("rank"))).alias("sub_category_rank"),
    )
    daily = daily.withColumn("priced_on", when(col("price").isNotNull(), col("date")))
    return fill_frame(
        build_panel_frame(prices, category_ranks), daily, last_day
    ).select(
        "marketplace",
        "date",
        "asin",
        "price",
        date_diff("date", "priced_on").alias("price_age_days"),
        "category_rank",
        "sub_category_rank",
    )


def select_head_listings(frame: DataFrame) -> DataFrame:
    """Select the listings in ``frame`` needed to compute :func:`panel_head`.

    All listings in a marketplace cover the same days, so its first five rows always come from its
    first five listings.
    """
    head_listings = top_n_per_key(frame, ["marketplace"], ["asin"], HEAD_ROWS)
    return broadcast_if_small(head_listings.drop("place"))


def panel_head(panel: DataFrame) -> DataFrame:
    """Return each marketplace's first rows, ordered by product and day, numbered in ``row_no``."""
    columns = panel.drop("marketplace").columns
    head = top_n_per_key(
        panel, ["marketplace"], ["asin", *columns], HEAD_ROWS, place="row_no"
    )
    return head.select("marketplace", "row_no", *columns)


def preview_price_panel(
    prices: DataFrame, category_ranks: DataFrame, last_day: date
) -> DataFrame:
    """Return the :func:`panel_head` of the price panel without building the full panel."""
    frame = select_head_listings(build_panel_frame(prices, category_ranks))
    daily_prices = daily_max_price(prices.join(frame, LISTING_KEY, "left_semi"))
    return panel_head(price_panel(frame, daily_prices, last_day))


def stack_panels(
    prices: DataFrame, categories: DataFrame, sub_categories: DataFrame
) -> DataFrame:
    """Union the three panels in long format, with ``panel``, category ``name`` and ``value``."""
    keys = ["marketplace", "date", "asin"]
    panels = [
        prices.toDF(*keys, "value").withColumn("panel", lit("price")),
        categories.toDF(*keys, "panel", "name", "value"),
        sub_categories.toDF(*keys, "panel", "name", "value"),
    ]
    return union_all(panels).select("panel", *keys, "name", "value")
