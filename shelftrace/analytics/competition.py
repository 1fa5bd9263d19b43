"""Reports that compare listings within and across categories."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, floor, lit, log

from shelftrace.operators import timeline
from shelftrace.operators.daily import (
    daily_max_price,
    daily_min_rank,
    filter_valid_prices,
    filter_valid_ranks,
)
from shelftrace.operators.dominance import standings
from shelftrace.operators.gapfill import forward_fill
from shelftrace.operators.isotonic import fit_isotonic_steps
from shelftrace.operators.relational import salted_join, union_all
from shelftrace.schemas import LISTING_KEY
from shelftrace.storage import materialize

_CATEGORY_KEYS = ["marketplace", "category"]
_CATEGORY_DAY_KEYS = [*_CATEGORY_KEYS, "date"]

_RANKS_PER_SLICE = 10_000


def _get_daily_category_ranks(category_ranks: DataFrame) -> DataFrame:
    return daily_min_rank(
        filter_valid_ranks(category_ranks).dropna(subset="category"), "category"
    )


def _get_ranked_offers(
    category_ranks: DataFrame, prices: DataFrame, last_day: date
) -> DataFrame:
    """Return daily category ranks with forward-filled prices, keeping rows with a valid price."""
    daily = union_all(
        [_get_daily_category_ranks(category_ranks), daily_max_price(prices)]
    )
    daily = daily.filter(col("date") <= last_day)
    return filter_valid_prices(
        filter_valid_ranks(
            forward_fill(daily, LISTING_KEY, ["date", "category"], ["price"])
        )
    )


def find_undercutting_competitors(
    category_ranks: DataFrame, prices: DataFrame, last_day: date
) -> DataFrame:
    """Count total, cheaper and undercutting competitors per listing, category and day.

    An undercutting competitor is both cheaper and better ranked. The closest is the one with the
    highest price, with ties broken by best rank, then lowest id.
    """
    offers = materialize(_get_ranked_offers(category_ranks, prices, last_day))
    return standings(offers, _CATEGORY_DAY_KEYS).withColumnsRenamed(
        {
            "others": "rivals",
            "cheaper": "cheaper_rivals",
            "lesser": "undercutters",
            "nearest_asin": "closest_asin",
            "nearest_price": "closest_price",
        }
    )


def estimate_overall_ranks(
    category_ranks: DataFrame, sales_ranks: DataFrame
) -> DataFrame:
    """Estimate the equivalent overall rank for each daily category rank.

    Fits an isotonic regression of log overall rank on same-day category rank for each category.
    Ranks without a paired observation use the preceding step, or the first step if none precedes.
    Categories without any paired observations get null estimates.
    """
    in_category = _get_daily_category_ranks(category_ranks).withColumnRenamed(
        "rank", "category_rank"
    )
    overall = daily_min_rank(filter_valid_ranks(sales_ranks)).withColumnRenamed(
        "rank", "overall_rank"
    )
    daily = materialize(in_category.join(overall, [*LISTING_KEY, "date"], "left"))
    observed = daily.dropna(subset="overall_rank").withColumn(
        "level", log("overall_rank")
    )
    steps = fit_isotonic_steps(observed, _CATEGORY_KEYS, "category_rank", "level")

    # Ranks are positive, so copying the first step to rank 0 gives every rank a preceding step.
    first_steps = steps.groupBy(_CATEGORY_KEYS).agg(
        lit(0).alias("category_rank"), F.min("level")
    )
    rank_keys = [*_CATEGORY_KEYS, "category_rank"]
    curve_points = union_all(
        [daily.select(rank_keys), steps, first_steps.toDF(*steps.columns)]
    )
    curves = timeline.scan(
        curve_points.groupBy(rank_keys).agg(F.max("level").alias("level")),
        _CATEGORY_KEYS,
        {"level": timeline.latest("level")},
        order="category_rank",
        slices=floor(col("category_rank") / _RANKS_PER_SLICE),
    )
    rank_cols = "category_rank", "overall_rank", exp("level").alias("equivalent_rank")
    return salted_join(daily, curves, rank_keys).select(
        *LISTING_KEY, "category", "date", *rank_cols
    )
