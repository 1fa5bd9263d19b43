"""Fixed-effects regressions that use only within-listing variation."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    covar_pop,
    date_from_unix_date,
    log,
    unix_date,
    var_pop,
)

from shelftrace.functions.times import week_bucket
from shelftrace.operators.daily import (
    daily_max_price,
    daily_min_rank,
    filter_valid_prices,
    filter_valid_ranks,
)
from shelftrace.operators.gapfill import forward_fill
from shelftrace.operators.relational import union_all
from shelftrace.schemas import DOUBLE, INT, LISTING_KEY, LONG, STRING, struct

_EQUATIONS_SCHEMA = struct(
    marketplace=STRING,
    week=INT,
    other_week=INT,
    link=DOUBLE,
    listings=LONG,
    excess=DOUBLE,
)
_INDEX_SCHEMA = struct(marketplace=STRING, week=INT, listings=LONG, price_index=DOUBLE)


def _build_normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Aggregate batches of listings into partial normal equations for the week effects.

    With listing effects eliminated, a listing observed in n weeks adds 1/n to the ``link`` of each
    pair of those weeks and adds its demeaned log prices to the right-hand side, ``excess``.
    """
    for batch in batches:
        for marketplace, listings in batch.groupby("marketplace"):
            lengths = listings["weeks"].map(len).to_numpy()
            row = np.arange(len(listings)).repeat(lengths)
            observed_weeks = np.concatenate(listings["weeks"].tolist())
            weeks, column = np.unique(observed_weeks, return_inverse=True)
            log_prices = np.concatenate(listings["levels"].tolist())
            deviations = log_prices - (np.bincount(row, log_prices) / lengths)[row]

            incidence = np.zeros((len(listings), len(weeks)))
            incidence[row, column] = 1
            links = incidence.T @ (incidence / lengths[:, None])
            week_idx, other_idx = np.nonzero(links)
            yield pd.DataFrame(
                {
                    "marketplace": marketplace,
                    "week": weeks[week_idx],
                    "other_week": weeks[other_idx],
                    "link": links[week_idx, other_idx],
                    "listings": np.bincount(column)[week_idx] * (week_idx == other_idx),
                    "excess": np.bincount(column, deviations)[week_idx]
                    * (week_idx == other_idx),
                }
            )


def _solve_index(equations: pd.DataFrame) -> pd.DataFrame:
    """Solve one marketplace's normal equations, with its earliest week's effect fixed at 0."""
    links = (
        equations.pivot(index="week", columns="other_week", values="link")
        .fillna(0)
        .to_numpy()
    )
    weeks = equations[equations["week"] == equations["other_week"]].sort_values("week")

    connected = np.arange(len(weeks)) == 0
    while (reachable := links[connected].any(axis=0)).sum() > connected.sum():
        connected = reachable
    free_idx = np.flatnonzero(connected)[1:]

    laplacian = np.diag(weeks["listings"]) - links
    effects = np.where(connected, 0.0, np.nan)
    effects[free_idx] = np.linalg.solve(
        laplacian[np.ix_(free_idx, free_idx)], weeks["excess"].to_numpy()[free_idx]
    )
    return weeks[["marketplace", "week", "listings"]].assign(
        price_index=100 * np.exp(effects)
    )


def weekly_price_index(prices: DataFrame) -> DataFrame:
    """Compute each marketplace's weekly price index, with its earliest week set to 100.

    Log prices are fitted exactly as a listing effect plus a week effect. Tasks reduce their
    listings to a weeks-by-weeks system, whose size is independent of the number of listings. Weeks
    not connected to the earliest week through overlapping listings have no index.
    """
    weekly = (
        filter_valid_prices(prices)
        .groupBy(*LISTING_KEY, unix_date(week_bucket("date")).alias("week"))
        .agg(log(F.max("price")).alias("level"))
    )
    observations = collect_list(F.struct("week", "level"))
    return (
        weekly.groupBy(LISTING_KEY)
        .agg(observations["week"].alias("weeks"), observations["level"].alias("levels"))
        .drop("asin")
        .mapInPandas(_build_normal_equations, _EQUATIONS_SCHEMA)
        .groupBy("marketplace", "week", "other_week")
        .agg(*[F.sum(name).alias(name) for name in ("link", "listings", "excess")])
        .groupBy("marketplace")
        .applyInPandas(_solve_index, _INDEX_SCHEMA)
        .withColumn("week", date_from_unix_date("week"))
    )


def rank_elasticity(prices: DataFrame, category_ranks: DataFrame) -> DataFrame:
    """Estimate the percent change in rank number per 1% price increase, for each category.

    This is the slope of log rank on log price with a per-listing intercept, so listings with a
    constant price carry no information and are excluded.
    """
    daily = union_all(
        [
            daily_max_price(filter_valid_prices(prices)),
            daily_min_rank(
                filter_valid_ranks(category_ranks).dropna(subset="category"), "category"
            ),
        ]
    )
    # Price rows have a null category, so they sort before the same day's rank rows.
    observations = forward_fill(
        daily, LISTING_KEY, ["date", "category"], ["price"]
    ).dropna()
    log_price = log("price")
    log_rank = log("rank")
    count = F.count("*")
    listing_stats = observations.groupBy(*LISTING_KEY, "category").agg(
        count.alias("observations"),
        (covar_pop(log_price, log_rank) * count).alias("covariation"),
        (var_pop(log_price) * count).alias("variation"),
        (F.min("price") < F.max("price")).alias("repriced"),
    )
    return (
        listing_stats.where("repriced")
        .groupBy("marketplace", "category")
        .agg(
            count.alias("listings"),
            F.sum("observations").alias("observations"),
            (F.sum("covariation") / F.sum("variation")).alias("elasticity"),
        )
    )
