"""Change point detection and similarity search for sales rank curves."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    log,
    min_by,
    pandas_udf,
    sort_array,
    struct,
    transform,
    when,
)

from shelftrace.operators.daily import daily_min_rank, filter_valid_ranks
from shelftrace.operators.gapfill import to_daily_spans
from shelftrace.operators.neighbours import nearest_neighbours
from shelftrace.schemas import LISTING_KEY


def _optimal_partitions(
    series: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum cost and the start of the last segment for every prefix of every row.

    Implements the recurrence from Jackson et al., "An Algorithm for Optimal Partitioning of Data on
    an Interval" (2005), vectorized across rows.
    """
    centred = np.pad(series - series[:, :1], ((0, 0), (1, 0)))
    sums = centred.cumsum(axis=1)
    square_sums = (centred**2).cumsum(axis=1)
    costs = np.zeros(sums.shape)
    starts = np.zeros(sums.shape, dtype=int)
    for end in range(1, sums.shape[1]):
        explained = (sums[:, [end]] - sums[:, :end]) ** 2 / np.arange(end, 0, -1)
        candidates = (
            costs[:, :end] + square_sums[:, [end]] - square_sums[:, :end] - explained
        )
        costs[:, end], starts[:, end] = candidates.min(
            axis=1
        ) + penalty, candidates.argmin(axis=1)
    return costs, starts


def _segment_series(log_ranks: pd.Series, penalty: float) -> pd.DataFrame:
    results = {}
    # Pad series of similar length to the same width so they can be solved as one batch.
    for width, batch in log_ranks.groupby(
        log_ranks.map(lambda values: -(-len(values) // 16) * 16)
    ):
        padded = np.zeros((len(batch), width))
        for row, values in zip(padded, batch):
            row[: len(values)] = values
        solutions = _optimal_partitions(padded, penalty)
        for (key, values), costs, starts in zip(batch.items(), *solutions):
            change_points, start = [], len(values)
            while start := starts[start]:
                change_points.append(start)
            results[key] = (costs[len(values)], change_points[::-1])
    return pd.DataFrame(
        [results[key] for key in log_ranks.index], columns=["cost", "shifts"]
    )


def detect_level_shifts(ranks: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Find the days on which each listing's log rank shifted level, using exact segmentation.

    ``cost`` is the squared error around the segment means plus ``penalty`` per segment. Ranks are
    aggregated by day before ``collect_list``, so the number of days bounds each array's size.
    """

    @pandas_udf("cost double, shifts array<int>")
    def segment(log_ranks: pd.Series) -> pd.DataFrame:
        return _segment_series(log_ranks, penalty)

    daily_point = struct("date", log("rank").alias("level"))
    shift_days = transform("best.shifts", lambda index: get("series", index)["date"])
    return (
        daily_min_rank(filter_valid_ranks(ranks))
        .groupBy(LISTING_KEY)
        .agg(
            count("*").alias("days"),
            sort_array(collect_list(daily_point)).alias("series"),
        )
        .withColumn("best", segment("series.level"))
        .select(*LISTING_KEY, "days", "best.cost", shift_days.alias("shift_days"))
    )


def sundays_of_year(last_day: date) -> list[date]:
    """Return the Sundays from the start of the year through ``last_day``."""
    year_start = date(last_day.year, 1, 1)
    offsets = range(6 - year_start.weekday(), (last_day - year_start).days + 1, 7)
    return [year_start + timedelta(days=offset) for offset in offsets]


def build_rank_curves(ranks: DataFrame, days: list[date]) -> DataFrame:
    """Build each listing's ``curve``: its mean-centred log ranks on the given days.

    Days before a listing's first rank are backfilled with that rank.
    """
    if not days:
        raise ValueError("a curve needs at least one day")
    spans = to_daily_spans(
        daily_min_rank(filter_valid_ranks(ranks)), LISTING_KEY, max(days)
    )
    first_rank = min_by("rank", "date")
    span_bounds = col("date"), col("until")
    sampled_ranks = [
        F.max(when(lit(day).between(*span_bounds), col("rank"))) for day in days
    ]
    # Normalize by the first rank so that all flat curves are exactly equal.
    log_ranks = array(
        *[log(coalesce(rank, first_rank) / first_rank) for rank in sampled_ranks]
    )
    return (
        spans.groupBy(LISTING_KEY)
        .agg(log_ranks.alias("levels"))
        .withColumn(
            "mean", aggregate("levels", lit(0.0), lambda acc, x: acc + x) / len(days)
        )
        .select(
            *LISTING_KEY,
            transform("levels", lambda level: level - col("mean")).alias("curve"),
        )
    )


def find_similar_curves(ranks: DataFrame, last_day: date, k: int = 5) -> DataFrame:
    """Find each listing's ``k`` nearest neighbours in its marketplace by weekly rank curve."""
    curves = build_rank_curves(ranks, sundays_of_year(last_day)).toDF(
        "scope", "id", "vector"
    )
    return nearest_neighbours(curves, k).toDF(
        *LISTING_KEY, "place", "neighbour_asin", "distance"
    )
