"""Distributed isotonic regression for many curves, any of which may be too large for one task.

The non-decreasing fit is computed with the pool adjacent violators algorithm (PAVA), whose result
does not depend on the merge order. All curves are therefore concatenated and split into equal-sized
slices that are pooled independently. Alternate passes offset the boundaries by half a slice, until
no violations remain. See Best and Chakravarti, "Active Set Algorithms for Isotonic
Regression" (1990).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from shelftrace.operators.numbering import numbered
from shelftrace.storage import materialize, row_count

SLICE_POINTS = 200_000


def pool(
    is_curve_start: list[bool], weights: list[float], totals: list[float]
) -> list[tuple]:
    """Run PAVA within each curve and return the start index, weight and total of each pool."""
    pools = []
    for start, (weight, total) in enumerate(zip(weights, totals)):
        while (
            not is_curve_start[start] and pools[-1][2] * weight >= total * pools[-1][1]
        ):
            start, previous_weight, previous_total = pools.pop()
            weight = weight + previous_weight
            total = total + previous_total
        pools.append((start, weight, total))
    return pools


def _pool_adjacent_violators(
    pools: DataFrame, keys: Sequence[str], offset: int
) -> DataFrame:
    def pool_slice(table: pa.Table) -> pa.Table:
        table, is_curve_start = table.sort_by("place"), np.arange(len(table)) == 0
        for key in keys:
            is_curve_start[1:] |= pc.not_equal(
                table[key][1:], table[key][:-1]
            ).to_numpy()
        sums = (table[name].to_pylist() for name in ("weight", "total"))
        start_indices, weights, totals = map(
            list, zip(*pool(is_curve_start.tolist(), *sums))
        )
        first_rows = table.drop_columns(["slice", "weight", "total"]).take(
            start_indices
        )
        return first_rows.append_column("weight", [weights]).append_column(
            "total", [totals]
        )

    sliced = pools.withColumn(
        "slice", expr(f"(place - 1 + {offset}) div {SLICE_POINTS}")
    )
    return sliced.groupBy("slice").applyInArrow(pool_slice, pools.schema)


def fit_isotonic_steps(
    observations: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Fit a non-decreasing least-squares step function of ``y`` on ``x`` for each key.

    Returns one row per step, with its minimum ``x`` and its fitted value as ``y``. The input must
    not contain nulls.
    """
    aggregates = count("*").cast("double").alias("weight"), F.sum(y).cast(
        "double"
    ).alias("total")
    pools = materialize(observations.groupBy(*keys, x).agg(*aggregates))
    while True:
        num_pools = row_count(pools)
        merged = _pool_adjacent_violators(numbered(pools, [*keys, x], "place"), keys, 0)
        if num_pools > SLICE_POINTS:
            merged = _pool_adjacent_violators(merged, keys, SLICE_POINTS // 2)
        pools = materialize(merged.drop("place"))
        if num_pools <= SLICE_POINTS or row_count(pools) == num_pools:
            return pools.select(*keys, x, (col("total") / col("weight")).alias(y))
