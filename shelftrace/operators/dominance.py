"""Distributed 2D dominance counting.

A point dominates the points in its group that are strictly smaller in both coordinates. These are
counted without a self-join and without shuffling a large group into one task. Points are numbered
along each axis and split into equal-sized slabs that form a grid. A dominated point then lies in the
same column, in the same row and an earlier column, or in a fully dominated cell. The first two cases
are counted within one slab. The third is solved recursively, with the non-empty cells as points.

The grid shuffles every point many times, so :func:`standings` uses it only where needed. All other
groups are shuffled once, into *bins* of whole groups that are small enough for a single task.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, struct, when, xxhash64

from shelftrace.operators.histograms import cumulative_counts
from shelftrace.operators.numbering import numbered
from shelftrace.operators.relational import lookup_join, salted_join
from shelftrace.storage import materialize, row_count

SLAB_POINTS = 200_000
MEAN_BIN_ROWS = 50_000
MAX_BIN_ROWS = 500_000

_CELL = ["column", "row"]
_POINT = ("price", "rank")


def aggregate_dominated_points(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, tags: np.ndarray
) -> tuple:
    """Return, per point, the total weight and maximum tag of points with smaller ``x`` and ``y``.

    Tags are positive; 0 means no point is dominated. Points are sorted by ``x`` and then split on
    one bit of the rank of ``y`` at a time. Each point in the upper half accumulates the points that
    precede it in the lower half.
    """
    order = np.lexsort([-y, x])
    ranks = np.unique(y, return_inverse=True)[1]
    totals, max_tags = np.zeros((2, len(x)), np.int64)
    for bit in reversed(range(int(ranks.max()).bit_length())):
        groups = ranks[order] >> bit + 1
        is_upper = ranks[order] >> bit & 1
        prefix_sums = np.append(0, np.cumsum(weights[order] * (1 - is_upper)))
        totals[order] += is_upper * (
            prefix_sums[1:] - prefix_sums[np.searchsorted(groups, groups)]
        )
        offsets = groups * (tags.max() + 1)
        running_max = (
            np.maximum.accumulate(offsets + tags[order] * (1 - is_upper)) - offsets
        )
        max_tags[order] = np.maximum(max_tags[order], is_upper * running_max)
        order = order[np.argsort(ranks[order] >> bit, kind="stable")]
    return totals, max_tags


def _aggregate_within_slabs(points: DataFrame, slab_col: str, x: str) -> DataFrame:
    """Update each point's ``total`` and ``top`` with the points it dominates in its own slab."""

    def aggregate_slab(table: pa.Table) -> pa.Table:
        columns = {name: table[name].to_numpy() for name in table.column_names}
        totals, max_tags = aggregate_dominated_points(
            *(columns[name] for name in (x, "y", "weight", "tag"))
        )
        updates = {
            "total": columns["total"] + totals,
            "top": np.maximum(columns["top"], max_tags),
        }
        return pa.table(columns | updates)

    return points.groupBy(slab_col).applyInArrow(aggregate_slab, points.schema)


def _aggregate_on_grid(
    x_indexed: DataFrame, keys: Sequence[str], size: int, slab_points: int
) -> DataFrame:
    """Return each ``tag`` with the ``total`` weight and ``top`` tag of the points it dominates.

    ``size`` is the number of points. Ties and whole groups are sorted in opposite directions on the
    two axes, so that neither tied points nor points in different groups dominate each other.
    """
    xy_indexed = numbered(x_indexed, [*map(desc, keys), "second", desc("x")], "y")
    slab_exprs = [
        f"({axis} - 1) div {slab_points} AS `{slab}`" for axis, slab in zip("xy", _CELL)
    ]
    grid = xy_indexed.selectExpr(
        "x", "y", "weight", "tag", *slab_exprs, "0L AS total", "0L AS top"
    )
    column_totals = _aggregate_within_slabs(grid, "column", "x")
    if size <= slab_points:
        return column_totals.select("tag", "total", "top")

    cells = grid.groupBy(_CELL).agg(F.sum("weight"), F.max("tag"))
    cells = materialize(cells.toDF("first", "second", "weight", "tag"))
    # Double the slab size if the grid is too sparse to halve the number of points.
    slab_points *= 1 if 2 * row_count(cells) <= size else 2
    cell_totals = _aggregate_on_grid(
        _with_x_position(cells, []), [], row_count(cells), slab_points
    ).join(cells, "tag")
    cell_totals = cell_totals.select("first", "second", "total", "top").toDF(
        *_CELL, "more", "other"
    )
    combined = _aggregate_within_slabs(column_totals, "row", "column").join(
        cell_totals, _CELL
    )
    return combined.selectExpr(
        "tag", "total + more AS total", "greatest(top, other) AS top"
    )


def _with_x_position(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    return numbered(points, [*keys, "first", desc("second")], "x")


def count_dominated(
    points: DataFrame, keys: Sequence[str], axes: tuple[str, str], weight_col: str
) -> DataFrame:
    """Add ``lesser``, the sum of ``weight_col`` over same-key points smaller on both ``axes``.

    ``nearest`` is the full row of the dominated point that is largest on the first axis, with ties
    going to the smallest on the second, or null if there is none. ``points`` must have one row per
    key and coordinate pair.
    """
    projected = points.select(
        struct(*keys), *axes, col(weight_col).cast("long"), struct("*")
    )
    materialized = materialize(
        projected.toDF("key", "first", "second", "weight", "point")
    )
    x_indexed = _with_x_position(materialized, ["key"]).withColumn("tag", col("x"))
    totals = materialize(
        _aggregate_on_grid(
            x_indexed.drop("point"), ["key"], row_count(materialized), SLAB_POINTS
        )
    )
    point_lookup = x_indexed.select("tag", "point")
    joined = salted_join(
        totals, point_lookup.toDF("top", "nearest"), ["top"], "left"
    ).join(point_lookup, "tag")
    return joined.select("point.*", col("total").alias("lesser"), "nearest")


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the start index of its run of rows equal in all ``columns``."""
    is_run_start = np.append(
        True, np.any([np.diff(column) != 0 for column in columns], axis=0)
    )
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)


def _standings_in_bins(binned: DataFrame, keys: Sequence[str]) -> DataFrame:
    def compute_bin_standings(table: pa.Table) -> pa.Table:
        table = table.drop_columns("bin")
        codes = [
            table[key].combine_chunks().dictionary_encode().indices.to_numpy()
            for key in keys
        ]
        price, rank, asin = (
            pc.rank(table[name], tiebreaker="dense").to_numpy().astype(np.int64)
            for name in (*_POINT, "asin")
        )
        # Sort so that the last of an offer's dominated offers is the nearest one.
        order = np.lexsort([-asin, -rank, price, *codes])
        table, size = table.take(order), len(order)
        group_starts = _run_starts(*(code[order] for code in codes))
        price_starts = _run_starts(group_starts, price[order])
        # Order groups in opposite directions on the two axes to prevent dominance across groups.
        y = rank[order] - group_starts * size
        weights = np.ones(size, np.int64)
        dominated_counts, max_tags = aggregate_dominated_points(
            price_starts, y, weights, np.arange(1, size + 1)
        )
        nearest = table.select(["asin", "price"]).take(
            pa.array(max_tags - 1, mask=max_tags == 0)
        )
        result_cols = (
            np.bincount(group_starts)[group_starts] - 1,
            price_starts - group_starts,
            dominated_counts,
            *nearest.columns,
        )
        return pa.table([*table.columns, *result_cols], schema.names)

    count_cols = dict.fromkeys(["others", "cheaper", "lesser"], lit(None).cast("long"))
    nearest_cols = {
        f"nearest_{name}": when(lit(False), col(name)) for name in ("asin", "price")
    }
    schema = binned.drop("bin").withColumns(count_cols | nearest_cols).schema
    return binned.groupBy("bin").applyInArrow(compute_bin_standings, schema)


def _standings_on_grid(offers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute standings on the grid, merging offers tied on price and rank into one point."""
    points = offers.groupBy(*keys, *_POINT).agg(count("*"), F.min("asin"))
    dominated_counts = count_dominated(
        points.toDF(*keys, *_POINT, "count", "first"), keys, _POINT, "count"
    )
    price_counts = cumulative_counts(offers.groupBy(*keys, "price").count(), keys)

    joined = materialize(
        salted_join(offers, dominated_counts.drop("count"), [*keys, *_POINT])
    )
    return salted_join(joined, price_counts, [*keys, "price"]).select(
        *offers.columns,
        (col("points") - 1).alias("others"),
        (col("reached") - col("count")).alias("cheaper"),
        "lesser",
        col("nearest.first").alias("nearest_asin"),
        col("nearest.price").alias("nearest_price"),
    )


def standings(offers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare each ``asin`` by ``price`` and ``rank`` with the other ``offers`` sharing its key.

    Counts all ``others``, those that are ``cheaper``, and those that are both cheaper and better
    ranked (``lesser``). The most expensive of the latter gives ``nearest_asin`` and
    ``nearest_price``, with ties broken by best rank and then smallest id. Rows with a null key are
    dropped. ``offers`` should be materialized.
    """
    num_bins = max(1, math.ceil(row_count(offers) / MEAN_BIN_ROWS))
    bin_id = pmod(xxhash64(*keys), lit(num_bins)).alias("bin")
    binned = offers.dropna(subset=list(keys)).select(*keys, "asin", *_POINT, bin_id)
    oversized_bins = materialize(
        binned.groupBy("bin").count().filter(col("count") > MAX_BIN_ROWS)
    )
    if not row_count(oversized_bins):
        return _standings_in_bins(binned, keys)

    flagged = lookup_join(
        binned, oversized_bins, row_count(oversized_bins), ["bin"], "left"
    )
    regular_offers = flagged.filter(col("count").isNull()).select(binned.columns)
    skewed_offers = materialize(flagged.dropna(subset="count").drop("bin", "count"))
    return _standings_in_bins(regular_offers, keys).unionByName(
        _standings_on_grid(skewed_offers, keys)
    )
