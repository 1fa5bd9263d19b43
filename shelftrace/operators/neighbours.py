"""Approximate nearest neighbour search using an inverted file (IVF) index.

Sampled vectors serve as centres that partition the space into cells. Each vector is assigned to its
nearest cell and probes a few nearby cells. Distances are exact; only neighbours in unprobed cells
can be missed. Large cells are split into tiles of bounded size, all of which are searched.
"""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    xxhash64,
)

from shelftrace.operators.relational import (
    broadcast_if_small,
    salted_join,
    top_n_per_key,
)
from shelftrace.storage import materialize

MIN_CELL_SIZE = 256
MAX_CELLS = 30_000
TILE_SIZE = 20_000

# Limit on the total number of centres across all scopes, since they are broadcast together.
MAX_CENTRES = 200_000

# Maximum number of distances computed per block (16 MB).
_BLOCK_SIZE = 2_000_000


def _nearest_indices(queries: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each query's ``k`` nearest candidates, nearest first."""
    k = min(k, len(candidates))
    half_sq_norms = (candidates**2).sum(axis=1) / 2
    batch_size = max(1, _BLOCK_SIZE // len(candidates))
    results = []
    for start in range(0, len(queries), batch_size):
        scores = half_sq_norms - queries[start : start + batch_size] @ candidates.T
        top_k = np.argpartition(scores, k - 1, axis=1)[:, :k]
        order = np.take_along_axis(scores, top_k, axis=1).argsort(axis=1)
        results.append(np.take_along_axis(top_k, order, axis=1))
    return np.concatenate(results)


def num_cells_to_probe(num_cells: int, k: int) -> int:
    """Return a probe count that grows slowly with ``num_cells`` to keep recall at about 95%."""
    return max(k + 1, math.ceil(3.5 * num_cells ** (1 / 3)))


def _sample_centres(vectors: DataFrame, max_cells: int) -> dict[str, np.ndarray]:
    """Sample about ``2 * sqrt(n)`` of each scope's n vectors as cell centres.

    Each scope gets at least one centre and at most about ``max_cells``.
    """
    vectors = vectors.withColumn("draw", pmod(xxhash64("id"), lit(2**40)) / 2**40)
    scope_size = count("*")
    rate = least(lit(1 / MIN_CELL_SIZE), 2 / sqrt(scope_size), max_cells / scope_size)
    rates = vectors.groupBy("scope").agg(greatest(rate, F.min("draw")).alias("rate"))
    sample = vectors.join(broadcast_if_small(rates), "scope").where(
        col("draw") <= col("rate")
    )
    sampled_rows = sample.select("scope", "vector").limit(MAX_CENTRES + 1).collect()
    if len(sampled_rows) > MAX_CENTRES:
        raise ValueError(
            f"over {MAX_CENTRES} cells in all; lower max_cells or search fewer scopes"
        )
    centres = defaultdict(list)
    for scope, vector in sorted(sampled_rows):
        centres[scope].append(vector)
    return {scope: np.array(scope_centres) for scope, scope_centres in centres.items()}


def _assign_cells(
    vectors: DataFrame, centres: dict[str, np.ndarray], k: int
) -> DataFrame:
    """Add a ``cells`` column listing the cells each vector probes, starting with its own."""
    broadcast_centres = vectors.sparkSession.sparkContext.broadcast(centres)

    @pandas_udf("array<int>")
    def find_nearest_cells(scopes: pd.Series, points: pd.Series) -> pd.Series:
        cells = []
        for scope, scope_points in points.groupby(scopes):
            queries = np.stack(scope_points.to_numpy())
            candidates = broadcast_centres.value[scope]
            cell_ids = _nearest_indices(
                queries, candidates, num_cells_to_probe(len(candidates), k)
            )
            cells.append(pd.Series(list(cell_ids.astype(np.int32)), scope_points.index))
        return pd.concat(cells).sort_index()

    return vectors.withColumn("cells", find_nearest_cells("scope", "vector"))


def _build_tiles(assigned: DataFrame, tile_size: int) -> DataFrame:
    """Split each cell into a grid of tiles, with every query-candidate pair in exactly one tile."""
    probes = assigned.select("*", posexplode("cells").alias("choice", "cell")).drop(
        "cells"
    )
    is_own_cell = col("choice") == 0
    grids = probes.groupBy("scope", "cell").agg(
        ceil(count("*") / tile_size).alias("rows"),
        ceil(count_if(is_own_cell) / tile_size).alias("columns"),
    )
    grids = broadcast_if_small(grids.where(col("columns") > 0), MAX_CENTRES)
    probes = probes.join(grids, ["scope", "cell"])

    def hash_to_bucket(size_column: str) -> Column:
        return pmod(F.hash("ids"), size_column)

    def explode_buckets(size_column: str) -> Column:
        return explode(sequence(lit(0), col(size_column) - 1))

    def assign_tiles(
        df: DataFrame, is_query: bool, row: Column, column: Column
    ) -> DataFrame:
        tile_fields = [
            lit(is_query).alias("searching"),
            row.alias("row"),
            column.alias("column"),
        ]
        return df.select("scope", "cell", "ids", "vector", *tile_fields)

    queries = assign_tiles(
        probes, True, hash_to_bucket("rows"), explode_buckets("columns")
    )
    candidates = assign_tiles(
        probes.where(is_own_cell),
        False,
        explode_buckets("rows"),
        hash_to_bucket("columns"),
    )
    return queries.unionByName(candidates)


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    is_query = tile["searching"].to_numpy()
    points = tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    query_idx = np.flatnonzero(is_query)
    candidate_idx = np.flatnonzero(~is_query)
    if len(query_idx) and len(candidate_idx):
        nearest = _nearest_indices(points[query_idx], points[candidate_idx], k)
        query_idx = query_idx.repeat(nearest.shape[1])
        candidate_idx = candidate_idx[nearest.ravel()]
    else:
        query_idx = query_idx[:0]
        candidate_idx = candidate_idx[:0]
    return (
        tile.select(["scope", "ids"])
        .take(query_idx)
        .append_column("neighbours", tile["ids"].take(candidate_idx))
        .append_column(
            "distance",
            pa.array(np.linalg.norm(points[query_idx] - points[candidate_idx], axis=1)),
        )
    )


def nearest_neighbours(
    vectors: DataFrame, k: int, tile_size: int = TILE_SIZE, max_cells: int = MAX_CELLS
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each ``id`` by ``vector``, within its ``scope``.

    Returns ``scope``, ``id``, ``place``, ``neighbour`` and the Euclidean ``distance``. Self-matches
    are excluded.

    The approximate ``max_cells`` limit applies to each scope independently.
    """
    vectors = materialize(vectors)
    # Deduplicate vectors so that each is searched once, however many ids share it. Keeping k + 1
    # ids per vector is enough to fill a result after the self-match is removed.
    distinct_vectors = materialize(
        top_n_per_key(vectors, ["scope", "vector"], ["id"], k + 1)
        .groupBy("scope", "vector")
        .agg(F.min("id").alias("id"), sort_array(collect_list("id")).alias("ids"))
    )
    centres = _sample_centres(distinct_vectors, max_cells)
    assigned = materialize(_assign_cells(distinct_vectors.drop("id"), centres, k))

    ids_type = distinct_vectors.schema["ids"].dataType.simpleString()
    candidates = (
        _build_tiles(assigned, tile_size)
        .groupBy("scope", "cell", "row", "column")
        .applyInArrow(
            lambda tile: _search_tile(tile, k + 1),
            f"scope string, ids {ids_type}, neighbours {ids_type}, distance double",
        )
        .withColumn("twin", get("ids", 0))
        .select("scope", "twin", "distance", explode("neighbours").alias("neighbour"))
    )
    by_distance = ["distance", "neighbour"]
    nearest = top_n_per_key(candidates, ["scope", "twin"], by_distance, k + 1).drop(
        "place"
    )

    representatives = distinct_vectors.select(
        "scope", "vector", col("id").alias("twin")
    )
    neighbours_by_vector = representatives.join(nearest, ["scope", "twin"])
    neighbours = salted_join(vectors, neighbours_by_vector, ["scope", "vector"]).where(
        "id != neighbour"
    )
    return top_n_per_key(neighbours, ["scope", "id"], by_distance, k).select(
        "scope", "id", "place", "neighbour", "distance"
    )
