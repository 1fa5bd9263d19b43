"""Graph algorithms implemented as iterative joins.

Edges have the columns ``source`` and ``target``. The ``scope`` columns identify independent graphs.
Each iteration is materialized to shared storage, which truncates the lineage and limits the cost of
a lost executor to one iteration. Neighbours are only aggregated or joined, never collected into
lists, and joins are salted to handle high-degree nodes.
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from shelftrace.operators.relational import salted_join
from shelftrace.storage import discard, materialize, row_count


def shortest_paths(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the shortest ``distance`` from each ``source`` to every other reachable ``target``.

    Any prefix of a shortest path is itself a shortest path, so each iteration extends the longest
    known paths by all known paths. This doubles the search depth and also terminates on cycles.
    """
    path_keys = [*scope, "source", "target"]
    not_loop = col("source") != col("target")
    paths = materialize(
        edges.select(*path_keys, lit(1).alias("distance")).filter(not_loop).distinct()
    )
    frontier, depth = paths, 1
    while not frontier.isEmpty():
        prefixes = frontier.select(*scope, "source", col("target").alias("via"))
        new_paths = materialize(
            salted_join(
                prefixes, paths.withColumnRenamed("source", "via"), [*scope, "via"]
            )
            .filter(not_loop)
            .groupBy(path_keys)
            .agg((F.min("distance") + depth).alias("distance"))
            .join(paths, path_keys, "left_anti")
        )
        paths = paths.unionByName(new_paths)
        depth = 2 * depth
        frontier = new_paths.filter(col("distance") == depth)
    return paths


def _is_star_forest(edges: DataFrame, scope: Sequence[str]) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        *scope, posexplode(array("source", "target")).alias("end", "node")
    )
    degrees = endpoints.groupBy(*scope, "node").agg(
        F.min("end").alias("end"), count("*").alias("edges")
    )
    return degrees.filter((col("end") == 0) & (col("edges") > 1)).isEmpty()


def _min_targets(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return edges.groupBy(*scope, "source").agg(F.min("target").alias("least"))


def _large_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_targets = _min_targets(edges, scope).withColumnRenamed("source", "target")
    return salted_join(edges, min_targets, [*scope, "target"], "left").select(
        *scope, "source", coalesce("least", "target").alias("target")
    )


def _small_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_source = when(col("target") == col("least"), col("source")).otherwise(
        col("target")
    )
    return salted_join(edges, _min_targets(edges, scope), [*scope, "source"]).select(
        *scope, new_source.alias("source"), col("least").alias("target")
    )


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Map each node (``source``) to the minimum node of its component (``target``).

    The minimum nodes have no row of their own. Uses the alternating star algorithm of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014), which converges in few iterations
    even on long chains and never increases the number of edges.
    """
    ordered_endpoints = [greatest("source", "target"), least("source", "target")]
    edges = edges.filter(col("source") != col("target")).select(
        *scope, *ordered_endpoints
    )
    edges = materialize(edges.toDF(*scope, "source", "target").distinct())
    steps = cycle([_small_star, _large_star])
    while row_count(edges) > 1 and not _is_star_forest(edges, scope):
        previous_edges = edges
        edges = materialize(next(steps)(edges, scope).distinct())
        discard(previous_edges)
    return edges
