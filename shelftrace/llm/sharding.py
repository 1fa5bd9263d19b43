"""Permute rows uniformly at random into exact-size shards with a single shuffle.

First, the number of rows each partition sends to each target is sampled as a matrix with fixed
margins, following the hypergeometric distribution of a random permutation. Each partition then
permutes its rows and distributes them according to its row of the matrix, and each target permutes
the rows it receives. See Gustedt, "Randomized Permutations in a Coarse Grained Parallel
Environment" (2003).

A target is a slice of a shard, so the work per task does not grow with the shard size.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    get,
    lit,
    rand,
    row_number,
    xxhash64,
)

from shelftrace.functions.columns import long_array
from shelftrace.llm.arrays import lengths_to_offsets
from shelftrace.operators.numbering import partition_ranks
from shelftrace.session import get_shuffle_partitions

# Targets are hash-partitioned across tasks. Using several per task reduces skew.
_TARGETS_PER_TASK = 4


def draw_without_replacement(
    rng: np.random.Generator, counts: np.ndarray, size: int
) -> np.ndarray:
    """Sample ``size`` items from the per-category ``counts`` and return the number drawn from each.

    Items are independently added or removed until the sample has the requested size. Every step
    treats all items equally, so the distribution is exactly hypergeometric. NumPy's own sampler is
    limited to 10**9 items.
    """
    drawn = np.zeros_like(counts)
    while remaining := size - int(drawn.sum()):
        pool = counts - drawn if remaining > 0 else drawn
        drawn += np.sign(remaining) * rng.binomial(pool, abs(remaining) / pool.sum())
    return drawn


def sample_transfer_counts(
    source_sizes: np.ndarray, target_sizes: np.ndarray, source: int, seed: int
) -> np.ndarray:
    """Sample the number of rows that partition ``source`` sends to each target.

    Target capacity is split recursively between the two halves of the sources. Each split has its
    own seed, so tasks can compute consistent matrix rows without materializing the full matrix.
    """
    low = 0
    high = len(source_sizes)
    capacity = target_sizes
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        lower_counts = draw_without_replacement(
            rng, capacity, int(source_sizes[low:middle].sum())
        )
        if source < middle:
            high, capacity = middle, lower_counts
        else:
            low, capacity = middle, capacity - lower_counts
    return capacity


def _split_evenly(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)


def _assign_target(
    source_sizes: np.ndarray, target_sizes: np.ndarray, seed: int
) -> Column:
    """Return a column that maps each row's ``part`` and ``rank`` to its target."""

    @arrow_udf("int")
    def lookup_targets(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_bounds = lru_cache(2)(
            lambda part: np.cumsum(
                sample_transfer_counts(source_sizes, target_sizes, part, seed)
            )
        )
        for columns in batches:
            parts, ranks = (column.to_numpy() for column in columns)
            targets = np.zeros(len(parts), np.int32)
            for part in np.unique(parts).tolist():
                targets[parts == part] = np.searchsorted(
                    get_bounds(part), ranks[parts == part], "right"
                )
            yield pa.array(targets)

    return lookup_targets("part", "rank")


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a random ``shard`` and a ``slot`` within it, both contiguous and zero-based.

    Shard sizes differ by at most one row; with too few rows the last shards stay empty. Assignment
    ignores column values, so nulls, long texts and duplicates are treated like any other row. The
    result is deterministic for a given seed and input partitioning.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    ranked, partition_sizes = partition_ranks(df, [rand(seed)])
    targets_per_shard = -(
        -_TARGETS_PER_TASK * get_shuffle_partitions(df.sparkSession) // num_shards
    )
    target_sizes = [
        _split_evenly(size, targets_per_shard)
        for size in _split_evenly(sum(partition_sizes), num_shards)
    ]
    slot_offsets = np.concatenate(
        [lengths_to_offsets(sizes)[:-1] for sizes in target_sizes]
    )

    assigned = ranked.withColumn(
        "target",
        _assign_target(np.array(partition_sizes), np.concatenate(target_sizes), seed),
    )
    window = Window.partitionBy("target").orderBy(
        xxhash64(lit(seed), "part", "rank"), "part"
    )
    slot = (
        get(long_array(slot_offsets.tolist()), "target") + row_number().over(window) - 1
    )
    shard = floor(col("target") / targets_per_shard).cast("int")
    column_names = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    columns = [col("row")[name].alias(name) for name in column_names]
    return assigned.select(*columns, shard.alias("shard"), slot.alias("slot"))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write Parquet to a new ``folder``, partitioned by shard, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
