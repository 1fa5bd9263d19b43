"""Locality-sensitive hashing (LSH): split signatures into bands and group colliding texts.

Texts whose signatures match in a band share a *bucket*. A cluster of near-duplicates fills a few
large buckets and many small ones, so buckets are merged into *candidate groups*, in which each text
appears roughly once. :mod:`shelftrace.llm.linking` then finds the similar texts within each group.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    collect_set,
    explode,
    length,
    lit,
    struct,
)

from shelftrace.llm.arrays import get_binary_buffers, changes, mix64
from shelftrace.llm.corpus import map_batches
from shelftrace.operators.relational import salted_join, union_all
from shelftrace.session import get_shuffle_partitions
from shelftrace.storage import materialize, materialize_steps, row_count

THRESHOLD = 0.8

_MEMBERSHIPS_PER_BATCH = 2**20


@dataclass(frozen=True)
class Bands:
    """LSH parameters that split a signature into ``count`` bands of ``rows`` values each."""

    count: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_values: int) -> "Bands":
        """Choose the longest bands that achieve ``recall`` for pairs at similarity ``threshold``.

        Recall is higher for more similar pairs, and longer bands produce fewer false positives.
        """
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        for rows in range(max_values, 0, -1):
            band_match_prob = min(threshold**rows, recall)
            if band_match_prob * (max_values // rows) >= recall:
                count = math.ceil(math.log1p(-recall) / math.log1p(-band_match_prob))
                if count * rows <= max_values:
                    return cls(count, rows)
        raise ValueError(
            f"{max_values} values cannot reach a recall of {recall} at {threshold}"
        )

    @property
    def values(self) -> int:
        return self.count * self.rows

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.count

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature, together with its band index, to a bucket id."""
        position_hashes = mix64(signatures ^ mix64(np.arange(self.values)))
        return position_hashes.reshape(len(signatures), self.count, self.rows).sum(
            axis=2
        )


def _iter_memberships(
    batches: Iterator[pa.RecordBatch], part: int, parts: int
) -> Iterator[np.ndarray]:
    """Yield batches of ``[buckets, items]`` arrays for the buckets in hash partition ``part``."""
    pending = []
    for batch in batches:
        buckets, offsets = get_binary_buffers(batch["buckets"])
        buckets = buckets.view(np.int64)
        items = np.repeat(batch["item"].to_numpy(), np.diff(offsets) >> 3)
        part_indices = np.flatnonzero((buckets & 0xFFFF) * parts >> 16 == part)
        pending.append([buckets[part_indices], items[part_indices]])
        if sum(len(items) for _, items in pending) >= _MEMBERSHIPS_PER_BATCH:
            yield np.hstack(pending)
            pending = []
    if pending:
        yield np.hstack(pending)


def _sort_and_deduplicate(memberships: np.ndarray) -> np.ndarray:
    """Sort memberships by bucket and drop adjacent duplicates."""
    ordered = memberships.take(np.argsort(memberships[0]), axis=1)
    return ordered.compress(changes(ordered[0]) | changes(ordered[1]), axis=1)


def _partition_memberships(
    part: int, parts: int, ranges: int, batches: Iterator
) -> Iterator[list]:
    """Range-partition memberships by bucket and pack them into binary values.

    Two members are enough to prove a collision. Additional members need no check and can go to any
    range, which prevents a hot bucket from skewing its own partition.
    """
    for ordered in map(_sort_and_deduplicate, _iter_memberships(batches, part, parts)):
        same_as_prev = ~changes(ordered[0])
        is_proven = same_as_prev & np.roll(same_as_prev, 1)
        proven, unproven = (
            ordered.compress(mask, axis=1) for mask in (is_proven, ~is_proven)
        )
        range_ids = (unproven[0] >> 32) * ranges >> 32
        starts = np.flatnonzero(changes(range_ids))
        packs = [
            pack.tobytes() for pack in np.split(np.stack(unproven, axis=1), starts)[1:]
        ]
        yield [range_ids[starts], packs, [b""] * len(packs)]
        yield [[(int(proven.sum()) >> 32) * ranges >> 32], [b""], [proven.T.tobytes()]]


def _merge_membership_packs(packs: pa.Table) -> pa.Table:
    def unpack(column: str) -> np.ndarray:
        values, _ = get_binary_buffers(packs[column].combine_chunks())
        return np.stack([values.view(np.int64)[offset::2] for offset in (0, 1)])

    ordered = _sort_and_deduplicate(unpack("unproven"))
    same_as_prev = ~changes(ordered[0])
    collisions = ordered.compress(same_as_prev | np.roll(same_as_prev, -1), axis=1)
    return pa.table(list(np.hstack([collisions, unpack("proven")])), ["bucket", "item"])


def _find_bucket_collisions(
    sketches: DataFrame, bands: Bands, passes: int
) -> Iterator[DataFrame]:
    """Yield, for each pass, the ``(bucket, item)`` rows of buckets with more than one item.

    Collisions are rare, so memberships are shuffled in packed form and only collisions become rows.
    """
    num_batches = row_count(sketches) * bands.count / passes / _MEMBERSHIPS_PER_BATCH
    num_ranges = max(
        math.ceil(num_batches), 4 * get_shuffle_partitions(sketches.sparkSession)
    )
    banded = sketches.select("item", "buckets").filter(length("buckets") > 0)
    for part in range(passes):
        partitioner = partial(_partition_memberships, part, passes, num_ranges)
        packs = map_batches(
            banded, partitioner, "range long, unproven binary, proven binary"
        )
        yield materialize(
            packs.groupBy("range").applyInArrow(
                _merge_membership_packs, "bucket long, item long"
            )
        )


def _group_buckets_by_item(members: DataFrame) -> DataFrame:
    """Collect the ``buckets`` of each ``item``, along with their sizes."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    bucket_set = collect_set(struct("size", "bucket")).alias("buckets")
    return materialize(
        salted_join(members, sizes, ["bucket"]).groupBy("item").agg(bucket_set)
    )


def assign_bucket_centres(collisions: DataFrame) -> DataFrame:
    """Map materialized ``(bucket, item)`` collisions to ``(centre, item)`` rows.

    Each bucket is assigned a host: the largest bucket containing any of its members. Its centre is
    the host's member with the most collisions, since that item is the most similar to the others.
    """
    collision_count = aggregate(
        "buckets.size", lit(0).cast("long"), lambda acc, size: acc + size
    )
    items = _group_buckets_by_item(collisions).withColumns(
        {"home": array_max("buckets"), "pull": collision_count}
    )
    members = items.select(
        explode("buckets.bucket").alias("bucket"), "item", "home", "pull"
    )
    host = F.max("home")["bucket"].alias("host")
    centre = F.max(struct("pull", "item"))["item"].alias("centre")
    buckets = materialize(members.groupBy("bucket").agg(host, centre))
    hosts = buckets.select(col("bucket").alias("host"), "centre")
    centres = salted_join(buckets.drop("centre"), hosts, ["host"]).drop("host")
    assignments = salted_join(members.select("bucket", "item"), centres, ["bucket"])
    return assignments.select("centre", "item").distinct()


def build_candidate_groups(
    sketches: DataFrame, bands: Bands, passes: int = 1
) -> DataFrame:
    """Return ``(centre, item)`` rows such that any two items in the same bucket share a centre.

    ``sketches`` has an ``item`` id and its ``buckets`` (eight bytes each), and may have duplicates.
    Buckets are processed in ``passes`` hash partitions, one at a time, to reduce peak disk usage.
    """

    def build_groups() -> DataFrame:
        return assign_bucket_centres(
            union_all(_find_bucket_collisions(sketches, bands, passes))
        )

    return materialize_steps(sketches.sparkSession, build_groups)
