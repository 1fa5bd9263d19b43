"""Find LSH bucket collisions between short texts, pruning those that cannot be matches.

A single common shingle is often enough to put two short texts in the same bucket, and the fraction
of affected texts grows with the corpus. Each bucket membership therefore carries a *parity sketch*
of the text's shingles. Two sketches give a lower bound on the number of differing shingles, and a
member too dissimilar to all others in its bucket is dropped. Every colliding pair that meets the
threshold is preserved.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelftrace.llm import packs
from shelftrace.llm.arrays import changes, mix64
from shelftrace.llm.banding import Bands
from shelftrace.llm.corpus import map_batches
from shelftrace.operators.relational import union_all
from shelftrace.storage import materialize

# For short texts, bucket data is larger than the text itself. Multiple passes limit peak disk usage.
_PASSES = 3

# Buckets above this size skip pairwise comparison and keep all their members.
_MAX_SCREENED = 2048

_SIZE_BITS = 8
_ANY_SIZE = 2**_SIZE_BITS - 1
_ROUNDING = 1e-6

_BUCKET, _ITEM, _OUTLINE = _FIELDS = range(3)


def compute_parity_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a parity sketch for each set of ``hashes``.

    The low bits store the set size, and each hash flips one of the remaining bits. A set that
    saturates the size field is treated as potentially similar to any other.
    """
    bit_positions = (mix64(hashes, 2) >> 32) * (64 - _SIZE_BITS) >> 32
    parity = np.bitwise_xor.reduceat(
        np.uint64(2**_SIZE_BITS) << bit_positions, offsets[:-1]
    )
    return parity.view(np.int64) | np.minimum(np.diff(offsets), _ANY_SIZE)


def may_be_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Return whether sets with these sketches could reach a Jaccard similarity of ``threshold``."""
    left_size = left & _ANY_SIZE
    right_size = right & _ANY_SIZE
    hamming_distance = np.bitwise_count((left ^ right).view(np.uint64) >> _SIZE_BITS)
    max_distance = (left_size + right_size) * (
        (1 - threshold) / (1 + threshold) + _ROUNDING
    )
    is_close = (
        np.maximum(hamming_distance, np.abs(left_size - right_size)) <= max_distance
    )
    return is_close | (np.maximum(left_size, right_size) == _ANY_SIZE)


def _unpack_memberships(part: int, bands: Bands, batch: pa.RecordBatch) -> np.ndarray:
    records = packs.unpack_records(batch["banded"], 2 + bands.count)
    buckets = records[:, 2:].ravel()
    selected = np.flatnonzero((buckets & 0xFFFF) * _PASSES >> 16 == part)
    rows = selected // bands.count
    return np.column_stack(
        [buckets[selected], records[:, 0][rows], records[:, 1][rows]]
    )


def _drop_adjacent_duplicates(members: np.ndarray) -> np.ndarray:
    return members.compress(
        np.any([changes(field) for field in members.T], axis=0), axis=0
    )


def _deduplicate_members(members: np.ndarray) -> np.ndarray:
    return _drop_adjacent_duplicates(members[np.lexsort(members.T[::-1])])


def _partition_memberships(
    part: int, bands: Bands, ranges: int, batches: Iterator
) -> Iterator[list]:
    """Partition bucket memberships by hash range, spreading hot buckets across ranges.

    Hot buckets keep all their members. Their own range receives one wildcard member, whose sketch
    matches any other.
    """
    for chunk in packs.rebatch_records(
        map(partial(_unpack_memberships, part, bands), batches)
    ):
        members = packs.by_hash(chunk)
        is_hot = packs.count_records_per_hash(members) > packs.HOT_RECORDS
        yield packs.pack_by_hash_range(members.compress(~is_hot, axis=0), ranges)

        members = _deduplicate_members(members[is_hot])
        is_hot = packs.count_records_per_hash(members) > packs.HOT_RECORDS
        members[is_hot, _OUTLINE] = _ANY_SIZE
        yield packs.pack_by_hash_range(
            members[~is_hot | changes(members[:, _BUCKET])], ranges
        )
        yield packs.pack_by_checksum(members[is_hot], ranges)


def _filter_candidate_members(members: np.ndarray, threshold: float) -> np.ndarray:
    """Return the ``members`` that may be similar to another member of the same bucket."""
    members = _drop_adjacent_duplicates(packs.by_hash(members))
    members = _deduplicate_members(members[packs.count_records_per_hash(members) > 1])
    offsets = packs.run_offsets(members[:, _BUCKET])
    sketches = members[:, _OUTLINE].copy()
    num_following = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(members)) - 1
    )
    is_candidate = packs.count_records_per_hash(members) > _MAX_SCREENED
    active, gap = np.flatnonzero(~is_candidate), 1
    while len(active := active[num_following[active] >= gap]):
        matches = active[
            may_be_similar(sketches[active], sketches[active + gap], threshold)
        ]
        is_candidate[matches] = is_candidate[matches + gap] = True
        gap += 1
    return members[is_candidate]


def find_candidate_collisions(
    sketches: DataFrame, num_texts: int, bands: Bands, threshold: float
) -> DataFrame:
    """Return each ``bucket`` and ``item`` where another item in the bucket may reach ``threshold``.

    The ``banded`` column of ``sketches`` holds ``num_texts`` packed records in total, each with an
    item, its parity sketch and its buckets.
    """

    def filter_group(group: pa.Table) -> pa.Table:
        members = _filter_candidate_members(
            packs.unpack_records(group["records"], len(_FIELDS)), threshold
        )
        return pa.table({"bucket": members[:, _BUCKET], "item": members[:, _ITEM]})

    def run_pass(part: int) -> DataFrame:
        partition_fn = partial(_partition_memberships, part, bands, ranges)
        packed = map_batches(sketches.select("banded"), partition_fn, packs.SCHEMA)
        return materialize(
            packed.groupBy("range").applyInArrow(filter_group, "bucket long, item long")
        )

    ranges = packs.estimate_range_count(
        sketches.sparkSession, num_texts * bands.count / _PASSES
    )
    return union_all(map(run_pass, range(_PASSES)))
