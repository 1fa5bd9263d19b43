"""Pack many small records into a few rows for shuffling.

A record is a row of 64-bit integers whose first value is a hash. Each task sorts its records in
batches and serializes those in the same hash *range* into one binary value, a *pack*. Spark then
groups the packs by range, which co-locates equal hashes without shuffling one row per record.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from shelftrace.llm.arrays import to_binary_array, get_binary_buffers, changes
from shelftrace.session import get_shuffle_partitions

SCHEMA = "range long, records binary"

STEP_RECORDS = 2**19

# A hash with more records than this in one batch is a hot key. To avoid skew, its records must not
# all be sent to its own range.
HOT_RECORDS = 64


def estimate_range_count(spark: SparkSession, records: float) -> int:
    """Return a range count that gives each range at most about one batch of ``records``."""
    return max(math.ceil(records / STEP_RECORDS), 4 * get_shuffle_partitions(spark))


def rebatch_records(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    pending = []
    for records in filter(len, chunks):
        pending.append(records)
        if sum(map(len, pending)) >= STEP_RECORDS:
            batch, pending = np.concatenate(pending), []
            yield batch
    if pending:
        yield np.concatenate(pending)


def by_hash(records: np.ndarray) -> np.ndarray:
    return records.take(np.argsort(records[:, 0]), axis=0)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal ``values``."""
    return np.flatnonzero(np.append(changes(values), True))


def count_records_per_hash(ordered: np.ndarray) -> np.ndarray:
    """Return, for each record in hash-sorted ``ordered``, the number of records with its hash."""
    run_lengths = np.diff(run_offsets(ordered[:, 0]))
    return np.repeat(run_lengths, run_lengths)


def _pack_records(records: np.ndarray, range_ids: np.ndarray) -> list:
    offsets = run_offsets(range_ids)
    return [
        range_ids[offsets[:-1]],
        to_binary_array(records.ravel(), offsets * records.shape[1]),
    ]


def pack_by_hash_range(ordered: np.ndarray, num_ranges: int) -> list:
    """Pack hash-sorted records by hash range, returning the columns of :data:`SCHEMA`."""
    return _pack_records(ordered, (ordered[:, 0] >> 32) * num_ranges >> 32)


def pack_by_checksum(records: np.ndarray, num_ranges: int) -> list:
    """Pack records that need not be co-located by hash into one range, chosen by their checksum."""
    return _pack_records(
        records, np.full(len(records), (int(records.sum()) >> 32) * num_ranges >> 32)
    )


def unpack_records(packs: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    values, _ = get_binary_buffers(
        packs if isinstance(packs, pa.Array) else packs.combine_chunks()
    )
    return values.view(np.int64).reshape(-1, width)
