"""NumPy utilities for hashing and for ragged arrays stored as flat values with offsets."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixer. Seeds give unrelated hashes."""
    mixed = values.astype(np.uint64) + np.uint64((seed + 1) * int(GOLDEN_GAMMA) % 2**64)
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a window from size 1 to ``width``, at most doubling per step."""
    return [min(2**step, width - 2**step) for step in range((width - 1).bit_length())]


def compute_rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values."""
    hashes = values.astype(np.uint64)
    for level, shift in enumerate(doubling_steps(width), 1):
        left = hashes[:-shift] + np.uint64(level)
        left *= _MIX_1
        left ^= left >> np.uint64(32)
        left += hashes[shift:]
        hashes = left
    hashes *= _MIX_2
    return hashes


class SpanHashes:
    """Polynomial hashes for any span of ``values``, computed as rescaled prefix sum differences."""

    def __init__(self, values: np.ndarray):
        powers, self._inverses = (
            np.cumprod(np.full(len(values), base, np.uint64))
            for base in (_MIX_2, pow(int(_MIX_2), -1, 2**64))
        )
        self._sums = np.append(np.uint64(0), np.cumsum(values * powers))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum hash in each window of size ``width``, leftmost on ties.

    Only the upper 32 bits of each hash are compared; the lower 32 are reused to hold its index.
    """
    index_mask = np.uint64(2**32 - 1)
    minima = (values & ~index_mask) | np.arange(len(values), dtype=np.uint64)
    for shift in doubling_steps(width):
        minima = np.minimum(minima[:-shift], minima[shift:])
    return (minima & index_mask).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def deduplicate_segments(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate ``hashes`` within each segment and return them with updated ``offsets``."""
    sizes = np.diff(offsets)
    row_bits = np.uint64(len(offsets).bit_length())
    row_ids = np.repeat(np.arange(len(sizes)), sizes)
    # A fast sort of packed integer keys finds the few rows that need an exact duplicate check.
    packed = np.sort(row_ids.view(np.uint64) << (64 - row_bits) | hashes >> row_bits)
    candidate_rows = np.unique(packed[~changes(packed)] >> (64 - row_bits)).view(
        np.int64
    )
    indices = concat_ranges(offsets[candidate_rows], sizes[candidate_rows])
    indices = indices[np.lexsort([hashes[indices], row_ids[indices]])]
    duplicate_indices = indices[~(changes(hashes[indices]) | changes(row_ids[indices]))]
    duplicate_counts = np.bincount(row_ids[duplicate_indices], minlength=len(sizes))
    return np.delete(hashes, duplicate_indices), lengths_to_offsets(
        sizes - duplicate_counts
    )


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array with no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one entry per segment. ``offsets`` count elements, not bytes."""
    buffers = [
        (offsets * values.itemsize).astype(np.int64),
        np.ascontiguousarray(values),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def to_hash_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build one ``array<bigint>`` of hashes for each segment delimited by ``offsets``."""
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), values.ravel().view(np.int64)
    )
