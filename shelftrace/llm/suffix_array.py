"""Suffix array construction by induced sorting (SA-IS) and permuted LCP arrays.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009),
and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). A suffix is
*S-type* if it is smaller than the next suffix and *L-type* if it is larger. An *LMS* (leftmost
S-type) suffix directly follows an L-type suffix. The end of the text sorts before every symbol.
"""

import numpy as np

from shelftrace.llm.arrays import changes, lengths_to_offsets, concat_ranges

_EMPTY = -1

# Below this many entries, a loop is faster than a series of NumPy calls.
_SHORT_RUN_LENGTH = 24


def _is_s_type(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. All suffixes in a run of equal symbols share a type."""
    run_starts = np.flatnonzero(changes(symbols))
    run_symbols = symbols[run_starts]
    return np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], False),
        np.diff(run_starts, append=len(symbols)),
    )


def _enqueue(
    queue: np.ndarray, next_free: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> None:
    """Append ``suffixes`` to the buckets given by ``keys``, preserving their order."""
    indices = np.arange(len(keys))
    packed = (keys.astype(np.int64) << 32) | indices
    packed.sort()
    keys = packed >> 32
    positions = (
        next_free[keys] + indices - np.maximum.accumulate(indices * changes(keys))
    )
    queue[positions] = suffixes[packed & 0xFFFFFFFF]
    np.add.at(next_free, keys, 1)


def _run_induction_pass(
    keys: np.ndarray, induce_mask: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Induce the suffixes in ``induce_mask`` from the sorted ``seeds`` and return both in order.

    The queue is scanned left to right, and each suffix appends its predecessor to that suffix's
    bucket. All entries before the first empty slot are final, so they are processed as one batch.
    """
    alphabet_size = int(keys.max()) + 1
    seed_keys = keys[seeds]
    induced_counts = np.bincount(keys[induce_mask], minlength=alphabet_size)
    next_free = lengths_to_offsets(
        induced_counts + np.bincount(seed_keys, minlength=alphabet_size)
    )
    size = int(next_free[-1])
    queue = np.full(size + 1, _EMPTY, np.int32)
    _enqueue(queue, next_free[:-1] + induced_counts, seeds, seed_keys)
    if induce_mask[-1]:
        # The empty suffix sorts first and induces the last suffix of the text.
        _enqueue(queue, next_free, np.array([len(keys) - 1]), keys[-1:])

    predecessor_buckets = np.full(
        len(keys), _EMPTY, np.int16 if alphabet_size < 2**15 else np.int32
    )
    np.copyto(predecessor_buckets[1:], keys[:-1], where=induce_mask[:-1])
    queue_view, buckets_view, next_free_view = map(
        memoryview, (queue, predecessor_buckets, next_free)
    )
    position, batch_size = 0, size
    while position < size:
        lookahead = queue[position : position + 2 * batch_size + 1024]
        batch_size = int(lookahead.argmin())
        batch_size = batch_size if lookahead[batch_size] == _EMPTY else len(lookahead)
        if batch_size >= _SHORT_RUN_LENGTH:
            batch_buckets = predecessor_buckets.take(lookahead[:batch_size])
            inducing = np.flatnonzero(batch_buckets != _EMPTY)
            _enqueue(queue, next_free, lookahead[inducing] - 1, batch_buckets[inducing])
        else:
            batch_size = min(4 * _SHORT_RUN_LENGTH, size - position)
            for suffix in queue_view[position : position + batch_size]:
                if (bucket := buckets_view[suffix]) != _EMPTY:
                    queue_view[next_free_view[bucket]] = suffix - 1
                    next_free_view[bucket] += 1
        position += batch_size
    return queue[:size]


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the L-type suffixes from the LMS suffixes, then all S-type suffixes from those."""
    ascending = _run_induction_pass(symbols, ~is_s_type, lms_positions)
    l_suffixes = ascending[~is_s_type.take(ascending)]
    return _run_induction_pass(symbols.max() - symbols, is_s_type, l_suffixes[::-1])[
        ::-1
    ]


def _name_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Name each LMS substring by its dense rank, given their sorted ``order``."""
    # The last substring includes the end of the text, so it is always unique.
    lengths = np.append(np.diff(lms_positions) + 1, 0)[order]
    starts = lms_positions[order]
    is_new = changes(lengths)
    same_length = np.flatnonzero(~is_new)
    if len(same_length):
        current = concat_ranges(starts[same_length], lengths[same_length])
        previous = current + np.repeat(
            starts[same_length - 1] - starts[same_length], lengths[same_length]
        )
        differs = symbols[current] != symbols[previous]
        is_new[same_length] = np.logical_or.reduceat(
            differs, lengths_to_offsets(lengths[same_length])[:-1]
        )
    names = np.empty(len(order), np.int32)
    names[order] = np.cumsum(is_new) - 1
    return names


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of ``symbols``, which must hold fewer than 2**31 non-negative values."""
    if len(symbols) < 2:
        return np.arange(len(symbols), dtype=np.int32)
    is_s_type = _is_s_type(symbols)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    partially_sorted = _induced_sort(symbols, is_s_type, lms_positions)
    if len(lms_positions) < 2:
        return partially_sorted
    lms_indices = np.full(len(symbols), _EMPTY, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    order = lms_indices.take(partially_sorted)
    order = order[order != _EMPTY]
    names = _name_lms_substrings(symbols, lms_positions, order)
    if names.max() + 1 < len(names):
        order = build_suffix_array(names)
    return _induced_sort(symbols, is_s_type, lms_positions[order])


def _compute_lcp_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each ``left``/``right`` suffix pair, comparing 8 bytes at a time."""
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    while len(active):
        matched = lengths[active]
        difference = words[left[active] + matched] ^ words[right[active] + matched]
        # Count trailing zero bits to get the number of matching bytes.
        matched += np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
        lengths[active] = matched
        active = active[(difference == 0) & (matched < max_lengths[active])]
    return np.minimum(lengths, max_lengths)


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each byte position, the LCP length of its suffix and the one sorted before it.

    When a match is just the previous match shifted by one byte, its length decreases by one. Only
    the remaining (irreducible) positions are compared directly.
    """
    predecessors = np.empty(len(data), np.int64)
    predecessors[suffix_array] = np.append(len(data), suffix_array[:-1])[: len(data)]
    positions = np.arange(len(data))
    is_irreducible = changes(predecessors - positions)
    is_irreducible[1:] |= (data != data.take(predecessors, mode="clip"))[:-1]
    irreducible = np.flatnonzero(is_irreducible)
    match_ends = np.zeros(len(data), np.int64)
    match_ends[irreducible] = irreducible + _compute_lcp_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - positions
