"""Exact deduplication of long byte substrings using sharded suffix arrays.

A *window* is a string of ``min_bytes`` bytes, identified by its start offset. Its *anchor* is its
minimizer: the fixed-length substring with the smallest hash. Identical windows have the same anchor,
so sharding by anchor co-locates all occurrences of a window across the corpus.

1. Count anchor hashes. A window whose anchor occurs once is unique, and its bytes are not shuffled.
2. Split the remaining text into *chunks*: runs of windows that share an anchor. Only the first of
   identical chunks is kept, which collapses any number of duplicates before the shuffle.
3. Re-split the chunks of hot anchors using longer anchors, and finally whole windows.
4. Build a suffix array for each shard of chunks. Suffixes with a common prefix of ``min_bytes``
   bytes are adjacent in it, and the earliest of them is the first occurrence.

Every window that is not a first occurrence is a duplicate. Hashes are only used for routing, so a
collision adds work but cannot change the result.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    inline,
    length,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from shelftrace.functions.columns import let
from shelftrace.llm import arrays
from shelftrace.llm.corpus import (
    wrap_keyed_rows,
    select_keyed_texts,
    map_batches,
    unwrap_with_text,
)
from shelftrace.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from shelftrace.operators.relational import broadcast_if_small, union_all
from shelftrace.session import get_shuffle_partitions
from shelftrace.storage import materialize, materialize_steps

MIN_BYTES = 100
SHARD_BYTES = 2**20

# Anchor lengths as fractions of a window: the first for all text, the rest for re-splitting hot anchors.
_ANCHOR_SHARES = (0.32, 0.84, 1.0)
_WINDOWS_PER_BATCH = 2**16

_KEY_COLUMNS = ["doc_id", "text_hash"]
_LOCATION_SCHEMA = "doc_id long, text_hash long, start int"


class _ChunkBatch(NamedTuple):
    rows: np.ndarray
    positions: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray
    """Whether the anchor occurs more than once within the chunk."""


def _iter_chunk_batches(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> Iterator[_ChunkBatch]:
    """Chunk the texts in ``data``, delimited by ``offsets``, a bounded number of windows at a time."""
    boundaries = np.sort(np.concatenate([offsets, offsets - window + 1]))
    for batch_start in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        hashes = arrays.compute_rolling_hashes(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + window - 1],
            anchor_length,
        )
        anchor_positions = arrays.sliding_argmin(hashes, window - anchor_length + 1)
        anchors = hashes[anchor_positions].view(np.int64)
        is_run_start = arrays.changes(anchors)
        is_run_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [batch_start, batch_start + len(anchor_positions)]
                    )
                )
            ]
            - batch_start
        ] = True
        # Periodic text has long runs with one anchor. Capping their length yields mostly identical chunks.
        run_starts = np.flatnonzero(is_run_start)
        chunk_counts = -(-np.diff(run_starts, append=len(anchor_positions)) // window)
        starts = np.repeat(run_starts, chunk_counts) + window * arrays.concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        ends = np.append(starts[1:], len(anchor_positions))
        rows = np.searchsorted(offsets, batch_start + starts, "right") - 1
        within_text = batch_start + starts + window <= offsets[rows + 1]
        rows = rows[within_text]
        starts = starts[within_text]
        ends = ends[within_text]
        has_repeated_anchor = anchor_positions[starts] != anchor_positions[ends - 1]
        yield _ChunkBatch(
            rows,
            batch_start + starts,
            ends - starts,
            anchors[starts],
            has_repeated_anchor,
        )


def _chunk_regions(
    regions: DataFrame, window: int, anchor_fraction: float, with_bytes: bool
) -> DataFrame:
    """Split ``regions`` into chunks. Each region holds a document's ``bytes`` from offset ``start``."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            data, offsets = arrays.get_binary_buffers(batch["bytes"])
            shifts = batch["start"].to_numpy() - offsets[:-1]
            for chunks in _iter_chunk_batches(
                data, offsets, window, max(1, round(anchor_fraction * window))
            ):
                starts = chunks.positions + shifts[chunks.rows]
                if with_bytes:
                    sizes = chunks.windows + window - 1
                    content = data[arrays.concat_ranges(chunks.positions, sizes)]
                    extra_columns = [
                        arrays.to_binary_array(
                            content, arrays.lengths_to_offsets(sizes)
                        )
                    ]
                else:
                    extra_columns = [starts + chunks.windows, 1 + chunks.recurs]
                keys = [batch[name].take(chunks.rows) for name in _KEY_COLUMNS]
                yield [chunks.anchors, *keys, starts, *extra_columns]

    extra_schema = "bytes binary" if with_bytes else "end int, seen long"
    return map_batches(
        regions, chunk_batches, f"anchor long, {_LOCATION_SCHEMA}, {extra_schema}"
    )


def _range_struct(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _merge_ranges_by_document(ranges: DataFrame) -> DataFrame:
    """Merge each document's adjacent ranges into the sorted array ``new``. Ranges must be disjoint."""
    endpoints = ranges.groupBy(_KEY_COLUMNS).agg(
        collect_list("start").alias("starts"), collect_list("end").alias("ends")
    )
    starts = sort_array(array_except("starts", "ends"))
    ends = sort_array(array_except("ends", "starts"))
    return endpoints.select(
        struct(*_KEY_COLUMNS).alias("key"),
        zip_with(starts, ends, _range_struct).alias("new"),
    )


def _complement_ranges(ranges: Column, limit: Column) -> Column:
    """Return the gaps between 0 and ``limit`` not covered by sorted ``ranges``, which may be null."""
    starts = concat(array(lit(0)), coalesce(ranges["end"], array()))
    ends = concat(coalesce(ranges["start"], array()), array(limit))
    return F.filter(
        zip_with(starts, ends, _range_struct), lambda gap: gap["start"] < gap["end"]
    )


def _find_unique_anchor_windows(texts: DataFrame, window: int) -> DataFrame:
    regions = texts.select("key.*", lit(0).alias("start"), col("text").alias("bytes"))
    chunks = _chunk_regions(regions, window, _ANCHOR_SHARES[0], with_bytes=False)
    # Only single-row groups are kept, so any aggregate recovers that row and no join is needed.
    location_aggs = [
        F.max(name).alias(name) for name in (*_KEY_COLUMNS, "start", "end")
    ]
    anchor_counts = chunks.groupBy("anchor").agg(
        F.sum("seen").alias("seen"), *location_aggs
    )
    return materialize(
        _merge_ranges_by_document(anchor_counts.filter(col("seen") == 1))
    )


def _find_candidate_regions(
    texts: DataFrame, unique_windows: DataFrame, window: int
) -> DataFrame:
    """Extract the bytes of each run of windows that are not known to be unique."""

    def extract_regions(content: Column) -> Column:
        def extract_region(gap: Column) -> Column:
            region_bytes = content.substr(
                gap["start"] + 1, gap["end"] - gap["start"] + window - 1
            )
            return struct(gap["start"].alias("start"), region_bytes.alias("bytes"))

        return transform(
            _complement_ranges(col("new"), length(content) - window + 1), extract_region
        )

    content = col("text").cast("binary")
    return texts.join(unique_windows, "key", "left").select(
        "key.*", inline(let(content, extract_regions))
    )


def _build_distinct_chunks(
    regions: DataFrame, window: int, max_anchor_bytes: int
) -> DataFrame:
    """Return the first occurrence of each chunk of ``regions``, re-splitting until no anchor is hot."""
    finalized_chunks = []
    for anchor_fraction in _ANCHOR_SHARES:
        chunks = materialize(
            _chunk_regions(regions, window, anchor_fraction, with_bytes=True)
            .groupBy("anchor", "bytes")
            .agg(F.min(struct(*_KEY_COLUMNS, "start")).alias("first"))
            .select("anchor", "first.*", "bytes")
        )
        bytes_per_anchor = chunks.groupBy("anchor").agg(
            F.sum(length("bytes")).alias("load")
        )
        hot_anchors = bytes_per_anchor.filter(
            (col("load") > max_anchor_bytes) & lit(anchor_fraction < 1)
        )
        hot_anchors = broadcast_if_small(hot_anchors.select("anchor"))
        if hot_anchors.isEmpty():
            break
        finalized_chunks.append(chunks.join(hot_anchors, "anchor", "left_anti"))
        regions = chunks.join(hot_anchors, "anchor", "left_semi")
    return union_all([*finalized_chunks, chunks])


def _group_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup chunks, already sorted by anchor, into shards without splitting an anchor."""
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        group_starts = np.flatnonzero(arrays.changes(buffered["anchor"].to_numpy()))
        _, offsets = arrays.get_binary_buffers(buffered["bytes"])
        shard_starts = group_starts[
            arrays.changes(offsets[group_starts] // shard_bytes)
        ].tolist()
        yield from (
            buffered[start:end] for start, end in zip(shard_starts, shard_starts[1:])
        )
        buffered = buffered[shard_starts[-1] :]
    if buffered is not None:
        yield buffered


def _find_first_seen_windows(shard: pa.RecordBatch, window: int) -> list:
    """Return the runs of windows in a shard that are first occurrences."""
    sort_keys = [(name, "ascending") for name in (*_KEY_COLUMNS, "start")]
    shard = shard.take(pc.sort_indices(shard, sort_keys, null_placement="at_start"))
    data, offsets = arrays.get_binary_buffers(shard["bytes"])
    suffixes = build_suffix_array(data)
    group_starts = np.flatnonzero(
        (compute_permuted_lcp(data, suffixes) < window).take(suffixes)
    )

    # Chunks are in corpus order, so a window's first occurrence has the smallest position in its group.
    is_window = np.zeros(len(data), bool)
    is_window[arrays.concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)] = True
    first_positions = np.minimum.reduceat(
        np.where(is_window.take(suffixes), suffixes, len(data)), group_starts
    )
    is_first_seen = np.zeros(len(data), bool)
    is_first_seen[first_positions[first_positions < len(data)]] = True

    starts, ends = (
        np.flatnonzero(np.diff(is_first_seen, prepend=False)).reshape(-1, 2).T
    )
    rows = np.searchsorted(offsets, starts, "right") - 1
    shifts = (shard["start"].to_numpy() - offsets[:-1])[rows]
    return [
        *(shard[name].take(rows) for name in _KEY_COLUMNS),
        starts + shifts,
        ends + shifts,
    ]


def _find_first_occurrences(
    docs: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return the ranges of first-seen windows as ``new``, for each document ``key`` that has any."""
    if window < 2:
        raise ValueError(f"min_bytes must be at least 2, not {window}")
    texts = select_keyed_texts(docs)
    unique_windows = _find_unique_anchor_windows(texts, window)
    chunks = _build_distinct_chunks(
        _find_candidate_regions(texts, unique_windows, window), window, shard_bytes // 4
    )
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    first_seen_windows = map_batches(
        chunks.repartition(n_partitions, "anchor").sortWithinPartitions("anchor"),
        lambda batches: (
            _find_first_seen_windows(shard, window)
            for shard in _group_into_shards(batches, shard_bytes)
        ),
        f"{_LOCATION_SCHEMA}, end int",
    )
    return _merge_ranges_by_document(
        first_seen_windows.unionByName(unique_windows.select("key.*", inline("new")))
    )


def _compute_removed_spans(
    first_seen_ranges: Column, n_bytes: Column, window: int
) -> Column:
    """Return the maximal byte spans covered by the windows outside ``first_seen_ranges``."""

    def build_spans(n_windows: Column) -> Column:
        def retains_bytes(run: Column) -> Column:
            is_long = run["end"] - run["start"] >= window
            return is_long | (run["start"] == 0) | (run["end"] == n_windows)

        duplicate_runs = _complement_ranges(
            F.filter(first_seen_ranges, retains_bytes), n_windows
        )
        return transform(
            duplicate_runs,
            lambda run: _range_struct(run["start"], run["end"] + window - 1),
        )

    return let(n_bytes - window + 1, build_spans)


def _slice_outside_spans(content: bytes, spans: list[dict]) -> list[bytes]:
    boundaries = [
        0,
        *(span[field] for span in spans for field in ("start", "end")),
        len(content),
    ]
    return [content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]


def _remove_byte_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Return the bytes of ``text`` outside ``spans``."""

    def join_parts(parts: list[bytes]) -> bytes:
        if whole_characters and len(parts) > 1:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return b"".join(parts)

    @arrow_udf("binary")
    def remove_spans_udf(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = (
            join_parts(_slice_outside_spans(content.as_py(), row_spans.as_py()))
            for content, row_spans in zip(contents, span_lists)
        )
        return pa.array(rows, pa.binary())

    return remove_spans_udf(coalesce(text, lit("")).cast("binary"), spans)


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` and remaining bytes (``kept``).

    Texts are UTF-8. A byte is removed if a substring of ``min_bytes`` that covers it also occurs
    earlier, in the same document or in one with a smaller id. Substrings may overlap, never cross
    documents, and are matched against the original input. A span has a ``start`` and an exclusive
    ``end``. Null, empty and short texts have no spans, and identical input rows do not count as
    duplicates of each other. ``shard_bytes`` bounds task memory and does not affect the result.
    """
    steps = partial(_find_first_occurrences, docs, min_bytes, shard_bytes)
    first_occurrences = materialize_steps(docs.sparkSession, steps)
    n_bytes = octet_length("text")
    texts = select_keyed_texts(docs).join(first_occurrences, "key", "left")
    texts = texts.withColumn(
        "spans", _compute_removed_spans(col("new"), n_bytes, min_bytes)
    )
    remaining_bytes = _remove_byte_spans(
        col("text"), col("spans"), whole_characters=False
    ).alias("kept")
    return texts.select(
        "key.doc_id", n_bytes.cast("long").alias("n_bytes"), "spans", remaining_bytes
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove the spans reported by :func:`find_repeats` from ``docs``.

    A character is dropped if any of its bytes is removed, and a document is dropped if all its text
    is removed. Documents that were already null or empty are kept unchanged.
    """
    steps = partial(_find_first_occurrences, docs, min_bytes, shard_bytes)
    first_occurrences = materialize_steps(docs.sparkSession, steps)
    text = col("row.text").cast("string")
    is_unchanged = size("spans") == 0
    spans = _compute_removed_spans(col("new"), octet_length(text), min_bytes)
    rows = (
        wrap_keyed_rows(docs)
        .join(first_occurrences, "key", "left")
        .withColumn("spans", spans)
    )
    is_fully_removed = get("spans", 0).eqNullSafe(
        _range_struct(lit(0), octet_length(text))
    )
    cleaned_text = _remove_byte_spans(
        when(~is_unchanged, text), col("spans"), whole_characters=True
    ).cast("string")
    return unwrap_with_text(
        rows.filter(~is_fully_removed), when(is_unchanged, text).otherwise(cleaned_text)
    )
