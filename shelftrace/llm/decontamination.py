"""Detect benchmark items in documents, even when their numbers, names or units have changed.

Each text is tokenized twice: as a :mod:`template <shelftrace.llm.templates>`, and literally,
ignoring case and punctuation, to catch copies with different capitalization. Windows from both
tokenizations are joined on their hashes. A window made up mostly of slots is weak evidence, so it
is extended until it has enough literal words. An item too short for a window must match in full.

A match is valid only if its slots are *consistent*: values repeated in the item are also repeated
in the document, and distinct names or numbers remain distinct. An item's leading and trailing slots
are excluded from its windows because they merge with adjacent text in a document. The leading slot
is checked only if it is a single word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrays_zip,
    bit_or,
    call_function,
    col,
    collect_set,
    count_distinct,
    explode,
    flatten,
    lit,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
)

from shelftrace.llm import arrays
from shelftrace.llm.corpus import (
    KEY_SCHEMA,
    wrap_keyed_rows,
    select_keyed_texts,
    map_batches,
    slice_by_size,
    slices,
)
from shelftrace.llm.templates import (
    NAME,
    NUMBER,
    TYPE_MASK,
    UNIT,
    Tokens,
    to_template_tokens,
    to_literal_tokens,
)
from shelftrace.llm.words import split_words
from shelftrace.operators.relational import salted_join
from shelftrace.storage import materialize, row_count

_FILTER_BITS_PER_WINDOW = 128
_MAX_FILTER_BITS = 2**27
_TOKENS_PER_STEP = 2**18

_WINDOWS = (
    f"key {KEY_SCHEMA}, is_template boolean, hash long, position int, slots array<long>"
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for matching documents against benchmark items.

    A document matches an item if they share ``window`` consecutive words, literally or as a
    template. Items of any length are detected, but those with fewer than ``phrase_words`` literal
    words must be delimited by punctuation or line breaks, since they also occur in unrelated
    sentences. ``min_consistency`` is the fraction of each slot type that must be consistent. In
    addition, up to ``coincidences`` numbers may equal another number by chance.
    """

    window: int = 13
    phrase_words: int = 4
    min_consistency: float = 0.8
    coincidences: int = 1


class _TokenizedBatch:
    """A batch of tokenized texts that supports constant-time hashing of any span."""

    def __init__(self, keys: pa.Array, is_template: bool, tokens: Tokens):
        self.keys = keys
        self.is_template = is_template
        self.tokens = tokens
        self.hashes = arrays.SpanHashes(tokens.hashes)
        self.literals = np.flatnonzero(tokens.is_literal)
        self.literals_before = arrays.lengths_to_offsets(tokens.is_literal)
        self.text_ends = np.repeat(tokens.offsets[1:], np.diff(tokens.offsets))

    def windows(
        self, width: int, min_literals: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest span from each token that meets ``width`` and ``min_literals``."""
        ends = np.arange(len(self.text_ends)) + width
        if min_literals and self.is_template:
            padded_literals = np.append(self.literals, np.full(min_literals, len(ends)))
            ends = np.maximum(
                ends, padded_literals[self.literals_before[:-1] + min_literals - 1] + 1
            )
        starts = np.flatnonzero(ends <= self.text_ends)
        return starts, ends[starts]

    def describe(self, starts: np.ndarray, ends: np.ndarray) -> list:
        rows = np.searchsorted(self.tokens.offsets, starts, "right") - 1
        return [
            self.keys.take(rows),
            np.full(len(rows), self.is_template),
            self.hashes.of(starts, ends).view(np.int64),
            starts - self.tokens.offsets[rows],
            self.within(self.tokens.fillings, starts, ends),
        ]

    def within(
        self, slot_values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Gather the rows of ``slot_values`` for each span.

        Each list starts with the single-word slot just before the span, or zeros if there is none.
        """
        first, stop = (bound - self.literals_before[bound] for bound in (starts, ends))
        sizes = stop - first + 1
        padded = np.pad(slot_values, [(0, 1), (0, 0)])
        rows = arrays.concat_ranges(first - 1, sizes)
        offsets = arrays.lengths_to_offsets(sizes)
        follows_slot = ~self.tokens.is_literal[starts - 1] & ~np.isin(
            starts, self.tokens.offsets
        )
        has_leading_slot = (
            follows_slot & np.append(self.tokens.is_one_word, False)[first - 1]
        )
        rows[offsets[:-1][~has_leading_slot]] = -1
        return arrays.to_hash_list_array(padded[rows], slot_values.shape[1] * offsets)

    def recurrences(self) -> np.ndarray:
        """Return 1 plus the distance to each slot value's previous occurrence in the same text.

        First occurrences map to 1 and empty values to 0.
        """
        values = self.tokens.fillings.ravel()
        offsets = self.tokens.offsets
        counts = self.tokens.fillings.shape[1] * np.diff(
            offsets - self.literals_before[offsets]
        )
        rows = np.repeat(np.arange(len(counts)), counts)
        order = np.lexsort([values, rows])
        is_first = arrays.changes(values[order]) | arrays.changes(rows[order])
        distances = np.zeros(len(order), np.int64)
        distances[order] = np.where(is_first, 0, np.diff(order, prepend=0))
        return np.where(values != 0, distances + 1, 0).reshape(
            self.tokens.fillings.shape
        )


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_TokenizedBatch]:
    for batch in slices(batches, "text"):
        words = split_words(batch["text"].to_pylist())
        yield _TokenizedBatch(batch["key"], False, to_literal_tokens(words))
        yield _TokenizedBatch(batch["key"], True, to_template_tokens(words))


def _iter_item_spans(
    batch: _TokenizedBatch, rule: ContaminationConfig
) -> Iterator[tuple]:
    """Yield the bounds of item windows, then the bounds of items too short for a window."""
    offsets = batch.tokens.offsets
    literal_starts = batch.literals_before[offsets[:-1]]
    literal_ends = batch.literals_before[offsets[1:]]
    item_starts = offsets[:-1].copy()
    item_ends = offsets[1:].copy()
    trimmed = np.flatnonzero(literal_ends - literal_starts >= max(1, rule.phrase_words))
    item_starts[trimmed] = batch.literals[literal_starts[trimmed]]
    item_ends[trimmed] = batch.literals[literal_ends[trimmed] - 1] + 1

    starts, ends = batch.windows(rule.window, rule.window // 2 + 1)
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = (starts >= item_starts[rows]) & (ends <= item_ends[rows])
    yield starts[in_bounds], ends[in_bounds], False
    is_short = (np.bincount(rows[in_bounds], minlength=len(item_starts)) == 0) & (
        literal_ends > literal_starts
    )
    yield item_starts[is_short], item_ends[is_short], True


def _build_item_windows(benchmark: DataFrame, rule: ContaminationConfig) -> DataFrame:
    """Build windows for all items and deduplicate equivalent ones, keeping the first.

    ``width`` is the token count for items that must match in full, and 0 for other windows.
    """

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in _tokenize_batches(batches):
            for starts, ends, is_whole in _iter_item_spans(batch, rule):
                pattern = batch.within(batch.recurrences(), starts, ends)
                yield [
                    *batch.describe(starts, ends),
                    is_whole * (ends - starts),
                    pattern,
                ]

    items = select_keyed_texts(benchmark.select(col("item_id").alias("doc_id"), "text"))
    windows = map_batches(
        items, extract_windows, f"{_WINDOWS}, width int, pattern array<long>"
    )
    first_item = F.min(struct("key", "position", "slots")).alias("item")
    deduplicated = windows.groupBy("is_template", "hash", "width", "pattern").agg(
        first_item
    )
    return materialize(deduplicated.drop("pattern"))


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter that sets two bits per window hash, capped at 16 MiB."""
    target_bits = _FILTER_BITS_PER_WINDOW * row_count(windows)
    n_bits = min(_MAX_FILTER_BITS, 2 ** (target_bits | 7).bit_length())
    halves = array("hash", shiftrightunsigned("hash", 32))
    probes = windows.select(explode(halves).alias("half"))
    bit = col("half").bitwiseAND(n_bits - 1).cast("int")
    mask = bit_or(call_function("shiftleft", lit(1), bit % 8))
    byte_indices, masks = probes.groupBy(shiftright(bit, 3)).agg(mask).toArrow().columns
    table = np.zeros(n_bits // 8, np.uint8)
    table[byte_indices.to_numpy()] = masks.to_numpy()
    return table


def _probe_bloom_filter(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the ``hashes`` that may be in the Bloom filter."""

    def is_set(halves: np.ndarray) -> np.ndarray:
        bits = halves.view(np.int64) & (8 * len(table) - 1)
        return (table[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 > 0

    candidates = np.flatnonzero(is_set(hashes >> np.uint64(32)))
    return candidates[is_set(hashes[candidates])]


def _iter_document_spans(
    batch: _TokenizedBatch, widths: list[int], rule: ContaminationConfig
) -> Iterator[tuple]:
    """Yield the bounds of all windows, then of candidate whole-item matches for each width."""
    yield batch.windows(rule.window, rule.window // 2 + 1)
    is_boundary = np.append(batch.tokens.is_apart, True)
    for width in widths:
        starts, ends = batch.windows(width)
        n_literals = batch.literals_before[ends] - batch.literals_before[starts]
        is_eligible = (n_literals >= rule.phrase_words) | is_boundary[
            starts
        ] & is_boundary[ends]
        yield starts[is_eligible], ends[is_eligible]


def _find_candidate_windows(
    docs: DataFrame, item_windows: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Prefilter document windows with a Bloom filter of item windows to reduce the shuffle."""
    widths = [
        width for (width,) in item_windows.select("width").distinct().collect() if width
    ]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows)
    )

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in _tokenize_batches(batches):
            for starts, ends in _iter_document_spans(batch, widths, rule):
                candidates = _probe_bloom_filter(
                    bloom_filter.value, batch.hashes.of(starts, ends)
                )
                starts = starts[candidates]
                ends = ends[candidates]
                for chunk in slice_by_size(
                    ends - starts, _TOKENS_PER_STEP, len(starts)
                ):
                    yield batch.describe(starts[chunk], ends[chunk])

    return materialize(map_batches(select_keyed_texts(docs), extract_windows, _WINDOWS))


def _get_slot_type(value: Column) -> Column:
    return value.bitwiseAND(TYPE_MASK)


def _is_consistent(bindings: Column, rule: ContaminationConfig) -> Column:
    """Check that the distinct ``old``/``new`` pairs form an approximately one-to-one mapping."""

    def check_type(slot_type: int, sides: Sequence[str], tolerance: int = 0) -> Column:
        pairs = F.filter(
            bindings, lambda pair: _get_slot_type(pair["old"]) == slot_type
        )
        n_distinct = array_min(
            array([size(array_distinct(pairs[side])) for side in sides])
        )
        return n_distinct + tolerance >= rule.min_consistency * size(pairs)

    both_sides = ("old", "new")
    return (
        check_type(NAME, both_sides)
        & check_type(NUMBER, both_sides, rule.coincidences)
        & check_type(UNIT, ["old"])
    )


def _find_alignments(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Group matching windows into alignments by item offset, keeping the slot-consistent ones."""
    item_windows = _build_item_windows(benchmark, rule)
    joined = salted_join(
        _find_candidate_windows(docs, item_windows, rule),
        item_windows,
        ["is_template", "hash"],
    )
    pairs = arrays_zip(col("item.slots").alias("old"), col("slots").alias("new"))
    valid_pairs = F.filter(
        pairs,
        lambda pair: (pair.old != 0)
        & (_get_slot_type(pair.old) == _get_slot_type(pair.new)),
    )
    offset = (col("position") - col("item.position")).alias("offset")
    aligned = joined.groupBy(
        "key", col("item.key").alias("item_key"), "is_template", offset
    ).agg(
        size(collect_set("position")).alias("n_windows"),
        array_distinct(flatten(collect_set(valid_pairs))).alias("bindings"),
    )
    n_changed = size(F.filter("bindings", lambda pair: pair["old"] != pair["new"]))
    consistent = aligned.filter(_is_consistent(col("bindings"), rule))
    return consistent.select(
        "key", "item_key", "n_windows", n_changed.alias("n_changed_slots")
    )


def _select_best_alignment(
    alignments: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    max_metrics = [F.max(name).alias(name) for name in ("n_windows", "n_changed_slots")]
    return alignments.groupBy(*keys).agg(*extra_aggs, *max_metrics)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return matching ``doc_id``/``item_id`` pairs with ``n_windows`` and ``n_changed_slots``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A window shared by several items is
    attributed to the lowest ``item_id``, so a common instruction does not fan out the matches.
    """
    matches = _select_best_alignment(
        _find_alignments(docs, benchmark, rule), ["key", "item_key"]
    )
    item_id = col("item_key.doc_id").alias("item_id")
    return matches.select("key.doc_id", item_id, "n_windows", "n_changed_slots")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match metrics for each row.

    Null and empty texts on either side never match, and an empty benchmark flags no documents.
    """
    n_items = count_distinct("item_key").alias("n_items")
    matches = materialize(
        _select_best_alignment(
            _find_alignments(docs, benchmark, rule), ["key"], n_items
        )
    )
    flags = (
        select_keyed_texts(docs).select("key").join(matches, "key", "left").fillna(0)
    )
    contaminated = (col("n_items") > 0).alias("contaminated")
    return flags.select("key.doc_id", contaminated, *matches.columns[1:])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag and return the rest unchanged."""
    contaminated_keys = materialize(
        _find_alignments(docs, benchmark, rule).select("key").distinct()
    )
    return (
        wrap_keyed_rows(docs)
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )
