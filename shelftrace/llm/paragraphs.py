"""Exact and near-duplicate paragraph removal.

Every line with at least one word is a paragraph. A passage pasted into the middle of a line has no
line boundaries of its own, so long lines are also split into content-defined *chunks*. Two copies
of a passage are then split the same way, regardless of position. A chunk that is shorter than a
shingle is padded with adjacent words.

Lines and chunks share one pipeline: MinHash LSH over word shingles generates candidates, exact
Jaccard similarity verifies them, and all but the first member of each connected component are
*duplicates*. Lines are compared with lines and chunks with chunks. The chunks of a duplicate line
are excluded, so the first member of a cluster is never removed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    length,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from shelftrace.llm import arrays, packs
from shelftrace.llm.banding import THRESHOLD, Bands, assign_bucket_centres
from shelftrace.llm.corpus import (
    KEY_SCHEMA,
    wrap_keyed_rows,
    select_keyed_texts,
    map_batches,
    map_slices,
    iter_text_slices,
    slices,
    unwrap_with_text,
)
from shelftrace.llm.linking import similar_classes
from shelftrace.llm.screening import find_candidate_collisions, compute_parity_sketches
from shelftrace.llm.words import SHINGLE_WORDS, Words, shingle_word_hashes, split_words
from shelftrace.operators.relational import salted_join, union_all
from shelftrace.storage import discard, materialize, materialize_steps

# Sentence-ending punctuation, for scripts with and without spaces between words.
_SENTENCE_ENDS = [ord(char) for char in ".!?…。！？"]

# A stored paragraph record holds its item hash, its first word and word count packed into one int64,
# and its line. The shuffled record adds the document key; the low half of its line flags a null id.
_STORED_WIDTH, _SENT_WIDTH = 3, 5
_NO_LINE = -1


@dataclass(frozen=True)
class ParagraphDedupConfig:
    """Deduplication settings: paragraphs match at a Jaccard similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, which rises with similarity.
    Duplicates of any length are detected, but only runs of at least ``min_words`` words are removed,
    because headings and stock phrases also recur in legitimate text. Set it to 1 to remove those too.

    Chunks have at most ``piece_words`` words, so at most that many words are missed at either end of
    a verbatim duplicate. With the defaults, a verbatim duplicate of 50 words is always detected.
    """

    threshold: float = THRESHOLD
    shingle_words: int = SHINGLE_WORDS
    min_words: int = 20
    piece_words: int = 15
    recall: float = 0.999
    max_signature_size: int = 16

    @property
    def bands(self) -> Bands:
        return Bands.tuned(self.threshold, self.recall, self.max_signature_size)


def minhash(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Compute a ``size``-value MinHash signature per segment of ``hashes``, split at ``starts``."""
    values = arrays.mix64(hashes)
    multipliers = arrays.mix64(np.arange(size)) | np.uint64(1)
    signatures = np.empty((size, len(starts)), np.uint64)
    permuted = np.empty_like(values)
    for row, multiplier in zip(signatures, multipliers):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=row
        )
    return signatures.T


def _jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two arrays, each with distinct elements."""
    return (F.size(left) + F.size(right)) / F.size(array_union(left, right)) - 1


def chunk_long_lines(
    lines: Words, max_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split lines longer than ``max_words`` and return each chunk's line, first word and length.

    Each sliding window of ``max_words`` word boundaries is split at its lowest-ranked boundary.
    Sentence ends rank lowest; otherwise the rank is a hash of the two adjacent words.
    """
    within_sentence = ~np.isin(lines.followers()[:-1], _SENTENCE_ENDS)
    ranks = arrays.compute_rolling_hashes(lines.hashes, 2) >> np.uint64(1)
    ranks |= within_sentence.astype(np.uint64) << np.uint64(63)
    window_counts = np.maximum(np.diff(lines.offsets) - max_words, 0)
    split_points = (
        arrays.sliding_argmin(ranks, max_words)[
            arrays.concat_ranges(lines.offsets[:-1], window_counts)
        ]
        + 1
    )
    is_boundary = np.zeros(len(lines.hashes) + 1, bool)
    is_boundary[lines.offsets] = is_boundary[split_points] = True
    boundaries = np.flatnonzero(is_boundary)
    line_indices = np.searchsorted(lines.offsets, boundaries[:-1], "right") - 1
    is_chunk = window_counts[line_indices] > 0
    return (
        line_indices[is_chunk],
        boundaries[:-1][is_chunk],
        np.diff(boundaries)[is_chunk],
    )


def _widen_spans(
    width: int,
    words: Words,
    line_indices: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Pad spans to ``width`` words, within their line bounds, to avoid spurious matches."""
    line_starts = words.offsets[line_indices]
    line_ends = words.offsets[line_indices + 1]
    lengths = np.minimum(np.maximum(lengths, width), line_ends - line_starts)
    return np.minimum(starts, line_ends - lengths), lengths


def _build_shingle_sets(
    words: Words, starts: np.ndarray, lengths: np.ndarray, width: int
) -> tuple:
    shingles = shingle_word_hashes(
        words.hashes[arrays.concat_ranges(starts, lengths)], lengths, width
    )
    return arrays.deduplicate_segments(*shingles)


def _hash_paragraphs(
    words: Words, spans: tuple, is_chunk: bool, rule: ParagraphDedupConfig
) -> tuple:
    """Hash the shingle set of each line or chunk in a slice to get its *item* hash.

    Also returns a mask of the banded spans, and their item hashes, parity sketches and LSH buckets.
    """
    starts, lengths = _widen_spans(rule.shingle_words, words, *spans)
    hashes, offsets = _build_shingle_sets(words, starts, lengths, rule.shingle_words)
    # Offset chunk hashes so that chunks do not share buckets with the lines that contain them.
    hashes += np.uint64(is_chunk)
    # Adjacent spans can be padded to the same words, so include the padding in the hash.
    padding_codes = (lengths - spans[2]) * rule.shingle_words + spans[1] - starts
    items = (
        np.add.reduceat(arrays.mix64(hashes, 1), offsets[:-1]).view(np.int64)
        + padding_codes
    )

    # If a single extra shingle puts a set below the threshold, it can only match exact duplicates.
    bands, set_sizes = rule.bands, np.diff(offsets)
    is_banded = set_sizes / (set_sizes + 1) >= rule.threshold
    buckets = bands.buckets(minhash(hashes, offsets[:-1], bands.values)[is_banded])
    fields = (
        items[is_banded],
        compute_parity_sketches(hashes, offsets)[is_banded],
        buckets.view(np.int64),
    )
    return items, is_banded, np.column_stack(fields)


def _collapse_consecutive_duplicates(
    items: np.ndarray, line_indices: np.ndarray
) -> np.ndarray:
    """Index the first two chunks of each identical run (periodic text); the second covers the rest."""
    is_run_start = arrays.changes(items) | arrays.changes(line_indices)
    return np.flatnonzero(is_run_start | np.roll(is_run_start, 1))


def _pack_by_document(
    records: np.ndarray, doc_indices: np.ndarray, n_docs: int
) -> list:
    counts = np.bincount(doc_indices, minlength=n_docs)
    offsets = arrays.lengths_to_offsets(counts * records.shape[1])
    return [counts, arrays.to_binary_array(records.ravel(), offsets)]


def _build_sketches(texts: DataFrame, rule: ParagraphDedupConfig) -> DataFrame:
    """Build two rows per document ``key``: one for its lines and one for its chunks.

    ``paragraphs`` holds the packed paragraph records and ``banded`` the packed LSH bucket records.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slices(batches, "text"):
            lines_by_doc = [text.split("\n") for text in batch["text"].to_pylist()]
            words = split_words(
                [line for doc_lines in lines_by_doc for line in doc_lines]
            )
            line_counts = [len(doc_lines) for doc_lines in lines_by_doc]
            doc_indices = np.repeat(np.arange(len(batch)), line_counts)
            doc_starts = words.offsets[
                arrays.lengths_to_offsets(line_counts)[doc_indices]
            ]
            nonempty_lines = np.flatnonzero(np.diff(words.offsets))
            line_spans = (
                nonempty_lines,
                words.offsets[nonempty_lines],
                np.diff(words.offsets)[nonempty_lines],
            )
            for is_chunk, spans in (
                (False, line_spans),
                (True, chunk_long_lines(words, rule.piece_words)),
            ):
                items, is_banded, buckets = _hash_paragraphs(
                    words, spans, is_chunk, rule
                )
                span_indices = _collapse_consecutive_duplicates(items, spans[0])
                line_indices = spans[0][span_indices]
                lengths = np.add.reduceat(spans[2], span_indices)
                line_starts = np.where(
                    is_chunk,
                    words.offsets[line_indices] - doc_starts[line_indices],
                    _NO_LINE,
                )
                packed_spans = (
                    spans[1][span_indices] - doc_starts[line_indices]
                ) << 32 | lengths
                records = np.column_stack(
                    [items[span_indices], packed_spans, line_starts << 32]
                )
                yield [
                    batch["key"],
                    *_pack_by_document(records, doc_indices[line_indices], len(batch)),
                    *_pack_by_document(
                        buckets, doc_indices[spans[0][is_banded]], len(batch)
                    ),
                ]

    schema = f"key {KEY_SCHEMA}, n_paragraphs long, paragraphs binary, n_banded long, banded binary"
    return materialize(map_batches(texts, sketch_batches, schema))


def _compute_item_shingles(texts: DataFrame, items: DataFrame, width: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"].to_pylist())
        spans = batch["wanted"].flatten()
        doc_starts = np.repeat(
            words.offsets[:-1], batch["wanted"].value_lengths().to_numpy()
        )
        starts, lengths = (spans.field(name).to_numpy() for name in ("first", "words"))
        shingle_sets = _build_shingle_sets(words, doc_starts + starts, lengths, width)
        return [spans.field("item"), arrays.to_hash_list_array(*shingle_sets)]

    item_spans = collect_list(struct("item", "place.first", "place.words")).alias(
        "wanted"
    )
    docs = texts.join(items.groupBy("place.key").agg(item_spans), "key").dropDuplicates(
        ["key"]
    )
    return materialize(
        map_slices(docs, shingle_batch, "item long, shingles array<long>")
    )


def _unpack_keyed_records(sketches: pa.RecordBatch) -> np.ndarray:
    doc_ids, text_hashes = sketches["key"].flatten()
    doc_fields = doc_ids.is_null(), doc_ids.fill_null(0), text_hashes
    counts = sketches["n_paragraphs"].to_numpy()
    is_null_id, *key = (
        np.repeat(values.to_numpy(False), counts) for values in doc_fields
    )
    items, spans, lines = packs.unpack_records(sketches["paragraphs"], _STORED_WIDTH).T
    return np.column_stack([items, spans, lines | is_null_id, *key])


def _records_to_table(records: np.ndarray, may_link: np.ndarray) -> pa.Table:
    items, spans, lines, doc_ids, text_hashes = np.ascontiguousarray(records.T)
    starts, lengths, line_starts = (
        values.astype(np.int32) for values in (spans >> 32, spans, lines >> 32)
    )
    doc_ids = pa.array(doc_ids, mask=(lines & 1).astype(bool))
    key = pa.StructArray.from_arrays([doc_ids, text_hashes], ["doc_id", "text_hash"])
    locations = pa.StructArray.from_arrays(
        [key, starts, lengths], ["key", "first", "words"]
    )
    line_starts = pa.array(line_starts, mask=line_starts == _NO_LINE)
    return pa.table(
        {"place": locations, "line": line_starts, "item": items, "may_link": may_link}
    )


def _find_candidate_paragraphs(
    sketches: DataFrame, n_paragraphs: int, bucket_members: DataFrame
) -> DataFrame:
    """Return ``place``, ``line`` and ``item`` for paragraphs with a duplicate or an LSH collision.

    ``place`` holds the document ``key``, the ``first`` word and the number of ``words``. For chunks,
    ``line`` is the first word of the containing line. ``may_link`` is set for items in
    ``bucket_members`` and for all occurrences of a hot item, which are never grouped together.
    """
    n_ranges = packs.estimate_range_count(sketches.sparkSession, n_paragraphs)

    def with_kind(kind: str, columns: list) -> list:
        return [*columns, pa.repeat(kind, len(columns[0]))]

    def partition_records(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for records in map(
            packs.by_hash, packs.rebatch_records(map(_unpack_keyed_records, batches))
        ):
            is_hot = packs.count_records_per_hash(records) > packs.HOT_RECORDS
            yield with_kind(
                "usual",
                packs.pack_by_hash_range(records.compress(~is_hot, axis=0), n_ranges),
            )
            yield with_kind("hot", packs.pack_by_checksum(records[is_hot], n_ranges))
            # An item that is hot in this batch may occur once in another; keep that record too.
            yield pack_markers(records[is_hot, 0])

    def pack_markers(items: np.ndarray) -> list:
        return with_kind(
            "mention", packs.pack_by_hash_range(np.unique(items)[:, None], n_ranges)
        )

    def partition_markers(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return map(
            pack_markers,
            packs.rebatch_records(batch["item"].to_numpy() for batch in batches),
        )

    def filter_candidates(group: pa.Table) -> pa.Table:
        regular_records, hot_records, markers = (
            packs.unpack_records(
                group["records"].filter(pc.equal(group["kind"], kind)), width
            )
            for kind, width in (
                ("usual", _SENT_WIDTH),
                ("hot", _SENT_WIDTH),
                ("mention", 1),
            )
        )
        regular_records = packs.by_hash(regular_records)
        may_link = pc.is_in(
            pa.array(regular_records[:, 0]), pa.array(markers.ravel())
        ).to_numpy(False)
        is_candidate = may_link | (packs.count_records_per_hash(regular_records) > 1)
        link_flags = np.append(may_link[is_candidate], np.ones(len(hot_records), bool))
        return _records_to_table(
            np.concatenate(
                [regular_records.compress(is_candidate, axis=0), hot_records]
            ),
            link_flags,
        )

    pack_batches = partial(map_batches, schema=f"{packs.SCHEMA}, kind string")
    packed = pack_batches(
        sketches.select("key", "n_paragraphs", "paragraphs"), partition_records
    )
    groups = packed.union(
        pack_batches(bucket_members.select("item"), partition_markers)
    ).groupBy("range")
    location_schema = f"place struct<key: {KEY_SCHEMA}, first: int, words: int>"
    schema = f"{location_schema}, line int, item long, may_link boolean"
    return materialize(groups.applyInArrow(filter_candidates, schema))


def _cluster_paragraphs(texts: DataFrame, rule: ParagraphDedupConfig) -> DataFrame:
    """Return the ``place``, ``line`` and cluster id (``class``) of each candidate paragraph."""

    def find_bucket_members() -> DataFrame:
        return assign_bucket_centres(
            find_candidate_collisions(sketches, n_banded, rule.bands, rule.threshold)
        )

    sketches = _build_sketches(texts, rule)
    n_paragraphs, n_banded = (
        sketches.groupBy().sum("n_paragraphs", "n_banded").fillna(0).first()
    )
    bucket_members = materialize_steps(texts.sparkSession, find_bucket_members)
    candidates = _find_candidate_paragraphs(sketches, n_paragraphs, bucket_members)
    discard(sketches)

    colliding = candidates.filter("may_link")
    representatives = colliding.groupBy("item").agg(F.min("place").alias("place"))
    shingles = _compute_item_shingles(
        texts,
        representatives.join(bucket_members, "item", "left_semi"),
        rule.shingle_words,
    )
    clusters = similar_classes(bucket_members, shingles, _jaccard, rule.threshold)
    labelled = materialize(salted_join(colliding, clusters, ["item"], "left"))
    all_candidates = union_all([labelled, candidates.filter("NOT may_link")])
    return all_candidates.select(
        "place", "line", coalesce("class", "item").alias("class")
    )


def _drop_first_occurrences(paragraphs: DataFrame) -> DataFrame:
    first_occurrences = paragraphs.groupBy("class").agg(F.min("place").alias("least"))
    duplicates = salted_join(paragraphs, first_occurrences, ["class"]).filter(
        col("place") != col("least")
    )
    return duplicates.select("place.*", col("line").isNull().alias("is_line"))


def _find_duplicate_runs(texts: DataFrame, rule: ParagraphDedupConfig) -> DataFrame:
    paragraphs = _cluster_paragraphs(texts, rule)
    duplicate_lines = materialize(
        _drop_first_occurrences(paragraphs.filter(col("line").isNull()))
    )
    chunks = paragraphs.filter(col("line").isNotNull()).withColumn(
        "key", col("place.key")
    )
    remaining_chunks = chunks.join(
        duplicate_lines.withColumnRenamed("first", "line"), ["key", "line"], "left_anti"
    )
    duplicates = (
        duplicate_lines.union(_drop_first_occurrences(materialize(remaining_chunks)))
        .repartition("key")
        .distinct()
    )

    # Gaps and islands: adjacent duplicates are preceded by the same number of non-duplicate words.
    cumulative_words = F.sum("words").over(Window.partitionBy("key").orderBy("first"))
    runs = duplicates.withColumn(
        "run", col("first") + col("words") - cumulative_words
    ).groupBy("key", "run")
    spans = runs.agg(
        F.min("first").alias("first"),
        F.sum("words").cast("int").alias("words"),
        bool_or("is_line").alias("has_line"),
    )
    significant_spans = spans.filter(
        col("has_line") | (col("words") > rule.piece_words)
    )
    return significant_spans.select("key", "first", "words")


def find_repeated_spans(
    docs: DataFrame, rule: ParagraphDedupConfig = ParagraphDedupConfig()
) -> DataFrame:
    """Return the document ``key``, ``first`` word and number of ``words`` of each duplicate span.

    A whole line is reported at any length. A span within a line must exceed the maximum chunk
    length, since a few words that happen to fall between two split points are not a real passage.
    """
    return materialize_steps(
        docs.sparkSession, partial(_find_duplicate_runs, select_keyed_texts(docs), rule)
    )


def remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """Remove the sorted ``spans`` from ``text``, including the line break of any whole line."""
    parts, position = [], 0
    for start, end in spans:
        is_line = text[start - 1 : start] in ("", "\n") and text[end : end + 1] in (
            "",
            "\n",
        )
        parts.append(text[position:start])
        position = max(position, end + is_line)
    joined = "".join(parts)
    return (
        joined.removesuffix("\n") if position > len(text) else joined + text[position:]
    )


def _remove_word_ranges(
    text: str, word_starts: np.ndarray, word_ranges: list[list[int]]
) -> str:
    """Remove each word range up to the next word or the line boundary, whichever comes first."""
    spans = []
    for first, count in word_ranges:
        stop = first + count
        line_start = (
            text.rfind("\n", word_starts[first - 1] if first else 0, word_starts[first])
            + 1
        )
        next_word_start = word_starts[stop] if stop < len(word_starts) else len(text)
        line_end = text.find("\n", word_starts[stop - 1], next_word_start)
        start = line_start if line_start or not first else word_starts[first]
        spans.append((start, next_word_start if line_end < 0 else line_end))
    return remove_spans(text, spans)


def remove_repeated_paragraphs(
    docs: DataFrame, rule: ParagraphDedupConfig = ParagraphDedupConfig()
) -> DataFrame:
    """Return all rows of ``docs`` with deduplicated text and the code points removed as ``n_removed``.

    ``n_short_repeats`` counts the duplicate spans that were too short to remove. Each cluster keeps
    its earliest occurrence in the document with the smallest id. Null and empty texts are unchanged,
    and identical input rows do not count as duplicates of each other.
    """

    @arrow_udf("string")
    def remove_ranges_udf(texts: pa.Array, word_ranges: pa.Array) -> pa.Array:
        cleaned_texts = []
        for bounds in iter_text_slices(texts):
            contents = texts[bounds].fill_null("").to_pylist()
            words = split_words(contents)
            rows = zip(
                contents,
                np.split(words.starts, words.offsets[1:-1]),
                word_ranges[bounds],
            )
            cleaned_texts += [
                _remove_word_ranges(content, starts, ranges.as_py() or [])
                for content, starts, ranges in rows
            ]
        return pa.array(cleaned_texts, pa.string())

    should_remove = col("words") >= rule.min_words
    ranges_to_remove = sort_array(
        collect_list(when(should_remove, array("first", "words")))
    ).alias("gone")
    spans = (
        find_repeated_spans(docs, rule)
        .groupBy("key")
        .agg(ranges_to_remove, count_if(~should_remove).alias("short"))
    )
    text = col("row.text").cast("string")
    has_removals = F.size("gone") > 0
    cleaned_text = when(
        has_removals, remove_ranges_udf(when(has_removals, text), "gone")
    ).otherwise(text)
    rows = (
        wrap_keyed_rows(docs)
        .join(spans, "key", "left")
        .withColumn("kept", cleaned_text)
    )
    n_removed = coalesce(length(text) - length("kept"), lit(0)).cast("long")
    row = col("row").withField("n_removed", n_removed)
    rows_with_counts = rows.withColumn(
        "row", row.withField("n_short_repeats", zeroifnull("short"))
    )
    return unwrap_with_text(rows_with_counts, col("kept"))
