"""Detect near-duplicate documents by probability Jaccard similarity, using ProbMinHash.

Each document is modelled as a frequency distribution over its word shingles. Without repeated
shingles, the measure reduces to ordinary Jaccard similarity. See Ertl, "ProbMinHash" (2020), and
Moulton and Jiang, "Maximally Consistent Sampling" (2018).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from shelftrace.llm import arrays
from shelftrace.llm.banding import THRESHOLD, Bands, build_candidate_groups
from shelftrace.llm.corpus import (
    KEY_SCHEMA,
    wrap_keyed_rows,
    select_keyed_texts,
    map_slices,
)
from shelftrace.llm.linking import similar_classes
from shelftrace.llm.words import SHINGLE_WORDS, shingles
from shelftrace.operators.relational import salted_join, top_n_per_key
from shelftrace.storage import materialize, materialize_steps

_ARRIVALS_PER_STEP = 2**16


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Settings for matching documents at or above ``threshold`` on shingles of ``shingle_words``.

    A pair exactly at the threshold is found with probability ``recall``; more similar pairs are
    found with higher probability.
    """

    threshold: float = THRESHOLD
    shingle_words: int = SHINGLE_WORDS
    recall: float = 0.99999
    max_signature_size: int = 256

    @property
    def bands(self) -> Bands:
        return Bands.tuned(self.threshold, self.recall, self.max_signature_size)


def compute_weighted_shingles(
    texts: list[str], width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and count of each distinct shingle in each text."""
    hashes, offsets = _compute_sorted_shingles(texts, width)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    run_starts = np.flatnonzero(arrays.changes(hashes) | arrays.changes(rows))
    return rows[run_starts], hashes[run_starts], np.diff(run_starts, append=len(hashes))


def _compute_sorted_shingles(
    texts: list[str], width: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = shingles(texts, width)
    for text_hashes in np.split(hashes.view(np.int64), offsets[1:-1]):
        text_hashes.sort()
    return hashes, offsets


def prob_minhash(
    rows: np.ndarray, elements: np.ndarray, weights: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Compute signatures of ``shape`` whose collision rate is the probability Jaccard similarity.

    Each element generates a Poisson process with its weight as the rate and its hash as the seed.
    Each arrival is assigned to a random component, which keeps the earliest element. An element is
    pruned once its time passes the latest component of its row, which for most happens immediately.
    """
    num_rows, signature_size = shape
    min_times = np.full(num_rows * signature_size, np.inf)
    signatures = np.zeros(num_rows * signature_size, np.uint64)
    elapsed, num_drawn = np.zeros(len(elements)), 0
    while len(elements):
        batch_size = min(max(1, _ARRIVALS_PER_STEP // len(elements)), num_drawn + 1)
        counters = (
            np.arange(num_drawn, num_drawn + batch_size, dtype=np.uint64)
            * arrays.GOLDEN_GAMMA
        )
        bits = arrays.mix64(counters[:, None] + elements)
        waits = -np.log(((bits >> np.uint64(24)) + 0.5) / 2**40)
        waits[0] += elapsed
        cumulative_waits = np.cumsum(waits, axis=0)
        arrival_times = (cumulative_waits / weights).ravel()
        components = (
            (bits & np.uint64(2**24 - 1)).view(np.int64) * signature_size
        ) >> 24
        cells = (rows * signature_size + components).ravel()
        np.minimum.at(min_times, cells, arrival_times)
        min_indices = np.flatnonzero(arrival_times == min_times[cells])
        signatures[cells[min_indices]] = elements[min_indices % len(elements)]

        active = np.flatnonzero(
            cumulative_waits[-1] / weights < min_times.reshape(shape).max(axis=1)[rows]
        )
        rows = rows[active]
        elements = elements[active]
        weights = weights[active]
        elapsed = cumulative_waits[-1, active]
        num_drawn = num_drawn + batch_size
    return signatures.reshape(shape)


def probability_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Return exact multiset similarity: the sum over shared i of 1 / sum_j max(xj/xi, yj/yi)."""
    (left_values, x), (right_values, y) = (
        np.unique(side, return_counts=True) for side in (left, right)
    )
    _, left_idx, right_idx = np.intersect1d(
        left_values, right_values, assume_unique=True, return_indices=True
    )
    order = np.argsort(x[left_idx] / y[right_idx])
    x, y = x[left_idx[order]], y[right_idx[order]]
    # In this order, the maximum is the y term for j < i and the x term for j >= i.
    x_suffix_sum = len(left) - np.cumsum(x) + x
    y_prefix_sum = len(right) - y.sum() + np.cumsum(y) - y
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def _similarity_column(left: Column, right: Column) -> Column:
    @arrow_udf("double")
    def similarity(lhs: pa.Array, rhs: pa.Array) -> pa.Array:
        pairs = ((x.values.to_numpy(), y.values.to_numpy()) for x, y in zip(lhs, rhs))
        return pa.array([probability_jaccard(*pair) for pair in pairs], pa.float64())

    return similarity(left, right)


def _build_sketches(texts: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Return each ``key`` with its LSH ``buckets`` and a ``digest`` for exact deduplication."""
    bands = rule.bands

    def sketch_batch(batch: pa.RecordBatch) -> list:
        contents = batch["text"].to_pylist()
        rows, elements, weights = compute_weighted_shingles(
            contents, rule.shingle_words
        )
        signatures = prob_minhash(rows, elements, weights, (len(batch), bands.values))
        has_words = np.bincount(rows, minlength=len(batch)) > 0
        offsets = arrays.lengths_to_offsets(has_words * bands.count)
        buckets = arrays.to_binary_array(
            bands.buckets(signatures[has_words]).ravel(), offsets
        )
        return [
            batch["key"],
            [xxhash.xxh128_digest(text.encode()) for text in contents],
            buckets,
        ]

    return materialize(
        map_slices(
            texts, sketch_batch, f"key {KEY_SCHEMA}, digest binary, buckets binary"
        )
    )


def _compute_item_shingles(texts: DataFrame, items: DataFrame, width: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> list:
        sorted_shingles = _compute_sorted_shingles(batch["text"].to_pylist(), width)
        return [batch["item"], arrays.to_hash_list_array(*sorted_shingles)]

    item_texts = texts.join(items, "key").dropDuplicates(["key"])
    return materialize(
        map_slices(item_texts, shingle_batch, "item long, shingles array<long>")
    )


def _cluster_texts(texts: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Collapse exact duplicates into items and cluster them. Only LSH candidates need shingles."""
    sketches = _build_sketches(texts, rule)
    distinct = sketches.groupBy("digest").agg(
        F.min(struct("key", "buckets")).alias("least"), count("*").alias("copies")
    )
    item = monotonically_increasing_id().alias("item")
    items = materialize(distinct.select(item, "digest", "least.*", "copies"))

    members = build_candidate_groups(items, rule.bands)
    candidates = items.select("item", "key").join(members, "item", "left_semi")
    item_shingles = _compute_item_shingles(texts, candidates, rule.shingle_words)
    clustered = materialize(
        items.join(
            similar_classes(members, item_shingles, _similarity_column, rule.threshold),
            "item",
            "left",
        )
        .filter(col("class").isNotNull() | (col("copies") > 1))
        .select("digest", "key", coalesce("class", "item").alias("class"))
    )
    canonical_keys = clustered.groupBy("class").agg(F.min("key").alias("first"))
    by_digest = salted_join(clustered, canonical_keys, ["class"]).select(
        "digest", "first"
    )
    assignments = salted_join(sketches.select("digest", "key"), by_digest, ["digest"])
    return assignments.groupBy("key", "first").agg(count("*").alias("rows"))


def _find_duplicate_keys(docs: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Return each ``key`` with duplicates, its count of ``rows`` and its class's ``first`` key."""
    steps = partial(_cluster_texts, select_keyed_texts(docs), rule)
    return materialize_steps(docs.sparkSession, steps)


def assign_near_duplicate_classes(
    docs: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the class's minimum id) and ``is_duplicate`` for each row.

    A class is a connected component of near duplicates, and all but its first document are flagged
    as duplicates. Texts without words match only identical texts, so all null and empty texts form
    one class. A text shorter than the shingle width is treated as a single shingle.
    """
    keys = (
        select_keyed_texts(docs)
        .select("key")
        .join(_find_duplicate_keys(docs, rule), "key", "left")
    )
    canonical_key = coalesce("first", "key")
    is_duplicate = (canonical_key != col("key")).alias("is_duplicate")
    return keys.select(
        "key.doc_id", canonical_key["doc_id"].alias("class_id"), is_duplicate
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row for the first document of each class."""
    rows = wrap_keyed_rows(docs)
    duplicate_keys = _find_duplicate_keys(docs, rule)
    unique_rows = rows.join(
        duplicate_keys.filter("key != first OR rows > 1"), "key", "left_anti"
    )
    # Choosing among rows with the same key needs an extra shuffle, so do it only for repeated keys.
    if (repeated_keys := duplicate_keys.filter("key = first AND rows > 1")).isEmpty():
        return unique_rows.select("row.*")
    repeated_rows = rows.join(repeated_keys, "key", "left_semi")
    deduplicated = top_n_per_key(repeated_rows, ["key"], [xxhash64(to_json("row"))], 1)
    return unique_rows.union(deduplicated.select(unique_rows.columns)).select("row.*")
