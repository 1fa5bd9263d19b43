"""Cluster similar texts within candidate groups without an all-pairs comparison.

Two texts are *linked* if their exact similarity meets the threshold, and a *class* is a connected
component of those links. The result is the same as verifying every pair in every candidate group.
The algorithm has three steps:

1. Compare each member with its group's centre. This links most near duplicates and reduces each
   member to its symmetric *difference*: the shingles it adds or lacks relative to the centre.
2. Apply prefix filtering to groups that still contain several classes. Differences are sorted by
   ascending frequency and end with a shared sentinel. Every entry before the first one that two
   members share is a mismatch, so each position gives an upper bound on their similarity and only
   a prefix can produce a link. See Xiao et al., "Efficient Similarity Joins for Near Duplicate
   Detection" (2008).
3. For each entry, prune members that could not link even with the best bounds among its members.
   Verify the rest against a few *pivots*, then remove those pivots. Repeat with more and more
   pivots until no entry spans multiple classes.

Classes are merged between iterations of step 3, so a densely linked group never needs all pairs.
That only happens when all members fall just below the threshold, in which case a bitmap filter
rejects most pairs.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    arrow_udf,
    bit_count,
    bit_xor,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    max_by,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shelftrace.llm import arrays
from shelftrace.llm.corpus import map_batches, slice_by_size
from shelftrace.operators.graph import connected_components
from shelftrace.operators.relational import (
    lookup_join,
    prefilter_by_keys,
    salted_join,
    top_n_per_key,
)
from shelftrace.storage import discard, materialize, row_count

_FIRST_PIVOTS = 4
_PIVOT_GROWTH = 4

# Spark applies top-N-per-key limits below 1,000 within each task, before the shuffle.
_MAX_LEAP = 512

_ROUNDING = 1e-9
_PARITY_WORDS = 8
_SHINGLES_PER_STEP = 2**17
_LINKS_PER_TASK = 1_000_000


def compute_shingle_differences(
    left: pa.ListArray, right: pa.ListArray
) -> pa.ListArray:
    """Return the row-wise symmetric difference: each ``shingle`` with its ``count`` in ``left``."""
    sides = left, right
    row_indices = np.arange(len(left))
    rows = np.concatenate(
        [np.repeat(row_indices, side.value_lengths().to_numpy()) for side in sides]
    )
    values = np.concatenate([side.flatten().to_numpy() for side in sides])
    _, first_indices, inverse = np.unique(
        values.view(np.uint64) ^ arrays.mix64(rows), True, True
    )
    left_counts, right_counts = (
        np.bincount(side, minlength=len(first_indices))
        for side in np.split(inverse, [len(left.flatten())])
    )
    differing = np.flatnonzero((left_counts == 0) | (right_counts == 0))
    differing = differing[np.argsort(rows[first_indices[differing]], kind="stable")]
    columns = [values[first_indices[differing]], left_counts[differing]]
    offsets = arrays.lengths_to_offsets(
        np.bincount(rows[first_indices[differing]], minlength=len(left))
    )
    entries = pa.StructArray.from_arrays(columns, ["shingle", "count"])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)


def _shingle_difference_column(left: Column, right: Column) -> Column:
    @arrow_udf("array<struct<shingle: bigint, count: bigint>>")
    def difference(lhs: pa.Array, rhs: pa.Array) -> pa.Array:
        sizes = lhs.value_lengths().to_numpy() + rhs.value_lengths().to_numpy()
        chunks = slice_by_size(sizes, _SHINGLES_PER_STEP)
        return pa.concat_arrays(
            [compute_shingle_differences(lhs[chunk], rhs[chunk]) for chunk in chunks]
        )

    return difference(left, right)


def contract_to_stars(sources: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
    """Contract each connected component to a star whose edges point to its minimum node."""
    nodes, edges = np.unique(np.stack([sources, targets]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return [nodes[non_roots], nodes[roots[non_roots]]]


def _find_components(links: DataFrame) -> DataFrame:
    """Find connected components, first contracting a bounded partition of links in each task."""

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        if partition := list(batches):
            yield contract_to_stars(
                *(column.to_numpy() for column in pa.Table.from_batches(partition))
            )

    links = materialize(links.select("source", "target"))
    if not (num_partitions := math.ceil(row_count(links) / _LINKS_PER_TASK)):
        return links
    contracted = map_batches(
        links.repartition(num_partitions),
        contract_partition,
        "source long, target long",
    )
    return (
        connected_components(contracted)
        if num_partitions > 1
        else materialize(contracted)
    )


def _relabel_classes(rows: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each ``class`` in ``rows`` with the class it was merged into, if any."""
    joined = lookup_join(
        rows, merges.toDF("class", "least"), row_count(merges), ["class"], "left"
    )
    return joined.withColumn("class", coalesce("least", "class")).select(rows.columns)


def _contested_entries(comparisons: DataFrame, classes: DataFrame) -> DataFrame:
    """Explode the differences into one row per entry, for candidate groups with multiple classes.

    The trailing sentinel has a null ``count``.
    """
    members = comparisons.join(classes, "item", "left")
    members = materialize(members.withColumn("class", coalesce("class", "item")))
    is_mixed = (F.min("class") < F.max("class")).alias("is_mixed")
    mixed_groups = members.groupBy("centre").agg(is_mixed).filter("is_mixed")
    entry = explode(array_append("difference", get("difference", -1))).alias("entry")
    member_columns = ["centre", "item", "class", "total", "distinct"]
    entries = salted_join(members, mixed_groups, ["centre"]).select(
        *member_columns, entry
    )
    entry_key = xxhash64("centre", "entry.shingle").alias("entry")
    entries = materialize(entries.select(*member_columns, entry_key, "entry.count"))
    discard(members)
    return entries


@dataclass(frozen=True)
class _Linker:
    shingles: DataFrame
    similarity: Callable[[Column, Column], Column]
    threshold: float

    def side_by_side(self, pairs: DataFrame, other_key: str) -> DataFrame:
        """Add ``shingles`` (for ``item``), ``theirs`` (for ``other_key``) and ``is_linked``."""
        left = prefilter_by_keys(self.shingles, pairs.select("item"))
        right = prefilter_by_keys(
            self.shingles.toDF(other_key, "theirs"), pairs.select(other_key)
        )
        is_linked = self.similarity(col("shingles"), col("theirs")) >= self.threshold
        joined = salted_join(pairs, right, [other_key]).join(left, "item")
        return joined.withColumn("is_linked", is_linked)

    def against_centres(self, members: DataFrame) -> DataFrame:
        pairs = self.side_by_side(
            members.filter(col("item") != col("centre")), "centre"
        )
        return materialize(
            pairs.select(
                *["centre", "item", "is_linked"],
                size("shingles").alias("total"),
                size(array_distinct("shingles")).alias("distinct"),
                _shingle_difference_column(col("shingles"), col("theirs")).alias(
                    "difference"
                ),
            )
        )

    def prefixes(self, entries: DataFrame) -> DataFrame:
        """Return each ``entry`` that could be the first an ``item`` shares with a linked item.

        Linked texts must overlap by at least the sum of their two overlap shares. ``traits`` holds
        the pruning bounds: ``offer`` is the remaining distinct shingles minus the item's share,
        ``need`` is that share plus the centre's shingles missing so far, and ``loss`` is the weight
        added so far divided by the remaining weight. ``parity`` is an XOR bitmap of the entries
        shared with another class, and ``spare`` is the item's Hamming distance budget for it.
        """
        shared_frequency = when(F.min("class") < F.max("class"), F.count("*")).alias(
            "holders"
        )
        frequencies = entries.groupBy("entry").agg(shared_frequency).dropna()
        count = col("count")
        is_shared = col("holders").isNotNull()
        item_window = Window.partitionBy("centre", "item").orderBy(
            count.isNull(), "holders", "entry"
        )
        preceding_window = item_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = item_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        remaining_weight = col("total") - coalesce(
            F.sum(count).over(preceding_window), lit(0)
        )
        remaining_distinct = col("distinct") - count_if(count > 0).over(
            preceding_window
        )
        repeats = remaining_weight - remaining_distinct
        overlap_share = (self.threshold * col("total") - repeats) / (1 + self.threshold)
        unshared_count = count_if(count.isNotNull() & ~is_shared).over(full_window)

        bit_position = when(
            count.isNotNull() & is_shared, shiftrightunsigned("entry", 40)
        )
        bit = call_function(
            "shiftleft", lit(1).cast("long"), (bit_position % 64).cast("int")
        )
        word_index = shiftright(bit_position, 6) % _PARITY_WORDS
        masks = (when(word_index == i, bit).otherwise(0) for i in range(_PARITY_WORDS))
        bounds = struct(
            (remaining_distinct - overlap_share).alias("offer"),
            (count_if(count == 0).over(preceding_window) + overlap_share).alias("need"),
            (try_divide("total", remaining_weight) - 1).alias("loss"),
            (col("distinct") - unshared_count - 2 * overlap_share).alias("spare"),
            array([bit_xor(mask).over(full_window) for mask in masks]).alias("parity"),
        )
        # Most members can be pruned by their unshared weight alone, which is cheaper to compute.
        unshared_weight = F.sum(when(~is_shared, count)).over(full_window)
        annotated = salted_join(entries, frequencies, ["entry"], "left").withColumn(
            "own", unshared_weight
        )
        annotated = annotated.filter(
            zeroifnull("own") <= (1 - self.threshold) * col("total")
        )
        annotated = annotated.withColumn("traits", bounds)
        postings = annotated.filter(is_shared & self.can_bear(col("traits.loss")))
        return materialize(postings.select("entry", "item", "class", "traits"))

    def can_bear(self, loss: Column) -> Column:
        return self.threshold * (1 + loss) <= 1

    def may_link(self, left: Column, right: Column) -> Column:
        meets_overlap = (left["offer"] >= right["need"]) & (
            right["offer"] >= left["need"]
        )
        return meets_overlap & self.can_bear(left["loss"] + right["loss"])

    def contenders(self, postings: DataFrame) -> DataFrame:
        """Filter ``postings`` to those that could link to another class at their entry.

        ``outsider`` flags rows whose class differs from that of the entry's top-priority posting.
        """
        best_bounds = struct(
            F.max("traits.offer").alias("offer"),
            *(F.min(f"traits.{name}").alias(name) for name in ("need", "loss")),
        )
        is_mixed = (F.min("class") < F.max("class")).alias("is_mixed")
        leading_class = max_by("class", _pivot_priority()).alias("leading")
        entries = postings.groupBy("entry").agg(
            best_bounds.alias("best"), leading_class, is_mixed
        )
        joined = salted_join(postings, entries.filter("is_mixed"), ["entry"])
        candidates = joined.filter(self.may_link(col("traits"), col("best")))
        is_other_class = (col("class") != col("leading")).alias("outsider")
        return materialize(candidates.select(*postings.columns, is_other_class))

    def merges(self, candidate_pairs: DataFrame) -> DataFrame:
        """Verify candidate pairs and return the connected components, with one node per class."""
        left = col("traits")
        right = col("pivot.traits")
        xor_words = (
            left.parity[i].bitwiseXOR(right.parity[i]) for i in range(_PARITY_WORDS)
        )
        within_hamming_bound = (
            sum(map(bit_count, xor_words)) <= left["spare"] + right["spare"]
        )
        filtered = candidate_pairs.filter(
            self.may_link(left, right) & within_hamming_bound
        )
        endpoints = struct("item", "class"), struct("pivot.item", "pivot.class")
        pairs = filtered.select(
            least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
        )
        pairs = pairs.select("low.*", "high.*").toDF(
            "partner", "target", "item", "source"
        )
        pairs = materialize(pairs.distinct())
        if row_count(pairs):
            pairs = self.side_by_side(pairs, "partner").filter("is_linked")
        return _find_components(pairs)


def _pivot_priority() -> Column:
    return col("traits.offer") - col("traits.need")


def _meetings(candidates: DataFrame, pivots: DataFrame) -> DataFrame:
    """Pair each candidate with every ``pivot`` that has the same entry and a different class."""
    pivot_structs = pivots.select(
        "entry", struct("item", "class", "traits").alias("pivot")
    )
    return salted_join(candidates, pivot_structs, ["entry"]).filter(
        col("class") != col("pivot.class")
    )


def _merge_linked_classes(
    linker: _Linker, postings: DataFrame, classes: DataFrame
) -> DataFrame:
    """Merge ``classes`` using all links among ``postings``.

    The pivot count grows each iteration by a fixed factor, or as fast as the candidate set shrinks.
    """
    num_pivots, pair_budget = _FIRST_PIVOTS, 0
    while row_count(postings):
        candidates = linker.contenders(postings)
        pair_budget = pair_budget or num_pivots * row_count(candidates)
        num_pivots = max(
            num_pivots, min(pair_budget // max(1, row_count(candidates)), _MAX_LEAP)
        )
        order = [_pivot_priority().desc(), "item"]
        ranked = materialize(
            top_n_per_key(candidates, ["entry", "outsider"], order, num_pivots + 1)
        )
        pivots = ranked.filter(col("place") <= num_pivots)
        merges = linker.merges(_meetings(candidates, pivots))
        if row_count(merges):
            classes = materialize(_relabel_classes(classes, merges).union(merges))

        pending_entries = ranked.filter(
            col("outsider") & (col("place") > num_pivots)
        ).select("entry")
        if pending_entries.isEmpty():
            break
        sort_key = struct((-_pivot_priority()).alias("rank"), "item")
        cutoffs = pivots.filter(col("place") == num_pivots).join(
            pending_entries, "entry"
        )
        cutoffs = cutoffs.select("entry", "outsider", sort_key.alias("last"))
        remaining = lookup_join(
            candidates, cutoffs, row_count(ranked) // num_pivots, ["entry", "outsider"]
        )
        remaining = remaining.filter(sort_key > col("last")).select(postings.columns)
        discard(postings)
        postings = materialize(_relabel_classes(remaining, merges))
        discard(candidates, ranked)
        num_pivots *= _PIVOT_GROWTH
    return classes


def similar_classes(
    members: DataFrame,
    shingles: DataFrame,
    similarity: Callable[[Column, Column], Column],
    threshold: float,
) -> DataFrame:
    """Return every linked ``item`` with its ``class``, identified by the class's minimum item.

    ``members`` is the output of :func:`shelftrace.llm.banding.build_candidate_groups`, and
    ``shingles`` is a materialized table of each ``item`` and its ``shingles``. ``similarity``
    computes the Jaccard similarity of two such arrays, or their probability Jaccard similarity if
    they contain duplicates.
    """
    linker = _Linker(shingles, similarity, threshold - _ROUNDING)
    comparisons = linker.against_centres(members)
    links = (
        comparisons.filter("is_linked")
        .select("item", "centre")
        .toDF("source", "target")
    )
    classes = _find_components(links).toDF("item", "class")
    entries = _contested_entries(comparisons, classes)
    if row_count(entries):
        postings = linker.prefixes(entries)
        discard(comparisons, entries)
        classes = _merge_linked_classes(linker, postings, classes)
    return classes.union(classes.select("class", "class").distinct())
