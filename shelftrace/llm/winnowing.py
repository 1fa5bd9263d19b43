"""Local document fingerprints by winnowing, in built-in functions only.

Every ``gram`` consecutive words are hashed, and of every ``window`` consecutive hashes the least is
kept with its position. Two texts that share ``gram + window - 1`` consecutive words therefore share
a fingerprint, and none comes from fewer than ``gram`` shared words. See Schleimer, Wilkerson and
Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_repeat,
    array_union,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from shelftrace.functions.columns import ColumnOrName, as_column, let
from shelftrace.llm.arrays import doubling_steps

NGRAM_SIZE = 5
WINDOW = 4

# Thai, Lao, kana and Han are written without spaces, so each of their characters is a word.
_UNSPACED_CHAR_RANGES = "\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff"
WORD_PATTERN = rf"(?U)[^\s{_UNSPACED_CHAR_RANGES}]+|[{_UNSPACED_CHAR_RANGES}]"


def _zip_with_shifted(
    values: Column, shift: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each element with the one ``shift`` places on. The result is that much shorter."""

    def pairs(bound: Column) -> Column:
        count = size(bound) - shift
        return zip_with(
            F.slice(bound, 1, count), F.slice(bound, shift + 1, count), combine
        )

    return let(values, pairs)


def _make_hash_combiner(later_words: int) -> Callable[[Column, Column], Column]:
    """Extend a cyclic polynomial hash by the hash of the next ``later_words`` words."""
    bits = later_words % 64

    def roll(earlier: Column, later: Column) -> Column:
        rotated = shiftleft(earlier, bits).bitwiseOR(
            shiftrightunsigned(earlier, -bits % 64)
        )
        return rotated.bitwiseXOR(later)

    return roll


def _rolling_hashes(words: Column, gram: int) -> Column:
    """The cyclic polynomial hash of every ``gram`` consecutive word hashes.

    Array functions carry no state from one element to the next. The hashes are therefore rolled
    for all positions at once: each pass doubles the words in a hash, or rolls in one more.
    """
    hashes, length = words, 1
    for digit in f"{gram:b}"[1:]:
        hashes = _zip_with_shifted(hashes, length, _make_hash_combiner(length))
        length = 2 * length
        if digit == "1":
            count = size(words) - length
            following = F.slice(words, length + 1, count)
            hashes = zip_with(
                F.slice(hashes, 1, count), following, _make_hash_combiner(1)
            )
            length += 1
    return hashes


def ngram_hashes(text: ColumnOrName, gram: int = NGRAM_SIZE) -> Column:
    """The hash of every ``gram`` words of ``text``, ignoring case and the kind of white space.

    A shorter text has one hash of all its words; a null or blank one has none.
    """

    def hashes(words: Column) -> Column:
        padded = concat(words, array_repeat(lit(0).cast("long"), gram - size(words)))
        rolled = let(padded, lambda bound: _rolling_hashes(bound, gram))
        return when(size(words) > 0, rolled).otherwise(words)

    lowered = lower(coalesce(as_column(text).cast("string"), lit("")))
    words = regexp_extract_all(lowered, lit(WORD_PATTERN), 0)
    return let(transform(words, lambda word: xxhash64(word)), hashes)


def winnow(hashes: Column, window: int = WINDOW) -> Column:
    """The least of every ``window`` hashes, the rightmost on a tie, as ``(position, hash)``.

    Each is listed once, in order of position. Fewer hashes than that count as one window.
    """

    def select(values: Column) -> Column:
        def lesser(left: Column, right: Column) -> Column:
            return when(get(values, right) <= get(values, left), right).otherwise(left)

        def fingerprint(position: Column) -> Column:
            return struct(
                position.alias("position"), get(values, position).alias("hash")
            )

        positions = sequence(lit(0), greatest(size(values), lit(window)) - 1)
        least = reduce(
            lambda best, shift: _zip_with_shifted(best, shift, lesser),
            doubling_steps(window),
            positions,
        )
        return transform(F.slice(array_distinct(least), 1, size(values)), fingerprint)

    return let(hashes, select)


def fingerprints(
    text: ColumnOrName, gram: int = NGRAM_SIZE, window: int = WINDOW
) -> Column:
    """The fingerprints of a text. A position counts words from 0."""
    return winnow(ngram_hashes(text, gram), window)


def fingerprint_documents(
    docs: DataFrame, gram: int = NGRAM_SIZE, window: int = WINDOW
) -> DataFrame:
    """``docs`` with the column ``fingerprints``, row by row and without a shuffle.

    Null, empty and blank texts get an empty list. Equal texts get equal lists.
    """
    return docs.withColumn("fingerprints", fingerprints("text", gram, window))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """The Jaccard similarity of the hashes in two lists of fingerprints; 1 if both are empty."""
    shared = size(array_intersect(left["hash"], right["hash"]))
    every = size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(shared, every), lit(1.0))


def matching_positions(left: Column, right: Column) -> Column:
    """Where two texts match: for each shared hash, a word position in ``left`` and in ``right``."""

    def tagged(prints: Column, side: int) -> Column:
        return transform(
            prints, lambda one: struct(one["hash"], lit(side), one["position"])
        )

    def across(one: Column, two: Column) -> Column:
        meet = (one["hash"] == two["hash"]) & (one["side"] < two["side"])
        return when(
            meet, struct(one["position"].alias("left"), two["position"].alias("right"))
        )

    def neighbours(merged: Column) -> Column:
        return zip_with(merged, F.slice(merged, 2, size(merged)), across)

    kind = "array<struct<hash: bigint, side: int, position: int>>"
    merged = sort_array(concat(tagged(left, 0).cast(kind), tagged(right, 1).cast(kind)))
    return sort_array(array_compact(let(merged, neighbours)))
