import random

import pytest
import xxhash
from pyspark.sql.functions import lit

from shelftrace.llm.winnowing import (
    fingerprint_documents,
    fingerprints,
    matching_positions,
    jaccard_similarity,
    winnow,
)
from tests.llm.support import documents, make_edge_case_rows, prose, text
from tests.support import make_df


def rotate_left(value: int, bits: int) -> int:
    return (value << bits | value >> 64 - bits) % 2**64


def brute_force_winnow(
    words: list[str], ngram_size: int, window_size: int
) -> list[tuple[int, int]]:
    """Compute rolling n-gram hashes and select the rightmost minimum of each window."""
    word_hashes = [
        xxhash.xxh64_intdigest(word.lower().encode(), seed=42) for word in words
    ]
    word_hashes += [0] * (ngram_size - len(word_hashes)) if word_hashes else []
    rolling_hash, hashes = 0, []
    for i, word_hash in enumerate(word_hashes):
        outgoing_hash = (
            rotate_left(word_hashes[i - ngram_size], ngram_size)
            if i >= ngram_size
            else 0
        )
        rolling_hash = rotate_left(rolling_hash, 1) ^ word_hash ^ outgoing_hash
        hashes.append(rolling_hash - (rolling_hash >> 63 << 64))
    hashes = hashes[ngram_size - 1 :]
    starts = range(max(len(hashes) - window_size + 1, bool(hashes)))
    windows = [range(len(hashes))[i : i + window_size] for i in starts]
    min_positions = {
        min(reversed(positions), key=hashes.__getitem__) for positions in windows
    }
    return [(i, hashes[i]) for i in sorted(min_positions)]


def test_winnow_matches_paper_example(spark):
    hashes = lit([77, 74, 42, 17, 98, 50, 17, 98, 8, 88, 67, 39, 77, 74, 42, 17, 98])
    (actual,) = spark.range(1).select(winnow(hashes, 4)).first()
    assert [tuple(row) for row in actual] == [
        (3, 17),
        (6, 17),
        (8, 8),
        (11, 39),
        (15, 17),
    ]


@pytest.mark.parametrize("gram, window", [(5, 4), (1, 1), (2, 7), (7, 3)])
def test_fingerprints_match_brute_force(spark, gram, window):
    rng = random.Random(gram)
    rows = [
        (count, "\n ".join(rng.choices(["a", "A", "b."], k=count)))
        for count in range(40)
    ]
    result_df = fingerprint_documents(
        documents(spark, rows + make_edge_case_rows()), gram, window
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    for content, actual in result_df.select("text", "fingerprints").collect():
        words = (content or "").replace("一二三", "一 二 三").split()
        assert [tuple(row) for row in actual] == brute_force_winnow(words, gram, window)


def test_always_locates_eight_word_overlap(spark):
    rows = [
        [
            " ".join(prose(seed + i, 30 + seed // 100) + prose(i, 8))
            for seed in (100, 900)
        ]
        for i in range(60)
    ]
    pairs_df = make_df(spark, "one string, two string", rows)
    for (matches,) in pairs_df.select(
        matching_positions(*map(fingerprints, pairs_df.columns))
    ).collect():
        assert matches and all(
            31 <= left <= 34 and right == left + 8 for left, right in matches
        )


def test_splits_words_on_unicode_whitespace(spark):
    rows = [
        [text(1, 60).replace(" ", space)] for space in " \t\x85\xa0\u2003\u202f\u3000"
    ]
    assert (
        make_df(spark, "text string", rows)
        .select(fingerprints("text"))
        .distinct()
        .count()
        == 1
    )


def test_jaccard_similarity_of_empty_disjoint_and_overlapping_texts(spark):
    rows = [
        (None, ""),
        ("a", ""),
        (text(1, 400), text(2, 400)),
        (text(1, 400), text(1, 200)),
    ]
    pairs_df = make_df(spark, "one string, two string", rows)
    actual = pairs_df.select(
        jaccard_similarity(*map(fingerprints, pairs_df.columns))
    ).collect()
    assert [value for (value,) in actual] == [1, 0, 0, pytest.approx(0.5, abs=0.06)]
    assert fingerprint_documents(documents(spark, [])).collect() == []
