import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from shelftrace.llm.arrays import mix64, sliding_argmin
from shelftrace.llm.words import shingles, split_words
from tests.llm.support import text, word_shingles


def assert_one_to_one(hashes, values):
    assert len(hashes) == len(values)
    assert len(set(zip(hashes, values))) == len(set(hashes)) == len(set(values))


@given(st.lists(st.text("abAB1éÉ ,\n ", max_size=40), max_size=5))
def test_words_and_shingles_match_regex_tokenization(texts):
    words = split_words(texts)
    tokens = [
        texts[row][start : start + length]
        for row, start, length in zip(words.rows(), words.starts, words.lengths)
    ]
    assert tokens == [word for doc in texts for word in re.findall(r"\w+", doc)]
    assert_one_to_one(words.hashes.tolist(), [word.lower() for word in tokens])

    hashes, offsets = shingles(texts, 3)
    expected = [word_shingles(doc, 3) for doc in texts]
    assert np.diff(offsets).tolist() == [len(doc_shingles) for doc_shingles in expected]
    assert_one_to_one(hashes.tolist(), sum(expected, []))


def test_long_text_hashes_are_independent_of_batch_position():
    long_text = text(1, 40_000)
    assert (
        split_words(["pad", long_text]).hashes[1:].tolist()
        == split_words([long_text]).hashes.tolist()
    )


def test_cjk_text_is_tokenized_per_character():
    assert split_words(["東京へ go"]).lengths.tolist() == [1, 1, 1, 2]


def test_prefix_hash_equals_hash_of_truncated_word():
    words = split_words(["Stupidity stup"], prefixes=[4])
    assert words.prefixes[0][0] == words.hashes[1]


@given(st.lists(st.integers(0, 4), max_size=30), st.integers(1, 9))
def test_sliding_argmin_returns_first_index_on_ties(values, width):
    hashes = mix64(np.array(values, np.int64))
    expected = [
        i + hashes[i : i + width].argmin() for i in range(len(values) - width + 1)
    ]
    assert sliding_argmin(hashes, width).tolist() == expected
