import random
import re
from dataclasses import replace
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelftrace.llm.arrays import mix64, lengths_to_offsets, deduplicate_segments
from shelftrace.llm.paragraphs import (
    ParagraphDedupConfig,
    remove_spans,
    minhash,
    chunk_long_lines,
    remove_repeated_paragraphs,
    find_repeated_spans,
)
from shelftrace.llm.words import split_words
from tests.llm.support import (
    documents,
    mutate_words,
    label_connected_components,
    make_edge_case_rows,
    prose,
    text,
    word_shingles,
)
from tests.support import assert_same_rows

RULE = ParagraphDedupConfig()


def get_chunk_spans(line: str) -> list[tuple[int, int]]:
    _, starts, counts = chunk_long_lines(split_words([line]), RULE.piece_words)
    return list(zip(starts.tolist(), counts.tolist()))


def brute_force_repeated_words(rows) -> set[tuple[int, int]]:
    """Return (doc_id, position) for each word in a repeated span. Assumes single-space-separated words."""

    def find_duplicates(spans):
        shingle_sets = [span[3] for span in spans]
        roots = label_connected_components(
            shingle_sets, lambda x, y: 5 * len(x & y) >= 4 * len(x | y)
        )
        return [span for i, span in enumerate(spans) if roots[i] != i]

    def get_span_shingles(words, offset, count):
        if count >= min(5, len(words)):
            return set(word_shingles(" ".join(words[offset : offset + count])))
        start = min(offset, len(words) - 5)
        return {(*words[start : start + 5], offset - start, count)}

    lines = []
    for doc_id, content in rows:
        doc_lines = [line.split() for line in content.split("\n") if line]
        for start, words in zip(accumulate(map(len, doc_lines), initial=0), doc_lines):
            lines.append(
                (
                    doc_id,
                    start,
                    len(words),
                    get_span_shingles(words, 0, len(words)),
                    words,
                )
            )
    duplicate_lines = find_duplicates(lines)
    chunks = [
        (doc_id, start + offset, count, get_span_shingles(words, offset, count))
        for doc_id, start, *_, words in (
            line for line in lines if line not in duplicate_lines
        )
        for offset, count in get_chunk_spans(" ".join(words))
    ]
    duplicate_spans = duplicate_lines + find_duplicates(chunks)
    return {
        (doc_id, start + i)
        for doc_id, start, count, *_ in duplicate_spans
        for i in range(count)
    }


def test_minhash_estimates_jaccard_similarity():
    left_signature, right_signature = minhash(
        np.r_[0:90, 10:100].astype(np.uint64), np.array([0, 90]), 4000
    )
    assert (left_signature == right_signature).mean() == pytest.approx(0.8, abs=0.02)


@given(st.lists(st.lists(st.integers(0, 5), max_size=8), max_size=6))
def test_deduplicates_hashes_within_each_row(rows):
    flat_hashes = mix64(np.array([value for row in rows for value in row], np.int64))
    hashes, offsets = deduplicate_segments(
        flat_hashes, lengths_to_offsets([len(row) for row in rows])
    )
    distinct = [value for row in rows for value in dict.fromkeys(row)]
    assert hashes.tolist() == mix64(np.array(distinct, np.int64)).tolist()
    assert np.diff(offsets).tolist() == [len(set(row)) for row in rows]


def test_chunks_cover_long_lines_and_prefer_sentence_boundaries():
    assert get_chunk_spans(text(1, 15)) == []
    starts, counts = zip(*get_chunk_spans(text(1, 500)))
    assert [*starts, 500] == list(accumulate(counts, initial=0)) and max(counts) <= 15
    assert get_chunk_spans(". ".join(text(seed, 12) for seed in range(3))) == [
        (0, 12),
        (12, 12),
        (24, 12),
    ]


@pytest.mark.parametrize(
    "spans, expected",
    [
        ([(0, 2)], "cd\nef"),
        ([(3, 5)], "ab\nef"),
        ([(3, 5), (6, 8)], "ab"),
        ([(0, 2), (3, 5), (6, 8)], ""),
        ([(1, 4), (2, 7)], "af"),
        ([(3, 5), (4, 5)], "ab\nef"),
    ],
)
def test_remove_spans_leaves_no_blank_lines(spans, expected):
    assert remove_spans("ab\ncd\nef", spans) == expected


def test_paragraph_deduplication_matches_brute_force(spread):
    lines = [
        " ".join(mutate_words(prose(i % 4, 120), 10 + i, i % 5)) for i in range(60)
    ]
    lines += [text(7, 19), text(8, 20), text(9, 2), text(7, 19), "", text(6, 3)]
    lines += [text(8, 20), text(8, 24), text(8, 31), text(9, 2), text(5, 8), text(5, 9)]
    lines += [
        f"{text(80 + i, 40)} {text(70, 30 + 9 * i)} {text(90 + i, 9)}" for i in range(6)
    ]
    rows = [(i, "\n".join(lines[3 * i : 3 * i + 3])) for i in range(len(lines) // 3)]

    repeated_words = brute_force_repeated_words(rows)
    expected = []
    for doc_id, content in rows:
        retained_words = []
        for is_repeated, run in groupby(
            enumerate(content.split()), lambda w: (doc_id, w[0]) in repeated_words
        ):
            run = [word for _, word in run]
            retained_words += [] if is_repeated and len(run) >= RULE.min_words else run
        expected.append((doc_id, retained_words))
    cleaned_rows = remove_repeated_paragraphs(documents(spread, rows)).collect()
    assert_same_rows([(row.doc_id, row.text.split()) for row in cleaned_rows], expected)
    assert all(
        row.n_removed == len(rows[row.doc_id][1]) - len(row.text)
        for row in cleaned_rows
    )


def test_short_repeats_are_detected_and_removed_according_to_min_words(spark):
    rows = [(i, f"Share this!\n{text(i, 30)}\n\n{text(9, 7 + i)}.") for i in (1, 2)]
    docs = documents(spark, rows)
    spans_df = find_repeated_spans(docs).select("key.doc_id", "first", "words")
    assert_same_rows(spans_df, [(2, 0, 2), (2, 32, 9)])
    for min_words, expected_second_row in (
        (20, (rows[1][1], 2)),
        (1, (f"{text(2, 30)}\n", 0)),
    ):
        cleaned_df = remove_repeated_paragraphs(
            docs, replace(RULE, min_words=min_words)
        )
        assert_same_rows(
            cleaned_df.select("text", "n_short_repeats"),
            [(rows[0][1], 0), expected_second_row],
        )


def test_removes_quotations_at_any_position_and_preserves_edge_case_rows(spark):
    source, rng = prose(1, 400), random.Random(0)
    quoted_spans = [
        (0, 50),
        (350, 400),
        (0, 400),
        *((i, i + 50) for i in rng.sample(range(350), 40)),
    ]
    unchanged_rows = [*make_edge_case_rows(), (0, " ".join(source))]
    rows, context_by_doc = [], {}
    for doc_id, (start, end) in enumerate(quoted_spans, 1):
        prefix = f"😀 {text(100 + doc_id, 200)} " if doc_id % 3 else ""
        suffix = f" {text(200 + doc_id, 200)}" if doc_id % 3 < 2 else ""
        quotation = (", " if doc_id % 2 else " ").join(source[start:end])
        rows.append((doc_id, prefix + quotation + suffix))
        context_by_doc[doc_id] = prefix, suffix.strip()
    docs = documents(spark, unchanged_rows + rows + rows[:3])
    cleaned_df = remove_repeated_paragraphs(docs)
    assert cleaned_df.columns == [*docs.columns, "n_short_repeats"]
    cleaned_rows = cleaned_df.collect()
    assert len(cleaned_rows) == len(unchanged_rows) + len(rows) + 3
    assert_same_rows(
        [row[:2] for row in cleaned_rows if not row.n_removed], unchanged_rows
    )
    for row in (row for row in cleaned_rows if row.n_removed):
        prefix, suffix = context_by_doc[row.doc_id]
        assert row.text.startswith(prefix) and row.text.endswith(suffix)
        remainder = row.text.removeprefix(prefix).removesuffix(suffix)
        assert len(re.findall(r"\w+", remainder)) <= 2 * RULE.piece_words


def test_preserves_last_remaining_copy_of_passage(spark):
    """The first paragraph containing the passage is dropped as a near duplicate of one without it."""
    passage = text(2, 60)
    rows = [
        (1, text(1, 400)),
        (2, f"{text(1, 400)} {passage}"),
        (3, f"{text(3, 90)} {passage}"),
    ]
    cleaned_df = remove_repeated_paragraphs(documents(spark, rows))
    assert_same_rows(cleaned_df.select("doc_id", "text"), [rows[0], (2, ""), rows[2]])


def test_periodic_text_is_reduced_to_a_few_repetitions(spark):
    phrase = text(1, 7)
    context = [text(2, 60), text(3, 60)]
    docs = documents(spark, [(1, f" {' '.join([phrase] * 3000)} ".join(context))])
    cleaned_text = remove_repeated_paragraphs(docs).first().text
    assert cleaned_text.startswith(f"{context[0]} {phrase}") and cleaned_text.endswith(
        context[1]
    )
    assert len(cleaned_text.split()) <= 120 + 7 + 2 * RULE.piece_words


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")], [(1, "word")]])
def test_input_without_repeats_is_unchanged(spark, rows):
    assert_same_rows(
        remove_repeated_paragraphs(documents(spark, rows))["doc_id", "text"], rows
    )
