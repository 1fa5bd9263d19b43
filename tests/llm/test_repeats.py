import os
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftrace.llm.repeats import find_repeats, remove_repeats
from shelftrace.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.support import documents, make_edge_case_rows, text
from tests.support import assert_same_rows


def assert_sorts_suffixes(content: bytes):
    data = np.frombuffer(content, np.uint8)
    suffixes = build_suffix_array(data)
    assert suffixes.tolist() == sorted(range(len(content)), key=lambda i: content[i:])
    adjacent_pairs = zip([len(content), *suffixes], suffixes)
    expected_lcp = [
        len(os.path.commonprefix([content[i:], content[j:]])) for i, j in adjacent_pairs
    ]
    assert compute_permuted_lcp(data, suffixes)[suffixes].tolist() == expected_lcp


@settings(deadline=None)
@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from(b"\0ab\xff"), max_size=200).map(bytes)
)
def test_suffix_array_matches_naive_sort_for_short_texts(content):
    assert_sorts_suffixes(content)


@pytest.mark.parametrize(
    "content",
    [
        b"a" * 900,
        b"ab" * 500,
        bytes(i.bit_count() % 2 for i in range(2048)),
        bytes(random.Random(0).choices(b"abc", k=9000)),
        (text(1, 300) + text(2, 500) + text(1, 60)).encode(),
    ],
    ids=["run", "period", "deep recursion", "random", "prose"],
)
def test_suffix_array_matches_naive_sort_for_long_texts(content):
    assert_sorts_suffixes(content)


def brute_force_repeats(rows, window_size):
    """Compute the expected output of :func:`find_repeats` by tracking every byte window in a set."""
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0)):
        content = (row[1] or "").encode()
        repeat_mask = bytearray(len(content))
        for i in range(len(content) - window_size + 1):
            if content[i : i + window_size] in seen:
                repeat_mask[i : i + window_size] = b"\1" * window_size
            seen.add(content[i : i + window_size])
        grouped_offsets = groupby(range(len(content)), repeat_mask.__getitem__)
        runs = [list(run) for is_repeated, run in grouped_offsets if is_repeated]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(content, repeat_mask) if not is_repeated
        )
        results[row] = (row[0], len(content), spans, retained_bytes)
    return [results[row] for row in rows]


def test_repeats_match_brute_force_for_boundary_cases(spread):
    block = "".join(random.Random(3).choices("abcdefgh", k=300))
    rows = [
        (5, block),
        (6, f"1{block[:99]}1"),
        (7, f"2{block[100:200]}2"),
        (8, f"{block[:100]}3{block[200:]}"),
        (9, block[200:] + block[:100]),
        (-4, block[250:] + "4" * 50),
        (10, "4" * 50 + block[:50]),
        (11, "z" * 70_000 + "y" + "z" * 100),
        (12, "à" * 20 + text(1, 30) + "é"),
        (13, "Š" + text(1, 30) + "è"),
        (14, text(904, 60)),
        (9999, text(905, 30_000)[100_000:180_000]),
        *make_edge_case_rows(),
    ]
    assert_same_rows(
        find_repeats(documents(spread, rows)), brute_force_repeats(rows, 100)
    )


@pytest.mark.parametrize("shard_bytes", [300, 2**20])
def test_repeats_are_unaffected_by_anchor_skew_and_shard_size(spark, shard_bytes):
    rng = random.Random(1)
    noise = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(120)]
    rows = [(i, f"{noise[i]}a common line{noise[-i]}") for i in range(60)]
    assert_same_rows(
        find_repeats(documents(spark, rows), 16, shard_bytes),
        brute_force_repeats(rows, 16),
    )


def test_remove_repeats_preserves_schema_and_utf8_boundaries(spark):
    shared = text(1, 30)
    rows = [
        (1, f"à{shared}é"),
        (2, f"<Š{shared}è>"),
        (3, shared),
        (4, None),
        (5, ""),
        (5, ""),
    ]
    docs = documents(spark, rows).selectExpr("*", "CAST(7 AS BIGINT) AS n_chars")
    cleaned_df = remove_repeats(docs)
    assert cleaned_df.dtypes == docs.dtypes
    expected = [
        (*rows[0], len(shared) + 2),
        (2, "<>", 2),
        (4, None, 0),
        (5, "", 0),
        (5, "", 0),
    ]
    assert_same_rows(cleaned_df.select("doc_id", "text", "n_chars"), expected)


def test_empty_input_returns_no_repeats(spark):
    assert find_repeats(documents(spark, [])).collect() == []
