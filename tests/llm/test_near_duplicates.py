from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelftrace.llm import linking
from shelftrace.llm.arrays import mix64
from shelftrace.llm.banding import Bands
from shelftrace.llm.near_duplicates import (
    drop_near_duplicates,
    assign_near_duplicate_classes,
    prob_minhash,
    probability_jaccard,
)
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

multisets = st.lists(st.integers(0, 6), min_size=1, max_size=20)


def reference_probability_jaccard(x: Counter, y: Counter) -> float:
    weight_counts = Counter((x[j], y[j]) for j in x | y)
    return sum(
        count / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weight_counts.items())
        for (xi, yi), count in weight_counts.items()
        if xi and yi
    )


def compute_signatures(size: int, *weighted_sets: dict) -> np.ndarray:
    rows, elements, weights = np.array(
        [
            (row, *pair)
            for row, weighted_set in enumerate(weighted_sets)
            for pair in weighted_set.items()
        ]
    ).T
    return prob_minhash(rows, mix64(elements), weights, (len(weighted_sets), size))


@given(multisets, multisets)
def test_probability_jaccard_matches_reference(left, right):
    expected = reference_probability_jaccard(Counter(left), Counter(right))
    assert probability_jaccard(np.array(left), np.array(right)) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    "left, right",
    [
        ({1: 9, 2: 1}, {1: 1, 2: 9}),
        ({1: 1, 2: 2}, {1: 10, 2: 20}),
        ({1: 1}, {1: 3, 2: 1}),
        (dict.fromkeys(range(900), 1), {key: 1 + key % 3 for key in range(100, 1000)}),
    ],
)
def test_prob_minhash_estimates_probability_jaccard(left, right):
    left_signature, right_signature = compute_signatures(4096, left, right)
    expected = reference_probability_jaccard(Counter(left), Counter(right))
    assert (left_signature == right_signature).mean() == pytest.approx(
        expected, abs=0.03
    )


def test_early_stopping_is_independent_of_other_rows():
    small_set = {1: 2, 2: 1, 3: 5}
    large_set = dict.fromkeys(range(100_000), 1)
    assert (
        compute_signatures(64, small_set)[0]
        == compute_signatures(64, large_set, small_set)[1]
    ).all()


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_tuned_bands_meet_target_recall(threshold):
    bands = Bands.tuned(threshold, 0.999, 96)
    assert bands.values <= 96 and bands.recall(threshold) >= 0.999
    assert Bands(96 // (bands.rows + 1), bands.rows + 1).recall(threshold) < 0.999


def test_classes_match_brute_force_at_linear_cost(spark, monkeypatch):
    base, passage = prose(1, 200), prose(2, 100)
    texts = [mutate_words(base, seed, seed % 9) for seed in range(10, 160)]
    texts += [passage + prose(seed, 1 + seed % 40) for seed in range(200, 350)]
    texts += [
        prose(3, 9),
        prose(3, 8),
        prose(4, 5) * 30 + prose(5, 9),
        prose(4, 5) * 31,
    ]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    rows.append((len(rows), rows[0][1].upper().replace(" ", ",\n")))

    verified_counts = []
    original_side_by_side = linking._Linker.side_by_side

    def counting_spy(linker, pairs, other):
        verified_counts.append(pairs.count())
        return original_side_by_side(linker, pairs, other)

    monkeypatch.setattr(linking._Linker, "side_by_side", counting_spy)
    classes_df = assign_near_duplicate_classes(documents(spark, rows))

    shingle_counts = [Counter(word_shingles(content)) for _, content in rows]
    roots = label_connected_components(
        shingle_counts, lambda x, y: reference_probability_jaccard(x, y) >= 0.8 - 1e-9
    )
    assert_same_rows(classes_df, [(i, root, i != root) for i, root in enumerate(roots)])
    assert (
        20 < len(set(roots)) < 200 and roots[-4] == roots[-5] and roots[-2] == roots[-3]
    )
    assert sum(verified_counts) < 15 * len(rows)


def test_keeps_one_row_per_duplicate_class(spark):
    rows = [*make_edge_case_rows(), (9999, text(905, 29_000)), (1, "?!"), (2, "!?")]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    duplicates = {(9003, ""), (9005, "?!"), rows[-3]}
    assert_same_rows(deduplicated_df.select("doc_id", "text"), set(rows) - duplicates)


def test_empty_input_returns_no_classes(spark):
    assert assign_near_duplicate_classes(documents(spark, [])).collect() == []
