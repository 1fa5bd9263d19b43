import random
from collections import Counter
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelftrace.llm import linking
from shelftrace.llm.arrays import mix64
from shelftrace.llm.banding import Bands, build_candidate_groups
from shelftrace.llm.linking import (
    compute_shingle_differences,
    similar_classes,
    contract_to_stars,
)
from shelftrace.llm.near_duplicates import (
    _similarity_column,
    assign_near_duplicate_classes,
)
from tests.llm.support import (
    documents,
    mutate_words,
    label_connected_components,
    prose,
    word_shingles,
)
from tests.llm.test_near_duplicates import reference_probability_jaccard
from tests.support import assert_same_rows, make_df

multisets = st.lists(st.integers(-3, 6), max_size=12)


@given(st.lists(st.tuples(multisets, multisets), min_size=1, max_size=5))
def test_shingle_differences_match_symmetric_difference(pairs):
    arrays = (pa.array([[9], *side], pa.list_(pa.int64()))[1:] for side in zip(*pairs))
    for actual, (left, right) in zip(
        compute_shingle_differences(*arrays).to_pylist(), pairs, strict=True
    ):
        expected = [
            (shingle, left.count(shingle)) for shingle in sorted(set(left) ^ set(right))
        ]
        assert sorted(tuple(entry.values()) for entry in actual) == expected


@given(
    st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1, max_size=25)
)
def test_star_contraction_maps_nodes_to_component_minimum(edges):
    roots = label_connected_components(
        range(20), lambda x, y: (x, y) in edges or (y, x) in edges
    )
    expected = [(node, root) for node, root in enumerate(roots) if node != root]
    assert list(zip(*contract_to_stars(*np.array(edges).T))) == expected


def test_items_in_same_bucket_share_a_candidate_group(spread):
    rng = random.Random(1)
    buckets = [{int(rng.random() ** 3 * 300) for _ in range(i % 4)} for i in range(200)]
    rows = [
        (i, mix64(np.array([*item_buckets], int)).tobytes())
        for i, item_buckets in enumerate(buckets)
    ]
    centres = [set() for _ in buckets]
    sketches_df = make_df(spread, "item long, buckets binary", rows + rows[:50])
    for centre, item in build_candidate_groups(
        sketches_df, Bands(3, 1), passes=2
    ).collect():
        centres[item].add(centre)
    colliding_pairs = [
        (x, y) for x, y in combinations(range(200), 2) if buckets[x] & buckets[y]
    ]
    assert all(centres[x] & centres[y] for x, y in colliding_pairs)
    assert {i for i in range(200) if centres[i]} == {
        i for pair in colliding_pairs for i in pair
    }


def test_similar_classes_match_brute_force_within_candidate_groups(spread, monkeypatch):
    """Cover heavily overlapping sets, a chain, and multisets with low and high multiplicities."""
    monkeypatch.setattr(linking, "_FIRST_PIVOTS", 1)
    monkeypatch.setattr(linking, "_LINKS_PER_TASK", 30)
    rng = random.Random(2)
    groups = [
        [rng.sample(range(14), 9) for _ in range(50)],
        [list(range(start, 9 + start)) for start in rng.sample(range(25), 20)],
        [rng.choices(range(9), k=rng.randint(4, 14)) for _ in range(60)],
        [
            [0, 1] * rng.randint(5, 25) + rng.sample(range(2, 40), i % 13)
            for i in range(50)
        ],
    ]
    items = [
        (group_id, shingles)
        for group_id, group in enumerate(groups)
        for shingles in group
    ]
    centres = {group_id: i for i, (group_id, _) in enumerate(items)}
    rows = [
        (centres[group_id], i, shingles) for i, (group_id, shingles) in enumerate(items)
    ]
    df = make_df(spread, "centre long, item long, shingles array<long>", rows)
    classes_df = similar_classes(
        df.drop("shingles"), df.drop("centre"), _similarity_column, 0.8
    )

    def is_linked(x, y):
        return (
            x[0] == y[0]
            and reference_probability_jaccard(Counter(x[1]), Counter(y[1]))
            >= 0.8 - 1e-9
        )

    roots = label_connected_components(items, is_linked)
    assert 30 < len(set(roots)) < 120
    assert_same_rows(
        classes_df, [row for row in enumerate(roots) if roots.count(row[1]) > 1]
    )


@pytest.fixture
def work_for(spark, monkeypatch):
    """Return a function that counts exploded entries and joined pairs for edited copies, before pruning."""
    row_counts = {"_contested_entries": 0, "_meetings": 0}

    def counting_spy(name, func, *dfs):
        result_df = func(*dfs)
        row_counts[name] += result_df.count()
        return result_df

    def measure_work(size: int, min_edits: int) -> np.ndarray:
        row_counts.update(dict.fromkeys(row_counts, 0))
        copies = [
            mutate_words(prose(1, 200), 10 + i, min_edits + i % 9) for i in range(size)
        ]
        rows = list(enumerate(map(" ".join, copies)))
        classes_df = assign_near_duplicate_classes(documents(spark, rows)).select(
            "doc_id", "class_id"
        )
        if size <= 400:
            shingle_sets = [set(word_shingles(content)) for _, content in rows]
            roots = label_connected_components(
                shingle_sets, lambda x, y: 5 * len(x & y) >= 4 * len(x | y)
            )
            assert_same_rows(classes_df, enumerate(roots))
        return np.array(list(row_counts.values()))

    for name in row_counts:
        monkeypatch.setattr(
            linking, name, partial(counting_spy, name, getattr(linking, name))
        )
    return measure_work


def test_work_scales_linearly_with_copy_count(work_for):
    small, large = (work_for(size, min_edits=0) for size in (200, 400))
    assert (large <= 2.5 * small).all() and (large / 400 <= [60, 40]).all()


@pytest.mark.parametrize("size", [400, 3200])
def test_work_per_copy_stays_bounded_without_the_original(work_for, size):
    """The exact cost depends on how representative the group's centre is."""
    assert (work_for(size, min_edits=1) / size <= [60, 40]).all()
