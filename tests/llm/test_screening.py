import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelftrace.llm import packs, paragraphs, screening
from shelftrace.llm.arrays import mix64
from shelftrace.llm.banding import Bands
from shelftrace.llm.linking import similar_classes
from shelftrace.llm.screening import (
    find_candidate_collisions,
    may_be_similar,
    compute_parity_sketches,
)
from tests.llm.support import documents, text
from tests.support import assert_same_rows, make_df

small_sets = st.sets(st.integers(-12, -1), max_size=6)


def outline(shingles: set[int]) -> np.ndarray:
    return compute_parity_sketches(
        mix64(np.array([*shingles])), np.array([0, len(shingles)])
    )


@given(st.integers(1, 300), small_sets, small_sets)
def test_parity_sketches_have_no_false_negatives_at_threshold(num_shared, left, right):
    left, right = (
        {*range(num_shared), *extra_shingles} for extra_shingles in (left, right)
    )
    assert may_be_similar(
        outline(left), outline(right), len(left & right) / len(left | right)
    ).all()


@pytest.mark.parametrize(
    "hot, screened", [(packs.HOT_RECORDS, screening._MAX_SCREENED), (2, 12)]
)
def test_screening_retains_similar_bucket_members(spread, monkeypatch, hot, screened):
    """Also run the map and reduce sides in-process, since monkeypatches don't reach Spark workers."""
    rng = random.Random(3)
    sets = [set(rng.sample(range(13), rng.randint(4, 9))) for _ in range(900)]
    buckets = mix64(np.array([int(rng.random() ** 6 * 200) for _ in sets])).view(
        np.int64
    )
    records = np.column_stack(
        [range(len(sets)), np.concatenate([*map(outline, sets)]), buckets]
    )
    rows = [
        (chunk.tobytes(),)
        for chunk in (records[:700], records[700:], records[::7], records[:0])
    ]
    sketches_df = make_df(spread, "banded binary", rows)
    bands = Bands(1, 1)
    results = [
        set(
            map(
                tuple,
                find_candidate_collisions(sketches_df, len(sets), bands, 0.8).collect(),
            )
        )
    ]

    monkeypatch.setattr(packs, "STEP_RECORDS", 10)
    monkeypatch.setattr(packs, "HOT_RECORDS", hot)
    monkeypatch.setattr(screening, "_MAX_SCREENED", screened)
    partitions = {}
    batches = sketches_df.toArrow().to_batches(1)
    for pass_index in range(screening._PASSES):
        for partition_ids, values in screening._partition_memberships(
            pass_index, bands, 5, batches
        ):
            for i, partition_id in enumerate(partition_ids):
                partitions.setdefault((pass_index, partition_id), []).append(
                    packs.unpack_records(values[i : i + 1], 3)
                )
    candidates = [
        screening._filter_candidate_members(np.concatenate(chunks), 0.8)
        for chunks in partitions.values()
    ]
    results.append({(bucket, item) for bucket, item, _ in np.concatenate(candidates)})

    required = {
        (buckets[i], i)
        for x, y in combinations(range(len(sets)), 2)
        if buckets[x] == buckets[y]
        and 5 * len(sets[x] & sets[y]) >= 4 * len(sets[x] | sets[y])
        for i in (x, y)
    }
    assert required and all(
        required <= result < set(zip(buckets, range(len(sets)))) for result in results
    )


def test_lines_that_share_only_a_phrase_are_never_verified(spark, monkeypatch):
    verified_counts = []

    def counting_spy(members, *args):
        verified_counts.append(members.select("item").distinct().count())
        return similar_classes(members, *args)

    monkeypatch.setattr(paragraphs, "similar_classes", counting_spy)
    rows = [(i, f"{text(i % 20, 6)} {text(100 + i, 4)}") for i in range(400)]
    rows += [(400, text(50, 13)), (401, text(50, 14))]
    spans_df = paragraphs.find_repeated_spans(documents(spark, rows))
    assert_same_rows(spans_df.select("key.doc_id", "first", "words"), [(401, 0, 14)])
    assert verified_counts == [2]


def test_frequent_line_matches_single_copy_in_another_partition(spread):
    line = text(1, 12)
    duplicates_df = make_df(
        spread, "doc_id long, text string", [(i, line) for i in range(300)]
    )
    single_row_df = make_df(spread, "doc_id long, text string", [(None, line)])
    spans_df = paragraphs.find_repeated_spans(
        duplicates_df.repartition(2).union(single_row_df)
    )
    expected = [(i, 0, 12) for i in range(300)]
    assert_same_rows(spans_df.select("key.doc_id", "first", "words"), expected)
