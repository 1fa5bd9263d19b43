"""Tests for competitor analysis and rank calibration.

Operators are checked against brute force, and reports against hand-computed results.
"""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelftrace import storage
from shelftrace.analytics.competition import (
    estimate_overall_ranks,
    find_undercutting_competitors,
)
from shelftrace.operators import dominance, isotonic
from tests.support import assert_same_rows, at, day, make_df


@given(st.lists(st.tuples(*[st.integers(1, 9)] * 4), min_size=1, max_size=40))
def test_aggregate_dominated_points_matches_brute_force(points):
    dominated = [
        [other for other in points if other[0] < x and other[1] < y]
        for x, y, *_ in points
    ]
    totals, max_tags = dominance.aggregate_dominated_points(*np.array(points).T)
    assert totals.tolist() == [
        sum(other[2] for other in others) for others in dominated
    ]
    assert max_tags.tolist() == [
        max([0, *(other[3] for other in others)]) for others in dominated
    ]


def test_count_dominated_is_exact_across_multiple_slabs(spark, monkeypatch):
    monkeypatch.setattr(dominance, "SLAB_POINTS", 60)
    rng = random.Random(0)
    coords = {
        (rng.choice("aaaabbc"), rng.randrange(40), rng.randrange(30))
        for _ in range(900)
    }
    points = [(*coord, rng.randint(1, 5)) for coord in sorted(coords)]
    expected = []
    for point in points:
        dominated = [
            p
            for p in points
            if p[0] == point[0] and p[1] < point[1] and p[2] < point[2]
        ]
        nearest = max(dominated, key=lambda p: (p[1], -p[2]), default=[None] * 3)
        expected.append((*point, sum(p[3] for p in dominated), *nearest[1:3]))
    df = make_df(spark, "key string, x long, y int, weight int", points)
    result_df = dominance.count_dominated(df, ["key"], ("x", "y"), "weight")
    assert_same_rows(
        result_df.selectExpr("* EXCEPT (nearest)", "nearest.x a", "nearest.y b"),
        expected,
    )


def test_isotonic_fit_matches_max_min_formula_across_multiple_slices(
    spark, monkeypatch
):
    monkeypatch.setattr(isotonic, "SLICE_POINTS", 16)
    rng = np.random.default_rng(0)
    curves = {
        "noisy": np.arange(70) / 10 + rng.normal(size=70),
        "falling": -np.arange(40.0),
        "spoilt at the end": np.r_[np.arange(30.0), -300],
        "single": np.ones(1),
    }
    rows = [
        (key, x, y)
        for key, values in curves.items()
        for x, y in enumerate(values.tolist())
    ]
    expected = []
    for key, y in curves.items():
        indices = range(len(y))
        fit = [
            max(min(y[a : b + 1].mean() for b in indices[x:]) for a in indices[: x + 1])
            for x in indices
        ]
        expected += [
            (key, x, float(fit[x]))
            for x in indices
            if x == 0 or fit[x] > fit[x - 1] + 1e-9
        ]
    df = make_df(spark, "key string, x long, y double", rows)
    assert_same_rows(isotonic.fit_isotonic_steps(df, ["key"], "x", "y"), expected)


def test_find_undercutting_competitors(spark):
    offers = {"A": (9.0, 5), "b": (8.0, 2), "C": (8.0, 2), "D": (8.0, 4), "E": (7.0, 5)}
    ranks = [
        ("CA", asin, "Toys", at("03-02 10:00"), rank)
        for asin, (_, rank) in offers.items()
    ]
    ranks += [
        ("CA", asin, "Toys", at("03-02"), 1) for asin in ("gone", "late", "unpriced")
    ]
    ranks += [("CA", "A", "Toys", at("03-02"), rank) for rank in (-1, None, 6)]
    ranks += [("CA", "A", None, at("03-02"), 1), ("CA", "A", "Toys", at("05-01"), 1)]
    ranks += [("CA", "A", "toys", at("04-30 23:59"), 1)]
    prices = [("CA", asin, at("02-01"), price) for asin, (price, _) in offers.items()]
    prices += [("CA", "A", at("02-01 09:00"), 1.0), ("CA", "A", at("03-01"), None)]
    prices += [
        ("CA", "gone", at("02-01"), 1.0),
        ("CA", "gone", at("03-02 23:00"), -0.01),
    ]
    prices += [("CA", "late", at("03-03"), 1.0)]
    tables = make_df(spark, "category_rank_history", ranks), make_df(
        spark, "new_price_history", prices
    )
    expected = [
        ("A", 9.0, 5, 4, 4, 3, "C", 8.0),
        *[(asin, *offers[asin], 4, 1, 0, None, None) for asin in "bCD"],
        ("E", 7.0, 5, 4, 0, 0, None, None),
    ]
    no_competitors_row = ("CA", "toys", day("04-30"), "A", 9.0, 1, 0, 0, 0, None, None)
    expected = [
        no_competitors_row,
        *(("CA", "Toys", day("03-02"), *row) for row in expected),
    ]
    assert_same_rows(find_undercutting_competitors(*tables, day("04-30")), expected)


def test_groups_that_fit_in_one_task_are_written_once(spark, monkeypatch):
    row_counts = []
    original_write_step = storage.write_step

    def spy_write_step(df, path):
        row_counts.append(original_write_step(df, path))
        return row_counts[-1]

    monkeypatch.setattr(storage, "write_step", spy_write_step)
    ranks = [("CA", f"A{n}", f"Toys {n % 3}", at("03-02"), n) for n in range(1, 61)]
    prices = [("CA", f"A{n}", at("03-01"), 1.0 + n % 7) for n in range(1, 61)]
    tables = make_df(spark, "category_rank_history", ranks), make_df(
        spark, "new_price_history", prices
    )
    assert (
        find_undercutting_competitors(*tables, day("04-30")).count()
        == sum(row_counts)
        == 60
    )


@pytest.mark.parametrize("max_bin_rows", [150, dominance.MAX_BIN_ROWS])
def test_binned_and_grid_standings_match_brute_force(spark, monkeypatch, max_bin_rows):
    monkeypatch.setattr(dominance, "MEAN_BIN_ROWS", 80)
    monkeypatch.setattr(dominance, "MAX_BIN_ROWS", max_bin_rows)
    rng = random.Random(1)
    keys = [*rng.choices("aaaaaaaAbcdefg", k=400), "alone"]
    offers = [
        (
            key,
            f"{rng.choice('Zaé～😀')}{n}",
            30.5 * rng.randint(1, 9),
            rng.randint(1, 9),
        )
        for n, key in enumerate(keys)
    ]
    expected = []
    for key, asin, price, rank in offers:
        cheaper = [other for other in offers if other[0] == key and other[2] < price]
        undercutting = [other for other in cheaper if other[3] < rank]
        nearest = min(
            undercutting,
            key=lambda offer: (-offer[2], offer[3], offer[1]),
            default=[None] * 3,
        )
        counts = keys.count(key) - 1, len(cheaper), len(undercutting)
        expected.append((key, asin, price, rank, *counts, *nearest[1:3]))
    schema = "key string, asin string, price double, rank long"
    df = make_df(spark, schema, [*offers, (None, "A", 1.0, 1)])
    assert_same_rows(dominance.standings(df, ["key"]), expected)


def test_estimate_overall_ranks(spark):
    rank_pairs = [(1, None), (2, 10), (4, 800), (4, 100), (5, None), (6, 100)]
    rank_pairs += [(30_000, 900), (70_000, -1)]
    rows = [("CA", "A", at(f"03-0{n}"), *pair) for n, pair in enumerate(rank_pairs, 1)]
    ranks = [(*row[:2], "Toys", *row[2:4]) for row in rows] * 2
    ranks += [
        ("CA", "B", "Games", at("03-02"), 3),
        ("CA", "A", "Toys", at("03-01"), -1),
    ]
    overall_df = make_df(spark, "sales_rank", [(*row[:3], row[4]) for row in rows])
    result_df = estimate_overall_ranks(
        make_df(spark, "category_rank_history", ranks), overall_df
    )
    actual = [
        row.equivalent_rank for row in result_df.orderBy("asin", "date").collect()
    ]
    assert actual == pytest.approx([10, 10, 200, 200, 200, 200, 900, 900, None])
