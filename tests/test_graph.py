"""Check the graph, overlap and nearest-neighbour operators against brute-force results."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from shelftrace.operators import graph, neighbours
from shelftrace.operators.overlap import find_overlap_groups
from tests.support import assert_same_rows, make_df

EDGES_SCHEMA = "scope string, source int, target int"


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_connected_components_with_long_chain_hub_and_self_loop(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(150, n) for n in range(100, 200)],
        (300, 300),
        (301, 302),
    ]
    rows = [("a", *edge) for edge in edges] + [("b", 0, 302)]
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [("a", node, label) for node, label in labels.items() if node != label]
    result_df = graph.connected_components(
        make_df(spark, EDGES_SCHEMA, rows), ["scope"]
    )
    assert_same_rows(result_df, [*expected, ("b", 302, 0)])


def test_shortest_paths_through_cycles_and_shortcuts(spark):
    edges = [(n, n + 1) for n in range(20)] + [(20, 5), (2, 9), (7, 7), (3, 4)]
    distances = np.full((21, 21), np.inf)
    distances[tuple(zip(*edges))] = 1
    for via in range(21):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via]])
    expected = [
        ("a", source, target, int(distance))
        for (source, target), distance in np.ndenumerate(distances)
        if source != target and distance < np.inf
    ]
    edges_df = make_df(spark, EDGES_SCHEMA, [("a", *edge) for edge in edges])
    assert_same_rows(graph.shortest_paths(edges_df, ["scope"]), expected)


def test_overlap_groups_are_exact_when_first_item_per_element_is_a_singleton(spark):
    rng = random.Random(2)
    frequent = range(6)
    rare = range(10, 130)
    sets = [
        {*rng.sample(frequent, rng.choice([0, 1, 2, 2, 3])), *rng.sample(rare, size)}
        for size in [0, 1, 2, 3] * 40 + [9] * 6
    ]
    sets += [{10, 11, 12, 13}, {11, 12, 13, 14}]
    # Each element first appears in a singleton set, so the full search has to find every edge.
    items = dict(
        enumerate([*({element} for element in [*frequent, *rare]), *filter(None, sets)])
    )
    edges = [(a, b) for a, b in combinations(items, 2) if len(items[a] & items[b]) >= 3]
    assert {len(items[a] & items[b] & set(frequent)) for a, b in edges} == {0, 1, 2, 3}

    rows = [
        ("a", item, element) for item, elements in items.items() for element in elements
    ]
    result_df = find_overlap_groups(
        make_df(spark, "scope string, item int, element int", rows), ["scope"], 3
    )
    assert_same_rows(
        result_df,
        [("a", *pair) for pair in reference_connected_components(items, edges).items()],
    )


@pytest.mark.parametrize("tile_size", [neighbours.TILE_SIZE, 150])
def test_nearest_neighbours_with_duplicates_random_points_and_small_scopes(
    spark, tile_size
):
    samples = np.random.default_rng(5).normal(size=(4000, 8))
    scopes = {
        "large": np.r_[samples, np.zeros((2000, 8))],
        "three": samples[:3],
        "one": samples[:1],
    }
    rows = [
        (name, n, v.tolist())
        for name, points in scopes.items()
        for n, v in enumerate(points)
    ]
    vectors_df = make_df(spark, "scope string, id int, vector array<double>", rows)

    results_by_key = defaultdict(list)
    for row in sorted(
        neighbours.nearest_neighbours(vectors_df, 5, tile_size).collect()
    ):
        results_by_key[row.scope, row.id].append(row)

    hits = []
    for name, vector_id, vector in rows:
        distances, result = (
            np.linalg.norm(scopes[name] - vector, axis=1),
            results_by_key[name, vector_id],
        )
        neighbour_ids = [row.neighbour for row in result]
        assert [row.place for row in result] == list(range(1, min(6, len(distances))))
        assert len({vector_id, *neighbour_ids}) == len(neighbour_ids) + 1
        assert np.allclose(
            [row.distance for row in result],
            distances[neighbour_ids],
            rtol=0,
            atol=1e-9,
        )
        assert np.all(np.diff(distances[neighbour_ids]) >= -1e-9)
        hits += list(
            distances[neighbour_ids]
            <= np.partition(distances, len(neighbour_ids))[len(neighbour_ids)] + 1e-9
        )
    assert np.mean(hits[: 5 * len(samples)]) > 0.9
