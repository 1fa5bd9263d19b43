from collections import Counter
from math import comb

import numpy as np
import pytest

from shelftrace.llm.sharding import (
    draw_without_replacement,
    sample_transfer_counts,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import documents, make_edge_case_rows
from tests.support import assert_same_rows


def test_draws_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population = np.array([3, 0, 2, 4])
    num_trials = 8000
    outcome_counts = Counter(
        tuple(draw_without_replacement(rng, population, 4)) for _ in range(num_trials)
    )
    for outcome, count in outcome_counts.items():
        probability = np.prod(
            [comb(*pair) for pair in zip(population, outcome)]
        ) / comb(9, 4)
        assert (
            abs(count - num_trials * probability)
            < 4 * (num_trials * probability) ** 0.5
        )


@pytest.mark.parametrize("scale", [1, 10**11])
def test_separately_sampled_transfer_counts_match_source_and_target_totals(scale):
    source_sizes = np.array([5, 0, 40, 1, 14]) * scale
    target_sizes = np.array([20, 20, 0, 20]) * scale
    matrix = np.array(
        [
            sample_transfer_counts(source_sizes, target_sizes, source, 7)
            for source in range(5)
        ]
    )
    assert matrix.min() >= 0
    assert (matrix.sum(1) == source_sizes).all() and (
        matrix.sum(0) == target_sizes
    ).all()


def test_shuffle_is_uniform_with_skewed_partitions(spread):
    skewed_df = spread.range(4000, numPartitions=1).union(
        spread.range(4000, 6001, numPartitions=7)
    )
    sharded_pdf = shuffle_into_shards(skewed_df, 6).toPandas()
    assert sharded_pdf.groupby("shard").size().tolist() == [1001] + [1000] * 5
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )
    assert sorted(sharded_pdf.id) == list(range(6001))

    ids = sharded_pdf.sort_values(["shard", "slot"]).id.to_numpy()
    bin_counts, _, _ = np.histogram2d(ids, np.arange(6001), bins=10)
    assert ((bin_counts - 60) ** 2 / 60).sum() < 130
    assert abs((np.diff(ids) > 0).mean() - 0.5) < 0.02


def test_seed_determines_shuffle_order(spark):
    baseline, same_seed, different_seed = (
        sorted(shuffle_into_shards(spark.range(50), 3, seed).collect())
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed != different_seed


def test_sharding_preserves_edge_case_rows(spark, target):
    docs = documents(spark, make_edge_case_rows())
    write_shards(shuffle_into_shards(docs, 24), target)
    stored_df = spark.read.parquet(target)
    assert_same_rows(stored_df.drop("shard", "slot"), docs.drop("shard", "slot"))
    assert_same_rows(
        stored_df.select("shard", "slot"), [(shard, 0) for shard in range(docs.count())]
    )
    assert shuffle_into_shards(docs.limit(0), 24).collect() == []
