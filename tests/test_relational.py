from bisect import bisect_left

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from shelftrace.functions.columns import count_below
from shelftrace.operators import relational
from shelftrace.operators.numbering import numbered
from shelftrace.operators.relational import salted_join
from shelftrace.session import default_settings
from tests.support import assert_same_rows

FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, how):
    skewed_key = when(col("id") % 10 > 0, 7).when(col("id") > 0, col("id"))
    df = spark.range(4000).select("id", skewed_key.alias("key"))
    lookup_df = spark.range(4000).select(
        (col("id") % 2000).alias("key"), col("id").alias("value")
    )
    with default_settings(spark, FORCE_SHUFFLE_SETTINGS):
        joined_df = salted_join(df, lookup_df, ["key"], how)
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    assert max(partition_sizes) < 0.8 * sum(partition_sizes)


@pytest.mark.parametrize("count", [0, 3, 150, 300])
def test_only_keys_returns_same_rows_for_every_strategy(spark, monkeypatch, count):
    monkeypatch.setattr(relational, "MAX_BROADCAST_KEYS", 200)
    df = spark.range(500).select(-col("id"), "id")
    filtered_df = relational.only_keys(df, spark.range(count))
    assert_same_rows(filtered_df, [(-key, key) for key in range(count)])


def test_rows_are_numbered_across_partitions(spark):
    with default_settings(spark, FORCE_SHUFFLE_SETTINGS):
        numbered_df = numbered(spark.range(500, numPartitions=3), [desc("id")], "place")
    assert_same_rows(numbered_df, [(500 - value, value) for value in range(500)])
    assert numbered(spark.range(0), ["id"], "place").isEmpty()


@pytest.mark.parametrize("bounds", [[], [3], [-2, 0, 5, 6], [1, 2, 3, 4, 5, 6, 7]])
def test_count_below_matches_bisect_left(spark, bounds):
    result_df = spark.range(-4, 10).select("id", count_below(bounds, col("id")))
    assert_same_rows(
        result_df, [(value, bisect_left(bounds, value)) for value in range(-4, 10)]
    )
