"""Assign row numbers without moving all rows to a single partition.

Row numbers are materialized with the data, so they remain stable if an executor is lost. Only one
count per partition is collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    get,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from shelftrace.functions.columns import ColumnOrName, long_array
from shelftrace.storage import materialize


def partition_ranks(
    df: DataFrame, order: Sequence[ColumnOrName]
) -> tuple[DataFrame, list[int]]:
    """Assign 0-based row numbers within each partition, sorted by ``order``.

    Returns a DataFrame of ``part``, ``rank`` and the struct ``row``, and each partition's size.
    """
    sorted_df = df.sortWithinPartitions(*order).select(
        spark_partition_id().alias("part"),
        # The lower 33 bits of this id hold the row number within the partition.
        (monotonically_increasing_id() % 2**33).alias("rank"),
        struct("*").alias("row"),
    )
    ranked = materialize(sorted_df)
    sizes = dict(ranked.groupBy("part").count().collect())
    return ranked, [
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0) + 1)
    ]


def numbered(
    df: DataFrame, order: Sequence[ColumnOrName], output_column: str
) -> DataFrame:
    """Prepend ``output_column``, a global 1-based row number ordered by ``order``."""
    ranked, sizes = partition_ranks(df.repartitionByRange(*order), order)
    partition_offset = get(long_array(accumulate(sizes, initial=1)), "part")
    return ranked.select((partition_offset + col("rank")).alias(output_column), "row.*")
