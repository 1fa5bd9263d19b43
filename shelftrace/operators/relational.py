"""General-purpose DataFrame operations that remain efficient under key skew."""

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelftrace.functions.columns import ColumnOrName
from shelftrace.session import get_shuffle_partitions
from shelftrace.storage import row_count

MAX_BROADCAST_ROWS = 10_000
MAX_BROADCAST_KEYS = 200_000
MAX_PUSHED_VALUES = 100

_MIN_ROWS_PER_SALT = 100
_SAMPLES_PER_SALT = 20


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Evaluate a lookup table and mark it for broadcast if it has at most ``max_rows`` rows.

    A larger table is returned unchanged, to be used in a shuffle join.
    """
    head = lookup.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return lookup
    if head.num_rows == 0:
        return lookup.limit(0)
    return broadcast(lookup.sparkSession.createDataFrame(head, lookup.schema))


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Filter ``rows`` at the scan with a semi join, if ``keys`` is small enough to broadcast.

    Otherwise ``rows`` is returned unfiltered, so this is only an optimization ahead of a step that
    ignores unmatched rows anyway.
    """
    if keys.count() > max_keys:
        return rows
    return rows.join(broadcast(keys), keys.columns, "left_semi")


def only_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match ``keys``, which must be distinct and non-null.

    If the last key column has few distinct values, they are pushed down as an IN predicate so that
    the scan can skip non-matching pages.
    """
    filter_column = keys.columns[-1]
    head = keys.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_KEYS:
        return rows.join(keys, keys.columns, "left_semi").select(rows.columns)
    if len(values := head[filter_column].unique()) <= MAX_PUSHED_VALUES:
        rows = rows.filter(col(filter_column).isin(values.to_pylist()))
    local_keys = (
        rows.sparkSession.createDataFrame(head, keys.schema) if head.num_rows else keys
    )
    return rows.join(broadcast(local_keys), keys.columns, "left_semi").select(
        rows.columns
    )


def estimate_salt_counts(hashes: DataFrame, total: int) -> dict[int, int]:
    """Estimate the number of salts for each key hash that needs more than one.

    A key needs one salt for each average-sized shuffle partition its rows would fill. The sample
    has a fixed size per shuffle partition, regardless of the row count.
    """
    rows_per_salt = max(
        _MIN_ROWS_PER_SALT, total / get_shuffle_partitions(hashes.sparkSession)
    )
    if total <= rows_per_salt:
        return {}
    sample_counts = Counter(
        key_hash
        for (key_hash,) in hashes.sample(_SAMPLES_PER_SALT / rows_per_salt, 0).collect()
    )
    salt_counts = {
        key_hash: -(-count // _SAMPLES_PER_SALT)
        for key_hash, count in sample_counts.items()
    }
    return {key_hash: count for key_hash, count in salt_counts.items() if count > 1}


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting the hot keys in ``rows`` to spread them across tasks.

    Matching ``lookup`` rows are replicated for each salt. There are fewer hot keys than shuffle
    partitions, so they are inlined in the query plan. Detecting them counts and samples ``rows``,
    which should therefore be materialized.
    """
    key_hash = xxhash64(*keys)
    salt_counts = estimate_salt_counts(rows.select(key_hash), row_count(rows))
    if not salt_counts:
        return rows.join(lookup, list(keys), how)
    hash_sql = f"xxhash64(`{'`, `'.join(keys)}`)"
    in_lists = {
        n: ", ".join(f"{h}L" for h in salt_counts if salt_counts[h] == n)
        for n in {*salt_counts.values()}
    }
    cases = " ".join(
        f"WHEN {hash_sql} IN ({in_list}) THEN {n}L" for n, in_list in in_lists.items()
    )
    num_salts = expr(f"CASE {cases} ELSE 1L END")
    salted_rows = rows.withColumn("_salt", pmod(xxhash64(*rows.columns), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0).cast("long"), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    size: int,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a ``lookup`` of at most ``size`` rows, by broadcast if small or else by salted join."""
    if size <= MAX_BROADCAST_KEYS:
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``. Each task shuffles only one row per key."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order)).alias("row")
    )
    return latest.select(*keys, "row.*").select(rows.columns)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    count: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``count`` rows per key, with a 1-based row number in the ``place`` column.

    Spark applies the limit within each task before the shuffle, so a large group is never moved
    to a single partition in full.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(place, row_number().over(window)).filter(col(place) <= count)
