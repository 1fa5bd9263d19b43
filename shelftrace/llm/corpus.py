"""Identifying documents, and handing their texts to NumPy in portions of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    length,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelftrace.storage import materialize, row_count

KEY_SCHEMA = "struct<doc_id: bigint, text_hash: bigint>"

SLICE_BYTES = 2**20
SLICE_ROWS = 1024


def text_or_empty(rows: DataFrame, column: str = "text") -> Column:
    return coalesce(rows[column].cast("string"), lit(""))


def build_document_key(docs: DataFrame) -> Column:
    """What identifies and orders a document. Being a struct, it joins even if the id is null."""
    doc_id = docs["doc_id"].cast("long")
    return struct(
        doc_id.alias("doc_id"), xxhash64(text_or_empty(docs)).alias("text_hash")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Just ``key`` and ``text``, so that no other column can clash with a working column."""
    return docs.select(
        build_document_key(docs).alias("key"), text_or_empty(docs).alias("text")
    )


def wrap_keyed_rows(docs: DataFrame) -> DataFrame:
    """``key`` and the struct ``row``, for joining results to documents with any columns."""
    return docs.select(build_document_key(docs).alias("key"), struct("*").alias("row"))


def unwrap_with_text(rows: DataFrame, text: Column) -> DataFrame:
    """Unwrap :func:`keyed_rows` with a new ``text``, and keep any ``n_chars`` true to it."""
    docs = rows.select(col("row").withField("text", text).alias("row")).select("row.*")
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length(text_or_empty(docs)).cast("long"))


def sample_by_hash(rows: DataFrame, key: str, summary: Column, limit: int) -> DataFrame:
    """The ``limit`` values of ``key`` with the least hashes and their ``summary``, as stored.

    All but about twice that many are dropped at the scan, so no step grows with ``rows``.
    """
    (distinct,) = rows.agg(approx_count_distinct(key)).first()
    rank = shiftrightunsigned(xxhash64(key), 11) / 2**53
    sample = materialize(
        rows.where(rank * distinct < 2 * limit + 100).groupBy(key).agg(summary)
    )
    if row_count(sample) <= limit:
        return sample
    return materialize(sample.orderBy(rank, key).limit(limit))


def slice_by_size(
    sizes: np.ndarray, limit: int, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Cut rows into runs whose ``sizes`` add up to ``limit`` at most. A larger row stands alone."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        fitting = np.searchsorted(
            ends, (ends[start - 1] if start else 0) + limit, "right"
        )
        stop = min(max(int(fitting), start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def iter_text_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut texts into runs of about ``max_bytes``."""
    return slice_by_size(pc.binary_length(values).fill_null(0).to_numpy(), max_bytes)


def slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bounds in iter_text_slices(batch[column], max_bytes):
            yield batch[bounds]


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[list]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields plain lists of columns."""
    declared = StructType.fromDDL(schema)
    fields = to_arrow_schema(declared)

    def typed(column, kind: pa.DataType) -> pa.Array:
        return (
            column.cast(kind)
            if isinstance(column, pa.Array)
            else pa.array(column, kind)
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.record_batch(list(map(typed, columns, fields.types)), fields)
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, declared)


def map_slices(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], list],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Turn each slice of ``rows`` into a list of columns. ``column`` decides a slice's size."""
    return map_batches(
        rows, lambda batches: map(function, slices(batches, column)), schema
    )
