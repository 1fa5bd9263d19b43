"""Helpers for building test tables and comparing results."""

import json
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelftrace.functions.times import to_series_minute
from shelftrace.operators.validation import HISTORIES
from shelftrace.schemas import TABLE_SCHEMAS

INPUT_TABLES = (
    *("marketplaces", "top_categories", "watchlist", "responses", "staged_prices"),
    *HISTORIES,
)


def at(text: str) -> datetime:
    """Parse a string such as ``01-31`` or ``01-31 12:30`` as a datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def day(text: str):
    return at(text).date()


def minute(text: str) -> int:
    return to_series_minute(at(text))


def make_response_body(**product) -> str:
    return json.dumps({"products": [product]})


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a known table name or a DDL string."""
    spark_schema = TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(spark_schema, rows), spark_schema)


def write_tables(folder: Path, **tables) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)


def list_data_files(folder) -> dict[Path, int]:
    """Map each part file under ``folder`` to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def count_rows_written(folder, snapshot: dict[Path, int]) -> int:
    """Count the rows in files added or modified since a :func:`list_data_files` snapshot."""
    changed_files = list_data_files(folder).items() - snapshot.items()
    return sum(pq.read_metadata(path).num_rows for path, _ in changed_files)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result) -> list[tuple]:
    """Collect a DataFrame, Arrow table or iterable into a sorted list of tuples.

    The sort key rounds floats so that the order is robust to floating-point noise.
    """
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value:.6g}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
