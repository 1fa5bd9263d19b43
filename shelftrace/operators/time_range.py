"""Convert columns to timestamps and filter DataFrames by time range."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelftrace.functions.times import (
    parse_timestamp,
    timestamp_ntz_literal,
    year_start,
)
from shelftrace.schemas import STRING, TIMESTAMP


def with_timestamps(df: DataFrame, column: str = "date") -> DataFrame:
    """Convert ``column`` to timestamps. Unparseable strings become null."""
    is_string = df.schema[column].dataType == STRING
    timestamp = parse_timestamp(column) if is_string else col(column).cast(TIMESTAMP)
    return df.withColumn(column, timestamp)


def filter_time_range(
    df: DataFrame, start: datetime, end: datetime, column: str = "date"
) -> DataFrame:
    """Convert ``column`` to timestamps and keep rows between ``start`` and ``end``, inclusive.

    A DataFrame without that column is returned unchanged.
    """
    if column not in df.columns:
        return df
    in_range = col(column).between(
        timestamp_ntz_literal(start), timestamp_ntz_literal(end)
    )
    return with_timestamps(df, column).filter(in_range)


def year_to_date(df: DataFrame, as_of: datetime, column: str = "date") -> DataFrame:
    """Return the rows from the start of the year of ``as_of`` through ``as_of``."""
    return filter_time_range(df, year_start(as_of), as_of, column)
