"""Staged price points, which have string timestamps and may be duplicated, late or corrected."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelftrace.functions.times import parse_timestamp
from shelftrace.operators.time_range import with_timestamps

# Sort columns that order staged rows by arrival.
ARRIVAL_ORDER = ["received_at", "staged_id"]


def split_staged(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows, with parsed timestamps, and invalid rows, unchanged.

    A row is valid if it has a price and a parseable timestamp.
    """
    is_valid = col("price").isNotNull() & parse_timestamp("date").isNotNull()
    return with_timestamps(staged.filter(is_valid)), staged.filter(~is_valid)
