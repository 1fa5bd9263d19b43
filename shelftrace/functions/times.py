"""Timestamp expressions. All use ``timestamp_ntz`` and ignore the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    substring_index,
    timestamp_add,
    trunc,
    when,
)

from shelftrace.functions.columns import ColumnOrName, as_column

# Packed series encode timestamps as whole minutes since this epoch (UTC).
SERIES_EPOCH = datetime(2011, 1, 1)

# The only accepted timestamp format is yyyy-MM-dd HH:mm:ss. Year 0 is invalid.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def to_series_minute(dt: datetime) -> int:
    """Convert ``dt`` to minutes since the series epoch, rounding down."""
    return (dt - SERIES_EPOCH) // timedelta(minutes=1)


def year_start(dt: datetime) -> datetime:
    return datetime(dt.year, 1, 1)


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit(dt)`` would apply the system time zone."""
    if dt.tzinfo is not None:
        raise ValueError(f"expected a time in UTC without a zone, got {dt}")
    return lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def decode_minutes(minutes: ColumnOrName) -> Column:
    """Convert minutes since the series epoch to a timestamp."""
    return timestamp_add("MINUTE", minutes, timestamp_ntz_literal(SERIES_EPOCH))


def encode_minutes(time: ColumnOrName) -> Column:
    """Convert a timestamp to minutes since the series epoch (inverse of :func:`decode_minutes`)."""
    return minutes_between(timestamp_ntz_literal(SERIES_EPOCH), time)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    # Avoid timestamp_diff: it uses the session time zone and is wrong across DST transitions.
    return (as_column(end) - as_column(start)).cast("long")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return floor(seconds_between(start, end) / 60)


def format_timestamp(time: ColumnOrName) -> Column:
    """A time as text like ``2024-04-30 12:00:00``."""
    return substring_index(as_column(time).cast("string"), ".", 1)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse :func:`format_timestamp` output; return null for other formats or invalid values."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def day_bucket(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def week_bucket(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(day_bucket(time), "week")


def month_bucket(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(day_bucket(time), "month")
