"""Validation of packed series: flat arrays of points, each a timestamp followed by its values."""

from datetime import datetime

from shelftrace.functions.times import to_series_minute

# Valid range of minute offsets, covering the years 1 to 9999.
FIRST_MINUTE = to_series_minute(datetime.min)
LAST_MINUTE = to_series_minute(datetime.max)


def build_series_validation_sql(
    series: str, stride: int, null_values_allowed: bool
) -> str:
    """Build Spark SQL that validates the packed series in the SQL expression ``series``.

    The SQL evaluates to an error message, or to null if the series is valid or null.

    Higher-order functions are slow, so three built-in scans provide a fast path for the common
    case where every element is within the timestamp range. ``array_contains`` serves as the null
    check: when there is no match, it returns null if and only if an element is null.
    """
    return f"""
    CASE
        WHEN {series} IS NULL THEN NULL
        WHEN size({series}) % {stride} <> 0 THEN 'the last point is incomplete'
        WHEN array_min({series}) >= {FIRST_MINUTE} AND array_max({series}) <= {LAST_MINUTE}
            AND array_contains({series}, {LAST_MINUTE + 1}) IS NOT NULL THEN NULL
        WHEN size(filter({series}, (number, offset) -> if(
            offset % {stride} = 0,
            number IS NULL OR number < {FIRST_MINUTE} OR number > {LAST_MINUTE},
            number IS NULL AND NOT {null_values_allowed}
        ))) > 0 THEN 'a point lacks its time or value, or its time is outside the years 1 to 9999'
    END"""
