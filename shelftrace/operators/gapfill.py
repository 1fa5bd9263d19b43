"""Fill gaps in sparse daily time series.

Values are forward-filled on the sparse rows before each row is exploded to cover the days until the
next one. This avoids joining or shuffling the dense result, which is usually many times larger. All
inputs have a ``date`` column at daily granularity, so a window partition is bounded by a listing's
days times its categories, regardless of how often it was observed.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_diff,
    date_sub,
    explode,
    greatest,
    last,
    lead,
    least,
    lit,
    sequence,
    when,
)

from shelftrace.functions.columns import ColumnOrName


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
) -> DataFrame:
    """Forward-fill each of ``columns`` independently with the key's last non-null value."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Use a single projection, because a filled column may also be a sort column.
    return df.withColumns({name: last(name, True).over(window) for name in columns})


def _day_before(next_day: Column, last_day: date) -> Column:
    return coalesce(date_sub(next_day, 1), lit(last_day))


def to_daily_spans(daily: DataFrame, keys: Sequence[str], last_day: date) -> DataFrame:
    """Add ``until``, the last day a row is the latest for its key, capped at ``last_day``."""
    next_day = lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    until = _day_before(next_day, last_day)
    return daily.filter(col("date") <= last_day).withColumn("until", until)


def explode_spans(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per day from ``date`` through ``until``, adding ``age_days``."""
    day_offsets = sequence(lit(0), date_diff("until", "date"))
    return (
        spans.filter(col("date") <= col("until"))
        .withColumn("age_days", explode(day_offsets))
        .withColumn("date", date_add("date", "age_days"))
        .drop("until")
    )


def forward_fill_daily(
    daily: DataFrame,
    keys: Sequence[str],
    last_day: date,
    max_age_days: int | None = None,
) -> DataFrame:
    """Forward-fill each key's latest row to every day from its first date through ``last_day``.

    ``daily`` must have at most one row per key and day. If ``max_age_days`` is set, days more than
    that far past the latest row are omitted.
    """
    spans = to_daily_spans(daily, keys, last_day)
    if max_age_days is not None:
        spans = spans.withColumn(
            "until", least("until", date_add("date", max_age_days))
        )
    return explode_spans(spans)


def build_filled_spans(
    spine: DataFrame,
    daily: DataFrame,
    last_day: date,
    ties: Sequence[str] = (),
    ordered: bool = False,
) -> DataFrame:
    """Build the sparse form of :func:`fill_frame`, with rows valid from ``date`` through ``until``."""
    keys = [name for name in spine.columns if name != "first_day"]
    value_cols = [name for name in daily.columns if name not in (*keys, "date")]

    # An empty placeholder row per key covers the days before its first observation. It also flags
    # the keys to keep, which avoids a join.
    placeholders = spine.select(
        *keys, col("first_day").alias("date"), lit(True).alias("opening")
    )
    combined = daily.unionByName(placeholders, allowMissingColumns=True).filter(
        col("date") <= last_day
    )
    if ordered:
        combined = combined.repartitionByRange(*keys)
    order_by = ["date", col("opening").asc_nulls_last(), *ties]

    until = _day_before(
        lead("date").over(Window.partitionBy(*keys).orderBy(*order_by)), last_day
    )
    spans = combined.withColumns(
        {
            "until": when(col("opening"), until).otherwise(greatest(until, "date")),
            "framed": col("opening"),
        }
    )
    filled = forward_fill(spans, keys, order_by, ["framed", *value_cols])
    return filled.filter("framed").select(*daily.columns, "until")


def sort_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ordered :func:`build_filled_spans` output so it explodes in key, day and value order.

    A span can overlap others only on its first day, so that day is split off and sorted separately.
    """
    is_rest = col("is_rest")
    split_spans = spans.withColumn("is_rest", explode(lit([False, True]))).withColumns(
        {
            "date": when(is_rest, date_add("date", 1)).otherwise(col("date")),
            "until": when(is_rest, col("until")).otherwise(least("date", "until")),
        }
    )
    split_spans = split_spans.filter(col("date") <= col("until")).select(spans.columns)
    return split_spans.sortWithinPartitions(
        *keys, "date", *spans.drop(*keys, "date", "until").columns
    )


def to_dense_rows(spans: DataFrame, sorted_by: Sequence[str] = ()) -> DataFrame:
    """Explode :func:`build_filled_spans` output into daily rows without a shuffle.

    For spans built with ``ordered=True``, pass their key as ``sorted_by`` to sort the result.
    """
    dense = explode_spans(spans).select(spans.drop("until").columns)
    value_cols = dense.drop(*sorted_by, "date").columns
    return (
        dense.sortWithinPartitions(*sorted_by, "date", *value_cols)
        if sorted_by
        else dense
    )


def fill_frame(
    spine: DataFrame,
    daily: DataFrame,
    last_day: date,
    ties: Sequence[str] = (),
    ordered: bool = False,
) -> DataFrame:
    """Build a daily series for each key in ``spine``, from its ``first_day`` through ``last_day``.

    The other columns of ``spine`` form the key; rows of ``daily`` with unmatched keys are dropped.
    All rows for a day are kept, ordered by the tie-breaker columns ``ties``, and each missing day
    gets one row. Each value column is then forward-filled independently.

    If ``ordered`` is true, the result is sorted by key and day. The sparse rows are
    range-partitioned for this, so the dense rows still need no shuffle.
    """
    spans = build_filled_spans(spine, daily, last_day, ties, ordered)
    return to_dense_rows(spans, spine.drop("first_day").columns if ordered else ())
