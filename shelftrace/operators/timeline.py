"""Order-dependent operators for time series that are too large for a single task.

A window partitioned by listing would sort a hot key's entire history in one task. These operators
split each series into slices (monthly by default) and process them independently. A one-row
summary per slice carries state across slice boundaries, so the results are identical to those of
the unsliced window.

Keys and the ordering column must not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    first,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from shelftrace.functions.columns import ColumnOrName, as_column
from shelftrace.functions.times import month_bucket
from shelftrace.operators.relational import broadcast_if_small, union_all
from shelftrace.storage import materialize

MAX_SLICE_ROWS = 100_000

_SLICE_COLUMN = "_slice"
_CUMULATIVE_FRAME = (Window.unboundedPreceding, 0)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_NEXT_ROW_FRAME = (1, 1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class RunningAggregate(NamedTuple):
    """Specification of a window aggregate that :func:`scan` computes for each row."""

    value: Column
    aggregate: Callable[[Column], Column]
    """Window function applied to a slice's ordered rows and to the ordered slice summaries."""
    summarize: Callable[[Column, Column], Column]
    """Order-independent aggregate of a whole slice, given the value and the ordering column."""
    combine: Callable[[Column, Column], Column]
    """Merges the within-slice result with the cross-slice result."""
    rows: tuple[int, int] = _CUMULATIVE_FRAME
    slices: tuple[int, int] = _PRECEDING_FRAME


def latest(value: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the last non-null value up to and including the current row."""
    return RunningAggregate(
        as_column(value),
        aggregate=lambda values: last(values, ignorenulls=True),
        summarize=lambda values, order: max_by(values, when(values.isNotNull(), order)),
        combine=coalesce,
    )


def previous(value: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the last non-null value before the current row."""
    return latest(value)._replace(rows=_PRECEDING_FRAME)


def following(value: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the next row's value of an increasing column, e.g. a timestamp."""
    return RunningAggregate(
        as_column(value),
        aggregate=first,
        summarize=lambda values, _: F.min(values),
        combine=coalesce,
        rows=_NEXT_ROW_FRAME,
        slices=_NEXT_ROW_FRAME,
    )


def least(value: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the running minimum, including the current row."""
    return RunningAggregate(
        as_column(value), F.min, lambda values, _: F.min(values), F.least
    )


def total(value: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the running sum, including the current row. Nulls count as 0."""
    return RunningAggregate(
        as_column(value),
        aggregate=F.sum,
        summarize=lambda values, _: F.sum(values),
        combine=lambda local_sum, offset: zeroifnull(local_sum) + zeroifnull(offset),
    )


def grand_total(value: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the sum over the whole series."""
    return total(value)._replace(
        combine=lambda _, series_sum: series_sum, slices=_UNBOUNDED_FRAME
    )


def _assign_slices(df: DataFrame, order: str, slices: Column | None) -> DataFrame:
    slice_id = unix_date(month_bucket(order)) if slices is None else slices
    # Keep the slice ID non-nullable. Otherwise Spark adds a null check to only one side of the
    # join with the summaries, which prevents the two sides from reusing scans and shuffles.
    return df.withColumn(_SLICE_COLUMN, coalesce(slice_id, lit(0)))


def scan(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    order: str = "date",
    ties: Sequence[ColumnOrName] = (),
    slices: Column | None = None,
) -> DataFrame:
    """Compute running ``aggregates`` per key, adding or replacing one column for each.

    Rows with a non-null value must be unique on ``order``; ``ties`` breaks ties with other rows.
    ``slices`` gives the slice ID and must be non-decreasing in ``order``.
    """
    sliced_df = _assign_slices(df, order, slices)
    local_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(order, *ties)
    summary_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)

    summary_cols = []
    local_cols = {}
    carry_cols = {}
    combined_cols = {}
    for name, spec in aggregates.items():
        carry_name = f"_outside_{name}"
        summary_cols.append(spec.summarize(spec.value, col(order)).alias(carry_name))
        local_cols[name] = spec.aggregate(spec.value).over(
            local_window.rowsBetween(*spec.rows)
        )
        carry_cols[carry_name] = spec.aggregate(col(carry_name)).over(
            summary_window.rowsBetween(*spec.slices)
        )
        combined_cols[name] = spec.combine(col(name), col(carry_name))

    carry_df = (
        sliced_df.groupBy(*keys, _SLICE_COLUMN)
        .agg(*summary_cols)
        .withColumns(carry_cols)
    )
    joined_df = sliced_df.withColumns(local_cols).join(carry_df, [*keys, _SLICE_COLUMN])
    return joined_df.withColumns(combined_cols).drop(_SLICE_COLUMN, *carry_cols)


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    state: ColumnOrName,
    order: str = "date",
    slices: Column | None = None,
) -> DataFrame:
    """Assign a 1-based ``run`` number per key to consecutive points with the same ``state``.

    The first point of a run also gets the previous point as the struct ``before``, and the last
    gets the next point as ``after``; both are null elsewhere. Points must be unique on ``order``
    within a key and have a non-null state.
    """
    point = struct(*[name for name in df.columns if name not in keys], "_state")
    sliced_df = _assign_slices(df, order, slices).withColumn("_state", as_column(state))
    local_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(order)
    summary_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)

    state_changed = col("before._state") != col("_state")
    local_runs_df = sliced_df.withColumns(
        {
            "before": lag(point).over(local_window),
            "after": lead(point).over(local_window),
        }
    ).withColumn(
        "run",
        count_if(state_changed).over(local_window.rowsBetween(*_CUMULATIVE_FRAME)),
    )

    summary_df = local_runs_df.groupBy(*keys, _SLICE_COLUMN).agg(
        min_by(point, order).alias("head"),
        max_by(point, order).alias("tail"),
        F.max("run").alias("changes"),
    )
    is_new_run = (~col("_before._state").eqNullSafe(col("head._state"))).cast("long")
    run_count = F.sum(is_new_run + col("changes")).over(
        summary_window.rowsBetween(*_CUMULATIVE_FRAME)
    )
    carry_df = summary_df.withColumns(
        {
            "_before": lag("tail").over(summary_window),
            "_after": lead("head").over(summary_window),
        }
    ).select(
        *keys,
        _SLICE_COLUMN,
        "_before",
        "_after",
        (run_count - col("changes")).alias("_run"),
    )

    def get_adjacent_run_point(side: str) -> Column:
        neighbour = coalesce(side, f"_{side}")
        return when(neighbour["_state"] != col("_state"), neighbour).alias(side)

    return local_runs_df.join(carry_df, [*keys, _SLICE_COLUMN]).select(
        *df.columns,
        (col("_run") + col("run")).alias("run"),
        get_adjacent_run_point("before"),
        get_adjacent_run_point("after"),
    )


def attach_latest_point(
    probe_df: DataFrame,
    points_df: DataFrame,
    keys: Sequence[str],
    strictly_before: bool = False,
) -> DataFrame:
    """Add the value columns of the latest point per key as of each probe row's ``date``.

    ``points_df`` must have one row per key and date, and no nulls. One month of probe rows for a
    key must fit in a single task; :func:`as_of_join` has no such limit.
    """
    value_cols = [name for name in points_df.columns if name not in (*keys, "date")]
    events_df = union_all([probe_df.withColumn("_probe", lit(True)), points_df])
    tiebreaker = (
        asc_nulls_last("_probe") if strictly_before else asc_nulls_first("_probe")
    )
    filled_df = scan(
        events_df, keys, {name: latest(name) for name in value_cols}, ties=[tiebreaker]
    )
    return filled_df.filter("_probe").select(*probe_df.columns, *value_cols)


def as_of_join(
    df: DataFrame,
    points_df: DataFrame,
    keys: Sequence[str],
    max_slice_rows: int = MAX_SLICE_ROWS,
) -> DataFrame:
    """As-of join like :func:`attach_latest_point`, allowing any number of rows per key and date.

    A first pass over only keys and dates finds the point in effect at the start of each monthly
    slice, so the full rows are read and shuffled once. To handle skew, months in which a key has
    more than ``max_slice_rows`` rows are looked up once per distinct date and joined back on key
    and date, which distributes them across the cluster.
    """
    slice_keys = [*keys, _SLICE_COLUMN]
    value_cols = [name for name in points_df.columns if name not in (*keys, "date")]
    sliced_df = _assign_slices(df, "date", None)
    stats_cols = [count("*").alias("n"), F.min("date").alias("date")]
    stats_df = materialize(sliced_df.groupBy(slice_keys).agg(*stats_cols))
    initial_points_df = attach_latest_point(
        stats_df.select(*keys, "date"), points_df, keys
    )

    def attach_values(probe_df: DataFrame) -> DataFrame:
        events_df = union_all(
            [probe_df.withColumn("_probe", lit(True)), points_df, initial_points_df]
        )
        window = (
            Window.partitionBy(slice_keys)
            .orderBy("date", "_probe")
            .rowsBetween(*_CUMULATIVE_FRAME)
        )
        latest_values = {name: last(name, True).over(window) for name in value_cols}
        filled_df = _assign_slices(events_df, "date", None).withColumns(latest_values)
        return filled_df.filter("_probe").select(*probe_df.columns, *value_cols)

    hot_keys_df = broadcast_if_small(
        stats_df.filter(col("n") > max_slice_rows).select(slice_keys)
    )
    if hot_keys_df.isEmpty():
        return attach_values(df)
    non_skewed_df = sliced_df.join(hot_keys_df, slice_keys, "left_anti").select(
        df.columns
    )
    skewed_df = sliced_df.join(hot_keys_df, slice_keys, "left_semi").select(df.columns)
    lookup_df = attach_values(skewed_df.select(*keys, "date").distinct())
    return attach_values(non_skewed_df).unionByName(
        skewed_df.join(lookup_df, [*keys, "date"])
    )
