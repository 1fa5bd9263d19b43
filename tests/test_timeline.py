"""Tests that time-sliced scans match the equivalent window functions."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    dayofyear,
    lag,
    last,
    lead,
    lit,
    when,
    zeroifnull,
)

from shelftrace.operators import timeline
from tests.support import assert_same_rows, at, make_df


@pytest.fixture(scope="module")
def points(spark):
    rng = random.Random(3)
    rows = [
        (
            key,
            at("01-01") + timedelta(hours=hour),
            rng.choice([None, None, 1, 1, 1, 2, 5]),
        )
        for key, count in enumerate([1, 2, 9, 300])
        for hour in rng.sample(range(4000), count)
    ]
    return make_df(spark, "key int, date timestamp_ntz, value long", rows)


@pytest.fixture(params=["months", "days", "one slice"])
def slices(request, spark):
    return {"months": None, "days": dayofyear("date"), "one slice": lit(1)}[
        request.param
    ]


def test_scan_matches_window_functions(points, slices):
    window = Window.partitionBy("key").orderBy("date")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    cases = {
        "latest": (timeline.latest("value"), last("value", True).over(window)),
        "previous": (
            timeline.previous("value"),
            last("value", True).over(preceding_window),
        ),
        "following": (timeline.following("date"), lead("date").over(window)),
        "least": (timeline.least("value"), F.min("value").over(window)),
        "total": (timeline.total("value"), zeroifnull(F.sum("value").over(window))),
    }
    scan_specs, window_cols = (
        dict(zip(cases, columns)) for columns in zip(*cases.values())
    )
    result_df = timeline.scan(points, ["key"], scan_specs, slices=slices)
    assert_same_rows(result_df, points.withColumns(window_cols))


def test_runs_continue_across_slices(points, slices):
    non_null_df = points.dropna()
    window = Window.partitionBy("key").orderBy("date")
    is_run_start = ~lag("value").over(window).eqNullSafe(col("value"))
    is_run_end = lead("value").over(window) != col("value")
    expected_df = non_null_df.withColumn("opens", is_run_start).select(
        *non_null_df.columns,
        count_if("opens").over(window),
        when(is_run_start, lag("date").over(window)),
        when(is_run_end, lead("date").over(window)),
    )
    runs_df = timeline.number_runs(non_null_df, ["key"], "value", slices=slices)
    boundary_cols = col("before.date").alias("before"), col("after.date").alias("after")
    assert_same_rows(
        runs_df.select(*non_null_df.columns, "run", *boundary_cols), expected_df
    )


@pytest.mark.parametrize("max_slice_rows", [20, 10_000], ids=["crowded", "quiet"])
def test_as_of_join_keeps_every_row(spark, points, max_slice_rows):
    rng = random.Random(4)
    history = sorted(map(tuple, points.dropna().collect()))
    times = [
        time + timedelta(minutes=offset) for _, time, _ in history for offset in (-1, 0)
    ]
    rows = [
        (rng.choice([0, 2, 3, 3, 3, 7]), rng.choice(times), n % 2) for n in range(400)
    ] * 2

    def get_value_as_of(key, time):
        return next(
            (v for k, t, v in reversed(history) if k == key and t <= time), None
        )

    left_df = make_df(spark, "key int, date timestamp_ntz, tag int", rows)
    joined_df = timeline.as_of_join(left_df, points.dropna(), ["key"], max_slice_rows)
    assert_same_rows(joined_df, [(*row, get_value_as_of(*row[:2])) for row in rows])
