from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftrace.functions import money, times
from shelftrace.functions.series import FIRST_MINUTE, LAST_MINUTE
from shelftrace.operators.time_range import filter_time_range, year_to_date
from shelftrace.operators.unnest import unnest_strided
from tests.support import assert_same_rows, at, day, make_df


def evaluate(spark, data_type, values, expression):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return df.select(expression).toArrow().column(0).to_pylist()


def test_minutes_decode_and_encode_over_all_years(spark):
    minutes = [0, 6837120, FIRST_MINUTE, LAST_MINUTE, None]
    max_timestamp = datetime(9999, 12, 31, 23, 59)
    timestamps = [datetime(2011, 1, 1), at("01-01"), datetime.min, max_timestamp, None]
    assert evaluate(spark, "long", minutes, times.decode_minutes("x")) == timestamps
    assert (
        evaluate(spark, "timestamp_ntz", timestamps, times.encode_minutes("x"))
        == minutes
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.datetimes().map(lambda ts: ts.replace(microsecond=0))))
def test_timestamp_format_and_parse_round_trip(spark, timestamps):
    timestamps = [*timestamps, at("03-10 02:30")]
    round_trip = times.parse_timestamp(times.format_timestamp("x"))
    assert evaluate(spark, "timestamp_ntz", timestamps, round_trip) == timestamps


def test_parse_timestamp_returns_null_for_invalid_format_or_date(spark):
    texts = [
        "2024-4-30 12:00:00",
        "2024-04-30T12:00:00",
        "2023-02-29 00:00:00",
        "2024-04-30 12:00",
    ]
    assert evaluate(spark, "string", texts, times.parse_timestamp("x")) == [None] * 4


def test_timezone_aware_datetime_is_rejected(spark):
    with pytest.raises(ValueError, match="without a zone"):
        times.timestamp_ntz_literal(datetime.now(timezone.utc))


def test_sentinel_is_scaled_by_cents_to_price_but_not_cents_or_sentinel(spark):
    assert evaluate(spark, "long", [35, -1], money.cents_to_price("x")) == [0.35, -0.01]
    assert evaluate(spark, "long", [35, -1, -2], money.cents_or_sentinel("x")) == [
        0.35,
        -1,
        -0.02,
    ]
    assert evaluate(spark, "double", [0.29, -0.01], money.price_to_cents("x")) == [
        29,
        -1,
    ]


def test_coupon_labels(spark):
    labels = evaluate(
        spark,
        "long",
        [0, -15, 5, 123450, -(2**63), None],
        money.format_coupon_label("x"),
    )
    assert labels == [None, "15%", "$0.05", "$1234.50", f"{2**63}%", None]
    assert evaluate(spark, "long", [250], money.format_coupon_label("x", "£")) == [
        "£2.50"
    ]


def test_discounts_round_down_and_never_exceed_the_price(spark):
    labels = ["15%", "$2.50", "9" * 30 + "%", "$99.00", "free", None]
    df = make_df(spark, "cents long, label string", [(999, label) for label in labels])
    discounts = df.select(money.compute_coupon_discount("cents", "label")).collect()
    assert [cents for (cents,) in discounts] == [149, 250, 999, 999, 0, 0]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.lists(st.tuples(*[st.none() | st.integers(-9, 9)] * 3), max_size=4)))
def test_unnesting_inverts_packing(spark, series):
    packed = [
        (key, [n for point in points for n in point])
        for key, points in enumerate(series)
    ]
    df = make_df(spark, "key int, series array<long>", [*packed, (-1, None)])
    assert_same_rows(
        unnest_strided(df, "series", ["a", "b", "c"]),
        [
            (key, n, *point)
            for key, points in enumerate(series)
            for n, point in enumerate(points)
        ],
    )


def test_year_to_date_includes_both_bounds(spark):
    timestamps = [
        datetime(2023, 12, 31, 23, 59),
        at("01-01"),
        at("01-05 12:00"),
        at("01-05 12:01"),
    ]
    df = make_df(spark, "date timestamp_ntz", [(ts,) for ts in timestamps])
    assert_same_rows(
        year_to_date(df, at("01-05 12:00")), [(timestamps[1],), (timestamps[2],)]
    )


def test_filter_time_range_casts_dates_and_skips_tables_without_date_column(spark):
    dates_df = make_df(spark, "date date", [(day("01-02"),), (day("02-02"),)])
    assert_same_rows(
        filter_time_range(dates_df, at("01-01"), at("02-01")), [(at("01-02"),)]
    )
    undated_df = make_df(spark, "asin string", [("A",)])
    assert filter_time_range(undated_df, at("01-01"), at("02-01")) is undated_df
