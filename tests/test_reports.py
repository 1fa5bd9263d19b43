"""Check reports against hand-computed results, with an input row for each boundary case."""

import pytest

from shelftrace.plans import AS_OF, ingestion, maintenance, panels, prices, ranks, steps
from shelftrace.session import default_settings
from tests.support import (
    INPUT_TABLES,
    assert_same_rows,
    at,
    day,
    make_response_body,
    minute,
    write_tables,
)

END = -0.01


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes all input tables, leaving unspecified ones empty."""
    return lambda **rows: write_tables(
        tmp_path / "data", **dict.fromkeys(INPUT_TABLES, []) | rows
    )


def of(asin: str, *points) -> list[tuple]:
    """Build rows for one Canadian listing from ``(time, *values)`` tuples."""
    return [("CA", asin, at(time), *values) for time, *values in points]


def make_rank_rows(asin: str, *points) -> list[tuple]:
    """Build category rank rows for one Canadian listing from ``(time, category, rank)`` tuples."""
    return [("CA", asin, category, at(time), rank) for time, category, rank in points]


def make_response_row(
    response_id: int, time: str, *points, asin: str = "A", status: int = 200
) -> tuple:
    series = [value for ts, cents in points for value in (minute(ts), cents)]
    return (
        response_id,
        "CA",
        asin,
        status,
        make_response_body(csv=[None, series] + [None] * 7),
        at(time),
    )


def test_deal_episodes(spark, tables):
    deals = [("03-01 10:00", 8.0), ("03-01 11:00", None), ("03-01 12:00", END)]
    deals += [
        ("03-01 12:00", 6.0),
        ("03-01 13:00", 0.0),
        ("03-01 14:00", END),
        ("05-01", 5.0),
    ]
    regular_prices = [
        ("02-01", 10.0),
        ("02-01", 12.0),
        ("02-02", END),
        ("03-01 10:00", 20.0),
    ]
    data_dir = tables(
        lightning_deal=of("A", *deals, *deals) + of("a", ("03-01", 4.0)),
        new_price_history=of("A", *regular_prices),
    )
    assert_same_rows(
        prices.deal_episodes(spark, data_dir),
        of("A", ("03-01 10:00", at("03-01 13:00"), 6.0, 12.0, 0.5))
        + of("A", ("05-01", None, 5.0, 20.0, 0.25))
        + of("a", ("03-01", None, 4.0, None, None)),
    )


def test_deal_rank_lift(spark, tables):
    deals = [("03-10", 5.0), ("03-10 06:00", END), ("03-13", 5.0)]
    rank_points = [
        ("03-06 23:59", 9),
        ("03-07", 100),
        ("03-07", 100),
        ("03-07", 200),
        ("03-09", -1),
    ]
    rank_points += [("03-10", 40), ("03-12 23:59", 60), ("03-13", 25), ("03-16", 9)]
    data_dir = tables(
        lightning_deal=of("A", *deals) + of("B", deals[0]),
        sales_rank=of("A", *rank_points),
    )
    assert_same_rows(
        prices.deal_rank_lift(spark, data_dir),
        of("A", ("03-10", 2, 2, 150.0, 50.0, 3.0), ("03-13", 2, 1, 50.0, 25.0, 2.0))
        + of("B", ("03-10", 0, 0, None, None, None)),
    )


def test_deal_coupon_overlaps(spark, tables):
    deals = [("03-01 10:00", 8.0), ("03-01 11:30", 7.0), ("03-01 11:45", None)]
    deals += [
        ("03-01 13:00", END),
        ("03-02", 8.0),
        ("03-03", END),
        ("04-30 11:00", 8.0),
    ]
    coupons = [("03-01 11:00", "5%", None), ("03-01 12:00", None, None)]
    coupons += [
        ("03-01 12:00", None, "9%"),
        ("03-02", None, None),
        ("03-03", "5%", None),
    ]
    data_dir = tables(
        lightning_deal=of("A", *deals) + of("B", ("04-30 12:00", 8.0)),
        coupon_history=of("A", *coupons) + of("B", coupons[0]),
    )
    assert_same_rows(
        prices.deal_coupon_overlaps(spark, data_dir),
        of("A", ("03-01 11:00", at("03-01 13:00"), 120), ("04-30 11:00", AS_OF, 60)),
    )


def test_monthly_time_weighted_price(spark, tables):
    points = [("01-31 21:00", 10.0), ("01-31 22:00", None), ("01-31 23:00", 40.0)]
    points += [
        ("01-31 23:00", 1.0),
        ("03-01", END),
        ("04-30 11:00", 7.0),
        ("04-30 12:00", 99.0),
    ]
    assert_same_rows(
        prices.monthly_time_weighted_price(
            spark, tables(new_price_history=of("A", *points))
        ),
        [
            ("CA", "A", day("01-01"), 180, 0, 20.0),
            ("CA", "A", day("02-01"), 29 * 1440, 0, 40.0),
            ("CA", "A", day("03-01"), 0, 31 * 1440, None),
            ("CA", "A", day("04-01"), 60, 29 * 1440 + 660, 7.0),
        ],
    )


def test_history_refresh_diff(spark, tables):
    latest_points = [
        ("01-01", 100),
        ("02-01", 150),
        ("02-01", 200),
        ("03-01", -1),
        ("04-30 12:01", 900),
    ]
    responses = [
        make_response_row(9, "04-19", ("02-02", 1)),
        make_response_row(1, "04-20", ("02-03", 1)),
        make_response_row(2, "04-20", *latest_points),
        make_response_row(3, "04-21"),
        make_response_row(4, "04-22", ("02-04", 1), status=500),
    ]
    stored_points = [
        ("01-01", None),
        ("02-01", 2.0),
        ("03-01", 3.0),
        ("04-30 12:00", 4.0),
        ("05-01", 5.0),
    ]
    data_dir = tables(
        responses=responses,
        new_price_history=of("A", *stored_points) + of("B", *stored_points),
    )
    expected = [("01-01", "added", None, 1.0), ("03-01", "changed", 3.0, END)]
    expected += [("04-30 12:00", "removed", 4.0, None)]
    assert_same_rows(
        maintenance.history_refresh_diff(spark, data_dir), of("A", *expected)
    )


def test_merge_refetched_prices(spark, tables):
    responses = [
        *[make_response_row(9, "04-19", ("01-01", 100), ("02-01", 200), ("03-01", 300))]
        * 2,
        make_response_row(1, "04-20", ("02-01", 200), ("03-01", 300)),
        make_response_row(2, "04-20", ("03-01", 500), ("03-01", -1)),
    ]
    expected = [("01-01", 1.0, 9, 1, False), ("02-01", 2.0, 1, 2, False)]
    expected += [("03-01", END, 2, 3, True)]
    merged_df = maintenance.merge_refetched_prices(spark, tables(responses=responses))
    assert_same_rows(merged_df, of("A", *expected))


def test_sorted_panel_is_ordered_across_partitions(spark, small_data):
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        panel_df = steps.sorted_price_panel(spark, small_data)
        sort_keys = [
            (row.marketplace, row.asin, row.date) for row in panel_df.collect()
        ]
        assert panel_df.rdd.getNumPartitions() > 1
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_fetch_priority(spark, tables):
    data_dir = tables(
        marketplaces=[("CA", 6, "ours")],
        watchlist=[("ours", asin) for asin in "AABCDE"],
        responses=[
            make_response_row(1, "04-27 12:00"),
            make_response_row(2, "04-30 12:00:01"),
            make_response_row(3, "04-21 12:00", asin="B"),
            make_response_row(4, "04-29", asin="C", status=500),
            (5, "CA", "D", 200, "{", at("04-29")),
            make_response_row(6, "04-30 12:00", asin="E"),
        ],
        sales_rank=of(
            "A", ("03-28 12:00", 1), ("04-01", None), ("04-01", 2), ("04-27 12:00", -1)
        ),
        new_price_history=of("A", ("04-01", 1.0), ("04-28", 1.0))
        + of("B", ("04-01", 1.0)),
    )
    assert_same_rows(
        ingestion.fetch_priority(spark, data_dir).drop("marketplace", "domain_id"),
        [
            (1, "C", None, None, None),
            (2, "D", None, None, None),
            (3, "B", at("04-21 12:00"), 1, 0.3),
            (4, "A", at("04-27 12:00"), 3, 0.3),
            (5, "E", AS_OF, 0, 0.0),
        ],
    )


def test_response_field_drift(spark, tables):
    drifted_body = '{"products": [{"csv": [null, [1, "x"]], "salesRanks": {"7": [], "8": []}}], "a": 1, '
    drifted_body += '"\\u0061": true}'
    # Deliberately malformed response bodies.
    malformed_bodies = [None, "", "{} {}", "[NaN]", "{'a': 1}"]
    responses = [
        (n, "CA", "A", 200, body, at(f"04-2{n}"))
        for n, body in enumerate(malformed_bodies)
    ]
    responses += [(8, "CA", "A", 200, drifted_body, at("04-28"))] * 2
    responses += [(9, "CA", "A", 500, "7", at("04-29"))]
    outer_field_types = {
        "$": "object",
        "$.a": "boolean",
        "$.products": "array",
        "$.products[]": "object",
    }
    product_fields = [
        ("csv", "array", 1),
        ("csv[0]", "null", 1),
        ("csv[1]", "array", 1),
    ]
    product_fields += [("csv[1][]", "number", 1), ("csv[1][]", "string", 1)]
    product_fields += [("salesRanks", "object", 1), ("salesRanks.*", "array", 2)]
    fields = [(*pair, 1) for pair in outer_field_types.items()]
    fields += [(f"$.products[].{path}", *rest) for path, *rest in product_fields]
    assert_same_rows(
        ingestion.response_field_drift(spark, tables(responses=responses)),
        [("CA", *field, 1, at("04-28"), at("04-28")) for field in fields]
        + [("CA", "$", "invalid", 5, 5, at("04-20"), at("04-24"))],
    )


def test_price_outliers(spark, tables):
    valid_prices = [0.0, 2.0, 2.01, 10.0, 10.1, 50.25, 50.26, 60.0]
    points = [(f"03-0{n}", price) for n, price in enumerate(valid_prices, 1)]
    ignored_points = [points[-1]] * 9 + [("03-09", END), ("03-09", None)]
    too_few_points = [
        ("03-01", 1.0),
        ("03-02", 1.0),
        ("03-03", 1.0),
        ("03-04", 99.0),
    ] * 2
    data_dir = tables(
        new_price_history=of("A", *points, *ignored_points) + of("a", *too_few_points)
    )
    expected = [(*points[n], 10.05) for n in (0, 1, 6, 7)]
    assert_same_rows(prices.price_outliers(spark, data_dir), of("A", *expected))


def test_best_offer_timeline(spark, tables):
    data_dir = tables(
        new_price_history=of(
            "A", ("01-31", 5.0), ("01-31", 9.0), ("02-02", None), ("03-01", 0.0)
        ),
        sales_history=of("A", ("02-01", 9.0), ("03-02", -1.0)),
        lightning_deal=of("A", ("03-01", 9.0), ("05-01", END)),
    )
    expected = [
        ("01-31", 9.0, None, None, 9.0, "new"),
        ("02-01", 9.0, 9.0, None, 9.0, "new"),
        ("03-01", None, 9.0, 9.0, 9.0, "sales"),
        ("03-02", None, None, 9.0, 9.0, "deal"),
        ("05-01", None, None, None, None, None),
    ]
    assert_same_rows(prices.best_offer_timeline(spark, data_dir), of("A", *expected))


def test_latest_listing_snapshot(spark, tables):
    new_prices = [("04-30 12:00", 5.0), ("04-30 12:00", 6.0), ("04-30 12:01", 7.0)]
    data_dir = tables(
        new_price_history=of("A", *new_prices) + of("later", new_prices[-1]),
        sales_history=of("A", ("01-01", 4.0), ("01-02", -1.0))
        + of("B", ("01-01", 0.0)),
        lightning_deal=of("A", ("01-01", 3.0), ("01-01", END), ("01-02", None)),
        sales_rank=of("A", ("01-01", 8), ("01-01", 9))
        + of("B", ("02-01", 8), ("02-01", -1), ("02-02", None)),
    )
    assert_same_rows(
        prices.latest_listing_snapshot(spark, data_dir),
        [
            ("CA", "A", 6.0, None, 3.0, 8, AS_OF),
            ("CA", "B", None, 0.0, None, None, at("02-02")),
        ],
    )


def test_cross_market_price_ratio(spark, tables):
    canada_rows = of(
        "A", ("04-25", 10.0), ("04-28", END), ("04-30", 2.0), ("04-30 23:00", 5.0)
    )
    other_market_rows = [
        ("UK", "A", at(time), price)
        for time, price in (("04-26", 20.0), ("04-27", None))
    ]
    other_market_rows += [("IT", "A", at("05-01"), 1.0), ("IT", "a", at("01-01"), 1.0)]
    result_df = prices.cross_market_price_ratio(
        spark, tables(new_price_history=canada_rows + other_market_rows)
    )
    assert_same_rows(result_df, [("A", "CA", "UK", 3, 8 / 3, 2.0, 4.0)])


def test_daily_price_after_coupon(spark, tables):
    labels = [("04-25 23:59", label) for label in ("15%", "$9.00", None)]
    labels += [
        ("04-26", "$2.50"),
        ("04-28", "$10.00"),
        ("04-29", "free"),
        ("04-30", None),
    ]
    data_dir = tables(
        new_price_history=of("A", ("04-24", 9.99), ("04-27", END), ("04-28", 9.99)),
        coupon_history=of("A", *((*label, "50%") for label in labels)),
    )
    daily_prices = [
        (24, None, 999),
        (25, "15%", 850),
        (26, "$2.50", 749),
        (28, "$10.00", 0),
    ]
    daily_prices += [(29, "free", 999), (30, None, 999)]
    expected = [("CA", "A", day(f"04-{n}"), 999, *rest) for n, *rest in daily_prices]
    assert_same_rows(prices.daily_price_after_coupon(spark, data_dir), expected)


def test_rank_panel_per_category(spark, tables):
    rank_points = [("04-01", None, 5), ("04-01 09:00", None, -1), ("04-05", None, None)]
    rank_points += [("04-29", "Toys", 7), ("05-01", "Toys", 1)]
    expected = [(None, day(f"04-0{1 + age}"), -1, age) for age in range(8)]
    expected += [("Toys", day("04-29"), 7, 0), ("Toys", day("04-30"), 7, 1)]
    result_df = ranks.rank_panel_per_category(
        spark, tables(category_rank_history=make_rank_rows("A", *rank_points))
    )
    assert_same_rows(result_df, [("CA", "A", *row) for row in expected])


def test_weekly_rank_movers(spark, tables):
    rank_rows = of(
        "best", ("04-07 23:59", 90), ("04-07", -1), ("04-08", 30), ("04-14", 40)
    )
    rank_rows += of("gap", ("03-31", 900), ("04-08", 1)) + of(
        "flat", ("04-15", 5), ("04-22", 5)
    )
    tied_asins = [f"P{n:02}" for n in range(21)]
    rank_rows += [
        row for asin in tied_asins for row in of(asin, ("04-01", 20), ("04-09", 10))
    ]
    top_movers = [
        ("best", 90, 30, 3.0),
        *((asin, 20, 10, 2.0) for asin in tied_asins[:19]),
    ]
    expected = [
        ("CA", day("04-08"), position, *row)
        for position, row in enumerate(top_movers, 1)
    ]
    assert_same_rows(
        ranks.weekly_rank_movers(spark, tables(sales_rank=rank_rows)), expected
    )


def test_top_rank_streaks(spark, tables):
    rank_points = [
        ("01-30", 100),
        ("02-01", 7),
        ("02-02", None),
        ("02-03", 101),
        ("03-01", 1),
    ]
    rank_points += [("03-02", 1), ("03-02 10:00", -1), ("04-29", 50), ("05-01", 2)]
    rows = make_rank_rows(
        "A", *((time, "Toys", rank) for time, rank in rank_points), ("01-01", None, 1)
    )
    streaks = [
        ("01-30", "02-02", 4, 7),
        ("03-01", "03-01", 1, 1),
        ("04-29", "04-30", 2, 50),
    ]
    expected = [
        ("CA", "A", "Toys", day(start), day(end), *rest)
        for start, end, *rest in streaks
    ]
    assert_same_rows(
        ranks.top_rank_streaks(spark, tables(category_rank_history=rows)), expected
    )


def test_monthly_category_summary(spark, tables):
    rank_points = [
        ("01-01", "Toys", 10),
        ("01-01 05:00", "Toys", 90),
        ("01-31 23:59", "Toys", 20),
    ]
    rank_points += [("01-01", None, 3), ("01-01", "toys", 5), ("02-01", "Toys", -1)]
    rows = make_rank_rows("A", *rank_points, *rank_points) + make_rank_rows(
        "B", ("01-02", "toys", 7)
    )
    data_dir = tables(category_rank_history=rows, top_categories=[("Toys",)])
    expected = [
        ("category", "Category", "Toys", 1, 2, 10, 15.0),
        ("category", "Sub_category", "toys", 2, 2, 5, 6.0),
        ("category", "Sub_category", None, 1, 1, 3, 3.0),
        ("type", "Category", None, 1, 2, 10, 15.0),
        ("type", "Sub_category", None, 2, 3, 3, 5.0),
        ("marketplace", None, None, 2, 5, 3, 9.0),
    ]
    result_df = ranks.monthly_category_summary(spark, data_dir)
    assert_same_rows(result_df, [("CA", day("01-01"), *row) for row in expected])


def test_map_categories_to_top(spark, tables):
    memberships = [
        ("CA", "A", "Toys"),
        ("UK", "A", "Toys"),
        ("CA", "B", "Baby"),
        ("CA", "C", "Toys"),
    ]
    memberships += [("IT", asin, "Giochi") for asin in "ABCD"] + [
        ("IT", asin, "toys") for asin in "AAB"
    ]
    memberships += [("UK", "D", "Giochi"), ("UK", "A", None)]
    rows = [(*row, at("05-01"), None) for row in memberships]
    data_dir = tables(category_rank_history=rows, top_categories=[("Toys",), ("Baby",)])
    expected = [("IT", "Giochi", 4, "Toys", 2), ("IT", "toys", 2, "Baby", 1)]
    expected += [("UK", "Giochi", 1, None, 0)]
    assert_same_rows(ranks.map_categories_to_top(spark, data_dir), expected)


def test_category_path_versions(spark, tables):
    paths = [(9, "04-20", [1, 2]), (1, "04-21", [1, None, 2]), (2, "04-22", [None])]
    paths += [(3, "04-23", [1, 1]), (4, "04-23", [1, 2]), (4, "04-23", [1, 2])]
    responses = [
        (
            response_id,
            "CA",
            "A",
            200,
            make_response_body(categoryTree=[{"catId": n} for n in ids]),
            at(time),
        )
        for response_id, time, ids in paths
    ]
    responses.append(
        (
            5,
            "CA",
            "A",
            500,
            make_response_body(categoryTree=[{"catId": 7}]),
            at("04-24"),
        )
    )
    expected = [
        (1, "1>2", at("04-20"), at("04-23"), 2),
        (2, "1>1", at("04-23"), at("04-23"), 1),
    ]
    expected += [(3, "1>2", at("04-23"), None, 1)]
    result_df = ranks.category_path_versions(spark, tables(responses=responses))
    assert_same_rows(result_df, [("CA", "A", *row) for row in expected])


def test_listing_day_facts(spark, tables):
    rank_points = [("04-28", "Toys", 9), ("04-28", "Baby", 4), ("04-29", "Toys", None)]
    rank_points += [("04-29", None, -1), ("04-29", "toys", 2), ("04-30", "Toys", 6)]
    price_rows = of("A", ("04-28", END), ("04-28 10:00", 5.0), ("04-29", None))
    data_dir = tables(
        category_rank_history=make_rank_rows("A", *rank_points),
        new_price_history=price_rows + of("unranked", ("04-27", 1.0)),
        top_categories=[("Toys",), ("Baby",)],
    )
    daily_facts = [
        (27, None, None, None, None),
        (28, 5.0, 0, 4, None),
        (29, 5.0, 1, 4, -1),
    ]
    expected = [
        ("CA", day(f"04-{n}"), "A", *rest)
        for n, *rest in [*daily_facts, (30, 5.0, 2, 6, -1)]
    ]
    assert_same_rows(panels.listing_day_facts(spark, data_dir), expected)
