from itertools import accumulate

from shelftrace.operators.histograms import cumulative_counts
from tests.support import assert_same_rows, make_df


def test_counts_accumulate_across_price_buckets(spark):
    prices = [0.0, 0.01, 99.99, 100.0, 250.5, 1e7]
    counts = [3, 1, 4, 1, 5, 9]
    rows = [("a", price, count) for price, count in zip(prices, counts)]
    histogram_df = make_df(
        spark, "key string, price double, count long", [*rows, ("b", 100.0, 2)]
    )
    expected = [
        (*row, running_total, 23)
        for row, running_total in zip(rows, accumulate(counts))
    ]
    assert_same_rows(
        cumulative_counts(histogram_df, ["key"]), [*expected, ("b", 100.0, 2, 2, 2)]
    )
