"""Compute exact price quantiles from histograms, without sorting the raw observations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from shelftrace.operators import timeline

# Prices are whole cents, so a band of this width has at most 10,000 distinct prices.
_BAND_WIDTH = 100


def cumulative_counts(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each key's cumulative count (``reached``) and total count (``points``).

    The input has one ``count`` per key and ``price``. Each price band is summed separately, so no
    single task has to process all prices of a key.
    """
    aggregates = {
        "reached": timeline.total("count"),
        "points": timeline.grand_total("count"),
    }
    price_band = floor(col("price") / _BAND_WIDTH)
    return timeline.scan(histogram, keys, aggregates, order="price", slices=price_band)


def min_price_where(condition: Column) -> Column:
    """Aggregate :func:`cumulative_counts` rows to the lowest price that satisfies ``condition``."""
    return F.min(when(condition, col("price")))
