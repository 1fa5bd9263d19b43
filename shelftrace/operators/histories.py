"""Unpack validated documents into history tables, and pack histories back into series."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    transform,
    when,
)

from shelftrace.functions.money import (
    cents_or_sentinel,
    cents_to_price,
    format_coupon_label,
    price_to_cents,
)
from shelftrace.functions.series import build_series_validation_sql
from shelftrace.functions.times import decode_minutes, encode_minutes, to_series_minute
from shelftrace.operators.daily import price_points
from shelftrace.operators.documents import (
    FETCH_ORDER,
    latest_per_listing,
    parse_valid_products,
)
from shelftrace.operators.relational import union_all
from shelftrace.operators.unnest import unnest_strided
from shelftrace.operators.validation import COUPONS
from shelftrace.schemas import LISTING_KEY, TABLE_SCHEMAS

STACKED_COLUMNS = [
    "history",
    *LISTING_KEY,
    "category",
    "date",
    "price",
    "rank",
    "one_time_coupon",
    "subscribe_and_save_coupon",
]

_PAIR_FIELDS = ["minute", "value"]
_TRIPLE_FIELDS = [*_PAIR_FIELDS, "second_value"]


def _decode_values(history: str, currency_symbol: str) -> dict[str, Column]:
    """Return the column expressions that decode an unnested point's values for ``history``."""
    if history == COUPONS:
        return {
            "one_time_coupon": format_coupon_label("value", currency_symbol),
            "subscribe_and_save_coupon": format_coupon_label(
                "second_value", currency_symbol
            ),
        }
    if history == "sales_history":
        return {"price": cents_or_sentinel("value")}
    if "price" in TABLE_SCHEMAS[history].names:
        return {"price": cents_to_price("value")}
    return {"rank": col("value")}


def extract_packed_series(
    validated: DataFrame, history: str, keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row per valid ``series`` (for category ranks, one per matched ``category``)."""
    return validated.select(*keep_columns, inline(history))


def unpack_points(
    packed: DataFrame, history: str, currency_symbol: str = "$"
) -> DataFrame:
    """Decode :func:`extract_packed_series` rows into points, indexed per series by ``point_no``."""
    points = unnest_strided(
        packed, "series", _TRIPLE_FIELDS if history == COUPONS else _PAIR_FIELDS
    )
    value_columns = _decode_values(history, currency_symbol)
    return points.withColumns({"date": decode_minutes("minute"), **value_columns})


def unpack_history(
    validated: DataFrame, history: str, currency_symbol: str = "$"
) -> DataFrame:
    """Build the ``history`` table for all years, without deduplicating responses or points."""
    points = unpack_points(
        extract_packed_series(validated, history, LISTING_KEY), history, currency_symbol
    )
    return points.select(TABLE_SCHEMAS[history].names)


def series_between(history: str, start: datetime, end: datetime) -> Column:
    """Filter the validated series of ``history`` to a time range without unpacking them."""
    stride = len(_TRIPLE_FIELDS if history == COUPONS else _PAIR_FIELDS)
    bounds = to_series_minute(start), to_series_minute(end)

    def filter_series(series: Column) -> Column:
        return F.filter(
            series, lambda _, idx: get(series, idx - idx % stride).between(*bounds)
        )

    return transform(
        history,
        lambda packed: packed.withField("series", filter_series(packed["series"])),
    )


def stack_histories(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Union the given histories, tagging each row with its ``history`` name."""
    return union_all(
        df.select(lit(history).alias("history"), "*")
        for history, df in histories.items()
    )


def to_observations(stacked: DataFrame) -> DataFrame:
    """Coalesce price and rank into ``value``. Negatives become null and set ``is_marker``."""
    value = coalesce("price", col("rank").cast("double"))
    return stacked.select(
        "history",
        *LISTING_KEY,
        "category",
        "date",
        when(value >= 0, value).alias("value"),
        coalesce(value < 0, lit(False)).alias("is_marker"),
    )


def unpack_all_slots(responses: DataFrame) -> DataFrame:
    """Unpack every series slot of each listing's latest document into points with unscaled values.

    Slots are validated independently here, so an invalid slot does not affect the others.
    """
    documents = parse_valid_products(responses).select(
        *LISTING_KEY, *FETCH_ORDER, "product.csv"
    )
    error_sql = build_series_validation_sql(
        "series", stride=2, null_values_allowed=True
    )
    valid_series = expr(
        f"transform(csv, series -> if({error_sql} IS NULL, series, NULL))"
    )
    slots = latest_per_listing(documents).select(
        *LISTING_KEY, posexplode(valid_series).alias("slot", "series")
    )
    return unnest_strided(slots, "series", _PAIR_FIELDS).select(
        *LISTING_KEY,
        "slot",
        "point_no",
        decode_minutes("minute").alias("date"),
        "value",
    )


def pack_prices(prices: DataFrame) -> DataFrame:
    """Pack prices into one series per listing, in the service's format.

    Points are first deduplicated to one per minute, so the size of a series is bounded by the
    history's time span (8 MB per year), regardless of the listing's row count.
    """
    point = array(encode_minutes("date"), price_to_cents("price"))
    return (
        price_points(prices)
        .groupBy(LISTING_KEY)
        .agg(
            count("*").alias("points"),
            flatten(sort_array(collect_list(point))).alias("series"),
        )
    )
