"""Validation of the time series in a product document.

A document's series are read in a fixed order. The first invalid series and all later ones are
dropped; earlier ones are kept. Each series is validated in full, with no date filter.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size

from shelftrace.functions.columns import evaluate_once
from shelftrace.functions.series import build_series_validation_sql
from shelftrace.operators.documents import STATUS_OK, parse_products
from shelftrace.schemas import TABLE_SCHEMAS

COUPONS = "coupon_history"
CATEGORY_RANKS = "category_rank_history"

# Index of each history in the document's "csv" array, in read order.
SLOTS = {
    "lightning_deal": 8,
    "new_price_history": 1,
    "sales_history": 0,
    "sales_rank": 3,
}

HISTORIES = (COUPONS, *SLOTS, CATEGORY_RANKS)

# Coupons are only read for this product type.
STANDARD_PRODUCT = 0


def _checked_series_sql(
    history: str,
    series_sql: str,
    checks: dict[str, str],
    category: str = "string(NULL)",
) -> str:
    """Build SQL for a series and its validation error (``fault``).

    ``checks`` maps additional error messages to the SQL conditions that trigger them.
    """
    stride = 3 if history == COUPONS else 2
    has_rank = "rank" in TABLE_SCHEMAS[history].names
    error_exprs = [
        f"if({condition}, '{message}', NULL)" for message, condition in checks.items()
    ]
    error_exprs.append(
        build_series_validation_sql(series_sql, stride, null_values_allowed=has_rank)
    )
    return f"""named_struct(
        'packed', named_struct('history', '{history}', 'category', {category}, 'series', {series_sql}),
        'fault', coalesce({", ".join(error_exprs)})
    )"""


def _all_series_sql() -> str:
    """Build SQL for an array of every series in ``product`` with its error, in read order."""
    coupons_sql = (
        f"if(product.productType = {STANDARD_PRODUCT}, product.couponHistory, NULL)"
    )
    fixed_exprs = [_checked_series_sql(COUPONS, coupons_sql, {})]
    for history, slot in SLOTS.items():
        is_slot_missing = f"size(product.csv) BETWEEN 1 AND {slot}"
        checks = {f"the list of series has no slot {slot}": is_slot_missing}
        fixed_exprs.append(
            _checked_series_sql(history, f"get(product.csv, {slot})", checks)
        )

    # Look up the rank series for each entry of the category path by its category ID.
    ranks_sql = "try_element_at(product.salesRanks, string(entry.catId))"
    has_category_key = "map_contains_key(product.salesRanks, string(entry.catId))"
    checks = {
        "the category path has a null entry": "entry IS NULL",
        "the series of a category is null": f"{ranks_sql} IS NULL AND {has_category_key}",
    }
    category_expr = _checked_series_sql(
        CATEGORY_RANKS, ranks_sql, checks, category="entry.name"
    )
    return f"""concat(
        array({", ".join(fixed_exprs)}),
        transform(coalesce(product.categoryTree, array()), entry -> {category_expr})
    )"""


# Number of series before the first invalid one.
_VALID_PREFIX_LENGTH_SQL = "array_position(transform(checked.fault, f -> f IS NULL) || array(false), false) - 1"

_USABLE_SERIES_SQL = "filter(slice(checked.packed, 1, sound), s -> s.history = '{}' AND size(s.series) > 0)"

_FAILURE_SQL = f"""
CAST(CASE
    WHEN status_code IS NULL THEN ('fetch', 'the service did not answer')
    WHEN status_code <> {STATUS_OK}
        THEN ('fetch', 'the service answered with status ' || status_code)
    WHEN product IS NULL THEN ('parse', 'the body is not a document with a product')
    ELSE (get(checked.packed.history, sound), get(checked.fault, sound))
END AS STRUCT<stage: STRING, reason: STRING>)
"""


def validate_responses(responses_df: DataFrame) -> DataFrame:
    """Parse and validate each response without a shuffle.

    Adds one array column per history with its usable, non-empty series, still packed, as
    ``(history, category, series)``. If any of a response's data is rejected, ``stage`` names the
    first step that failed and ``reason`` gives the error; otherwise both are null.
    """
    return (
        parse_products(responses_df)
        .withColumn("checked", evaluate_once(expr(_all_series_sql())))
        .selectExpr("*", f"int({_VALID_PREFIX_LENGTH_SQL}) AS sound")
        .selectExpr("*", f"{_FAILURE_SQL} AS failure")
        .withColumns(
            {history: expr(_USABLE_SERIES_SQL.format(history)) for history in HISTORIES}
        )
        .select(*responses_df.columns, "failure.*", *HISTORIES)
    )


def filter_has_series(validated_df: DataFrame, history: str) -> DataFrame:
    """Return the validated responses with at least one usable series for ``history``."""
    return validated_df.filter(size(history) > 0)


def get_rejected_responses(validated_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per fully or partially rejected response, including ``extra_cols``."""
    return validated_df.filter(col("stage").isNotNull()).select(
        *TABLE_SCHEMAS["rejects"].names, *extra_cols
    )
