"""Parse product documents from landed responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    from_json,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from shelftrace.functions.columns import evaluate_once
from shelftrace.operators.relational import latest_per_key
from shelftrace.schemas import LISTING_KEY, LONG, PRODUCT_SCHEMA, STRING, struct

STATUS_OK = 200

# Sorts a listing's responses oldest first. Ids are not chronological and only break ties.
FETCH_ORDER = ["fetched_at", "response_id"]

# from_json stops after the first JSON value and ignores trailing content. Each body is therefore
# wrapped in an envelope array with a sentinel as its second element, which is only reached if the
# body is exactly one value. The sentinel holds a hash of the body, so the body cannot spoof it.
_SENTINEL_FIELD = "_shelftrace_seal"
_ENVELOPE_SCHEMA = struct(
    bodies=ArrayType(
        struct(products=ArrayType(PRODUCT_SCHEMA), **{_SENTINEL_FIELD: LONG})
    ),
    corrupt=STRING,
)
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def is_successful() -> Column:
    """Return whether the request succeeded. Transport errors have a null status."""
    return col("status_code").eqNullSafe(STATUS_OK)


def split_by_status(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split responses into ``(successful, failed)``."""
    return responses.filter(is_successful()), responses.filter(~is_successful())


def parse_products(responses: DataFrame) -> DataFrame:
    """Add ``product``, the first product in each response body.

    It is null if the request failed, or if the body is invalid JSON, does not match the declared
    schema or contains no product.
    """
    sentinel_parts = [
        lit(f',{{"{_SENTINEL_FIELD}":'),
        xxhash64("body").cast("string"),
        lit("}"),
    ]
    envelope_json = when(
        is_successful(), concat(lit('{"bodies":['), "body", *sentinel_parts, lit("]}"))
    )
    is_valid = f"envelope.corrupt IS NULL AND get(envelope.bodies, 1).{_SENTINEL_FIELD} = xxhash64(body)"
    return (
        responses.withColumn(
            "envelope",
            evaluate_once(
                from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
            ),
        )
        .selectExpr(
            "*", f"if({is_valid}, get(envelope.bodies[0].products, 0), NULL) AS product"
        )
        .drop("envelope")
    )


def parse_valid_products(responses: DataFrame) -> DataFrame:
    """Return the responses that contain a product, with ``product`` replacing ``body``."""
    successful, _ = split_by_status(responses)
    return parse_products(successful).filter(col("product").isNotNull()).drop("body")


def latest_per_listing(df: DataFrame) -> DataFrame:
    """Return the most recently fetched response row for each listing."""
    return latest_per_key(df, LISTING_KEY, FETCH_ORDER)


def category_ids() -> Column:
    """Return the non-null ids in the category path of ``product``, root first."""
    return array_compact("product.categoryTree.catId")
