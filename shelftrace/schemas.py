"""Schema definitions for the stored tables. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
SERIES = ArrayType(LONG)

# An ASIN can be sold in several marketplaces, so histories use this composite key.
LISTING_KEY = ["marketplace", "asin"]


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extended(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType([*schema, *struct(**fields)])


# The subset of fields parsed from the service's product document.
PRODUCT_SCHEMA = struct(
    productType=INT,
    couponHistory=SERIES,
    csv=ArrayType(SERIES),
    categoryTree=ArrayType(struct(catId=LONG, name=STRING)),
    salesRanks=MapType(STRING, SERIES),
)

PRICE_HISTORY_SCHEMA = struct(
    marketplace=STRING, asin=STRING, date=TIMESTAMP, price=DOUBLE
)

TABLE_SCHEMAS = {
    "marketplaces": struct(marketplace=STRING, domain_id=LONG, list_name=STRING),
    "top_categories": struct(category=STRING),
    "watchlist": struct(list_name=STRING, asin=STRING),
    "responses": struct(
        response_id=LONG,
        marketplace=STRING,
        asin=STRING,
        status_code=INT,
        body=STRING,
        fetched_at=TIMESTAMP,
    ),
    "rejects": struct(
        response_id=LONG,
        marketplace=STRING,
        asin=STRING,
        status_code=INT,
        stage=STRING,
        reason=STRING,
    ),
    "staged_prices": struct(
        staged_id=LONG,
        marketplace=STRING,
        asin=STRING,
        date=STRING,
        price=DOUBLE,
        received_at=TIMESTAMP,
    ),
    "coupon_history": struct(
        marketplace=STRING,
        asin=STRING,
        date=TIMESTAMP,
        one_time_coupon=STRING,
        subscribe_and_save_coupon=STRING,
    ),
    "lightning_deal": PRICE_HISTORY_SCHEMA,
    "new_price_history": PRICE_HISTORY_SCHEMA,
    "sales_history": PRICE_HISTORY_SCHEMA,
    "sales_rank": struct(marketplace=STRING, asin=STRING, date=TIMESTAMP, rank=LONG),
    "category_rank_history": struct(
        marketplace=STRING, asin=STRING, category=STRING, date=TIMESTAMP, rank=LONG
    ),
    "price_panel": struct(marketplace=STRING, date=DATE, asin=STRING, price=DOUBLE),
    "category_panel": struct(
        marketplace=STRING,
        date=DATE,
        asin=STRING,
        category_type=STRING,
        category_name=STRING,
        category_rank=DOUBLE,
    ),
    "sub_category_panel": struct(
        marketplace=STRING,
        date=DATE,
        asin=STRING,
        category_type=STRING,
        sub_category_name=STRING,
        sub_category_rank=DOUBLE,
    ),
}
