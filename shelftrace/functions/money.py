"""Column expressions for price conversion and coupon labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    least,
    lit,
    lpad,
    regexp_replace,
    replace,
    rint,
    when,
)

from shelftrace.functions.columns import ColumnOrName, as_column

# Sentinel for a missing price or rank in a packed series.
MISSING_SENTINEL = -1


def cents_to_price(cents: ColumnOrName) -> Column:
    """Convert cents to a price. The missing-value sentinel is also scaled, to -0.01."""
    return as_column(cents) / 100


def cents_or_sentinel(cents: ColumnOrName) -> Column:
    """Convert cents to a price, preserving the missing-value sentinel as -1."""
    return when(
        as_column(cents) == MISSING_SENTINEL, float(MISSING_SENTINEL)
    ).otherwise(cents_to_price(cents))


def price_to_cents(price: ColumnOrName) -> Column:
    """Convert a price to integer cents for exact comparisons and sums."""
    return rint(as_column(price) * 100).cast("long")


def round_price(price: ColumnOrName) -> Column:
    return F.round(price, 2)


def _div_by_100(amount: Column) -> Column:
    return call_function("div", amount, lit(100))


def format_coupon_label(value: ColumnOrName, currency_symbol: str = "$") -> Column:
    """Format an encoded coupon: -15 as ``15%``, 250 as ``$2.50`` and 0 (no coupon) as null."""
    value = as_column(value)
    percent_label = concat(replace(value.cast("string"), lit("-")), lit("%"))
    amount_label = concat(
        lit(currency_symbol),
        _div_by_100(value).cast("string"),
        lit("."),
        lpad((value % 100).cast("string"), 2, "0"),
    )
    return when(value < 0, percent_label).when(value > 0, amount_label)


def compute_coupon_discount(cents: ColumnOrName, label: ColumnOrName) -> Column:
    """Return the discount in integer cents, capped at the price, or 0 for an unknown label."""
    cents, label = as_column(cents), as_column(label)
    # Parse as a double and cap before casting to long, so long digit strings cannot overflow.
    coupon_value = regexp_replace(label, r"\D", "").try_cast("double")
    percent = least(coupon_value, lit(100)).cast("long")
    return (
        when(label.rlike(r"\A\d+%\z"), _div_by_100(cents * percent))
        .when(label.rlike(r"\A\$\d+\.\d\d\z"), least(coupon_value, cents).cast("long"))
        .otherwise(0)
    )
