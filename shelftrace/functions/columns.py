"""General-purpose column helpers."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    from_json,
    get,
    lit,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so it is evaluated once per row.

    Spark inlines a plain projection into every filter that references it and evaluates each copy.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if it is used in a loop."""
    return get(transform(array(value), lambda x: body(x)), 0)


def long_array(values: Iterable[int]) -> Column:
    """Build a bigint array literal that is sent to the JVM in one call, regardless of length."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def count_below(sorted_values: list[int], value: Column) -> Column:
    """Count the ascending ``sorted_values`` below ``value`` by binary search; return 0 for null."""
    sorted_array = long_array(sorted_values)
    steps = long_array(
        1 << bit for bit in reversed(range(len(sorted_values).bit_length()))
    )

    def advance(count: Column, step: Column) -> Column:
        candidate = (count + step).cast("int")
        return when(get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    return aggregate(steps, lit(0), advance)


def positive_or_null(value: ColumnOrName) -> Column:
    """Keep positive prices or ranks, replacing zero and negative sentinel values with null."""
    value = as_column(value)
    return when(value > 0, value)
