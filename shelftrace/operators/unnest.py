"""Operators that explode flat arrays into rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, explode, get, lit, sequence, size, when


def unnest_strided(
    df: DataFrame,
    array_col: str,
    output_cols: Sequence[str],
    stride: Column | None = None,
) -> DataFrame:
    """Explode ``array_col`` into one row per group of consecutive elements, dropping the array.

    Each group's elements go into ``output_cols`` and its 0-based index into ``point_no``. The
    group size is ``len(output_cols)`` unless ``stride`` sets it per row. Null and empty arrays
    produce no rows.
    """
    other_cols = [name for name in df.columns if name != array_col]
    stride = lit(len(output_cols)) if stride is None else stride
    num_groups = ceil(size(array_col) / stride).cast("int")
    # Exploding positions keeps this step in whole-stage codegen, which reads the array in place.
    positions = explode(when(num_groups > 0, sequence(lit(0), num_groups - 1)))
    start = col("point_no") * stride
    elements = [
        get(array_col, start + offset).alias(name)
        for offset, name in enumerate(output_cols)
    ]
    return df.withColumn("point_no", positions).select(
        *other_cols, "point_no", *elements
    )
