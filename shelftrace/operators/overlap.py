"""Group sets that share a minimum number of elements, exactly and without an all-pairs comparison.

The input has one distinct row per set membership: an ``item`` and an ``element`` it contains.

1. Compare each item only with the minimum item containing each of its elements. This is linear and
   already merges groups of near-duplicates of any size.
2. Drop elements whose items are all in one component, since they cannot connect anything new.
3. Search the remainder exactly, always expanding the smaller side, as in Chiba and Nishizeki,
   "Arboricity and Subgraph Listing Algorithms" (1985). Items that share a frequent element are thus
   never paired directly: they form a smaller subproblem whose required overlap is one lower.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from shelftrace.operators.graph import connected_components
from shelftrace.operators.relational import salted_join, union_all
from shelftrace.storage import materialize


def _with_labels(
    df: DataFrame, components: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Add ``label``, the minimum item in the current component of each row's item."""
    labels = components.withColumnsRenamed({"source": "item", "target": "label"})
    labelled = salted_join(df, labels, [*scope, "item"], "left")
    return labelled.withColumn("label", coalesce("label", "item"))


def _find_cross_component_elements(
    memberships: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Keep memberships whose element spans components, adding its item count and minimum item."""
    elements = (
        memberships.groupBy(*group_keys, "element")
        .agg(
            count("*").alias("holders"),
            F.min("item").alias("first_holder"),
            (F.min("label") != F.max("label")).alias("contested"),
        )
        .filter("contested")
    )
    return salted_join(
        memberships, elements.drop("contested"), [*group_keys, "element"]
    )


def _remaining_links(
    memberships: DataFrame,
    scope: Sequence[str],
    group_keys: Sequence[str],
    min_shared: int,
) -> Iterator[DataFrame]:
    """Yield edges connecting items that share at least ``min_shared`` elements in a subproblem.

    The ``group_keys`` columns identify the subproblem.
    """
    cross_component = materialize(
        _find_cross_component_elements(materialize(memberships), group_keys)
    )
    if min_shared == 1:
        yield cross_component.select(
            *scope, col("item").alias("source"), col("first_holder").alias("target")
        )
        return

    sizes = cross_component.groupBy(*group_keys, "item").agg(count("*").alias("size"))
    candidates = materialize(
        salted_join(
            cross_component,
            sizes.filter(col("size") >= min_shared),
            [*group_keys, "item"],
        )
    )
    if candidates.isEmpty():
        return

    def join_lower_ranked(df: DataFrame, join_key: str, order: list[str]) -> DataFrame:
        """Join each membership to lower-ranked ones (``other``) of the same item or element."""
        other = struct("item", "label", "size", "element", "holders").alias("other")
        other_memberships = candidates.select(*group_keys, join_key, other)
        joined = salted_join(other_memberships, df, [*group_keys, join_key])
        return joined.filter(
            struct(*[f"other.{name}" for name in order]) < struct(*order)
        )

    is_large_item = col("size") >= col("holders")
    yield (
        join_lower_ranked(candidates.filter(is_large_item), "element", ["size", "item"])
        .filter(col("label") != col("other.label"))
        .groupBy(
            *group_keys, col("item").alias("source"), col("other.item").alias("target")
        )
        .count()
        .filter(col("count") >= min_shared)
        .select(*scope, "source", "target")
    )

    shared_element_key = f"given_{min_shared}"
    subproblems = join_lower_ranked(
        candidates.filter(~is_large_item), "item", ["holders", "element"]
    ).select(
        *group_keys,
        col("element").alias(shared_element_key),
        "item",
        "label",
        "other.element",
    )
    yield from _remaining_links(
        subproblems, scope, [*group_keys, shared_element_key], min_shared - 1
    )


def find_overlap_groups(
    memberships: DataFrame, scope: Sequence[str], min_shared: int
) -> DataFrame:
    """Assign each ``item`` a ``label``: the minimum item transitively connected by overlaps."""
    memberships = materialize(memberships)
    min_items = (
        memberships.groupBy(*scope, "element")
        .agg(F.min("item").alias("target"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    shared = materialize(
        salted_join(memberships, min_items.drop("holders"), [*scope, "element"])
    )
    overlap_counts = shared.groupBy(
        *scope, col("item").alias("source"), "target"
    ).count()
    components = connected_components(
        overlap_counts.filter(col("count") >= min_shared), scope
    )

    labelled = _with_labels(shared.drop("target"), components, scope)
    if new_edges := list(_remaining_links(labelled, scope, scope, min_shared)):
        components = connected_components(union_all([components, *new_edges]), scope)
    return _with_labels(
        materialize(memberships.select(*scope, "item").distinct()), components, scope
    )
