"""Reports on categories and on the category paths in product documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    get,
    lit,
    map_keys,
    min_by,
    posexplode,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from shelftrace.functions.times import encode_minutes
from shelftrace.operators import timeline
from shelftrace.operators.documents import (
    FETCH_ORDER,
    category_ids,
    latest_per_listing,
    parse_valid_products,
)
from shelftrace.operators.graph import shortest_paths
from shelftrace.operators.relational import broadcast_if_small
from shelftrace.schemas import LISTING_KEY
from shelftrace.storage import materialize


def build_product_catalog(responses: DataFrame) -> DataFrame:
    """Return each listing's product type and root and leaf categories from its latest document."""
    path = array_compact("product.categoryTree")
    leaf = try_element_at(path, lit(-1))
    entries = parse_valid_products(responses).select(
        *LISTING_KEY,
        "response_id",
        "fetched_at",
        col("product.productType").alias("product_type"),
        zeroifnull(array_size(path)).alias("depth"),
        get(path, 0)["name"].alias("root_category"),
        leaf["catId"].alias("leaf_id"),
        leaf["name"].alias("leaf_category"),
    )
    return latest_per_listing(entries)


def audit_category_matches(responses: DataFrame) -> DataFrame:
    """Count the documents that have each category id in their path, their sales ranks, or both.

    Ingestion only keeps ranks whose category id appears in both.
    """
    path_ids = coalesce(category_ids().cast("array<string>"), array())
    rank_ids = coalesce(map_keys("product.salesRanks"), array())
    document_categories = (
        parse_valid_products(responses)
        .select(
            "response_id",
            "marketplace",
            path_ids.alias("path"),
            rank_ids.alias("ranks"),
        )
        .distinct()
        .withColumn("category_id", explode(array_union("path", "ranks")))
    )
    in_path = array_contains("path", col("category_id"))
    in_ranks = array_contains("ranks", col("category_id"))
    return document_categories.groupBy("marketplace", "category_id").agg(
        count_if(in_path & in_ranks).alias("matched"),
        count_if(~in_ranks).alias("tree_only"),
        count_if(~in_path).alias("ranks_only"),
    )


def build_category_path_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per listing, with a new version at each category path change."""
    path = array_join(category_ids().cast("array<string>"), ">")
    fetches = materialize(
        parse_valid_products(responses)
        .select(*LISTING_KEY, *FETCH_ORDER, path.alias("path"))
        .filter(col("path") != "")
        .distinct()
    )
    # A listing can be fetched arbitrarily often, so limit each time slice to one hour.
    hour = floor(encode_minutes("fetched_at") / 60)
    sortable = fetches.withColumn("fetch", struct(*FETCH_ORDER))
    runs = timeline.number_runs(
        sortable, LISTING_KEY, state="path", order="fetch", slices=hour
    )
    return runs.groupBy(
        *LISTING_KEY, col("run").cast("int").alias("version"), "path"
    ).agg(
        F.min("fetched_at").alias("valid_from"),
        F.max("after.fetched_at").alias("valid_to"),
        count("*").alias("fetches"),
    )


def build_category_closure(responses: DataFrame) -> DataFrame:
    """Build a closure table of category ancestors and distances from each marketplace's paths."""
    paths = parse_valid_products(responses).select(
        "marketplace", category_ids().alias("path")
    )
    parent_edges = paths.select(
        "*", posexplode("path").alias("position", "source")
    ).select("marketplace", "source", get("path", col("position") - 1).alias("target"))
    closure = shortest_paths(parent_edges.dropna(subset="target"), ["marketplace"])
    return closure.withColumnsRenamed(
        {"source": "category_id", "target": "ancestor_id"}
    )


def map_to_top_level_categories(
    category_ranks: DataFrame, top_categories: DataFrame
) -> DataFrame:
    """Map each subcategory to the most common top-level category among its products.

    A product's top-level category in one marketplace also counts for its subcategories in others.
    """
    top_level = broadcast_if_small(top_categories)
    memberships = materialize(
        category_ranks.select(*LISTING_KEY, "category").dropna().distinct()
    )
    top_level_by_asin = (
        memberships.join(top_level, "category", "left_semi")
        .groupBy("asin")
        .agg(collect_set("category").alias("held"))
    )
    # Append a null candidate to every product, so the null group's count is the product count.
    candidates = array_append(coalesce("held", array()), lit(None).cast("string"))
    vote_counts = (
        memberships.join(top_level, "category", "left_anti")
        .join(top_level_by_asin, "asin", "left")
        .withColumn("candidate", explode(candidates))
        .groupBy("marketplace", "category", "candidate")
        .count()
    )
    non_null_votes = when(col("candidate").isNotNull(), col("count")).otherwise(0)
    return vote_counts.groupBy("marketplace", "category").agg(
        F.max("count").alias("asins"),
        min_by("candidate", struct(-non_null_votes, "candidate")).alias("top_category"),
        F.max(non_null_votes).alias("votes"),
    )
