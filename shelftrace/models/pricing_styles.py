"""Cluster listings by pricing behaviour and group listings that are repriced together."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    get,
    lag,
    lit,
    log,
    stddev_pop,
    struct,
)

from shelftrace.operators.daily import daily_max_price, filter_valid_prices
from shelftrace.operators.overlap import find_overlap_groups
from shelftrace.operators.relational import salted_join
from shelftrace.schemas import LISTING_KEY
from shelftrace.session import run_concurrently
from shelftrace.storage import materialize


def compute_pricing_features(prices: DataFrame, min_days: int = 5) -> DataFrame:
    """Compute each listing's priced day count, share of price cuts and mean relative change."""
    previous_price = col("before")
    current_price = col("price")
    return (
        daily_max_price(filter_valid_prices(prices))
        .withColumn(
            "before", lag("price").over(Window.partitionBy(LISTING_KEY).orderBy("date"))
        )
        .groupBy(LISTING_KEY)
        .agg(
            F.count("*").alias("days"),
            avg((current_price < previous_price).cast("double")).alias("cut_share"),
            avg(
                F.abs(current_price - previous_price) / (previous_price + current_price)
            ).alias("mean_move"),
        )
        .filter(col("days") >= min_days)
    )


def cluster_styles(
    prices: DataFrame, clusters: int = 4, restarts: int = 3
) -> DataFrame:
    """Return :func:`compute_pricing_features` with a k-means ``cluster`` column.

    The features are standardized for fitting, and the restart with the lowest cost is used.
    Clusters are numbered from least to most frequently priced to keep ids comparable across runs.
    """
    pricing_features = materialize(compute_pricing_features(prices))
    feature_cols = [log("days"), col("cut_share"), col("mean_move")]
    count, *moments = pricing_features.agg(
        F.count("*"),
        *[struct(avg(feature), stddev_pop(feature)) for feature in feature_cols]
    ).first()
    if count == 0:
        return pricing_features.withColumn("cluster", lit(0))
    scaled = [
        (feature - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for feature, (mean, stddev) in zip(feature_cols, moments)
    ]
    training_df = pricing_features.withColumn(
        "features", array_to_vector(array(*scaled))
    )

    models = run_concurrently(
        prices.sparkSession,
        lambda seed: KMeans(k=clusters, seed=seed, maxIter=100, tol=5e-3).fit(
            training_df
        ),
        range(restarts),
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    cluster = get(cluster_ids, "prediction").alias("cluster")
    return best_model.transform(training_df).select(*pricing_features.columns, cluster)


def repricing_families(prices: DataFrame, min_shared: int = 3) -> DataFrame:
    """Group each marketplace's listings into connected components by shared price points.

    Two listings are linked when at least ``min_shared`` of their offers match on time and price.
    A family is identified by its smallest product id.
    """
    price_points = filter_valid_prices(prices).distinct()
    item_elements = price_points.select(
        "marketplace",
        col("asin").alias("item"),
        struct("date", "price").alias("element"),
    )
    members = find_overlap_groups(
        item_elements, ["marketplace"], min_shared
    ).withColumnsRenamed({"item": "asin", "label": "family"})
    members = materialize(members)
    family_sizes = members.groupBy("marketplace", "family").agg(
        F.count("*").alias("family_size")
    )
    members_with_size = salted_join(members, family_sizes, ["marketplace", "family"])
    return members_with_size.select(*LISTING_KEY, "family", "family_size")
