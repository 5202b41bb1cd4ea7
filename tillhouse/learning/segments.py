"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    lit,
    stddev_pop,
    struct,
    when,
)

from tillhouse.lake import Lake, open_shop
from tillhouse.learning.classifier import log_size
from tillhouse.reports.customers import compute_buyer_rfm
from tillhouse.scratch import cached
from tillhouse.sources.journal import Journal

RFM_COLUMNS = ("recency_days", "order_count", "gross_revenue")

Point = Sequence[float]


def _fit_scaler(buyers: DataFrame) -> dict[str, list[float]]:
    """Return each log feature's mean and standard deviation. Constant features scale to 0."""
    log_features = {name: log_size(col(name)) for name in RFM_COLUMNS}
    stats = buyers.agg(
        *[
            when(
                F.min(feature) < F.max(feature),
                array(avg(feature), stddev_pop(feature)),
            )
            .otherwise(array(coalesce(F.min(feature), lit(0.0)), lit(1.0)))
            .alias(name)
            for name, feature in log_features.items()
        ]
    )
    return stats.first().asDict()


def _scale_features(scaling: dict[str, list[float]]) -> list[Column]:
    return [
        (log_size(col(name)) - scaling[name][0]) / scaling[name][1]
        for name in RFM_COLUMNS
    ]


def _find_nearest_centroid(
    features: list[Column], centroids: Sequence[Point]
) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and one-based ``number``."""
    distances = [
        struct(
            sum(
                (feature - value) ** 2 for feature, value in zip(features, centroid)
            ).alias("distance"),
            lit(cluster_id).alias("number"),
        )
        for cluster_id, centroid in enumerate(centroids, start=1)
    ]
    return array_min(array(*distances))


def _sort_centroids_by_revenue(
    buyers: DataFrame, features: list[Column], centroids: Sequence[Point]
) -> list[Point]:
    """Return the centroids of non-empty clusters in descending order of mean revenue."""
    clusters = (
        buyers.groupBy(_find_nearest_centroid(features, centroids)["number"])
        .agg(avg("gross_revenue"))
        .collect()
    )
    return [
        centroids[cluster_id - 1]
        for cluster_id, _ in sorted(clusters, key=lambda row: (-row[1], row[0]))
    ]


def fit_segments(buyers: DataFrame, num_segments: int) -> dict:
    """Fit k-means and return the feature ``scaling`` and ``centres`` by descending mean revenue."""
    scaling = _fit_scaler(buyers)
    features = _scale_features(scaling)
    if buyers.isEmpty():
        return {"scaling": scaling, "centres": [[0.0] * len(RFM_COLUMNS)]}
    with cached(
        buyers.select(array_to_vector(array(*features)).alias("features"))
    ) as vectors:
        model = KMeans(k=num_segments, seed=1, maxIter=50, tol=0.01).fit(vectors)
    centroids = _sort_centroids_by_revenue(
        buyers, features, [c.tolist() for c in model.clusterCenters()]
    )

    # K-means can leave a cluster empty. Reseed it with the point farthest from all centroids.
    while len(centroids) < num_segments:
        distance_and_point = struct(
            _find_nearest_centroid(features, centroids)["distance"], array(*features)
        )
        distance, farthest = buyers.agg(F.max(distance_and_point)).first()[0]
        if distance < 1e-24:
            break
        centroids = _sort_centroids_by_revenue(buyers, features, [*centroids, farthest])
    return {"scaling": scaling, "centres": centroids}


def with_segment(buyers: DataFrame, model: dict) -> DataFrame:
    """Add each buyer's ``segment`` using a model from ``fit_segments``."""
    nearest = _find_nearest_centroid(
        _scale_features(model["scaling"]), model["centres"]
    )
    return buyers.withColumn("segment", nearest["number"])


def customer_segments(
    spark: SparkSession, data_dir: str, root: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster buyers into segments, numbered by descending mean revenue, and store the model."""
    buyers = compute_buyer_rfm(open_shop(spark, data_dir).billable_orders).drop(
        "net_revenue"
    )
    journal = Journal(spark, Lake(spark, root).path("models", "customer_segments"))
    with journal.edit() as model:
        model.update(fit_segments(buyers, segments))
    return with_segment(buyers, journal.read())
