"""Cluster batters into scoring styles by running k-means on their profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.plans.ratings import PROFILE_FEATURES, batter_profiles
from scorebook.sinks import files
from scorebook.workspace import materialize

Centroids = list[dict[str, float]]


def fit_centroids(profiles: DataFrame, num_clusters: int, seed: int) -> Centroids:
    """Fit k-means and return up to ``num_clusters`` centroids, by ascending boundary share."""
    if profiles.isEmpty():
        return []
    vectors = profiles.select(
        array_to_vector(F.array(*PROFILE_FEATURES)).alias("features")
    )
    model = KMeans(k=num_clusters, seed=seed, maxIter=40, tol=5e-4).fit(vectors)
    centroids = [
        dict(zip(PROFILE_FEATURES, centroid.tolist()))
        for centroid in model.clusterCenters()
    ]
    return sorted(
        centroids, key=lambda centroid: centroid["four_share"] + centroid["six_share"]
    )


def nearest_centroid(centroids: Centroids) -> Column:
    """Return the zero-based index of the centroid closest to each row's profile."""
    squared_distances = F.array(
        *(
            sum((F.col(name) - centroid[name]) ** 2 for name in PROFILE_FEATURES)
            for centroid in centroids
        )
    ).cast("array<double>")
    return (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    ).cast("int")


def batter_archetypes(
    deliveries: DataFrame, model_dir: str, num_clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Return each regular batter's profile and ``archetype``, saving centroids to ``model_dir``."""
    spark = deliveries.sparkSession
    profiles = materialize(batter_profiles(deliveries))
    files.create_version(spark, model_dir, fit_centroids(profiles, num_clusters, seed))
    centroids = files.read_latest_version(spark, model_dir)
    return profiles.withColumn("archetype", nearest_centroid(centroids))
