"""Cluster zones by hourly demand profile into types such as commuter, office and nightlife."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.parallel import run_in_parallel
from farehouse.schema import PICKUP_ZONE
from farehouse.sources.scratch import stash


def build_demand_profiles(trips_df: DataFrame, min_trips: int = 20) -> DataFrame:
    """Return the 24 hourly trip shares and peak hour per pickup zone with at least `min_trips`."""
    hourly_counts = F.array(
        *(F.count_if(F.col("pickup_hour") == hour) for hour in range(24))
    )
    return (
        trips_df.filter(F.col(PICKUP_ZONE).isNotNull())
        .groupBy(PICKUP_ZONE)
        .agg(F.count("*").alias("trip_count"), hourly_counts.alias("hours"))
        .filter(F.col("trip_count") >= min_trips)
        .select(
            PICKUP_ZONE,
            "trip_count",
            (F.array_position("hours", F.array_max("hours")) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform("hours", lambda count: count / F.col("trip_count")).alias(
                "profile"
            ),
        )
    )


def cluster_zones(
    trips_df: DataFrame,
    num_clusters: int = 4,
    min_trips: int = 20,
    num_restarts: int = 3,
) -> DataFrame:
    """Cluster zone demand profiles with k-means. Each cluster's id is its smallest zone id.

    Zones are weighted equally regardless of trip volume. If there are at most `num_clusters`
    distinct profiles, each becomes its own cluster.
    """
    profiles_df = stash(build_demand_profiles(trips_df, min_trips))
    if profiles_df.select("profile").distinct().count() <= num_clusters:
        assignments_df = profiles_df.withColumn("cluster", F.col("profile"))
    else:
        features_df = profiles_df.withColumn(
            "profile", array_to_vector(F.col("profile"))
        )
        assignments_df = _fit_best_kmeans(
            features_df, num_clusters, num_restarts
        ).transform(features_df)
    cluster_ids_df = assignments_df.groupBy("cluster").agg(
        F.min(PICKUP_ZONE).alias("cluster_id")
    )
    return assignments_df.join(cluster_ids_df, "cluster").drop("cluster", "profile")


def _fit_best_kmeans(
    profiles_df: DataFrame, num_clusters: int, num_restarts: int
) -> KMeansModel:
    """Return the best of several fits, since k-means can converge to a poor local optimum."""
    make_kmeans = partial(
        KMeans, k=num_clusters, featuresCol="profile", predictionCol="cluster"
    )
    fit_tasks = [
        partial(make_kmeans(seed=seed).fit, profiles_df) for seed in range(num_restarts)
    ]
    models = run_in_parallel(profiles_df.sparkSession, *fit_tasks)

    def ranking_key(model: KMeansModel) -> tuple[int, float]:
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return num_clusters - num_nonempty, model.summary.trainingCost

    return min(models, key=ranking_key)
