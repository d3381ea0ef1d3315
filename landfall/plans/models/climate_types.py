"""Cluster sites into climate types by their monthly temperature profiles."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    col,
    count,
    expr,
    lit,
    row_number,
    when,
)

from landfall.operators.aggregates import count_by
from landfall.operators.joins import lookup_join
from landfall.plans.climate.series import (
    SITE_KEY_COLUMNS,
    site_months,
    compute_site_normals,
)
from landfall.sources.inputs import InputTables
from landfall.sources.workspace import checkpoint_dataframe

_PROFILES_PER_TASK = 100_000


def build_site_profiles(readings: DataFrame) -> DataFrame:
    """Return the monthly normals, annual mean and annual range of sites with all twelve months."""
    return (
        compute_site_normals(site_months(readings))
        .select(*SITE_KEY_COLUMNS, array_compact("normals").alias("profile"))
        .filter("size(profile) = 12")
        .withColumn(
            "annual_mean", expr("aggregate(profile, 0D, (total, t) -> total + t) / 12")
        )
        .withColumn("annual_range", expr("array_max(profile) - array_min(profile)"))
    )


def _assign_kmeans_clusters(
    profiles: DataFrame, num_profiles: int, k: int, seed: int
) -> DataFrame:
    """Assign a ``cluster`` to each distinct profile, weighted by its site count ``n``."""
    # Initialization depends on partitioning and row order, so make both deterministic.
    num_partitions = math.ceil(num_profiles / _PROFILES_PER_TASK)
    sorted_profiles = profiles.repartition(
        num_partitions, "profile"
    ).sortWithinPartitions("profile")
    points = checkpoint_dataframe(
        sorted_profiles.withColumn("features", array_to_vector("profile"))
    )
    # The block solver fails if initialization finds fewer than k centroids, e.g. due to an outlier.
    model = KMeans(
        k=k, seed=seed, weightCol="n", predictionCol="cluster", solver="row"
    ).fit(points)
    return model.transform(points).drop("features")


def _fill_empty_clusters(clustered: DataFrame, k: int) -> DataFrame:
    """Split a profile off the cluster with the most profiles until ``k`` clusters are non-empty."""
    while True:
        cluster_stats = clustered.groupBy("cluster").agg(
            count("*").alias("profiles"), F.max("profile").alias("extreme")
        )
        cluster_rows = cluster_stats.collect()
        if len(cluster_rows) >= k:
            return clustered
        largest_cluster = max(cluster_rows, key=lambda row: (row.profiles, row.extreme))
        should_reassign = col("profile") == lit(largest_cluster.extreme)
        new_cluster_id = max(row.cluster for row in cluster_rows) + 1
        cluster = when(should_reassign, new_cluster_id).otherwise(col("cluster"))
        clustered = clustered.withColumn("cluster", cluster)


def cluster_site_climates(readings: DataFrame, k: int = 6, seed: int = 0) -> DataFrame:
    """Assign each site one of ``k`` climate types using k-means, numbered from coldest to warmest.

    Identical profiles are deduplicated and weighted by their count. If there are at most ``k``
    distinct profiles, each becomes its own type.
    """
    sites = checkpoint_dataframe(build_site_profiles(readings))
    profiles = count_by(sites, "profile", "annual_mean")
    num_profiles = profiles.count()
    if num_profiles > k:
        clustered = _fill_empty_clusters(
            _assign_kmeans_clusters(profiles, num_profiles, k, seed), k
        )
    else:
        clustered = profiles.withColumn("cluster", col("profile"))

    # One row per climate type.
    cluster_types = (
        clustered.groupBy("cluster")
        .agg(expr("sum(annual_mean * n) / sum(n) AS warmth"))
        .withColumn(
            "climate_type", row_number().over(Window.orderBy("warmth", "cluster"))
        )
    )
    profile_types = clustered.join(broadcast(cluster_types), "cluster").select(
        "profile", "climate_type"
    )
    with_type = lookup_join(sites, profile_types, ["profile"])
    return with_type.select(
        *SITE_KEY_COLUMNS, "annual_mean", "annual_range", "climate_type"
    )


def run_cluster_site_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the measuring sites into six climate types."""
    return cluster_site_climates(InputTables(spark, data_dir).temperature_readings)
