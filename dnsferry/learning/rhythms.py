"""Cluster origins by daily activity profile, e.g. office machines, evening users, servers and nightly jobs."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsferry.functions.times import utc_hour_of_day
from dnsferry.session import observe_metrics, run_concurrently
from dnsferry.storage.workspace import Workspace, save_table

_HOURS = range(24)


def build_daily_profiles(logs: DataFrame, min_lookups: int = 20) -> DataFrame:
    """Compute the fraction of lookups in each UTC hour (`profile`) for origins with at least `min_lookups` lookups."""
    lookup_hours = logs.select(
        "origin_id", utc_hour_of_day(F.col("ts")).alias("hour")
    ).dropna()
    hourly_shares = F.array(
        *(F.count_if(F.col("hour") == hour) / F.count("*") for hour in _HOURS)
    )
    profiles = lookup_hours.groupBy("origin_id").agg(
        F.count("*").alias("lookups"), hourly_shares.alias("profile")
    )
    return profiles.filter(F.col("lookups") >= min_lookups)


def cluster_daily_profiles(
    profiles: DataFrame,
    centroids_path: str,
    workspace: Workspace,
    num_clusters: int = 4,
    num_runs: int = 4,
) -> DataFrame:
    """Assign each origin a `cluster_id` and compute its squared `distance` from the cluster centroid.

    Centroids are saved to `centroids_path`. K-means can converge to a poor local optimum, so `num_runs` models
    are fitted concurrently with different seeds and the one with the lowest cost is used.
    """
    profile_hash = F.xxhash64("profile")
    profiles, observation = observe_metrics(
        profiles, differ=F.min(profile_hash) != F.max(profile_hash)
    )
    profiles = workspace.save(profiles, "profiles")
    if observation.get["differ"]:
        features = profiles.withColumn("features", array_to_vector(F.col("profile")))
        estimators = [
            KMeans(k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster_id")
            for seed in range(num_runs)
        ]
        models = run_concurrently(
            profiles.sparkSession,
            *(partial(estimator.fit, features) for estimator in estimators),
        )
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(features)
    else:
        assignments = profiles.withColumn("cluster_id", F.lit(0))

    mean_profile = F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS)).alias(
        "mean_profile"
    )
    centroids = save_table(
        assignments.groupBy("cluster_id").agg(
            F.count("*").alias("origins"), mean_profile
        ),
        centroids_path,
    )
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda value, mean: (value - mean) * (value - mean)
    )
    distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x).alias(
        "distance"
    )
    return assignments.join(centroids, "cluster_id").select(
        "origin_id", "lookups", "cluster_id", distance
    )
