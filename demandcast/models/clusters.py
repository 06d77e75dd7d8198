"""K-means clustering of series by hour-of-day profile, so that similar series can share a model."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.literals import array_literal
from demandcast.operators.counts import build_hourly_array_sql, add_date_and_hour
from demandcast.session import run_concurrently
from demandcast.sources.folders import stage

_NUM_INITS = 3
_MAX_ATTEMPTS = 4
_SQUARED_DISTANCE_SQL = "aggregate(zip_with(profile, {centre}, (a, b) -> (a - b) * (a - b)), 0D, (a, b) -> a + b)"


def _fit_centroids(
    profiles_df: DataFrame, n_clusters: int, seed: int
) -> list[list[float]]:
    """Run k-means with several seeds and return the centroids of the lowest-cost run with no empty clusters.

    If there are at most ``n_clusters`` distinct profiles, return those instead.
    """
    distinct_profiles = profiles_df.select("profile").distinct().take(n_clusters + 1)
    if len(distinct_profiles) <= n_clusters:
        return sorted(row.profile for row in distinct_profiles)
    features_df = profiles_df.select(
        array_to_vector(F.col("profile")).alias("features")
    )

    def fit_kmeans(init_seed: int) -> tuple[float, list] | None:
        model = KMeans(
            k=n_clusters, initSteps=4, maxIter=100, tol=1e-6, seed=init_seed
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) < n_clusters:
            return None
        return model.summary.trainingCost, sorted(
            centroid.tolist() for centroid in model.clusterCenters()
        )

    for base_seed in range(seed, seed + _MAX_ATTEMPTS * _NUM_INITS, _NUM_INITS):
        results = run_concurrently(
            profiles_df.sparkSession,
            [
                partial(fit_kmeans, init_seed)
                for init_seed in range(base_seed, base_seed + _NUM_INITS)
            ],
        )
        if any(results):
            return min(filter(None, results))[1]
    raise RuntimeError(f"k-means found no {n_clusters} non-empty clusters")


def cluster_by_daily_shape(
    events_df: DataFrame, by: Sequence[str], n_clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Return each series' ``trips``, ``cluster_id`` and Euclidean ``distance`` to its cluster's mean profile.

    A profile is the fraction of a series' events in each hour of day, so total volume does not affect clustering.
    """
    profile_col = F.expr(
        build_hourly_array_sql("count_if(pickup_hour = {hour}) / count(*)")
        + " AS profile"
    )
    profiles_df = stage(
        add_date_and_hour(events_df, by=by)
        .groupBy(*by)
        .agg(F.count("*").alias("trips"), profile_col)
    )
    assigned_df = (
        profiles_df.withColumn(
            "centres",
            array_literal(
                _fit_centroids(profiles_df, n_clusters, seed), "array<double>"
            ),
        )
        .selectExpr(
            "*",
            f"transform(centres, centre -> {_SQUARED_DISTANCE_SQL.format(centre='centre')}) AS distances",
        )
        .selectExpr(
            "*",
            "int(array_position(distances, array_min(distances))) - 1 AS cluster_id",
        )
    )
    means = (
        assigned_df.groupBy("cluster_id")
        .agg(F.expr(build_hourly_array_sql("avg(profile[{hour}])")))
        .collect()
    )
    distance_col = F.expr(
        f"sqrt({_SQUARED_DISTANCE_SQL.format(centre='centres[cluster_id]')}) AS distance"
    )
    with_means_df = assigned_df.withColumn(
        "centres", array_literal([mean for _, mean in sorted(means)], "array<double>")
    )
    return with_means_df.select(*by, "trips", "cluster_id", distance_col)
