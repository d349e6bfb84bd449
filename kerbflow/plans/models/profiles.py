"""Clusters junctions by daily traffic profile and forecasts hourly volume."""

import logging
from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow import presets
from kerbflow.functions.congestion import has_plausible_count
from kerbflow.functions.times import is_weekend, midnight, minutes, window_start
from kerbflow.session import materialize
from kerbflow.sources.inputs import read_input

log = logging.getLogger(__name__)

HOURS = range(24)


def hourly_volumes(readings: DataFrame) -> DataFrame:
    """Return the mean vehicle count (``volume``) per sensor and hour, excluding fault codes."""
    return (
        readings.filter(has_plausible_count())
        .groupBy("sensor_id", window_start("event_time", 60).alias("hour_start"))
        .agg(F.avg("vehicle_count").alias("volume"))
    )


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Return each sensor's ``profile``: 24 hourly volumes normalised to sum to 1.

    Sensors without data for every hour of the day are excluded.
    """
    sorted_by_hour = F.sort_array(F.collect_list(F.struct("hour", "volume")))
    return (
        hourly_volumes(readings)
        .groupBy("sensor_id", F.hour("hour_start").alias("hour"))
        .agg(F.avg("volume").alias("volume"))
        .groupBy("sensor_id")
        .agg(sorted_by_hour["volume"].alias("volumes"))
        .withColumn("total", F.aggregate("volumes", F.lit(0.0), lambda acc, x: acc + x))
        .filter((F.array_size("volumes") == len(HOURS)) & (F.col("total") > 0))
        .select(
            "sensor_id",
            F.transform("volumes", lambda v: v / F.col("total")).alias("profile"),
        )
    )


def _fit_best_k_means(
    points: DataFrame, num_clusters: int, num_runs: int
) -> KMeansModel:
    """Return the lowest-cost model of several k-means runs, retrying runs with empty clusters."""
    runs: list[tuple[int, float, int, KMeansModel]] = []
    for seed in range(10 * num_runs):
        model = KMeans(k=num_clusters, seed=seed, maxIter=200, tol=1e-7).fit(points)
        if model.summary.numIter >= model.getMaxIter():
            log.warning("k-means run %d has not converged", seed)
        num_empty = num_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        runs.append((num_empty, model.summary.trainingCost, seed, model))
        if sum(run[0] == 0 for run in runs) == num_runs:
            break
    return min(runs)[-1]


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster the profiles with k-means and compute each profile's distance to its centroid.

    There are fewer than ``num_clusters`` clusters only if there are fewer distinct profiles.
    """
    profiles = materialize(profiles, "profiles")
    profile_hash = F.xxhash64(F.transform("profile", lambda share: F.round(share, 12)))
    distinct_hashes = [
        row[0]
        for row in profiles.select(profile_hash).distinct().take(num_clusters + 1)
    ]
    if len(distinct_hashes) <= num_clusters:
        position = F.array_position(
            F.lit(sorted(distinct_hashes)).cast("array<bigint>"), profile_hash
        )
        clustered = profiles.withColumn("cluster_id", (position - 1).cast("int"))
    else:
        points = profiles.withColumn("features", array_to_vector("profile"))
        model = _fit_best_k_means(points, num_clusters, num_runs)
        clustered = model.transform(points).withColumnRenamed(
            "prediction", "cluster_id"
        )

    centroid = F.array(*[F.avg(F.get("profile", hour)) for hour in HOURS])
    centroids = clustered.groupBy("cluster_id").agg(centroid.alias("centre"))
    squared_diffs = F.zip_with("profile", "centre", lambda a, b: (a - b) * (a - b))
    # The centroids are safe to broadcast: one row per cluster.
    return clustered.join(F.broadcast(centroids), "cluster_id").select(
        "sensor_id",
        F.array_max("profile").alias("peak_share"),
        "cluster_id",
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )


def forecast_volumes(
    readings: DataFrame, first_day: date, horizon_hours: int = 48
) -> DataFrame:
    """Return each sensor's forecast and actual volume for ``horizon_hours`` from ``first_day``.

    The forecast is the historical median for the same hour and day type (weekday or weekend). Jams
    are rare upward spikes that would skew a mean. Without such history, it falls back to the median
    for that hour on any day, and then to the sensor's median over all hours.
    """
    volumes = materialize(hourly_volumes(readings), "volumes")
    start = midnight(first_day)
    seasonal_cols = {"hour": F.hour("hour_start"), "weekend": is_weekend("hour_start")}
    # A sensor has at most one value per calendar hour, which bounds each median's buffer size.
    history = volumes.filter(F.col("hour_start") < start).withColumns(seasonal_cols)
    horizon = F.sequence(start, start + minutes(60 * (horizon_hours - 1)), minutes(60))

    def compute_medians(alias: str, *group_cols: str) -> DataFrame:
        return history.groupBy("sensor_id", *group_cols).agg(
            F.median("volume").alias(alias)
        )

    actual = volumes.filter(F.col("hour_start") >= start)
    return (
        compute_medians("any_hour")
        .withColumn("hour_start", F.explode(horizon))
        .withColumns(seasonal_cols)
        .join(compute_medians("any_day", "hour"), ["sensor_id", "hour"], "left")
        .join(
            compute_medians("same_kind", *seasonal_cols),
            ["sensor_id", *seasonal_cols],
            "left",
        )
        .join(actual, ["sensor_id", "hour_start"], "left")
        .select(
            "sensor_id",
            "hour_start",
            F.col("volume").alias("actual_vehicles"),
            F.coalesce("same_kind", "any_day", "any_hour").alias("forecast_vehicles"),
        )
    )


def junction_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster junctions by daily volume profile, so that similar ones can share patrol plans."""
    return cluster_profiles(daily_profiles(read_input(spark, data_dir, "traffic_raw")))


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = presets.VOLUME_FORECAST_FROM
) -> DataFrame:
    """Forecast each junction's hourly vehicle count for two days, alongside the actual counts."""
    return forecast_volumes(read_input(spark, data_dir, "traffic_raw"), first_day)
