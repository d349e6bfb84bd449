"""Vehicle delay caused by congestion on the approaches to each junction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.congestion import is_plausible
from kerbflow.functions.times import date_of
from kerbflow.operators.joins import join_skewed
from kerbflow.operators.percentiles import sensor_percentiles
from kerbflow.plans.quality.sensors import first_copies
from kerbflow.session import materialize
from kerbflow.sources.inputs import read_input


def compute_vehicle_delay(
    readings: DataFrame, links: DataFrame, free_flow_percentile: int = 85
) -> DataFrame:
    """Compute vehicle-hours of delay per sensor and day, relative to the sensor's free-flow speed.

    Vehicles are assumed to travel the mean length of the sensor's inbound links. Readings are
    deduplicated, fault codes and zero speeds are excluded, and the rest are pre-aggregated by
    sensor, speed and day.
    """
    speed = F.col("avg_speed")
    vehicles = F.col("vehicles")
    totals_by_speed = materialize(
        first_copies(readings, "vehicle_count", "avg_speed")
        .filter(is_plausible() & (speed > 0))
        .groupBy(date_of("event_time").alias("report_date"), "sensor_id", "avg_speed")
        .agg(F.count("*").alias("count"), F.sum("vehicle_count").alias("vehicles")),
        "speeds",
    )
    histogram = totals_by_speed.groupBy("sensor_id", "avg_speed").agg(
        F.sum("count").alias("count")
    )
    approach_lengths = (
        links.filter("length_m > 0 AND from_sensor != to_sensor")
        .groupBy(F.col("to_sensor").alias("sensor_id"))
        .agg(F.avg("length_m").alias("approach_m"))
    )
    free_flow_speeds = sensor_percentiles(
        histogram, "avg_speed", {"free_speed": free_flow_percentile}
    )
    delay_hours_per_km = 1 / speed.cast("double") - 1 / F.col("free_speed").cast(
        "double"
    )
    delay_hours = (
        F.sum(vehicles * F.greatest(delay_hours_per_km, F.lit(0.0)))
        * F.col("approach_m")
        / 1000
    )
    return (
        join_skewed(
            totals_by_speed,
            free_flow_speeds.join(approach_lengths, "sensor_id", "left"),
            ["sensor_id"],
        )
        .groupBy("report_date", "sensor_id", "free_speed", "approach_m")
        .agg(F.sum(vehicles).alias("total_vehicles"), delay_hours.alias("lost_hours"))
        .withColumn(
            "seconds_per_vehicle", 3600 * F.try_divide("lost_hours", "total_vehicles")
        )
    )


def daily_vehicle_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vehicle-hours lost to congestion per junction and day."""
    readings = read_input(spark, data_dir, "traffic_raw")
    return compute_vehicle_delay(readings, read_input(spark, data_dir, "road_links"))
