"""Speed reliability and hourly speed anomalies per junction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import is_weekend
from kerbflow.operators.percentiles import sensor_percentiles
from kerbflow.operators.totals import mean_speed, window_totals
from kerbflow.sources.inputs import read_input


def compute_exact_speed_percentiles(readings: DataFrame) -> DataFrame:
    """Compute each sensor's 5th, 50th and 85th speed percentiles, and the p85 / p05 ratio.

    Percentiles are computed from a histogram. Speeds have two decimal places, so its size is
    bounded regardless of how many readings a sensor has.
    """
    histogram = readings.groupBy("sensor_id", "avg_speed").count()
    percentile_ranks = {"speed_p05": 5, "speed_p50": 50, "speed_p85": 85}
    p05 = F.col("speed_p05").cast("double")
    p85 = F.col("speed_p85").cast("double")
    percentiles = sensor_percentiles(histogram, "avg_speed", percentile_ranks)
    return percentiles.withColumn("delay_factor", F.when(p05 > 0, p85 / p05))


def find_slow_hours(readings: DataFrame, min_peers: int = 3) -> DataFrame:
    """Find clock hours in which a sensor's mean speed was less than half its baseline.

    The baseline is the median of the peer group with the same sensor, hour of day and day type
    (weekday or weekend). A peer group has one entry per date.
    """
    hour_stats = F.struct(
        mean_speed().alias("speed"),
        F.col("speed_cents").cast("decimal(17,0)").alias("cents"),
        "readings",
        "window_start",
    )
    peer_count = F.array_size("hours")
    peer_groups = (
        window_totals(readings, 60)
        .groupBy("sensor_id", F.hour("window_start"), is_weekend("window_start"))
        .agg(F.sort_array(F.collect_list(hour_stats)).alias("hours"))
        .filter(peer_count >= min_peers)
        .withColumns(
            {
                "peer_hours": peer_count,
                "lower": F.get("hours", F.shiftright(peer_count - 1, 1)),
                "upper": F.get("hours", F.shiftright(peer_count, 1)),
            }
        )
    )
    current = F.col("own")
    lower = F.col("lower")
    upper = F.col("upper")
    # current < (lower + upper) / 4, cross-multiplied so rounding cannot flag an exact half.
    is_below_half_median = current["cents"] * 4 * lower["readings"] * upper[
        "readings"
    ] < current["readings"] * (
        lower["cents"] * upper["readings"] + upper["cents"] * lower["readings"]
    )
    return (
        peer_groups.withColumn("own", F.explode("hours"))
        .filter(is_below_half_median)
        .select(
            "sensor_id",
            current["window_start"].alias("hour_start"),
            current["speed"].alias("avg_speed"),
            ((lower["speed"] + upper["speed"]) / 2).alias("usual_speed"),
            "peer_hours",
        )
    )


def speed_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each junction's speed percentiles and its delay factor relative to free flow."""
    return compute_exact_speed_percentiles(read_input(spark, data_dir, "traffic_raw"))


def hourly_speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slowdowns that are not explained by regular rush hour patterns."""
    return find_slow_hours(read_input(spark, data_dir, "traffic_raw"))
