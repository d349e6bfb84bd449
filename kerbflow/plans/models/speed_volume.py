"""Fits a linear regression of speed on volume for each junction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import to_cents
from kerbflow.functions.congestion import is_plausible
from kerbflow.rules import DEFAULT_RULES, Rules
from kerbflow.sources.inputs import read_input


def fit_speed_on_volume(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fit a least-squares line per sensor and find the vehicle count where it reaches alert speed.

    The moments are integer sums centred in decimal arithmetic, so a flat line has a slope of
    exactly 0. Floating-point error would otherwise give a tiny slope and a huge ``critical_count``.
    """
    count = F.col("vehicle_count").cast("double")
    speed = to_cents(F.col("avg_speed")).cast("double")
    terms = {
        "x": count,
        "y": speed,
        "xx": count * count,
        "xy": count * speed,
        "yy": speed * speed,
    }
    moments = (
        readings.filter(is_plausible())
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("readings"),
            (F.min(count) < F.max(count)).alias("count_varies"),
            (F.min(speed) < F.max(speed)).alias("speed_varies"),
            *[
                F.sum(term).cast("decimal(25,0)").alias(name)
                for name, term in terms.items()
            ],
        )
    )
    sample_size = F.col("readings")
    xx, xy, yy = (
        (sample_size * F.col(a + b) - F.col(a) * F.col(b)).cast("double")
        for a, b in ("xx", "xy", "yy")
    )
    slope = F.col("slope")
    return (
        moments.withColumn(
            "slope", F.when(F.col("count_varies"), F.try_divide(xy, 100 * xx))
        )
        .select(
            "sensor_id",
            "readings",
            ((F.col("y") / 100.0 - slope * F.col("x")) / sample_size).alias(
                "free_speed"
            ),
            "slope",
            F.when(
                F.col("count_varies") & F.col("speed_varies"),
                F.try_divide(xy * xy, xx * yy),
            ).alias("r_squared"),
        )
        .withColumn(
            "critical_count",
            F.when(slope < 0, (rules.critical_speed - F.col("free_speed")) / slope),
        )
    )


def speed_volume_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress speed on volume for each junction, excluding fault codes."""
    return fit_speed_on_volume(read_input(spark, data_dir, "traffic_raw"))
