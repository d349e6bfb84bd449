"""Scores each sensor day for anomalies that indicate a device fault rather than real traffic."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import to_cents
from kerbflow.functions.congestion import is_plausible
from kerbflow.functions.times import date_of, minutes, window_start
from kerbflow.operators.roads import RoadLookup, neighbours
from kerbflow.rules import MINUTES_PER_DAY
from kerbflow.session import materialize
from kerbflow.sources.inputs import read_input

_SENSOR_DAY_KEY = ["sensor_id", "reading_date"]

# An hour is frozen if it has at least this many readings, all identical, spanning 30+ minutes.
MIN_FROZEN_READINGS = 3
# Converts a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826
# Lower bound on the standard deviation of a sensor's daily metric, in natural-log units.
MIN_SIGMA = 0.05
# Typical deviation between the daily metrics of neighbouring sensors, in the same units.
NEIGHBOUR_SIGMA = {"speed": 0.15, "volume": 0.3}

# The value at which each symptom alone gives a fault score of 0.5.
SYMPTOM_MIDPOINTS = {
    "fault_codes": 0.05,
    "wrong_clock": 0.25,
    "frozen": 0.08,
    "dropout": 0.4,
    "speed_drift": 5.0,
    "volume_drift": 5.0,
}


def _aggregate_sensor_days(readings: DataFrame, min_hours: int) -> DataFrame:
    """Aggregate symptom rates and log-scaled mean speed and volume per sensor day.

    Hours are weighted equally in the means, so jams do not dominate.
    """
    event_ts = F.col("event_time")
    ingest_ts = F.col("ingest_time")
    has_clock_skew = (event_ts > ingest_ts + minutes(1)) | (
        event_ts < ingest_ts - minutes(7 * MINUTES_PER_DAY)
    )
    is_frozen = (
        (F.count("*") >= MIN_FROZEN_READINGS)
        & (F.max(event_ts) >= F.min(event_ts) + minutes(30))
        & (F.min("avg_speed") == F.max("avg_speed"))
        & (F.min("vehicle_count") == F.max("vehicle_count"))
    )
    hourly_stats = readings.groupBy(
        "sensor_id", window_start(event_ts, 60).alias("hour")
    ).agg(
        F.count("*").alias("readings"),
        F.count_if(~is_plausible()).alias("implausible"),
        F.count_if(has_clock_skew).alias("misdated"),
        is_frozen.alias("is_frozen"),
        F.avg(F.when(is_plausible(), to_cents(F.col("avg_speed")))).alias(
            "speed_cents"
        ),
        F.avg(F.when(is_plausible(), F.col("vehicle_count"))).alias("vehicles"),
    )
    has_min_hours = F.count("vehicles") >= min_hours
    return hourly_stats.groupBy("sensor_id", date_of("hour").alias("reading_date")).agg(
        F.sum("readings").alias("readings"),
        F.count("*").alias("hours"),
        (F.sum("implausible") / F.sum("readings")).alias("fault_codes"),
        (F.sum("misdated") / F.sum("readings")).alias("wrong_clock"),
        (F.count_if("is_frozen") / F.count("*")).alias("frozen"),
        F.when(has_min_hours, F.log1p(F.avg("speed_cents") / 100)).alias("speed"),
        F.when(has_min_hours, F.log1p(F.avg("vehicles"))).alias("volume"),
    )


def _baseline_median(value: Column, min_days: int) -> Column:
    """Return the per-sensor median of ``value``, or null with fewer than ``min_days`` values."""
    sensor_window = Window.partitionBy("sensor_id")
    return F.when(
        F.count(value).over(sensor_window) >= min_days,
        F.median(value).over(sensor_window),
    )


def _drift(metric: str, min_days: int) -> Column:
    """Return the part of a sensor's shift not shared by its neighbours, as a robust z-score.

    Without enough history for a baseline, the metric is compared directly with the neighbours'.
    """
    shift = F.col(f"{metric}_shift")
    residual = shift - F.coalesce(f"nearby_{metric}_shift", F.lit(0.0))
    sigma = F.greatest(
        MAD_TO_SIGMA * _baseline_median(F.abs(residual), min_days), F.lit(MIN_SIGMA)
    )
    return F.coalesce(
        F.least(F.abs(shift), F.abs(residual)) / sigma,
        F.abs(F.col(metric) - F.col(f"nearby_{metric}")) / NEIGHBOUR_SIGMA[metric],
    )


def score_faults(
    readings: DataFrame, links: DataFrame, min_days: int = 4, min_hours: int = 12
) -> DataFrame:
    """Return a ``fault_score`` from 0 to 1, a ``verdict`` and the symptoms for each sensor day.

    The symptoms are the fractions of readings with ``fault_codes`` or a ``wrong_clock``, the
    fraction of ``frozen`` hours, the ``dropout`` relative to baseline reporting hours, and the drift
    of speed and volume from baseline. Real traffic also affects neighbours, so a shared shift does
    not count as drift. For scores of 0.5 or more, ``likely_fault`` names the strongest symptom.

    Sensors with less than ``min_days`` of history use their neighbours as the baseline. Daily speed
    and volume require ``min_hours`` with plausible readings. A symptom that cannot be measured is
    null and adds nothing to the score; such a day is ``faulty`` or ``unknown``, never ``healthy``.
    """
    shifts = {
        f"{metric}_shift": F.col(metric) - _baseline_median(F.col(metric), min_days)
        for metric in NEIGHBOUR_SIGMA
    }
    baseline_cols = {
        **shifts,
        "usual_hours": _baseline_median(F.col("hours"), min_days),
    }
    daily_stats = materialize(
        _aggregate_sensor_days(readings, min_hours).withColumns(baseline_cols), "days"
    )
    comparison_cols = [*shifts, *NEIGHBOUR_SIGMA, "hours"]
    neighbour_medians = (
        RoadLookup(neighbours(links), "neighbour")
        .join(daily_stats.withColumnRenamed("sensor_id", "neighbour"))
        .groupBy(*_SENSOR_DAY_KEY)
        .agg(
            *[
                F.percentile_approx(name, 0.5).alias(f"nearby_{name}")
                for name in comparison_cols
            ]
        )
    )

    dropout_rate = 1 - F.col("hours") / F.coalesce("usual_hours", "nearby_hours")
    symptom_scores = {
        name: F.pow(F.zeroifnull(name) / midpoint, 2)
        for name, midpoint in SYMPTOM_MIDPOINTS.items()
    }
    top_symptom = F.greatest(
        *[
            F.struct(score.alias("size"), F.lit(name).alias("name"))
            for name, score in symptom_scores.items()
        ]
    )
    is_faulty = F.col("fault_score") >= 0.5
    is_fully_measured = F.size(F.array_compact(F.array(*SYMPTOM_MIDPOINTS))) == len(
        SYMPTOM_MIDPOINTS
    )
    verdict = (
        F.when(is_faulty, "faulty")
        .when(is_fully_measured, "healthy")
        .otherwise("unknown")
    )
    return (
        daily_stats.join(neighbour_medians, _SENSOR_DAY_KEY, "left")
        .withColumn("dropout", F.when(dropout_rate < 0, 0.0).otherwise(dropout_rate))
        .withColumns(
            {f"{metric}_drift": _drift(metric, min_days) for metric in NEIGHBOUR_SIGMA}
        )
        .withColumn("fault_score", 1 - F.pow(0.5, sum(symptom_scores.values())))
        .withColumns(
            {"verdict": verdict, "likely_fault": F.when(is_faulty, top_symptom["name"])}
        )
        .select(
            *_SENSOR_DAY_KEY,
            "readings",
            "fault_score",
            "verdict",
            "likely_fault",
            *SYMPTOM_MIDPOINTS,
        )
    )


def sensor_fault_scores(
    spark: SparkSession, data_dir: str, min_days: int = 4, min_hours: int = 12
) -> DataFrame:
    """Score each sensor day for device faults against the sensor's history and its neighbours."""
    readings = read_input(spark, data_dir, "traffic_raw")
    return score_faults(
        readings, read_input(spark, data_dir, "road_links"), min_days, min_hours
    )
