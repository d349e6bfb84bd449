"""Traffic volume aggregations by weekday, week, district and peak period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import to_cents
from kerbflow.functions.congestion import has_plausible_count, is_below_alert_speed
from kerbflow.functions.times import date_of, minutes, window_start
from kerbflow.operators.districts import with_district
from kerbflow.operators.totals import (
    TOTAL_COLUMNS,
    max_by_mean_vehicles,
    mean_speed,
    mean_vehicles,
    rollup_aggregates,
    total_aggregates,
    window_totals,
)
from kerbflow.rules import DEFAULT_RULES, MINUTES_PER_DAY, Rules
from kerbflow.sources.inputs import read_input


def build_weekly_profile(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute traffic statistics per sensor, weekday (1 is Monday) and hour."""
    speed_cents = to_cents(F.col("avg_speed"))
    hourly_totals = readings.groupBy(
        "sensor_id", window_start("event_time", 60).alias("hour")
    ).agg(
        *total_aggregates(),
        F.sum((speed_cents * speed_cents).cast("double")).alias("squares"),
        F.count_if(is_below_alert_speed(F.col("avg_speed"), rules)).alias("slow"),
    )
    weekday_hour_totals = hourly_totals.groupBy(
        "sensor_id",
        (F.weekday("hour") + 1).alias("day_of_week"),
        F.hour("hour").alias("hour_of_day"),
    ).agg(
        *rollup_aggregates(),
        F.sum("squares").alias("squares"),
        F.sum("slow").alias("slow"),
        F.count("*").cast("int").alias("days_seen"),
    )
    count = F.col("readings").cast("double")
    speed_sum = F.col("speed_cents").cast("double")
    variance_numerator = F.greatest(
        F.lit(0.0), count * F.col("squares") - speed_sum * speed_sum
    )
    return weekday_hour_totals.select(
        "sensor_id",
        "day_of_week",
        "hour_of_day",
        "readings",
        "days_seen",
        mean_vehicles().alias("avg_vehicles"),
        mean_speed().alias("avg_speed"),
        (F.sqrt(F.try_divide(variance_numerator, count * (count - 1))) / 100).alias(
            "speed_stddev"
        ),
        (F.col("slow") / count).alias("slow_share"),
    )


def compare_weeks(readings: DataFrame) -> DataFrame:
    """Compare each sensor's daily volume and mean speed with the same weekday a week earlier."""
    daily_totals = window_totals(readings, MINUTES_PER_DAY).select(
        "sensor_id",
        date_of("window_start").alias("report_date"),
        F.col("vehicles").alias("total_vehicles"),
        mean_speed().alias("avg_speed"),
    )
    prior_week_window = (
        Window.partitionBy("sensor_id")
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(-7, -7)
    )
    return daily_totals.withColumns(
        {
            "prior_vehicles": F.max("total_vehicles").over(prior_week_window),
            "prior_speed": F.max("avg_speed").over(prior_week_window),
        }
    ).withColumns(
        {
            "vehicles_ratio": F.try_divide("total_vehicles", "prior_vehicles"),
            "speed_ratio": F.try_divide("avg_speed", "prior_speed"),
        }
    )


def roll_up_districts(
    readings: DataFrame, sites: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate traffic by district and day, with district, daily and citywide totals.

    Readings are pre-aggregated per sensor and day to shrink the input to the join and to the
    cube's four grouping sets.
    """
    weight = F.when(has_plausible_count(), F.col("vehicle_count"))
    daily_totals = readings.groupBy(
        "sensor_id", date_of("event_time").alias("report_date")
    ).agg(
        F.count("*").alias("readings"),
        F.count_if(is_below_alert_speed(F.col("avg_speed"), rules)).alias("slow"),
        F.sum("vehicle_count").alias("vehicles"),
        F.sum(weight).alias("weight"),
        F.sum((weight * to_cents(F.col("avg_speed"))).cast("double")).alias(
            "weighted_cents"
        ),
    )
    grains = F.lit(["district_day", "district", "day", "city"])
    measures = {
        "sensors": F.count_distinct("sensor_id"),
        "readings": F.sum("readings"),
        "slow_readings": F.sum("slow"),
        "total_vehicles": F.sum("vehicles"),
        "weighted_speed": F.try_divide(F.sum("weighted_cents"), 100 * F.sum("weight")),
    }
    return (
        with_district(daily_totals, sites)
        .cube("district", "report_date")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .select("grain", "district", "report_date", *measures)
    )


def find_peak_periods(
    readings: DataFrame, span_minutes: int = 60, step_minutes: int = 5
) -> DataFrame:
    """Find the busiest sliding window per sensor and day, sliding by ``step_minutes``.

    Each step's totals are added when the step enters the window and subtracted when it exits. A
    running sum of these deltas yields every distinct window at its earliest start. This takes two
    rows per step instead of one per overlapping window.
    """
    if span_minutes % step_minutes or MINUTES_PER_DAY % step_minutes:
        raise ValueError("step_minutes must divide both the span and the day")
    day = F.col("day")
    step_start = F.col("window_start")
    entry_time = F.greatest(day, step_start - minutes(span_minutes - step_minutes))
    exit_time = step_start + minutes(step_minutes)
    deltas = F.array(
        F.struct(entry_time.alias("peak_start"), *TOTAL_COLUMNS),
        F.struct(
            exit_time.alias("peak_start"),
            *[(-F.col(name)).alias(name) for name in TOTAL_COLUMNS],
        ),
    )
    cumulative_window = Window.partitionBy("day", "sensor_id").orderBy("peak_start")
    sliding_totals = (
        window_totals(readings, step_minutes)
        .withColumn("day", window_start("window_start", MINUTES_PER_DAY))
        .repartition("day", "sensor_id")
        .select("day", "sensor_id", F.inline(deltas))
        .filter(F.col("peak_start") <= day + minutes(MINUTES_PER_DAY - span_minutes))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in TOTAL_COLUMNS}
        )
        .filter(F.col("readings") > 0)
    )
    peaks = sliding_totals.groupBy("day", "sensor_id").agg(
        max_by_mean_vehicles("peak_start").alias("peak")
    )
    return peaks.select("day", "sensor_id", "peak.*").select(
        "sensor_id",
        date_of("day").alias("report_date"),
        "peak_start",
        "readings",
        mean_vehicles().alias("avg_vehicles"),
        mean_speed().alias("avg_speed"),
    )


def typical_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each junction's average traffic by weekday and hour."""
    return build_weekly_profile(read_input(spark, data_dir, "traffic_raw"))


def week_over_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week-over-week change in each junction's daily traffic."""
    return compare_weeks(read_input(spark, data_dir, "traffic_raw"))


def district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic by district and day, with subtotals."""
    readings = read_input(spark, data_dir, "traffic_raw")
    return roll_up_districts(readings, read_input(spark, data_dir, "sensor_sites"))


def rolling_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each junction's busiest 60-minute window per day, which may cross an hour boundary."""
    return find_peak_periods(read_input(spark, data_dir, "traffic_raw"))
