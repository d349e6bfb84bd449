"""Duration and severity of congestion at each junction."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.congestion import LEVELS, congestion_level
from kerbflow.functions.times import date_of, minutes
from kerbflow.operators.districts import with_district
from kerbflow.operators.ranking import top_n_per_key
from kerbflow.operators.totals import mean_index_cents, window_totals
from kerbflow.rules import DEFAULT_RULES, MINUTES_PER_DAY, Rules
from kerbflow.sources.inputs import read_input


def compute_window_indices(
    readings: DataFrame, length_minutes: int, rules: Rules
) -> DataFrame:
    """Compute totals and ``index_cents`` per sensor and window, ignoring ``junction_name``."""
    windows = window_totals(readings, length_minutes)
    return windows.withColumn("index_cents", mean_index_cents(rules))


def congested_windows(
    readings: DataFrame, length_minutes: int, rules: Rules
) -> DataFrame:
    """Return the windows whose congestion index is at level HIGH or CRITICAL."""
    windows = compute_window_indices(readings, length_minutes, rules)
    return windows.filter(F.col("index_cents") >= 100 * rules.high_index)


def find_congestion_episodes(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group each sensor's consecutive congested windows into episodes, each with its peak."""
    window_minutes = rules.window_minutes
    row_num = F.row_number().over(
        Window.partitionBy("sensor_id").orderBy("window_start")
    )
    peak_sort_key = F.struct(-F.col("index_cents"), "window_start")
    return (
        congested_windows(readings, window_minutes, rules)
        # Gaps and islands: subtracting row_num window lengths gives consecutive windows one key.
        .withColumn("chain", F.col("window_start") - minutes(row_num * window_minutes))
        .groupBy("sensor_id", "chain")
        .agg(
            F.min("window_start").alias("episode_start"),
            (F.max("window_start") + minutes(window_minutes)).alias("episode_end"),
            F.count("*").cast("int").alias("window_count"),
            (F.max("index_cents") / 100).alias("peak_index"),
            F.min_by("window_start", peak_sort_key).alias("peak_start"),
            F.sum("vehicles").alias("total_vehicles"),
        )
        .drop("chain")
    )


def count_windows_by_level(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the windows at each congestion level, and the empty windows, per sensor and day."""
    windows_per_day = MINUTES_PER_DAY // rules.window_minutes
    return (
        compute_window_indices(readings, rules.window_minutes, rules)
        .withColumn("level", congestion_level(F.col("index_cents") / 100, rules))
        .groupBy("sensor_id", date_of("window_start").alias("report_date"))
        .agg(
            *[
                F.count_if(F.col("level") == level)
                .cast("int")
                .alias(f"{level.lower()}_windows")
                for level in LEVELS
            ],
            (windows_per_day - F.count("*")).cast("int").alias("empty_windows"),
            (F.sum("index_cents") / (100 * F.count("*"))).alias("mean_index"),
        )
    )


def rank_junctions(
    readings: DataFrame, sites: DataFrame, top_n: int = 3, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``top_n`` sensors with the most congested windows per district and day."""
    daily_congestion = (
        congested_windows(readings, rules.window_minutes, rules)
        .groupBy("sensor_id", date_of("window_start").alias("report_date"))
        .agg(
            F.count("*").cast("int").alias("congested_windows"),
            (F.max("index_cents") / 100).alias("peak_index"),
        )
    )
    order_by = [F.desc("congested_windows"), F.desc("peak_index"), "sensor_id"]
    ranked = top_n_per_key(
        with_district(daily_congestion, sites),
        ["report_date", "district"],
        order_by,
        top_n,
    )
    return ranked.select(
        "report_date",
        "district",
        "place",
        "sensor_id",
        "congested_windows",
        "peak_index",
    )


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive congested windows into episodes."""
    return find_congestion_episodes(read_input(spark, data_dir, "traffic_raw"))


def daily_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily distribution of congestion levels for each junction."""
    return count_windows_by_level(read_input(spark, data_dir, "traffic_raw"))


def worst_junctions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most congested junctions per district and day."""
    readings = read_input(spark, data_dir, "traffic_raw")
    return rank_junctions(readings, read_input(spark, data_dir, "sensor_sites"))
