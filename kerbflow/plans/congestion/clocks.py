"""Rebuilds congestion windows with event times corrected for sensor clock skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.times import whole_seconds_between
from kerbflow.operators.messages import valid_messages
from kerbflow.operators.percentiles import sensor_percentiles
from kerbflow.operators.totals import score_windows, window_totals
from kerbflow.plans.congestion.windows import WINDOW_FIELDS
from kerbflow.rules import DEFAULT_RULES, Rules
from kerbflow.session import materialize
from kerbflow.sources import layouts
from kerbflow.sources.inputs import read_input, read_messages
from kerbflow.sources.schemas import WINDOW_COLUMNS
from kerbflow.sources.tables import output_table

_OFFSET_COLUMN = "clock_offset_seconds"

CORRECTED_WINDOWS = layouts.partitioned_by_date(
    f"{WINDOW_COLUMNS}, {_OFFSET_COLUMN} bigint, readings bigint",
    "window_date",
    "window_start",
)


def clock_offsets(messages: DataFrame, min_messages: int = 3) -> DataFrame:
    """Estimate each sensor's clock offset as the median ``event_time - broker_time``.

    Offsets are in whole seconds, and the median is robust to late messages. Sensors with a zero
    offset or fewer than ``min_messages`` are omitted.
    """
    offset_seconds = whole_seconds_between(
        F.col("broker_time"), F.col("event_time")
    ).alias("lead")
    histogram = valid_messages(messages).groupBy("sensor_id", offset_seconds).count()
    medians = sensor_percentiles(histogram, "lead", {_OFFSET_COLUMN: 50})
    has_clock_skew = (F.col("readings") >= min_messages) & (F.col(_OFFSET_COLUMN) != 0)
    return medians.filter(has_clock_skew).drop("readings")


def corrected_windows(
    readings: DataFrame, offsets: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build congestion windows after subtracting each sensor's clock offset from ``event_time``."""
    offset_interval = F.expr("INTERVAL 1 SECOND") * F.col(_OFFSET_COLUMN)
    corrected = (
        readings.join(materialize(offsets, "clock-offsets"), "sensor_id", "left")
        .fillna(0, [_OFFSET_COLUMN])
        .withColumn("event_time", F.col("event_time") - offset_interval)
    )
    totals = window_totals(
        corrected, rules.window_minutes, "junction_name", _OFFSET_COLUMN
    )
    return score_windows(totals, rules, _OFFSET_COLUMN)


def clock_corrected_windows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write and return the 5-minute congestion windows, corrected for sensor clock skew."""
    table = output_table(spark, out, "corrected_windows", CORRECTED_WINDOWS)
    offsets = clock_offsets(read_messages(spark, data_dir))
    table.replace_all(
        corrected_windows(read_input(spark, data_dir, "traffic_raw"), offsets)
    )
    return table.read().select(
        *WINDOW_FIELDS[:4], _OFFSET_COLUMN, "readings", *WINDOW_FIELDS[4:]
    )
