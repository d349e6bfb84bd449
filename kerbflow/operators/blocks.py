"""Partitions each sensor's timeline into blocks small enough for one task.

Ordered operations run first within blocks and then across a sensor's blocks. Long blocks make the
second step cheap, but grow too large for a high-volume sensor. A skewed day with n rows is
therefore split into about sqrt(n) blocks of sqrt(n) rows, which keeps both steps small.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.times import date_of, window_start
from kerbflow.rules import MINUTES_PER_DAY
from kerbflow.session import materialize_counting

BLOCK_KEY = ["block", "sensor_id"]

# Row count above which a sensor-day is treated as skewed.
CROWDED_DAY = 20_000

_MICROSECONDS_PER_DAY = MINUTES_PER_DAY * 60_000_000


@dataclass(frozen=True)
class Blocks:
    """Time blocks of ``usual_minutes``, subdivided for the sensor-days in ``crowded_days``."""

    usual_minutes: int
    crowded_days: DataFrame | None = None

    @classmethod
    def fitted_to(cls, df: DataFrame, block_minutes: int) -> "Blocks":
        """Size blocks from row counts per ``sensor_id`` and ``event_time`` date. Runs a Spark job."""
        if MINUTES_PER_DAY % block_minutes:
            raise ValueError("the length of a block must divide a day")
        block_micros = (
            (_MICROSECONDS_PER_DAY / F.sqrt("count"))
            .cast("bigint")
            .alias("microseconds")
        )
        daily_counts = df.groupBy(
            "sensor_id", date_of("event_time").alias("day")
        ).count()
        skewed_days = daily_counts.filter(F.col("count") > CROWDED_DAY).select(
            "sensor_id", "day", block_micros
        )
        materialized, num_skewed = materialize_counting(
            skewed_days, "crowded-days", F.lit(True)
        )
        return cls(block_minutes, materialized if num_skewed else None)

    def assign(self, df: DataFrame, time_col: str = "event_time") -> DataFrame:
        """Add ``block``, an id that increases with ``time_col`` within each sensor."""
        with_default_block = df.withColumn(
            "block", window_start(time_col, self.usual_minutes)
        )
        if self.crowded_days is None:
            return with_default_block
        start = F.col("block")
        # Sub-block ids are one microsecond apart, counted from the start of the default block.
        sub_block = start + (F.col(time_col) - start) / F.col("microseconds")
        block = (
            F.when(F.isnull("microseconds"), start).otherwise(sub_block).alias("block")
        )
        return (
            with_default_block.withColumn("day", date_of(time_col))
            .join(self.crowded_days, ["sensor_id", "day"], "left")
            .select(*df.columns, block)
        )
