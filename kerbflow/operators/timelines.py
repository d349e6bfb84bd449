"""As-of joins and trailing-window aggregations over sensor readings.

A range join would pair every probe row with every nearby reading. Instead, probes and readings are
unioned and sorted within time blocks, and one running aggregate resolves all probes, so the work
is linear even for the busiest sensor. Duplicate probes and readings are merged before the sort.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.times import minutes, window_start
from kerbflow.operators.blocks import BLOCK_KEY, Blocks
from kerbflow.operators.joins import join_skewed
from kerbflow.operators.totals import TOTAL_COLUMNS, total_aggregates
from kerbflow.session import materialize

_EVENT_KEY = ["sensor_id", "event_time"]
_AS_OF_BLOCK_MINUTES = 60


@dataclass(frozen=True)
class _Sweep:
    """Aggregates ``values`` over all events before each point, or after it if ``ahead`` is set."""

    values: Sequence[str]
    merge: Callable[[str], Column]
    ahead: bool = False
    inclusive: bool = False

    def answer(
        self, points: DataFrame, events: DataFrame, nearby_events: DataFrame
    ) -> DataFrame:
        """Add the aggregates to ``points``. ``nearby_events`` are the events in their blocks."""
        block_aggs = events.groupBy(*BLOCK_KEY).agg(
            *[self.merge(v).alias(v) for v in self.values]
        )
        probe_blocks = points.select(*BLOCK_KEY).distinct()
        carryover = self._run(
            probe_blocks, block_aggs, ["sensor_id"], "block", inclusive=False
        )
        # Aggregates carried over from other blocks have a null event_time, so they sort first.
        value_rows = nearby_events.unionByName(carryover, allowMissingColumns=True)
        return self._run(points, value_rows, BLOCK_KEY, "event_time", self.inclusive)

    def _run(
        self,
        points: DataFrame,
        value_rows: DataFrame,
        key: list[str],
        order_col: str,
        inclusive: bool,
    ) -> DataFrame:
        sort_order = F.desc_nulls_first if self.ahead else F.asc_nulls_first
        tiebreaker = F.isnotnull("is_point") if inclusive else F.isnull("is_point")
        window_spec = Window.partitionBy(*key).orderBy(
            sort_order(order_col), tiebreaker
        )
        running_window = window_spec.rowsBetween(Window.unboundedPreceding, 0)
        return (
            points.withColumn("is_point", F.lit(True))
            .unionByName(value_rows, allowMissingColumns=True)
            .withColumns(
                {name: self.merge(name).over(running_window) for name in self.values}
            )
            .filter("is_point")
            .drop("is_point")
        )


def _prefilter_events(
    events: DataFrame, points: DataFrame, length_minutes: int
) -> DataFrame:
    """Keep events sharing a sensor and window with a point. Hash collisions only keep extra rows."""
    key_hash = F.xxhash64("sensor_id", window_start("event_time", length_minutes))
    point_hashes = points.select(key_hash.alias("code")).distinct()
    return join_skewed(
        events.withColumn("code", key_hash), point_hashes, ["code"], "left_semi"
    ).drop("code")


def _fit_blocks(
    events: DataFrame, probes: DataFrame, time_col: str, default_minutes: int
) -> Blocks:
    timestamps = events.select(*_EVENT_KEY).union(probes.select("sensor_id", time_col))
    return Blocks.fitted_to(timestamps, default_minutes)


def _as_of_join(
    probes: DataFrame, time_col: str, events: DataFrame, sweep: _Sweep
) -> DataFrame:
    [output_col] = sweep.values
    blocks = _fit_blocks(events, probes, time_col, _AS_OF_BLOCK_MINUTES)
    points = probes.select("sensor_id", time_col).toDF(*_EVENT_KEY).distinct()
    events = events.select(*_EVENT_KEY, F.col("event_time").alias(output_col))
    nearby_events = _prefilter_events(events, points, _AS_OF_BLOCK_MINUTES).distinct()
    matches = sweep.answer(
        blocks.assign(points), blocks.assign(events), blocks.assign(nearby_events)
    )
    matches = matches.select(
        "sensor_id", F.col("event_time").alias(time_col), output_col
    )
    return join_skewed(probes, matches, ["sensor_id", time_col], "left")


def with_first_event_after(
    probes: DataFrame, time_col: str, events: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: the sensor's first ``event_time`` strictly after ``time_col``, or null."""
    return _as_of_join(
        probes, time_col, events, _Sweep([output_col], F.min, ahead=True)
    )


def with_last_event_as_of(
    probes: DataFrame, time_col: str, events: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: the sensor's last ``event_time`` at or before ``time_col``, or null."""
    return _as_of_join(
        probes, time_col, events, _Sweep([output_col], F.max, inclusive=True)
    )


def with_trailing_totals(
    probes: DataFrame, time_col: str, readings: DataFrame, span_minutes: int
) -> DataFrame:
    """Add the sensor's reading totals over the trailing window, or null if the window is empty.

    The window is ``[time_col - span_minutes, time_col)``, and its length must divide a day evenly.
    Totals are the running totals at the window end minus those at its start, so readings outside
    every window can be filtered out.
    """
    end = F.struct(F.col(time_col).alias("event_time"), F.lit(1).alias("sign"))
    start = F.struct(
        (F.col(time_col) - minutes(span_minutes)).alias("event_time"),
        F.lit(-1).alias("sign"),
    )
    points = (
        probes.select("sensor_id", time_col)
        .distinct()
        .select("*", F.inline(F.array(start, end)))
    )
    nearby_totals = (
        _prefilter_events(readings, points, span_minutes)
        .groupBy(*_EVENT_KEY)
        .agg(*total_aggregates())
    )
    nearby_totals = materialize(nearby_totals, "nearby-readings")
    blocks = _fit_blocks(nearby_totals, probes, time_col, span_minutes)
    nearby_totals = blocks.assign(nearby_totals)
    trailing_totals = (
        _Sweep(TOTAL_COLUMNS, F.sum)
        .answer(blocks.assign(points), nearby_totals, nearby_totals)
        .groupBy("sensor_id", time_col)
        .agg(
            *[F.sum(F.col("sign") * F.col(name)).alias(name) for name in TOTAL_COLUMNS]
        )
        .filter(F.col("readings") > 0)
    )
    return join_skewed(probes, trailing_totals, ["sensor_id", time_col], "left")
