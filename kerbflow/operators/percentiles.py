"""Exact percentiles computed from a histogram, so that no task sorts a sensor's readings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sensor_percentiles(
    histogram: DataFrame, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each sensor's number of ``readings`` and the named ``percentiles`` of ``value_col``.

    ``histogram`` has a ``count`` per ``sensor_id`` and value. Uses the nearest-rank method, so the
    50th percentile is the lower of two middle values.
    """
    sensor_window = Window.partitionBy("sensor_id").orderBy(value_col)
    full_window = sensor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_window = sensor_window.rowsBetween(Window.unboundedPreceding, 0)

    def compute_percentile(percent: int) -> Column:
        return F.min(
            F.when(
                100 * F.col("up_to") >= percent * F.col("readings"), F.col(value_col)
            )
        )

    count_cols = {
        "up_to": F.sum("count").over(cumulative_window),
        "readings": F.sum("count").over(full_window),
    }
    by_sensor = histogram.withColumns(count_cols).groupBy("sensor_id", "readings")
    return by_sensor.agg(
        *[
            compute_percentile(percent).alias(name)
            for name, percent in percentiles.items()
        ]
    )
