"""Throttles each sensor's alerts into notifications at least one cooldown period apart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.times import minutes
from kerbflow.operators.graphs import find_roots
from kerbflow.operators.timelines import with_last_event_as_of


def apply_cooldown(alerts: DataFrame, cooldown_minutes: int) -> DataFrame:
    """Return the alerts that trigger a notification, each with the number of ``alerts`` it covers.

    ``alerts`` has one row per ``sensor_id`` and ``event_time`` with the number of ``alerts`` at
    that instant. It is read several times, so it should be cached or materialized.

    No task scans a sensor's alerts sequentially. Each alert's parent is the latest alert at least
    one cooldown earlier. Greedy selection finds as many spaced alerts backwards as forwards, so the
    alerts at depth ``n`` are notification ``n + 1`` and the alerts that it suppresses.
    """
    probes = alerts.withColumn(
        "pause_start", F.col("event_time") - minutes(cooldown_minutes)
    )
    parent = F.struct("sensor_id", F.col("earlier").alias("event_time"))
    depths = find_roots(
        with_last_event_as_of(probes, "pause_start", alerts, "earlier").select(
            F.struct("sensor_id", "event_time").alias("node"),
            F.when(F.isnotnull("earlier"), parent).alias("parent"),
        )
    )
    return (
        alerts.join(depths.select("node.*", "hops"), ["sensor_id", "event_time"])
        .groupBy("sensor_id", "hops")
        .agg(F.min("event_time").alias("event_time"), F.sum("alerts").alias("alerts"))
        .drop("hops")
    )
