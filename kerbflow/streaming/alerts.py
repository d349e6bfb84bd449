"""Streams that aggregate alerts into incidents, notifications, call-outs and spillback warnings.

The output tables are change logs: each micro-batch appends only new or changed rows.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions.times import date_of, minutes, window_start
from kerbflow.operators.cooldown import apply_cooldown
from kerbflow.operators.joins import join_skewed
from kerbflow.operators.messages import slow_messages
from kerbflow.operators.ranking import top_n_per_key
from kerbflow.operators.roads import RoadLookup, directed_pairs
from kerbflow.operators.sequences import merge_spans
from kerbflow.operators.timelines import with_first_event_after, with_last_event_as_of
from kerbflow.plans.reports.building import REPORT_KEY
from kerbflow.rules import DEFAULT_RULES, Rules
from kerbflow.session import materialize, materialize_counting
from kerbflow.sources import layouts
from kerbflow.sources.inputs import read_input, stream_messages
from kerbflow.sources.schemas import column_names
from kerbflow.sources.tables import Layout, Table, output_table
from kerbflow.streaming.running import start_stream
from kerbflow.streaming.state import BatchStateStore, EventTimeTracker

log = logging.getLogger(__name__)

_INCIDENT_COLUMNS = (
    "sensor_id string, first_time timestamp_ntz, last_time timestamp_ntz, alerts bigint, "
    "lowest_speed double, most_vehicles int"
)
_INCIDENT_KEY = ["sensor_id", "first_time"]
INCIDENTS = layouts.change_log(
    layouts.partitioned_by_date(
        f"{_INCIDENT_COLUMNS}, absorbed boolean", "start_date", "first_time"
    ),
    *_INCIDENT_KEY,
)

_NOTIFICATION_COLUMNS = "sensor_id string, event_time timestamp_ntz, alerts bigint"
_NOTIFICATION_KEY = ["sensor_id", "event_time"]
NOTIFICATIONS = layouts.change_log(
    layouts.partitioned_by_date(_NOTIFICATION_COLUMNS, "event_date", "event_time"),
    *_NOTIFICATION_KEY,
)

_DAILY_COUNT_COLUMNS = (
    "report_date date, sensor_id string, alerts bigint, earliest array<timestamp_ntz>"
)
DAILY_ALERT_COUNTS = layouts.change_log(
    Layout(f"{_DAILY_COUNT_COLUMNS}, triggered_at timestamp_ntz", ("report_date",)),
    "sensor_id",
)

_WINDOW_COUNT_COLUMNS = (
    "sensor_id string, window_start timestamp_ntz, alerts bigint, grew boolean"
)
_SPILLBACK_COLUMNS = (
    "from_sensor string, to_sensor string, window_start timestamp_ntz, from_alerts bigint, "
    "to_alerts bigint"
)
SPILLBACKS = layouts.change_log(
    layouts.partitioned_by_date(_SPILLBACK_COLUMNS, "window_date", "window_start"),
    "window_start",
    "from_sensor",
    "to_sensor",
)

_ALERT_COLUMNS = (
    "msg_partition int, msg_offset bigint, broker_time timestamp_ntz, sensor_id string, "
    "event_time timestamp_ntz, vehicle_count int, avg_speed double"
)
_LATE_ALERTS = layouts.partitioned_by_batch(
    layouts.partitioned_by_date(_ALERT_COLUMNS, "arrival_date", "broker_time")
)


def late_alerts_table(table: Table) -> Table:
    """Return the side table for alerts that arrived too late for the stream writing ``table``."""
    return Table(table.spark, f"{table.path}_late", _LATE_ALERTS)


def _extract_alerts(messages: DataFrame, rules: Rules) -> DataFrame:
    return slow_messages(messages, rules).select(column_names(_ALERT_COLUMNS))


def _not_before(time_col: str, cutoff: Column) -> Column:
    return F.coalesce(F.col(time_col) >= cutoff, F.lit(True))


def _route_late_alerts(
    batch_df: DataFrame, batch_id: int, table: Table, rules: Rules
) -> tuple[DataFrame, Column]:
    """Write late alerts to the side table and return the remaining alerts and the watermark."""
    batch_df = materialize(batch_df, "alerts")
    watermark = EventTimeTracker(table).advance(batch_df, batch_id) - minutes(
        rules.lateness_minutes
    )
    if late_count := late_alerts_table(table).append_batch(
        batch_df.filter(F.col("event_time") < watermark), batch_id
    ):
        log.warning(
            "batch %d had %d alerts that were too late for %s",
            batch_id,
            late_count,
            table.path,
        )
    return batch_df.filter(_not_before("event_time", watermark)), watermark


def start_incidents(
    messages: DataFrame,
    table: Table,
    gap_minutes: int = 10,
    rules: Rules = DEFAULT_RULES,
    live: bool = False,
) -> StreamingQuery:
    """Sessionize each sensor's alerts into incidents, allowing gaps of up to ``gap_minutes``.

    Spark's session windows emit a session only after it closes, but incidents must be visible while
    ongoing, so open incidents are kept in state between batches. When an out-of-order alert changes
    an incident's start or merges two incidents, the superseded rows are marked ``absorbed``. Alerts
    beyond the allowed lateness go to :func:`late_alerts_table`.
    """
    state_store = BatchStateStore(table, _INCIDENT_COLUMNS)
    agg_exprs = [
        F.sum("alerts").alias("alerts"),
        F.min("lowest_speed").alias("lowest_speed"),
        F.max("most_vehicles").alias("most_vehicles"),
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> int:
        alerts, watermark = _route_late_alerts(batch_df, batch_id, table, rules)
        alert_spans = alerts.select(
            "sensor_id",
            F.col("event_time").alias("first_time"),
            F.col("event_time").alias("last_time"),
            F.lit(1).alias("alerts"),
            F.col("avg_speed").alias("lowest_speed"),
            F.col("vehicle_count").alias("most_vehicles"),
        )
        state_df = state_store.before(batch_id)
        open_incidents = state_df.filter(
            _not_before("last_time", watermark - minutes(gap_minutes))
        )
        sessions = merge_spans(
            open_incidents.unionByName(alert_spans), gap_minutes, *agg_exprs
        )
        incidents = state_store.save(sessions, batch_id)
        superseded = open_incidents.join(incidents, _INCIDENT_KEY, "left_anti")
        upserts = incidents.subtract(open_incidents).withColumn(
            "absorbed", F.lit(False)
        )
        changes = upserts.unionByName(superseded.withColumn("absorbed", F.lit(True)))
        return table.append_batch(changes, batch_id)

    return start_stream(_extract_alerts(messages, rules), table, write_batch, live=live)


def current_incidents(incidents: DataFrame) -> DataFrame:
    """Return the incidents that have not been superseded."""
    renamed = incidents.withColumnsRenamed(
        {"first_time": "first_alert", "last_time": "last_alert"}
    )
    return renamed.filter(~F.col("absorbed")).drop("absorbed", "start_date")


def _load_notifications(
    existing: DataFrame,
    alerts: DataFrame,
    table: Table,
    batch_id: int,
    dates: list[str | None],
) -> DataFrame:
    """Union ``existing`` with the notifications stored for ``dates`` and the alerts' sensors."""
    stored = table.read_before(batch_id, dates).select(existing.columns)
    stored = join_skewed(
        stored, alerts.select("sensor_id").distinct(), ["sensor_id"], "left_semi"
    )
    return materialize(existing.unionByName(stored).distinct(), "notifications")


def _with_adjacent_notifications(
    alerts: DataFrame, notifications: DataFrame
) -> DataFrame:
    """Add the ``previous`` and ``following`` notification times to each alert."""
    alert_keys = alerts.select(*_NOTIFICATION_KEY)
    previous = with_last_event_as_of(
        alert_keys, "event_time", notifications, "previous"
    )
    following = with_first_event_after(
        alert_keys, "event_time", notifications, "following"
    )
    return (
        alerts.drop("previous", "following")
        .join(previous, _NOTIFICATION_KEY)
        .join(following, _NOTIFICATION_KEY)
    )


def start_notifications(
    messages: DataFrame,
    table: Table,
    pause_minutes: int = 15,
    remembered: int = 4,
    rules: Rules = DEFAULT_RULES,
    live: bool = False,
) -> StreamingQuery:
    """Write notifications, rate-limited per sensor by a cooldown of ``pause_minutes``.

    Notifications cannot be retracted, so a late alert triggers one only if it is at least a full
    cooldown away from both adjacent notifications. Otherwise it is suppressed and counted towards
    the previous notification, or the next one if there is no previous one.

    State holds each sensor's latest ``remembered`` notifications, plus any future-dated ones. This
    limit does not affect results: older alerts fall back to reading the date partitions within one
    cooldown of the alert, or all partitions if the matching notification could be earlier.
    """
    state_store = BatchStateStore(table, _NOTIFICATION_COLUMNS)
    time_tracker = EventTimeTracker(table)
    event_time = F.col("event_time")
    total_alerts = F.sum("alerts").alias("alerts")
    cooldown = minutes(pause_minutes)
    false_lit = F.lit(False)
    is_oldest_retained = ~F.col("is_ahead") & (F.col("place") == remembered)
    in_cooldown = F.coalesce(event_time < F.col("previous") + cooldown, false_lit)
    is_blocked_by_next = ~in_cooldown & F.coalesce(
        F.col("following") < event_time + cooldown, false_lit
    )

    def assign_to_notifications(alerts: DataFrame) -> DataFrame:
        notification_time = F.coalesce("previous", "following").alias("event_time")
        return alerts.select("sensor_id", notification_time, "alerts")

    def write_batch(batch_df: DataFrame, batch_id: int) -> int:
        agg_exprs = F.count("*").alias("alerts"), F.max("broker_time").alias(
            "broker_time"
        )
        alert_counts = materialize(
            batch_df.groupBy(*_NOTIFICATION_KEY).agg(*agg_exprs), "alerts"
        )
        state_df = state_store.before(batch_id)
        state_df = state_df.withColumn(
            "is_ahead", event_time > time_tracker.advance(alert_counts, batch_id)
        )
        existing = top_n_per_key(
            state_df.filter("NOT is_ahead"),
            ["sensor_id"],
            [event_time.desc()],
            remembered,
        )
        existing = existing.unionByName(
            state_df.filter("is_ahead"), allowMissingColumns=True
        )
        sensor_state = existing.groupBy("sensor_id").agg(
            F.collect_list(event_time).alias("sent"),
            F.max(F.when(is_oldest_retained, event_time)).alias("memory_start"),
        )
        existing = existing.select(*_NOTIFICATION_KEY, "alerts")
        enriched = join_skewed(
            alert_counts, sensor_state, ["sensor_id"], "left"
        ).select(
            *existing.columns,
            F.array_max(F.filter("sent", lambda sent_at: sent_at <= event_time)).alias(
                "previous"
            ),
            F.array_min(F.filter("sent", lambda sent_at: sent_at > event_time)).alias(
                "following"
            ),
            F.coalesce(event_time < F.col("memory_start"), false_lit).alias("is_old"),
        )
        enriched, old_count = materialize_counting(enriched, "alerts", F.col("is_old"))
        if old_count:
            old_alerts = enriched.filter("is_old")
            date_col = F.explode(
                F.sequence(
                    (event_time - cooldown).cast("date"),
                    (event_time + cooldown).cast("date"),
                )
            )
            lookup_dates = table.partitions_of(
                old_alerts.select(date_col.alias("event_time"))
            )
            existing = _load_notifications(
                existing, old_alerts, table, batch_id, lookup_dates
            )
            enriched = enriched.filter("NOT is_old").unionByName(
                _with_adjacent_notifications(old_alerts, existing)
            )
            enriched = materialize(enriched, "alerts")
        candidates = enriched.filter(~in_cooldown & ~is_blocked_by_next).select(
            existing.columns
        )
        new_notifications = apply_cooldown(candidates, pause_minutes)
        suppressed = assign_to_notifications(enriched.filter(in_cooldown))
        blocked = enriched.filter(is_blocked_by_next)
        if not blocked.isEmpty():
            # Blocked alerts fall just before a notification. Look up their previous notification
            # again, since it may be new in this batch or several days old.
            needs_full_scan = blocked.filter(
                "is_old AND NOT date(previous) <=> date(event_time)"
            )
            if not needs_full_scan.isEmpty():
                existing = _load_notifications(
                    existing, needs_full_scan, table, batch_id, table.partitions()
                )
            new_notifications = materialize(new_notifications, "notifications")
            all_notifications = existing.unionByName(new_notifications)
            blocked = blocked.drop("previous")
            blocked = with_last_event_as_of(
                blocked, "event_time", all_notifications, "previous"
            )
            suppressed = suppressed.unionByName(assign_to_notifications(blocked))
        updated = (
            existing.unionByName(suppressed)
            .unionByName(new_notifications)
            .groupBy(*_NOTIFICATION_KEY)
            .agg(total_alerts)
        )
        updated = state_store.save(updated, batch_id)
        return table.append_batch(updated.subtract(existing), batch_id)

    return start_stream(_extract_alerts(messages, rules), table, write_batch, live=live)


def sent_notifications(notifications: DataFrame) -> DataFrame:
    """Return each notification with its number of suppressed alerts."""
    return notifications.select(
        "sensor_id",
        F.col("event_time").alias("notified_at"),
        (F.col("alerts") - 1).alias("held_back"),
    )


def start_call_outs(
    messages: DataFrame, table: Table, rules: Rules = DEFAULT_RULES, live: bool = False
) -> StreamingQuery:
    """Count alerts per sensor and day, setting ``triggered_at`` at the police call-out threshold.

    As in the nightly report, alerts are counted regardless of lateness. Only the earliest
    timestamps, up to the threshold, are retained. Counts for today and yesterday are kept in state,
    so the table is read only for the dates of older alerts.
    """
    state_store = BatchStateStore(table, _DAILY_COUNT_COLUMNS)
    time_tracker = EventTimeTracker(table)
    threshold = rules.intervention_alerts
    empty_times = F.array().cast("array<timestamp_ntz>").alias("earliest")
    earliest_times = F.slice(
        F.sort_array(F.flatten(F.collect_list("earliest"))), 1, threshold
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> int:
        batch_df = materialize(
            batch_df.withColumn("report_date", date_of("event_time")), "alerts"
        )
        yesterday = F.date_sub(date_of(time_tracker.advance(batch_df, batch_id)), 1)
        state_df = state_store.before(batch_id).filter(
            _not_before("report_date", yesterday)
        )
        missing_dates = set(table.partitions_of(batch_df)) - set(
            table.partitions_of(state_df)
        )
        existing = state_df.unionByName(
            table.read_before(batch_id, missing_dates).drop("triggered_at")
        )
        batch_counts = batch_df.groupBy(*REPORT_KEY).agg(
            F.count("*").alias("alerts"), empty_times
        )
        earliest_alerts = top_n_per_key(
            batch_df, REPORT_KEY, ["event_time"], threshold
        ).select(
            *REPORT_KEY,
            F.lit(0).alias("alerts"),
            F.array("event_time").alias("earliest"),
        )
        grouped = (
            existing.unionByName(batch_counts)
            .unionByName(earliest_alerts)
            .groupBy(*REPORT_KEY)
        )
        daily_counts = grouped.agg(
            F.sum("alerts").alias("alerts"), earliest_times.alias("earliest")
        )
        changes = state_store.save(daily_counts, batch_id).join(
            batch_counts, REPORT_KEY, "left_semi"
        )
        triggered_at = F.get("earliest", threshold - 1)
        return table.append_batch(
            changes.withColumn("triggered_at", triggered_at), batch_id
        )

    return start_stream(_extract_alerts(messages, rules), table, write_batch, live=live)


def triggered_call_outs(daily_counts: DataFrame) -> DataFrame:
    """Return the daily alert counts that triggered a police call-out."""
    return daily_counts.filter(F.isnotnull("triggered_at")).select(
        *REPORT_KEY,
        F.get("earliest", 0).alias("first_alert"),
        "triggered_at",
        F.col("alerts").try_cast("int").alias("alert_count_day"),
    )


def match_spillbacks(
    counts: DataFrame, outgoing_roads: RoadLookup, window_minutes: int
) -> DataFrame:
    """Find roads whose upstream sensor alerted one window after the downstream sensor.

    A match is returned only if at least one of the two counts increased (``grew``).
    """
    counts = counts.select("sensor_id", "window_start", "alerts", "grew")
    upstream = counts.toDF("from_sensor", "window_start", "from_alerts", "from_grew")
    downstream = counts.toDF("to_sensor", "window_start", "to_alerts", "to_grew")
    downstream = downstream.withColumn(
        "window_start", F.col("window_start") + minutes(window_minutes)
    )
    matches = outgoing_roads.join(upstream).join(
        downstream, ["window_start", "to_sensor"]
    )
    return matches.filter(F.col("from_grew") | F.col("to_grew"))


def start_spillbacks(
    messages: DataFrame,
    links: DataFrame,
    table: Table,
    rules: Rules = DEFAULT_RULES,
    live: bool = False,
) -> StreamingQuery:
    """Write spillback warnings for queues that have spread upstream along a road.

    Alerts are pre-aggregated by sensor and window, so each road joins two counts instead of every
    pair of alerts at its endpoints. Counts for recent windows are kept in state. Alerts beyond the
    allowed lateness go to :func:`late_alerts_table`.
    """
    state_store = BatchStateStore(table, _WINDOW_COUNT_COLUMNS)
    outgoing_roads = RoadLookup(
        materialize(directed_pairs(links), "roads"), "from_sensor"
    )
    window_minutes = rules.window_minutes

    def write_batch(batch_df: DataFrame, batch_id: int) -> int:
        alerts, watermark = _route_late_alerts(batch_df, batch_id, table, rules)
        increments = alerts.select(
            "sensor_id",
            window_start("event_time", window_minutes),
            F.lit(1),
            F.lit(True),
        )
        counts = (
            state_store.before(batch_id)
            .filter(
                _not_before("window_start", watermark - minutes(2 * window_minutes))
            )
            .withColumn("grew", F.lit(False))
            .union(increments)
            .groupBy("sensor_id", "window_start")
            .agg(F.sum("alerts").alias("alerts"), F.bool_or("grew").alias("grew"))
        )
        spillbacks = match_spillbacks(
            state_store.save(counts, batch_id), outgoing_roads, window_minutes
        )
        return table.append_batch(spillbacks, batch_id)

    return start_stream(_extract_alerts(messages, rules), table, write_batch, live=live)


def stream_alert_incidents(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Group streamed alerts into incidents, one per continuous traffic jam at a junction."""
    table = output_table(spark, out, "incidents", INCIDENTS)
    start_incidents(stream_messages(spark, data_dir), table).awaitTermination()
    return current_incidents(table.read())


def stream_alert_cooldown(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return control room notifications, limited to one per junction every 15 minutes."""
    table = output_table(spark, out, "notifications", NOTIFICATIONS)
    start_notifications(stream_messages(spark, data_dir), table).awaitTermination()
    return sent_notifications(table.read())


def stream_intervention_trigger(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return police call-outs, raised on a junction's fifth alert of the day instead of nightly."""
    table = output_table(spark, out, "alert_tallies", DAILY_ALERT_COUNTS)
    start_call_outs(
        stream_messages(spark, data_dir, in_portions=True), table
    ).awaitTermination()
    return triggered_call_outs(table.read())


def stream_spillback_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return warnings for junctions that alerted one window after a downstream junction."""
    table = output_table(spark, out, "spillbacks", SPILLBACKS)
    messages = stream_messages(spark, data_dir)
    start_spillbacks(
        messages, read_input(spark, data_dir, "road_links"), table
    ).awaitTermination()
    return table.read().drop("window_date")
