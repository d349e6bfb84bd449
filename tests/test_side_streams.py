"""Tests for state kept across micro-batches by the streams that run alongside the live job."""

import pytest
from pyspark.errors import StreamingQueryException

from kerbflow.catalog import SIDE_STREAMS
from kerbflow.sources.tables import Table
from kerbflow.streaming import alerts, readings, windows
from kerbflow.streaming.archiving import compact
from tests.support.results import collect_sorted, delete_last_commit
from tests.support.rows import (
    DAY,
    FileStreamSource,
    at,
    make_dataframe,
    link,
    message,
    raw_message,
    reading,
    site,
)


def slow(time: str, sensor: str = "A", speed: float = 5.0) -> dict:
    return message(time, 150, speed, sensor)


class Run:
    """Runs a stream on each input batch, simulates a crash before the commit, and restarts it."""

    def __init__(
        self, spark, base_dir, start, layout, *lookups, feed="sensor_messages"
    ):
        self._feed = FileStreamSource(spark, base_dir, feed)
        self.table = Table(spark, f"{base_dir}/out", layout)
        self._start = lambda stream_df: start(
            stream_df, *lookups, self.table
        ).awaitTermination()

    def after(self, *rows: dict):
        self._start(self._feed.deliver(*rows))
        delete_last_commit(self.table)
        self._start(self._feed.deliver())
        return self.table.read()


@pytest.fixture
def data_batches_only(settings):
    """Disable no-data micro-batches so the last batch, which gets replayed, contains the data."""
    settings({"spark.sql.streaming.noDataMicroBatches.enabled": "false"})


def test_late_alerts_extend_and_merge_incidents(spark, tmp_path):
    run = Run(spark, tmp_path, alerts.start_incidents, alerts.INCIDENTS)
    output_df = run.after(slow("00:01"), slow("2025-03-17 23:45"), slow("00:02", "B"))
    assert alerts.current_incidents(output_df).count() == 3
    output_df = run.after(
        slow("2025-03-17 23:55", speed=2.5), slow("2025-03-17 23:52", "B")
    )
    assert collect_sorted(alerts.current_incidents(output_df)) == [
        ("A", at("2025-03-17 23:45"), at("00:01"), 3, 2.5, 150),
        ("B", at("2025-03-17 23:52"), at("00:02"), 2, 5.0, 150),
    ]


def test_notification_cooldown_persists_across_batch_without_alerts(spark, tmp_path):
    run = Run(spark, tmp_path, alerts.start_notifications, alerts.NOTIFICATIONS)
    run.after(slow("08:00"), slow("08:05"))
    run.after(message("08:06"))
    output_df = run.after(
        slow("07:59"), slow("08:14:59"), slow("08:15"), slow("08:20", "B")
    )
    assert collect_sorted(alerts.sent_notifications(output_df)) == [
        ("A", at("08:00"), 3),
        ("A", at("08:15"), 0),
        ("B", at("08:20"), 0),
    ]


def test_late_alert_counts_toward_preceding_notification(spark, tmp_path):
    run = Run(spark, tmp_path, alerts.start_notifications, alerts.NOTIFICATIONS)
    run.after(slow("08:00"), slow("08:15"), slow("09:00"))
    output_df = run.after(slow("08:14"), slow("08:30"))
    actual = collect_sorted(
        alerts.sent_notifications(output_df), "notified_at", "held_back"
    )
    assert actual == [
        (at("08:00"), 1),
        (at("08:15"), 0),
        (at("08:30"), 0),
        (at("09:00"), 0),
    ]


def test_alerts_older_than_batch_state_are_matched_to_stored_notifications(
    spark, tmp_path
):
    run = Run(spark, tmp_path, alerts.start_notifications, alerts.NOTIFICATIONS)
    sent_times = [
        "2025-03-10 12:00",
        "2025-03-14 23:55",
        *(f"0{hour}:00" for hour in range(1, 8)),
    ]
    run.after(*map(slow, sent_times))
    late_times = [
        "2025-03-14 23:50",
        "2025-03-15 00:05",
        "01:05",
        "02:40",
        "02:50",
        "07:01",
    ]
    output_df = run.after(*map(slow, late_times))
    suppressed_counts = dict.fromkeys(sent_times, 0) | dict.fromkeys(
        [*sent_times[:3], "02:40", "07:00"], 1
    )
    actual = collect_sorted(
        alerts.sent_notifications(output_df), "notified_at", "held_back"
    )
    assert actual == sorted(
        (at(time), count) for time, count in suppressed_counts.items()
    )


@pytest.mark.parametrize(
    ("name", "changed"),
    [
        ("incidents", 1),
        ("notifications", 1),
        ("alert_tallies", 1),
        ("spillbacks", 1),
        ("status", 1),
        ("districts", 3),
    ],
)
def test_single_message_writes_only_changed_rows_of_large_partition(
    spark, tmp_path, name, changed
):
    sensors = [f"S{i}" for i in range(300)]
    stream = SIDE_STREAMS[name]
    lookup_rows = {
        "sensor_sites": [site(sensor, district=sensor) for sensor in sensors],
        "road_links": [link(sensor, "HUB") for sensor in sensors],
    }
    lookup_dfs = [
        make_dataframe(spark, lookup, lookup_rows[lookup]) for lookup in stream.lookups
    ]
    run = Run(spark, tmp_path, stream.start, stream.layout, *lookup_dfs)
    stored_count = run.after(
        slow("07:58", "HUB"), *[slow("08:01", sensor) for sensor in sensors]
    ).count()
    assert run.after(slow("08:02", "S7")).count() == stored_count >= len(sensors)
    assert spark.read.parquet(run.table.path).count() == stored_count + changed
    if name != "status":
        assert compact(run.table, f"{tmp_path}/archive") == stored_count


def test_status_table_stays_bounded_and_retains_all_sensors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(readings, "_BATCHES_PER_BOARD", 2)
    run = Run(spark, tmp_path, readings.start_status, readings.JUNCTION_STATUS)
    for count, sensor in enumerate("ABCCCCC"):
        status_df = run.after(message(f"08:0{count}", count, sensor=sensor))
    assert collect_sorted(status_df, "sensor_id", "vehicle_count") == [
        ("A", 0),
        ("B", 1),
        ("C", 6),
    ]
    assert len(run.table.partitions()) == 4


def test_call_out_triggers_in_batch_with_fifth_alert(spark, tmp_path):
    run = Run(spark, tmp_path, alerts.start_call_outs, alerts.DAILY_ALERT_COUNTS)

    def get_call_outs_after(*times: str) -> list[tuple]:
        return collect_sorted(alerts.triggered_call_outs(run.after(*map(slow, times))))

    assert (
        get_call_outs_after("08:00", "08:00", "09:00", "10:00", "2025-03-19 00:00")
        == []
    )
    assert get_call_outs_after("11:00") == [(DAY, "A", at("08:00"), at("11:00"), 5)]
    assert get_call_outs_after("01:00") == [(DAY, "A", at("01:00"), at("10:00"), 6)]
    for later_time in ("2025-03-25 08:00", "2025-03-25 09:00"):
        get_call_outs_after(later_time)
    assert get_call_outs_after("02:00") == [(DAY, "A", at("01:00"), at("09:00"), 7)]


def test_spillbacks_match_regardless_of_arrival_order(spark, tmp_path):
    links_df = make_dataframe(
        spark, "road_links", [link("A", "B"), link("A", "B"), link("C", "B")]
    )
    run = Run(spark, tmp_path, alerts.start_spillbacks, alerts.SPILLBACKS, links_df)
    assert run.after(slow("00:01", "A")).count() == 0
    assert run.after(slow("2025-03-17 23:56", "B")).count() == 1
    output_df = run.after(slow("00:02", "A"), slow("00:03", "C"), slow("00:05", "C"))
    assert collect_sorted(output_df.drop("window_date")) == [
        ("A", "B", at("00:00"), 2, 1),
        ("C", "B", at("00:00"), 1, 1),
    ]


def test_drops_duplicates_across_batches(spark, tmp_path, data_batches_only):
    run = Run(
        spark, tmp_path, readings.start_deduplication, readings.DEDUPLICATED_READINGS
    )
    run.after(message("08:00", 1), message("08:00", 1), message("08:09", 2))
    output_df = run.after(message("08:00", 1), message("08:00", 3), message("08:09", 2))
    assert collect_sorted(output_df, "vehicle_count") == [(1,), (2,), (3,)]


def test_deduplication_state_is_evicted_after_watermark(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    table = Table(spark, f"{tmp_path}/out", readings.DEDUPLICATED_READINGS)
    messages = [message(time) for time in ("07:00", "07:58", "08:00", "08:10")]
    query = readings.start_deduplication(source.deliver(*messages), table)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    readings.start_deduplication(source.deliver(*messages), table).awaitTermination()
    assert table.read().count() == 4


def test_slowdowns_are_appended_per_batch(spark, tmp_path):
    history_df = make_dataframe(
        spark, "traffic_raw", [reading("08:00", speed=30), reading("08:30", speed=50)]
    )
    run = Run(spark, tmp_path, readings.start_slowdowns, readings.SLOWDOWNS, history_df)
    run.after(slow("08:10", speed=19.999), slow("08:11", speed=20), slow("09:00"))
    output_df = run.after(slow("2020-01-01 08:00"), slow("08:12", "B"))
    actual = collect_sorted(output_df, "batch_id", "avg_speed", "usual_speed")
    assert actual == [(0, 19.999, 40.0), (1, 5.0, 40.0)]


def test_late_message_does_not_overwrite_newer_status(spark, tmp_path):
    run = Run(spark, tmp_path, readings.start_status, readings.JUNCTION_STATUS)
    run.after(
        message("08:00", 1),
        message("07:59", 2, sensor="B"),
        message("08:00", 3, sensor="C"),
    )
    status_df = readings.build_status_board(
        run.after(message("07:00", 4), slow("09:00", "C"))
    )
    assert collect_sorted(
        status_df, "sensor_id", "vehicle_count", "congestion_level", "silent"
    ) == [
        ("A", 1, "MODERATE", False),
        ("B", 2, "MODERATE", True),
        ("C", 150, "CRITICAL", False),
    ]


def test_detects_heavy_senders_when_key_cardinality_exceeds_tracking_limit(
    spark, tmp_path
):
    run = Run(spark, tmp_path, readings.start_sender_counts, readings.SENDER_COUNTS)
    counts = {"HÜB": 3000, "EDGE": 100, "LIGHT": 49}
    for batch_id in range(2):
        keys = [f"S{batch_id}-{i}" for i in range(10_000 - sum(counts.values()))]
        keys += [key for key, count in counts.items() for _ in range(count)]
        output_df = run.after(*[raw_message(None, key) for key in [*keys, None]])
    actual = collect_sorted(readings.find_heavy_senders(output_df))
    assert [(key, total) for key, _, total in actual] == [
        ("EDGE", 20_000),
        ("HÜB", 20_000),
    ]
    assert all(abs(estimate - 2 * counts[key]) <= 100 for key, estimate, _ in actual)


def test_window_is_emitted_once_on_close(spark, tmp_path):
    run = Run(spark, tmp_path, windows.start_closed_windows, windows.CLOSED_WINDOWS)
    assert run.after(message("08:00", 10), message("08:14:59")).count() == 0
    run.after(message("08:01", 21), message("08:15"))
    output_df = run.after(message("08:02", 99))
    assert collect_sorted(output_df, "window_start", "avg_vehicle_count") == [
        (at("08:00"), 15.5)
    ]


def test_stale_window_version_is_ignored(spark, tmp_path):
    def make_version(row_id: int, start: str, processed_at: str | None) -> dict:
        timestamps = {
            "window_start": at(start),
            "processed_at": processed_at and at(processed_at),
        }
        return {
            "id": row_id,
            "sensor_id": "A",
            "junction_name": "Mill Gate",
            **timestamps,
        }

    layout = windows.CURRENT_WINDOWS
    run = Run(
        spark,
        tmp_path,
        windows.start_current_windows,
        layout,
        feed="congestion_windows",
    )
    run.after(
        make_version(1, "08:00", "08:03"),
        make_version(2, "08:05", None),
        make_version(3, "08:10", None),
    )
    output_df = run.after(
        make_version(4, "08:00", "08:02"), make_version(0, "08:05", "08:06")
    )
    assert collect_sorted(output_df, "id") == [(0,), (1,), (3,)]


def test_district_window_state_expires_ten_minutes_after_window_end(spark, tmp_path):
    sites_df = make_dataframe(spark, "sensor_sites", [site("A")])
    run = Run(
        spark,
        tmp_path,
        windows.start_district_windows,
        windows.DISTRICT_WINDOWS,
        sites_df,
    )
    run.after(message("08:01"), message("08:19:59", sensor="UNLISTED"))
    output_df = run.after(slow("08:02"))
    assert collect_sorted(
        output_df.filter("district = 'North'"), "window_end", "readings", "alerts"
    ) == [
        (at("08:05"), 1, 0),
        (at("08:10"), 2, 1),
        (at("08:15"), 2, 1),
    ]


def test_stateful_stream_recovers_from_crash_during_upsert(
    spark, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path)
    table = Table(spark, f"{tmp_path}/out", windows.DISTRICT_WINDOWS)
    sites_df = make_dataframe(spark, "sensor_sites", [site("A")])

    def process_batch(*rows: dict) -> None:
        windows.start_district_windows(
            source.deliver(*rows), sites_df, table
        ).awaitTermination()

    def simulate_crash(df):
        raise OSError("power cut")

    process_batch(message("08:01"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(table, "replace_partitions", simulate_crash)
        process_batch(message("08:02"))
    process_batch(message("08:03"))
    assert collect_sorted(table.read(), "readings") == [(3,), (3,), (3,)]


def test_previous_congestion_level_never_expires(spark, tmp_path):
    run = Run(spark, tmp_path, windows.start_level_changes, windows.LEVEL_CHANGES)
    run.after(slow("08:00"), message("09:00", sensor="B"))
    output_df = run.after(slow("15:00"), message("15:05", 0, 70), message("15:20"))
    changes_df = output_df.filter("sensor_id = 'A'")
    assert collect_sorted(
        changes_df, "window_start", "previous_level", "congestion_level"
    ) == [
        (at("08:00"), None, "CRITICAL"),
        (at("15:05"), "CRITICAL", "LOW"),
    ]
