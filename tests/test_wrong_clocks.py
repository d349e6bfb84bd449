"""Valid messages with out-of-range timestamps must not fail a job or make it drop later data."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbflow.catalog import SIDE_STREAMS
from kerbflow.plans.reports.nightly import ReportStore, restate_stale_reports
from kerbflow.sources.tables import Table
from kerbflow.streaming.alerts import (
    current_incidents,
    late_alerts_table,
    sent_notifications,
)
from tests.support.results import collect_sorted
from tests.support.rows import (
    FileStreamSource,
    at,
    make_dataframe,
    link,
    message,
    payload,
    raw_message,
    reading,
    site,
)

# In UTC, these synthetic timestamps fall in the years 0, 10000 and 2035.
OUT_OF_RANGE_TIMESTAMPS = (
    "0001-01-01T00:00:00+05:30",
    "9999-12-31T23:59:59-05:00",
    "2035-01-01T00:00:00Z",
)


def create_out_of_range_messages() -> list[dict]:
    payloads = (
        payload(speed=5) | {"timestamp": timestamp}
        for timestamp in OUT_OF_RANGE_TIMESTAMPS
    )
    return [raw_message(json.dumps(fields), arrival="08:01") for fields in payloads]


def test_side_streams_keep_processing_after_out_of_range_timestamps(spark, tmp_path):
    lookup_rows = {
        "sensor_sites": [site("A")],
        "road_links": [link("A", "B")],
        "traffic_raw": [reading("08:00")],
    }

    def run_stream(name: str) -> Table:
        stream = SIDE_STREAMS[name]
        source = FileStreamSource(spark, tmp_path / name)
        table = Table(spark, f"{tmp_path}/{name}/out", stream.layout)
        lookup_dfs = [
            make_dataframe(spark, lookup, lookup_rows[lookup])
            for lookup in stream.lookups
        ]
        first_alert = message("08:00", speed=5, sensor="B")
        last_alert = message("08:06", speed=5)
        for batch in (
            [first_alert],
            create_out_of_range_messages(),
            [last_alert, message("08:20", sensor="C")],
        ):
            stream.start(source.deliver(*batch), *lookup_dfs, table).awaitTermination()
        return table

    with ThreadPoolExecutor(6) as pool:
        tables = dict(zip(SIDE_STREAMS, pool.map(run_stream, SIDE_STREAMS)))

    expected_alerts = [("A", at("08:06")), ("B", at("08:00"))]
    incidents_df = current_incidents(tables["incidents"].read()).filter(
        "year(first_alert) = 2025"
    )
    assert collect_sorted(incidents_df, "sensor_id", "first_alert") == expected_alerts
    notifications_df = sent_notifications(tables["notifications"].read()).filter(
        "year(notified_at) = 2025"
    )
    assert (
        collect_sorted(notifications_df, "sensor_id", "notified_at") == expected_alerts
    )
    assert collect_sorted(
        tables["spillbacks"].read(), "from_sensor", "window_start"
    ) == [("A", at("08:05"))]
    assert tables["alert_tallies"].read().count() == 5
    for name in ("incidents", "spillbacks"):
        assert collect_sorted(
            late_alerts_table(tables[name]).read().selectExpr("year(event_time)")
        ) == [(0,)]

    for name in ("closed_windows", "level_changes"):
        closed_df = tables[name].read().filter("year(window_start) >= 2025")
        assert collect_sorted(closed_df, "sensor_id", "window_start") == [
            ("A", at("08:05")),
            expected_alerts[1],
        ]
    deduplicated_df = tables["first_copies"].read().filter("year(event_time) = 2025")
    assert collect_sorted(deduplicated_df, "sensor_id", "event_time") == [
        *expected_alerts,
        ("C", at("08:20")),
    ]
    north_df = (
        tables["districts"]
        .read()
        .filter("district = 'North' AND year(window_start) = 2025")
    )
    assert collect_sorted(north_df, "window_start") == [
        (at(time),) for time in ("07:55", "08:00", "08:05")
    ]
