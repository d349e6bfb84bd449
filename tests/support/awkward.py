"""A small traffic dataset covering the boundary values, ties and limits that the schemas allow.

All data is synthetic, and the malformed payloads and CSV lines are intentional.
"""

import csv
import io
import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support.rows import (
    at,
    link,
    message,
    payload,
    raw_message,
    reading,
    report_row,
    site,
)

SENSORS = ["HUB"] * 4 + ["A", "a", "A ", "B", "C", "", "17", "Ａ", "\U0001f6a6"]
NAMES = [
    "Mill Gate",
    "MILL GATE",
    'Old "Mill", East',
    " Café 交差 ",
    "",
    "null",
    "a\\b\r\nc\n#",
]
COUNTS = [0, 1, 10, 64, 65, 100, 150, 200, 201]
RARE_COUNTS = [-1, 1000, 1001, 65535, 2**31 - 1, -(2**31)]
SPEEDS = [
    "0",
    "2.5",
    "5",
    "5.01",
    "9.99",
    "10",
    "20",
    "24.99",
    "25",
    "45",
    "70",
    "70.01",
]
RARE_SPEEDS = ["-1", "200", "200.01", "999.99", "-999.99"]
DAYS = [date(2025, 3, day) for day in (2, 9, 10, 11, 12, 15, 16, 17, 18)]
OUTLIER_TIMESTAMPS = [
    "1969-12-31 23:59:59.999999",
    "1970-01-01 00:00",
    "2000-01-01 00:03",
]


def _random_timestamp(rng: Random, days: list[date]) -> datetime:
    """Return a random timestamp on a minute boundary, or sometimes a microsecond before or after."""
    hour = rng.choice([0, 2, 17, 17, 23])
    minute = rng.choice([rng.randrange(0, 60, 5), rng.randrange(60)])
    offset = timedelta(
        hours=hour, minutes=minute, microseconds=rng.choice([-1, 0, 0, 0, 1])
    )
    return at(f"{rng.choice(days)} 00:00") + offset


def _random_value(rng: Random, common_values: list, rare_values: list) -> object:
    return rng.choice(rare_values if rng.random() < 0.03 else common_values)


def _random_write_time(rng: Random, event_time: datetime) -> datetime | None:
    delay = rng.choice([None, -90, 1, 1, 2, 5, 600, 601, 90_000])
    return None if delay is None else event_time + timedelta(seconds=delay)


def _readings(rng: Random) -> list[dict]:
    event_times = [_random_timestamp(rng, DAYS) for _ in range(4000)] + [
        at(ts) for ts in OUTLIER_TIMESTAMPS
    ]
    random_readings = [
        reading(
            event_time,
            _random_value(rng, COUNTS, RARE_COUNTS),
            _random_value(rng, SPEEDS, RARE_SPEEDS),
            rng.choice(SENSORS),
            _random_value(rng, NAMES[:1], NAMES),
            ingest_time=_random_write_time(rng, event_time),
        )
        for event_time in event_times
    ]
    frozen_readings = [
        reading(
            at("2025-03-13 23:10") + timedelta(minutes=7 * step), 33, "33.33", sensor
        )
        for sensor, run_length in {"A": 9, "B": 10, "HUB": 40, "ICE": 25}.items()
        for step in range(run_length)
    ]
    hourly_readings = [
        reading(
            f"2025-03-12 {hour:02}:30",
            90 if hour == peak_hour else 9,
            30 + hour,
            f"DAY-{index}",
        )
        for index, peak_hour in enumerate([0, 7, 7, 8, 12, 17, 18, 23])
        for hour in range(24)
    ]
    rows = random_readings + frozen_readings + hourly_readings
    rows += [dict(row) for row in rng.choices(rows, k=300)]
    return [
        {**row, "id": row_id}
        for row, row_id in zip(rows, rng.sample(range(9999), 9999))
    ]


def _generate_alerts(rng: Random, readings: list[dict]) -> list[dict]:
    low_speed_readings = [row for row in readings if row["avg_speed"] <= 10]
    return [
        {
            **row,
            "id": row_id,
            "alert_time": row["event_time"],
            "created_at": row["ingest_time"],
        }
        for row_id, row in enumerate(
            rng.choices(low_speed_readings, k=len(low_speed_readings))
        )
    ]


def _generate_payload(rng: Random, event_time: datetime, sensor: str) -> str:
    speeds = [*map(float, SPEEDS), 5, 9.995, 9.996, 19.995, 44.994]
    fields = payload(
        event_time,
        _random_value(rng, COUNTS, [*RARE_COUNTS, 2**31, 41.5, "63", None, True]),
        _random_value(
            rng, speeds, [-0.005, -999.994, 999.994, 999.995, 1e-05, "5.5", None, [5]]
        ),
        _random_value(rng, [sensor], ["s" * 20, "s" * 21, "\U0001f6a6" * 20, 17, None]),
        _random_value(
            rng, NAMES[:1], [*NAMES, "n" * 50, "n" * 51, {"name": "x"}, False]
        ),
    )
    local_time = (event_time + timedelta(hours=5, minutes=30)).isoformat()
    timestamps = [
        fields["timestamp"],
        event_time.isoformat(),
        f"{event_time.isoformat()}Z",
        f"{local_time}+05:30",
    ]
    fields["timestamp"] = _random_value(
        rng, timestamps, ["2025-02-30T08:00:00", "2025", "soon", 1742284800]
    )
    text = rng.choice(
        [
            json.dumps(fields),
            json.dumps(fields, ensure_ascii=False, separators=(",", ":")),
            json.dumps(
                {**fields, "unit": {"lanes": 2, "avg_speed": 99}}, sort_keys=True
            ),
        ]
    )
    return _random_value(
        rng, [text], [None, "", "null", "{}", text[:-9], f"[{text}]", text + text]
    )


def _generate_messages(rng: Random) -> list[dict]:
    rows = [
        {**message(ts, speed=5.0), "broker_time": at("09:00")}
        for ts in OUTLIER_TIMESTAMPS
    ]
    for _ in range(2500):
        event_time = _random_timestamp(rng, [DAYS[1], *DAYS[-2:]])
        sensor = rng.choice(SENSORS)
        arrival_time = event_time + timedelta(
            seconds=rng.choice([0, 1, 1, 30, 400, 960, 5000])
        )
        key = _random_value(rng, [sensor], [None])
        rows.append(
            raw_message(_generate_payload(rng, event_time, sensor), key, arrival_time)
        )
    offsets = [0, 2**18 - 300, 2**40]
    for row in rows:
        partition = rng.randrange(len(offsets))
        offsets[partition] += _random_value(rng, [1], [2, 3, 2**19])
        row.update(msg_partition=partition, msg_offset=offsets[partition])
    return rows


def _generate_window_versions(rng: Random) -> list[dict]:
    starts = [at("23:45") + timedelta(minutes=5 * rng.randrange(6)) for _ in range(300)]
    return [
        {
            **reading(start, sensor=rng.choice(SENSORS), name=rng.choice(NAMES[:2])),
            "window_start": start,
            "window_end": start + timedelta(minutes=5),
            "avg_vehicle_count": Decimal(rng.choice(COUNTS)),
            "congestion_index": Decimal(rng.randrange(100)),
            "congestion_level": rng.choice(["LOW", "HIGH"]),
            "processed_at": _random_write_time(rng, start),
        }
        for start in starts
    ]


def _generate_reports(rng: Random) -> list[dict]:
    days = [date(2025, 1, 8) + timedelta(days=step) for step in range(24)] + DAYS[-4:]
    return [
        report_row(
            day,
            rng.choice(SENSORS),
            junction_name=rng.choice(NAMES),
            peak_hour=rng.choice([0, 8, 23]),
            alert_count_day=rng.randrange(12),
            intervention_needed=rng.random() < 0.7,
            generated_at=rng.choice([None, at(f"{day} 12:00"), at("2026-01-01 00:00")]),
        )
        for day in rng.choices(days, k=500)
    ]


def _generate_report_lines(rng: Random, reports: list[dict]) -> list[dict]:
    edge_case_dates = [
        "2025-02-16",
        "2025-02-17",
        "2025-02-30",
        "2025-2-9",
        "2030-01-01",
        "latest",
    ]
    edge_case_files = [f"traffic_report_{day}.csv" for day in edge_case_dates]
    edge_case_files += [
        "Traffic_Report_2025-01-09.csv",
        "traffic_report_2025-01-09.csv.bak",
        "a/b=c",
    ]
    edge_case_values = [
        "",
        "n/a",
        "1.234",
        "31,5",
        "1e2",
        " 7",
        "1200.5",
        "3000000000",
        "yes",
        "2025-02-30",
    ]
    lines = []
    for row in reports:
        hour = row["peak_hour"]
        flag = "YES" if row["intervention_needed"] else "NO"
        fields = [row["report_date"], row["sensor_id"], rng.choice(NAMES[:4])]
        fields += [f"{hour:02}:00 - {hour + 1:02}:00", "64.62", "37.4", 9000]
        fields += [row["alert_count_day"], flag, rng.choice(["", "Watch, no more"])]
        if rng.random() < 0.3:
            fields[rng.randrange(9)] = rng.choice(edge_case_values)
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        text = buffer.getvalue()
        malformed_lines = [
            None,
            "",
            "report_date,sensor_id",
            text[:30],
            f"{text},more",
            f'"{text}',
        ]
        lines.append(
            (
                f"traffic_report_{row['report_date']}.csv",
                _random_value(rng, [text], malformed_lines),
            )
        )
    lines += [
        (file_name, text)
        for file_name in edge_case_files
        for _, text in rng.sample(lines, 3)
    ]
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, (file_name, text) in enumerate(lines)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = Random(seed)
    readings = _readings(rng)
    reports = _generate_reports(rng)
    endpoints = [*SENSORS, "UNHEARD", "ICE"]
    lengths = [None, 0, -5, 120, 400, 400, 9000]
    speed_limits = [None, 0, 30, 50, 50]
    return {
        "traffic_raw": readings,
        "critical_traffic": _generate_alerts(rng, readings),
        "sensor_messages": _generate_messages(rng),
        "congestion_windows": _generate_window_versions(rng),
        "nightly_report": reports,
        "report_lines": _generate_report_lines(rng, reports),
        "sensor_sites": [
            *[site(sensor) for sensor in ("A", "17", "Ａ", "\U0001f6a6", "UNHEARD")],
            site("HUB", "UNKNOWN", post=None),
            site("B", None, post=True),
            site("", "north"),
            site("CUT OFF", "South"),
        ],
        "road_links": [
            link(
                *rng.choices(endpoints, k=2),
                rng.choice(lengths),
                rng.choice(speed_limits),
            )
            for _ in range(45)
        ],
    }
