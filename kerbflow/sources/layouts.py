"""Layouts of the main output tables.

Tables are partitioned by date, so a job reads or overwrites only the partitions it needs. Streaming
sinks are also partitioned by micro-batch ID, which makes replays idempotent.
"""

from dataclasses import replace

from kerbflow.sources.schemas import INPUT_SCHEMAS, LIVE_OUTPUT_SCHEMAS, WINDOW_COLUMNS
from kerbflow.sources.tables import Layout


def partitioned_by_date(
    schema: str, date_col: str, time_col: str, stamp: str | None = None
) -> Layout:
    """Build a layout for ``schema`` partitioned by ``date_col``, derived from ``time_col``."""
    derived = {date_col: f"to_date({time_col})"}
    return Layout(
        f"{schema}, {date_col} date", (date_col,), derived, stamp, gather=True
    )


def partitioned_by_batch(layout: Layout) -> Layout:
    """Add a ``batch_id`` partition column to ``layout``. Non-streaming writes default to -1."""
    return replace(
        layout,
        columns=f"{layout.columns}, batch_id bigint",
        partition_by=(*layout.partition_by, "batch_id"),
        derived={**layout.derived, "batch_id": "-1"},
    )


def change_log(layout: Layout, *key_columns: str) -> Layout:
    """Convert ``layout`` to a changelog layout, where each micro-batch appends only changed rows."""
    return replace(
        partitioned_by_batch(layout), key=(*layout.partition_by, *key_columns)
    )


def _with_optional_columns(layout: Layout, *columns: str) -> Layout:
    """Return ``layout`` with ``columns`` defaulting to null when missing from the input."""
    return replace(layout, derived={**layout.derived, **dict.fromkeys(columns, "null")})


READINGS = _with_optional_columns(
    partitioned_by_date(
        INPUT_SCHEMAS["traffic_raw"], "event_date", "event_time", stamp="ingest_time"
    ),
    "id",
)

QUARANTINE = partitioned_by_date(
    LIVE_OUTPUT_SCHEMAS["quarantine"],
    "arrival_date",
    "broker_time",
    stamp="quarantined_at",
)

WINDOWS = partitioned_by_date(
    f"{WINDOW_COLUMNS}, readings bigint, processed_at timestamp_ntz",
    "window_date",
    "window_start",
    stamp="processed_at",
)

WINDOW_VERSIONS = _with_optional_columns(
    replace(WINDOWS, columns=f"id bigint, {WINDOWS.columns}"), "readings"
)

ALERTS = _with_optional_columns(
    partitioned_by_date(
        LIVE_OUTPUT_SCHEMAS["critical_traffic"],
        "alert_date",
        "alert_time",
        stamp="created_at",
    ),
    "received_at",
)

REPORTS = _with_optional_columns(
    Layout(
        INPUT_SCHEMAS["nightly_report"],
        ("report_date",),
        stamp="generated_at",
        gather=True,
    ),
    "id",
)
