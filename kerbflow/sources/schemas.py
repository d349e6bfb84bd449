"""Explicit schemas for sensor messages and input tables. Schema inference is never used."""

from pyspark.sql.types import StructType

# Column lengths and decimal types of the stored tables.
SENSOR_ID_LENGTH = 20
JUNCTION_NAME_LENGTH = 50
SPEED_TYPE = "decimal(5,2)"
INDEX_TYPE = "decimal(5,2)"
MEAN_COUNT_TYPE = "decimal(8,2)"

# Sensor JSON payload. Parsing avg_speed as a variant preserves its JSON type and precision.
PAYLOAD_SCHEMA = "sensor_id string, junction_name string, timestamp string, vehicle_count int, avg_speed variant"

JUNCTION_COLUMNS = "sensor_id string, junction_name string"

WINDOW_COLUMNS = (
    f"{JUNCTION_COLUMNS}, window_start timestamp_ntz, window_end timestamp_ntz, "
    f"avg_vehicle_count {MEAN_COUNT_TYPE}, avg_speed {SPEED_TYPE}, congestion_index {INDEX_TYPE}, "
    "congestion_level string"
)

REPORT_COLUMNS = (
    f"report_date date, {JUNCTION_COLUMNS}, peak_hour int, peak_vehicle_count {MEAN_COUNT_TYPE}, "
    f"peak_avg_speed {SPEED_TYPE}, total_vehicles_day bigint, alert_count_day int, "
    "intervention_needed boolean"
)

INPUT_SCHEMAS = {
    "sensor_messages": (
        "msg_offset bigint, msg_partition int, broker_time timestamp_ntz, msg_key string, "
        "msg_value string"
    ),
    "traffic_raw": (
        f"id bigint, {JUNCTION_COLUMNS}, event_time timestamp_ntz, ingest_time timestamp_ntz, "
        f"vehicle_count int, avg_speed {SPEED_TYPE}"
    ),
    "critical_traffic": (
        f"id bigint, {JUNCTION_COLUMNS}, alert_time timestamp_ntz, vehicle_count int, avg_speed {SPEED_TYPE}, "
        "created_at timestamp_ntz"
    ),
    "congestion_windows": f"id bigint, {WINDOW_COLUMNS}, processed_at timestamp_ntz",
    "nightly_report": f"id bigint, {REPORT_COLUMNS}, generated_at timestamp_ntz",
    "report_lines": "file_name string, line_no bigint, line_text string",
    "sensor_sites": f"{JUNCTION_COLUMNS}, district string, police_post boolean",
    "road_links": (
        "link_id bigint, from_sensor string, to_sensor string, length_m int, speed_limit_kmh int"
    ),
}

# Tables where the streaming job writes more columns than the queries need as input.
LIVE_OUTPUT_SCHEMAS = {
    "critical_traffic": (
        f"{INPUT_SCHEMAS['critical_traffic']}, congestion_index {INDEX_TYPE}, alert_message string, "
        "received_at timestamp_ntz"
    ),
    "quarantine": (
        f"{INPUT_SCHEMAS['sensor_messages']}, reject_reason string, quarantined_at timestamp_ntz"
    ),
}


def column_names(schema: str) -> list[str]:
    """Return the column names from a DDL schema string (``name type, name type``)."""
    return StructType.fromDDL(schema).names
