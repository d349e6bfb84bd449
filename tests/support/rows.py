"""Builders for small test tables. All rows are synthetic."""

import itertools
import json
import re
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kerbflow.sources.inputs import stream_input
from kerbflow.sources.schemas import INPUT_SCHEMAS

DAY = date(2025, 3, 18)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(8,2)": pa.decimal128(8, 2),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_id_counter = itertools.count(1)


def at(time: str | datetime) -> datetime:
    """Convert ``time`` to a datetime, using ``DAY`` for time-only values such as ``08:15``."""
    if isinstance(time, datetime):
        return time
    return datetime.fromisoformat(time if "-" in time else f"{DAY} {time}")


def reading(time, count=50, speed=40, sensor="A", name="Mill Gate", **other) -> dict:
    """Build a ``traffic_raw`` row with an auto-incrementing id."""
    return {
        "id": next(_id_counter),
        "sensor_id": sensor,
        "junction_name": name,
        "event_time": at(time),
        "ingest_time": at(time),
        "vehicle_count": count,
        "avg_speed": Decimal(str(speed)),
        **other,
    }


def alert(time, sensor="A", **other) -> dict:
    """Build a ``critical_traffic`` row."""
    row = reading(time, 150, 5, sensor)
    return {**row, "alert_time": at(time), "created_at": at(time), **other}


def report_row(day=DAY, sensor="A", **other) -> dict:
    """Build a ``nightly_report`` row."""
    return {
        "id": next(_id_counter),
        "report_date": day,
        "sensor_id": sensor,
        "junction_name": "Mill Gate",
        "peak_hour": 8,
        "peak_vehicle_count": Decimal("64.62"),
        "peak_avg_speed": Decimal("37.40"),
        "total_vehicles_day": 9000,
        "alert_count_day": 2,
        "intervention_needed": False,
        **other,
    }


def link(from_sensor: str, to_sensor: str, length=1000, speed_limit=50) -> dict:
    """Build a ``road_links`` row."""
    fields = {
        "from_sensor": from_sensor,
        "to_sensor": to_sensor,
        "length_m": length,
        "speed_limit_kmh": speed_limit,
    }
    return {"link_id": next(_id_counter), **fields}


def site(sensor: str, district="North", post=False) -> dict:
    """Build a ``sensor_sites`` row."""
    return {
        "sensor_id": sensor,
        "junction_name": "Site",
        "district": district,
        "police_post": post,
    }


def raw_message(value: str | None, key="A", arrival="12:00") -> dict:
    """Build a ``sensor_messages`` row with an arbitrary payload."""
    envelope = {
        "msg_offset": next(_id_counter),
        "msg_partition": 0,
        "broker_time": at(arrival),
    }
    return {**envelope, "msg_key": key, "msg_value": value}


def payload(time="08:00", count=50, speed=40.0, sensor="A", name="Mill Gate") -> dict:
    """Build the payload of a sensor message."""
    return {
        "sensor_id": sensor,
        "junction_name": name,
        "timestamp": f"{at(time).isoformat()}+00:00",
        "vehicle_count": count,
        "avg_speed": speed,
    }


def message(time, count=50, speed=40.0, sensor="A", name="Mill Gate") -> dict:
    """Build a ``sensor_messages`` row whose broker time equals its event time."""
    return raw_message(
        json.dumps(payload(time, count, speed, sensor, name)), sensor, time
    )


def _to_arrow_table(schema_or_table: str, rows: Iterable[dict | tuple]) -> pa.Table:
    fields = re.findall(
        r"(\w+) (\w+(?:\(\d+,\d+\))?)",
        INPUT_SCHEMAS.get(schema_or_table, schema_or_table),
    )
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, schema_or_table: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from ``rows``, given a DDL schema or the name of an input table."""
    return spark.createDataFrame(
        _to_arrow_table(schema_or_table, rows),
        INPUT_SCHEMAS.get(schema_or_table, schema_or_table),
    )


def write_data_folder(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class FileStreamSource:
    """A streaming input table that appends one Parquet file per batch of rows."""

    def __init__(
        self, spark: SparkSession, data_dir: Path, name: str = "sensor_messages"
    ) -> None:
        self._spark = spark
        self._folder = data_dir
        self._name = name
        self._files = data_dir / f"{name}.parquet"
        self._files.mkdir(parents=True)

    def deliver(self, *rows: dict) -> DataFrame:
        """Append ``rows``, if any, and return the table as a streaming DataFrame."""
        if rows:
            staging_path = self._files / "_incomplete"
            pq.write_table(_to_arrow_table(self._name, rows), staging_path)
            staging_path.rename(self._files / f"{next(_id_counter):09}.parquet")
        return stream_input(self._spark, str(self._folder), self._name)
