"""Decodes, validates and encodes sensor messages, for both batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import from_cents, pack_id
from kerbflow.functions.congestion import index_cents, is_below_alert_speed
from kerbflow.functions.labels import alert_message
from kerbflow.functions.times import format_iso_time, parse_iso_time
from kerbflow.operators.payloads import possibly_slower_than, with_payload
from kerbflow.rules import DEFAULT_RULES, Rules
from kerbflow.sources.schemas import (
    INDEX_TYPE,
    JUNCTION_NAME_LENGTH,
    SENSOR_ID_LENGTH,
    SPEED_TYPE,
)

MESSAGE_KEY = ["msg_partition", "msg_offset"]
READING_FIELDS = [
    "sensor_id",
    "junction_name",
    "event_time",
    "vehicle_count",
    "avg_speed",
]

EXACT_SPEED_TYPE = "decimal(30,18)"

# A message's row id holds its topic partition in this many low bits, and its offset above them.
_PARTITION_BITS = 12


def _evaluate_once(
    df: DataFrame, passthrough_cols: list[str], **columns: Column
) -> DataFrame:
    """Select ``passthrough_cols`` and ``columns``, evaluating each of the latter once per row.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which
    would reparse the payload for every field tested. A generator blocks this predicate pushdown.
    """
    fields = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select(*passthrough_cols, F.inline(F.array(fields)))


def decode(messages: DataFrame) -> DataFrame:
    """Add the typed payload fields to ``messages``. Never fails on a malformed payload.

    A field that is missing or has the wrong type is null, and all are null unless ``is_object``.
    ``avg_speed`` is a double and ``exact_speed`` is the same value as a decimal.
    """
    payload = F.col("payload")
    return _evaluate_once(
        with_payload(messages),
        messages.columns,
        is_object=payload.isNotNull(),
        has_speed=payload["avg_speed"].isNotNull(),
        sensor_id=payload["sensor_id"],
        junction_name=payload["junction_name"],
        event_time=parse_iso_time(payload["timestamp"]),
        vehicle_count=payload["vehicle_count"],
        avg_speed=payload["avg_speed"],
        exact_speed=payload["avg_speed"].try_cast(EXACT_SPEED_TYPE),
    ).withColumn("avg_speed", F.col("avg_speed").try_cast("double"))


def exact_speed_cents() -> Column:
    """Return a decoded message's unrounded speed in hundredths, including the fractional part."""
    return (F.col("exact_speed") * 100).try_cast("decimal(26,16)")


def stored_speed() -> Column:
    """Return a decoded message's speed cast to the storage type, or null on overflow."""
    return F.col("exact_speed").try_cast(SPEED_TYPE)


def row_id() -> Column:
    """Return a deterministic row id built from the message's offset and partition.

    Like a serial key, it increases with each sensor's messages. A topic with more than 4096
    partitions or offsets beyond 2**51 is an error, since the ids would collide.
    """
    return pack_id(F.col("msg_offset"), F.col("msg_partition"), _PARTITION_BITS)


def validate(messages: DataFrame) -> DataFrame:
    """Decode ``messages`` and add their :func:`reject_reason`."""
    return decode(messages).withColumn("reject_reason", reject_reason())


def reject_reason() -> Column:
    """Return the first table constraint that a decoded message violates, or null if it is valid."""
    constraints = [
        (~F.col("is_object"), "payload is not a JSON object"),
        (F.isnull("sensor_id"), "sensor_id is missing or not a string"),
        (F.isnull("junction_name"), "junction_name is missing or not a string"),
        (
            F.isnull("event_time"),
            "timestamp is missing or not an ISO-8601 date and time",
        ),
        (F.isnull("vehicle_count"), "vehicle_count is missing or not a 32-bit integer"),
        (~F.col("has_speed"), "avg_speed is missing or not a number"),
        (F.char_length("sensor_id") > SENSOR_ID_LENGTH, "sensor_id is too long"),
        (
            F.char_length("junction_name") > JUNCTION_NAME_LENGTH,
            "junction_name is too long",
        ),
        (stored_speed().isNull(), "avg_speed is out of range"),
    ]
    return F.coalesce(
        *[F.when(is_violated, reason) for is_violated, reason in constraints]
    )


def select_storage_columns(validated_df: DataFrame) -> DataFrame:
    """Project validated messages to the columns needed by the readings and quarantine tables."""
    is_rejected = F.isnotnull("reject_reason")
    quarantine_cols = {
        name: F.when(is_rejected, F.col(name))
        for name in ("broker_time", "msg_key", "msg_value")
    }
    storage_df = validated_df.withColumns(
        {"id": row_id(), "avg_speed": stored_speed(), **quarantine_cols}
    )
    return storage_df.drop("is_object", "has_speed", "exact_speed")


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Return the messages that passed validation."""
    return validated_df.filter(F.isnull("reject_reason"))


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the messages that failed validation and should be quarantined."""
    return validated_df.filter(F.isnotnull("reject_reason"))


def valid_messages(messages: DataFrame) -> DataFrame:
    """Decode ``messages`` and return those that pass validation."""
    return filter_valid(validate(messages))


def slow_messages(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the decoded, valid messages whose unrounded speed triggers an alert."""
    candidates = valid_messages(
        messages.filter(possibly_slower_than(rules.critical_speed))
    )
    return candidates.filter(is_below_alert_speed(F.col("exact_speed"), rules))


def to_readings(valid_df: DataFrame) -> DataFrame:
    """Convert valid messages to the readings table schema."""
    return valid_df.withColumn("avg_speed", stored_speed()).select(*READING_FIELDS)


def to_alerts(
    slow_df: DataFrame, *extra_cols: Column | str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Convert slow readings with ``exact_speed`` to alerts, adding congestion index and message."""
    vehicle_count = F.col("vehicle_count")
    congestion_cents = index_cents(exact_speed_cents(), vehicle_count, rules=rules)
    alert_text = alert_message(
        F.col("junction_name"), F.col("exact_speed"), vehicle_count
    )
    return slow_df.select(
        *extra_cols,
        "sensor_id",
        "junction_name",
        F.col("event_time").alias("alert_time"),
        "vehicle_count",
        stored_speed().alias("avg_speed"),
        from_cents(congestion_cents, INDEX_TYPE).alias("congestion_index"),
        alert_text.alias("alert_message"),
    )


def encode(readings: DataFrame) -> DataFrame:
    """Serialize readings as sensor messages, adding ``msg_key``, ``timestamp_text`` and ``msg_value``."""
    payload = F.struct(
        "sensor_id",
        "junction_name",
        F.col("timestamp_text").alias("timestamp"),
        "vehicle_count",
        "avg_speed",
    )
    return readings.withColumns(
        {
            "msg_key": F.col("sensor_id"),
            "timestamp_text": format_iso_time(F.col("event_time")),
        }
    ).withColumn("msg_value", F.to_json(payload))
