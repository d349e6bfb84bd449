"""Tests for message decoding, validation and encoding. The malformed payloads are synthetic."""

import json
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from kerbflow.operators import messages as codec
from kerbflow.rules import Rules
from kerbflow.sources.kafka import KafkaTopic, from_records, to_records
from tests.support.results import collect_sorted, collect_rows
from tests.support.rows import at, make_dataframe, message, payload, raw_message

VALID_PAYLOAD = json.dumps(payload(speed=12.5))


def create_messages_df(spark, payloads):
    return make_dataframe(spark, "sensor_messages", map(raw_message, payloads))


def generate_mutated_payloads(count: int) -> list[str]:
    """Fuzz the valid payload by replacing, inserting or deleting up to two characters."""
    rng, payloads = Random(11), []
    for _ in range(count):
        text = rng.choice(
            [VALID_PAYLOAD, VALID_PAYLOAD.replace(": ", ":").replace(", ", ",")]
        )
        for _ in range(rng.randint(1, 2)):
            position = rng.choice(
                [rng.randrange(len(text)), len(text) - rng.randrange(9)]
            )
            replacement = rng.choice(["", *'019.-+e"\\,:{}[] \t\n\x00é'])
            text = text[:position] + replacement + text[position + rng.randrange(2) :]
        payloads.append(text)
    return payloads


def decode_with_python(text: str) -> tuple:
    try:
        fields = json.loads(text)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return False, None, None, None, None

    def get_typed_field(name: str, *types: type):
        return fields.get(name) if type(fields.get(name)) in types else None

    string_fields = get_typed_field("sensor_id", str), get_typed_field(
        "junction_name", str
    )
    return (
        True,
        *string_fields,
        get_typed_field("vehicle_count", int),
        get_typed_field("avg_speed", int, float),
    )


def test_decode_matches_strict_json_parser_on_mutated_payloads(spark):
    payloads = generate_mutated_payloads(8000)
    fields = ["is_object", "sensor_id", "junction_name", "vehicle_count", "avg_speed"]
    actual = collect_rows(
        codec.decode(create_messages_df(spark, payloads)).select(*fields)
    )
    assert [
        (text, row)
        for text, row in zip(payloads, actual)
        if row != decode_with_python(text)
    ] == []


@pytest.mark.parametrize("critical_speed", [10, 13])
def test_speed_prefilter_drops_no_alerts(spark, critical_speed):
    slow_payload = json.dumps(payload(speed=3.5))
    suffixes = [
        ', "unit": {"a": 1, "avg_speed": 50}}',
        ', "x\\"avg_speed": 50}',
        ', "lanes": 50}',
    ]
    edge_cases = [slow_payload[:-1] + suffix for suffix in suffixes]
    edge_cases += [
        VALID_PAYLOAD.replace("12.5", speed)
        for speed in ("50e-1", "-50.0", "9." + "9" * 17)
    ]
    messages_df = create_messages_df(
        spark, [*edge_cases, *generate_mutated_payloads(3000)]
    )
    expected_df = codec.valid_messages(messages_df).filter(
        F.col("exact_speed") < critical_speed
    )
    actual = collect_sorted(
        codec.slow_messages(messages_df, Rules(critical_speed=critical_speed)),
        "msg_value",
    )
    assert actual == collect_sorted(expected_df, "msg_value")
    assert set(edge_cases) < {text for (text,) in actual}


def test_validate_sets_reject_reason_for_each_constraint_violation(spark):
    def build_payload(**overrides) -> str:
        return json.dumps({**payload(), **overrides}, ensure_ascii=False)

    expected_reasons = {
        VALID_PAYLOAD: None,
        f" \n{VALID_PAYLOAD}\n": None,
        build_payload(
            sensor_id="", junction_name="", vehicle_count=-1, avg_speed=-999.994
        ): None,
        build_payload(
            sensor_id="\U0001f6a6" * 20, junction_name="n" * 50, note="x" * 70_000
        ): None,
        build_payload(vehicle_count=2**31 - 1, avg_speed=5): None,
        None: "payload is not a JSON object",
        VALID_PAYLOAD + "}": "payload is not a JSON object",
        VALID_PAYLOAD + "]": "payload is not a JSON object",
        VALID_PAYLOAD + ',"more":1': "payload is not a JSON object",
        f"[{VALID_PAYLOAD}]": "payload is not a JSON object",
        f"{VALID_PAYLOAD},null] and more": "payload is not a JSON object",
        VALID_PAYLOAD.replace('"', "'"): "payload is not a JSON object",
        build_payload(avg_speed=float("nan")): "payload is not a JSON object",
        VALID_PAYLOAD.replace(
            "sensor_id", "Sensor_Id"
        ): "sensor_id is missing or not a string",
        build_payload(sensor_id=17): "sensor_id is missing or not a string",
        build_payload(sensor_id=True): "sensor_id is missing or not a string",
        VALID_PAYLOAD.replace('"A"', "1e999"): "sensor_id is missing or not a string",
        build_payload(junction_name=["x"]): "junction_name is missing or not a string",
        build_payload(
            timestamp=1742284800
        ): "timestamp is missing or not an ISO-8601 date and time",
        build_payload(
            vehicle_count=2**31
        ): "vehicle_count is missing or not a 32-bit integer",
        build_payload(
            vehicle_count=7.0
        ): "vehicle_count is missing or not a 32-bit integer",
        build_payload(
            vehicle_count={"cars": 7}
        ): "vehicle_count is missing or not a 32-bit integer",
        build_payload(avg_speed="NaN"): "avg_speed is missing or not a number",
        build_payload(sensor_id="s" * 20 + " "): "sensor_id is too long",
        build_payload(junction_name="n" * 51): "junction_name is too long",
        build_payload(avg_speed=999.995): "avg_speed is out of range",
        build_payload(avg_speed=1e300): "avg_speed is out of range",
    }
    validated_df = codec.validate(create_messages_df(spark, expected_reasons))
    assert (
        dict(collect_rows(validated_df.select("msg_value", "reject_reason")))
        == expected_reasons
    )


@pytest.mark.parametrize("escaped", [True, False])
def test_decode_preserves_unicode_with_ascii_jvm_encoding(spark, escaped):
    assert spark._jvm.java.lang.System.getProperty("file.encoding") == "US-ASCII"
    names = ["Café 交差 \U0001f6a6", "7 Øst", "true", '"é"', "[é]"]
    payloads = [
        json.dumps(payload(sensor=name, name=name), ensure_ascii=escaped)
        for name in names
    ]
    decoded_df = codec.decode(create_messages_df(spark, payloads)).select(
        "sensor_id", "junction_name"
    )
    assert collect_rows(decoded_df) == [(name, name) for name in names]


def test_alerts_round_speed_in_column_but_not_in_message(spark):
    rows = [
        message("08:00", 150, speed)
        for speed in (5, 7.25, 9.996, 0.00001, -0.005, 10.0)
    ]
    alerts_df = codec.to_alerts(
        codec.slow_messages(make_dataframe(spark, "sensor_messages", rows))
    )
    template = "CRITICAL CONGESTION at Mill Gate: speed={} km/h, vehicles=150"
    assert collect_rows(
        alerts_df.select("avg_speed", "congestion_index", "alert_message")
    ) == [
        (Decimal("5.00"), Decimal("87.50"), template.format("5.0")),
        (Decimal("7.25"), Decimal("85.25"), template.format("7.25")),
        (Decimal("10.00"), Decimal("82.50"), template.format("9.996")),
        (Decimal("0.00"), Decimal("92.50"), template.format("0.00001")),
        (Decimal("-0.01"), Decimal("92.51"), template.format("-0.005")),
    ]


def test_kafka_records_encode_messages_as_utf_8(spark):
    sent_df = make_dataframe(
        spark, "sensor_messages", [raw_message("交差", "é"), raw_message(None, None)]
    )
    invalid_utf8_df = spark.range(1).select(
        F.lit(b"\xff").alias("key"), F.lit(b"{\xff").alias("value")
    )
    arrival_time = F.timestamp_seconds(F.lit(0))
    metadata = {"offset": F.lit(7), "partition": F.lit(1), "timestamp": arrival_time}
    received_df = from_records(
        to_records(sent_df).union(invalid_utf8_df).withColumns(metadata)
    )
    assert collect_rows(received_df) == [
        (7, 1, at("1970-01-01 00:00"), key, value)
        for key, value in [("é", "交差"), (None, None), ("�", "{�")]
    ]


def test_kafka_defaults_can_be_overridden():
    topic = KafkaTopic("broker:9092", options={"startingOffsets": "earliest"})
    assert topic.read_options()["startingOffsets"] == "earliest"
    assert (
        topic.read_options()["subscribe"]
        == topic.write_options()["topic"]
        == "traffic-raw"
    )
    assert KafkaTopic("broker:9092").read_options()["startingOffsets"] == "latest"
