"""Extracts the five fields from a message's JSON payload, tolerating malformed input.

Parsing is the largest cost of every job on the topic. Payloads in the standard sensor format
therefore take a fast path that splits on delimiters, and only the rest fall back to the JSON
parser. Both paths produce the same fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.sources.schemas import PAYLOAD_SCHEMA

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Listed individually, because Java regex is slow to match a character class that mixes in a range.
_CONTROL_CHARS = "".join(rf"\x{code:02x}" for code in range(32))

# Fast-path format: exactly the five fields, in order, without escapes, signs or exponents.
_STRING_PATTERN = rf'"[^"\\{_CONTROL_CHARS}]*+"'
_INTEGER_PATTERN = r"(?:0|[1-9][0-9]{0,8}+)"
_TRAILING_SPEED_PATTERN = (
    rf' ?"avg_speed": ?({_INTEGER_PATTERN})(?:\.[0-9]{{1,18}}+)?\}}\z'
)
_FAST_PATH_PATTERN = (
    rf'^\{{"sensor_id": ?{_STRING_PATTERN}, ?"junction_name": ?{_STRING_PATTERN}, ?"timestamp": ?{_STRING_PATTERN},'
    rf' ?"vehicle_count": ?{_INTEGER_PATTERN},{_TRAILING_SPEED_PATTERN}'
)


def _extract_fast_path_fields(text: Column) -> Column:
    """Extract the fields of a payload in the fast-path format."""

    def extract_quoted(position: int) -> Column:
        return F.substring_index(F.substring_index(text, '"', 2 * position), '"', -1)

    def extract_after_colon(position_from_end: int, delimiter: str) -> Column:
        return F.substring_index(
            F.substring_index(text, ":", -position_from_end), delimiter, 1
        )

    return F.struct(
        extract_quoted(2).alias("sensor_id"),
        extract_quoted(4).alias("junction_name"),
        extract_quoted(6).alias("timestamp"),
        extract_after_colon(2, ",").try_cast("int").alias("vehicle_count"),
        extract_after_colon(1, "}").alias("avg_speed"),
    )


def _variant_type(value: Column) -> Column:
    return F.substring_index(F.schema_of_variant(value), "(", 1)


def _extract_variant_fields(parsed: Column, text: Column) -> Column:
    """Extract the fields of a payload that went through the JSON parser."""

    def extract_string_field(name: str) -> Column:
        # A string field accepts any JSON value, so ambiguous values get their JSON type checked.
        # The value itself cannot come from the variant, which decodes it in the JVM's own charset.
        is_ambiguous = parsed[name].rlike(r'^(?:[\[{"0-9-]|true\z|false\z)')
        json_type = _variant_type(F.from_json(text, f"{name} variant")[name])
        return F.when(~is_ambiguous | (json_type == "STRING"), parsed[name]).alias(name)

    speed = parsed["avg_speed"]
    is_number = _variant_type(speed).isin("DECIMAL", "BIGINT", "DOUBLE")
    return F.struct(
        extract_string_field("sensor_id"),
        extract_string_field("junction_name"),
        parsed["timestamp"].alias("timestamp"),
        parsed["vehicle_count"].alias("vehicle_count"),
        F.when(is_number, speed.cast("string")).alias("avg_speed"),
    )


def with_payload(messages: DataFrame) -> DataFrame:
    """Add ``payload``: the five fields of ``msg_value``, or null if it is not a JSON object.

    A field that is missing or has the wrong JSON type is null. The speed stays a string to avoid
    losing precision.
    """
    text = F.col("msg_value")
    is_fast_path = F.col("is_usual")
    # from_json ignores trailing content and keeps parsing after a malformed string. Only text that
    # is exactly one JSON value parses both when wrapped in an object and as a one-element array.
    wrapped_json = F.concat(F.lit('{"value":'), text, F.lit("}"))
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    parsed = F.from_json(
        wrapped_json, f"value struct<{PAYLOAD_SCHEMA}>", _STRICT_JSON_OPTIONS
    )["value"]
    payload = F.when(is_fast_path, _extract_fast_path_fields(text)).when(
        F.isnotnull("parsed"), _extract_variant_fields(F.col("parsed"), text)
    )
    return (
        messages.withColumn("is_usual", text.rlike(_FAST_PATH_PATTERN))
        .withColumn("parsed", F.when(~is_fast_path & is_single_value, parsed))
        .select(*messages.columns, payload.alias("payload"))
    )


def quoted_count() -> Column:
    """Return the ``vehicle_count`` of ``msg_value`` if it is a digit string that fits 32 bits."""
    count = F.from_json("msg_value", "vehicle_count variant")["vehicle_count"]
    digits = F.when(_variant_type(count) == "STRING", count.cast("string"))
    return F.when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("int"))


def possibly_slower_than(speed: int) -> Column:
    """Return a cheap ``msg_value`` pre-filter that keeps every message below a positive ``speed``.

    It drops a payload only if it clearly ends with a speed at or above the threshold, which lets
    the alert jobs skip decoding most messages.
    """
    last_field = F.substring_index("msg_value", ",", -1)
    integer_part = F.regexp_extract(last_field, f"^{_TRAILING_SPEED_PATTERN}", 1)
    return F.concat(F.lit("0"), integer_part).cast("int") < speed
