"""Tests for column expressions: congestion index, rounding, labels and timestamps."""

import math
from datetime import date
from fractions import Fraction

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from kerbflow.functions import labels, times
from kerbflow.functions.arithmetic import (
    divide_half_even,
    divide_half_up,
    from_cents,
    pack_id,
    quotient_sort_key,
    to_cents,
)
from kerbflow.functions.congestion import index_cents
from kerbflow.rules import Rules
from tests.support.results import collect_rows
from tests.support.rows import at, make_dataframe


def apply_column_function(spark, function, data_type: str, values) -> list:
    df = make_dataframe(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(function(F.col("value"))))]


def test_index_uses_custom_weights(spark):
    rules = Rules(free_speed=90, speed_weight=60, full_volume=70, volume_weight=40)
    index = index_cents(F.lit(4500), F.lit(10), rules=rules)
    assert spark.range(1).select(index).first()[0] == round(
        100 * (30 + Fraction(400, 70))
    )


@pytest.mark.parametrize(
    "change",
    [
        {"free_speed": 0},
        {"critical_speed": 0},
        {"high_index": 80},
        {"window_minutes": 7},
        {"intervention_alerts": 0},
        {"retention_days": -1},
    ],
)
def test_invalid_rules_are_rejected(change):
    with pytest.raises(ValueError):
        Rules(**change)


def test_division_rounding_matches_exact_fractions(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-40, 41)
        for denominator in (1, 2, 3, 4, 8)
    ]
    numerator = F.col("top")
    denominator = F.col("bottom")
    quarters = (numerator / 4).cast("decimal(36,16)")
    actual_df = make_dataframe(spark, "top bigint, bottom bigint", pairs).select(
        divide_half_even(numerator, denominator),
        divide_half_up(numerator, denominator),
        divide_half_up(quarters, denominator),
    )

    def round_half_up(value: Fraction) -> int:
        return int(math.copysign(math.floor(abs(value) + Fraction(1, 2)), value))

    quotients = [Fraction(*pair) for pair in pairs]
    assert collect_rows(actual_df) == [
        (round(q), round_half_up(q), round_half_up(q / 4)) for q in quotients
    ]


def test_quotients_are_ordered_beyond_double_precision(spark):
    divisor = 10**9

    def build_sort_key(offset: int):
        return quotient_sort_key(F.lit(divisor * divisor + offset), F.lit(divisor))

    assert (divisor * divisor + 1) / divisor == (divisor * divisor + 2) / divisor
    assert spark.range(1).select(build_sort_key(1) < build_sort_key(2)).first()[0]


def test_all_storable_speeds_round_trip_through_cents(spark):
    speeds_df = spark.range(-99_999, 100_001).select(
        "id", from_cents(F.col("id"), "decimal(5,2)")
    )
    mismatched_df = speeds_df.toDF("id", "speed").filter(
        ~to_cents(F.col("speed")).eqNullSafe(F.col("id"))
    )
    assert collect_rows(mismatched_df) == [(100_000, None)]


def test_iso_timestamps_are_parsed_strictly_and_normalized_to_utc(spark):
    valid_cases = {
        "2025-03-09T02:30:00": "2025-03-09 02:30",
        "2025-03-18T08:15:01.000001Z": "08:15:01.000001",
        "2025-03-18T08:15:01.5+00:00": "08:15:01.500",
        "2025-03-18T08:15:01.123456789Z": "08:15:01.123456",
        "2025-03-19T01:00:00+05:30": "19:30",
        "2025-03-18T08:15:00-0130": "09:45",
        "2025-03-18T08:15+02": "06:15",
        "2025-03-18T08:15": "08:15",
    }
    invalid_cases = [
        "2025-02-30T08:15:00",
        "2025-03-18T25:00:00",
        "2025-03-18",
        "2025",
        "now",
        "",
    ]
    invalid_cases += [
        " 2025-03-18T08:15:00",
        "2025-03-18T08:15:00\n",
        "2025-03-18T08:15:00 CET",
        None,
    ]
    actual = apply_column_function(
        spark, times.parse_iso_time, "string", [*valid_cases, *invalid_cases]
    )
    assert actual == [*map(at, valid_cases.values()), *[None] * len(invalid_cases)]


def test_iso_timestamps_are_formatted_with_zero_or_six_fractional_digits(spark):
    timestamps = [
        "2025-03-09T02:30:00",
        "2025-03-18T08:15:10.500000",
        "1969-12-31T23:59:59.000001",
    ]
    actual = apply_column_function(
        spark, times.format_iso_time, "timestamp_ntz", map(at, timestamps)
    )
    assert actual == [f"{timestamp}+00:00" for timestamp in timestamps]


@pytest.mark.parametrize(
    ("zone", "clock"),
    [
        ("UTC", "12:00"),
        ("+05:30", "17:30"),
        ("UTC-00:30", "11:30"),
        ("Europe/Paris", "13:00"),
    ],
)
def test_in_zone_accepts_offsets_and_region_ids(spark, zone, clock):
    local_times = apply_column_function(
        spark, lambda time: times.in_zone(time, zone), "timestamp_ntz", [at("12:00")]
    )
    assert local_times == [at(clock)]


def test_hour_labels_end_at_24_and_round_trip(spark):
    formatted = apply_column_function(spark, labels.hour_label, "int", [0, 9, 23])
    assert formatted == ["00:00 - 01:00", "09:00 - 10:00", "23:00 - 24:00"]
    assert apply_column_function(
        spark, labels.parse_hour_label, "string", [*formatted, "9:00"]
    ) == [0, 9, 23, None]


def test_report_file_date_requires_exact_file_name_format(spark):
    name = "traffic_report_2025-02-17.csv"
    invalid_names = [
        f"{name}.bak",
        f"{name}\n",
        f" {name}",
        name.upper(),
        name.replace("17", "30"),
    ]
    actual = apply_column_function(
        spark, labels.report_file_date, "string", [name, *invalid_names]
    )
    assert actual == [date(2025, 2, 17), *[None] * len(invalid_names)]


@pytest.mark.parametrize(("high", "low"), [(0, 4096), (0, -1), (2**51, 0)])
def test_pack_id_rejects_out_of_range_parts(spark, high, low):
    def pack(*parts: int) -> int:
        columns = [F.lit(part).cast("long") for part in parts]
        return spark.range(1).select(pack_id(*columns, 12)).first()[0]

    assert pack(2**51 - 1, 4095) == 2**63 - 1
    with pytest.raises(SparkRuntimeException, match="do not fit"):
        pack(high, low)
