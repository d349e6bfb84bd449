"""Column expressions for the congestion index, congestion levels and alert rule."""

from fractions import Fraction
from math import lcm

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import divide_half_up
from kerbflow.rules import DEFAULT_RULES, PLAUSIBLE_SPEED, PLAUSIBLE_VEHICLES, Rules

# Congestion levels in ascending order of severity.
LEVELS = ("LOW", "MODERATE", "HIGH", "CRITICAL")


def _multiply(value: Column, factor: Fraction) -> Column:
    # Multiplying a high-precision decimal reduces its scale, even when the factor is 1.
    return value if factor == 1 else value * int(factor)


def index_cents(
    speed_cents: Column,
    vehicles: Column,
    reading_count: Column | int = 1,
    rules: Rules = DEFAULT_RULES,
) -> Column:
    """Compute the congestion index in integer hundredths, rounded exactly, half away from zero.

    ``speed_cents`` and ``vehicles`` are sums over ``reading_count`` readings. A null speed
    contributes nothing to the index; a null vehicle count contributes the full volume weight.
    """
    reading_count = F.lit(reading_count)
    speed_factor = Fraction(rules.speed_weight, rules.free_speed)
    volume_factor = Fraction(100 * rules.volume_weight, rules.full_volume)
    scale = lcm(speed_factor.denominator, volume_factor.denominator)
    shortfall = F.greatest(
        F.lit(0), reading_count * (100 * rules.free_speed) - speed_cents
    )
    volume = F.least(reading_count * rules.full_volume, vehicles.cast("bigint"))
    total = _multiply(shortfall, speed_factor * scale) + _multiply(
        volume, volume_factor * scale
    )
    return divide_half_up(total, reading_count * scale)


def unrounded_index(
    speed: Column, vehicles: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Compute the floating-point congestion index from mean speed and mean vehicle count."""
    shortfall = F.greatest(F.lit(0.0), rules.free_speed - speed)
    volume = F.least(F.lit(rules.full_volume), vehicles)
    return shortfall * (rules.speed_weight / rules.free_speed) + volume * (
        rules.volume_weight / rules.full_volume
    )


def congestion_level(index: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a rounded index to its congestion level; null maps to LOW."""
    low, moderate, high, critical = LEVELS
    return (
        F.when(index.isNull() | (index < rules.moderate_index), low)
        .when(index < rules.high_index, moderate)
        .when(index < rules.critical_index, high)
        .otherwise(critical)
    )


def is_below_alert_speed(speed: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check the alert threshold. It uses only speed, so an alert's level may not be CRITICAL."""
    return speed < rules.critical_speed


def has_plausible_count() -> Column:
    """Check that ``vehicle_count`` is in the valid range, which excludes fault codes."""
    return F.col("vehicle_count").between(*PLAUSIBLE_VEHICLES)


def is_plausible() -> Column:
    """Check that ``vehicle_count`` and ``avg_speed`` are both in range, excluding fault codes."""
    return has_plausible_count() & F.col("avg_speed").between(*PLAUSIBLE_SPEED)
