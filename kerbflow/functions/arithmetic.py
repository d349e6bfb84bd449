"""Exact means and rounding.

Means are represented as a sum and a count, with speeds in fixed-point cents (hundredths). Exact
sums are order-independent, so rounding ties resolve deterministically regardless of partitioning.
Floating-point averages offer no such guarantee.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def divide_truncate(numerator: Column, denominator: Column | int) -> Column:
    """Divide and truncate towards zero, returning a bigint."""
    return F.call_function("div", numerator, F.lit(denominator))


def divide_half_up(numerator: Column, denominator: Column) -> Column:
    """Divide by a positive integer and round to the nearest integer, with ties away from zero.

    The numerator may be a decimal. Truncating it to a multiple of 0.5 does not affect the result
    and allows integer division, which is much faster.
    """
    doubled_numerator = (numerator * 2).cast("bigint")
    rounding_offset = F.when(doubled_numerator < 0, -denominator).otherwise(denominator)
    return divide_truncate(doubled_numerator + rounding_offset, denominator * 2)


def divide_half_even(numerator: Column, denominator: Column) -> Column:
    """Divide integers, rounding half to even. The denominator must be positive."""
    quotient = divide_truncate(numerator, denominator)
    twice_rem = F.abs(numerator % denominator) * 2
    truncates = (twice_rem < denominator) | (
        (twice_rem == denominator) & (quotient % 2 == 0)
    )
    return quotient + F.when(truncates, 0).when(numerator < 0, -1).otherwise(1)


def quotient_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key that orders integer ratios even when they are equal as doubles."""
    return F.struct(
        divide_truncate(numerator, denominator).alias("whole"),
        ((numerator % denominator) / denominator).alias("fraction"),
    )


def to_cents(value: Column) -> Column:
    """Convert a value with two decimal places to bigint hundredths."""
    return F.rint(value.cast("double") * 100).cast("bigint")


def from_cents(cents: Column, decimal_type: str) -> Column:
    """Convert integer hundredths to ``decimal_type``, returning null on overflow."""
    return (cents * F.lit(Decimal("0.01"))).try_cast(decimal_type)


def pack_id(high: Column, low: Column, low_bits: int) -> Column:
    """Bit-pack two integers into one order-preserving ID, raising an error on overflow."""
    in_range = (F.shiftright(low, low_bits) == 0) & F.shiftright(
        high, 63 - low_bits
    ).isin(0, -1)
    error_message = F.format_string("%s and %s do not fit into one id", high, low)
    packed = F.shiftleft(high, low_bits).bitwiseOR(low)
    return F.when(~in_range, F.raise_error(error_message)).otherwise(packed)
