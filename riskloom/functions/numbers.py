"""Numeric expressions with the library's rules for missing values, rounding and binning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.columns import ColumnLike, as_column


def nan_to_null(value: ColumnLike) -> Column:
    return F.nanvl(as_column(value), F.lit(None).cast("double"))


def total(value: ColumnLike) -> Column:
    """Sum the values, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient of two non-negative numbers."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    return floor_div(dividend + (divisor - 1), divisor)


def round_half_even(statistic: Column, decimals: int) -> Column:
    """Round half to even, after rounding off floating-point noise that depends on summation order."""
    return F.bround(F.round(statistic, decimals + 5), decimals)


def rounded_fraction(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide two counts, rounding half to even in integer arithmetic. Return null for 0 / 0."""
    scale = 10**decimals
    quotient = floor_div(numerator * scale, denominator)
    twice_remainder = 2 * (numerator * scale - quotient * denominator)
    rounds_up = (twice_remainder > denominator) | (
        (twice_remainder == denominator) & (quotient % 2 == 1)
    )
    return F.when(denominator > 0, (quotient + rounds_up.cast("long")) / scale)


def right_closed_bin(value: ColumnLike, edges: Sequence[float]) -> Column:
    """Return the right-closed bin index: the number of ascending `edges` strictly below the value."""
    value = as_column(value)
    return sum(
        ((value > edge).cast("int") for edge in edges), F.when(value.isNotNull(), 0)
    )


def uniform_hash(seed: int, *columns: ColumnLike) -> Column:
    """Hash the seed and columns to a deterministic pseudorandom number in (0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12)
    return (bits + 0.5) / float(2**52)
