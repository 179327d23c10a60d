"""Deterministic arithmetic whose results do not depend on how the rows are partitioned."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    get,
    lit,
    nanvl,
    rint,
    shiftright,
    sort_array,
    try_sum,
    when,
)

from logkiln.functions.columns import ColumnOrName, as_column

# Holds response times and durations exactly as logged: 18 decimal places, and values below 10^14.
EXACT_DECIMAL_TYPE = "decimal(32,18)"

_HIGH_PART_UNIT = 2.0**24


def split_for_exact_sum(
    exact_value: ColumnOrName, value: ColumnOrName
) -> tuple[Column, Column]:
    """Split a double into high and low parts for ``rounded_mean``.

    ``exact_value`` is the same number as ``EXACT_DECIMAL_TYPE``, if it fits. The high part is a multiple of 2^24, so it
    sums exactly as a double up to 10^23. The low part is a decimal small enough to sum 500 billion values without
    overflow. A single huge value therefore causes no loss of precision in the others.
    """
    exact_value = as_column(exact_value)
    value = as_column(value)
    remainder = nanvl(value % _HIGH_PART_UNIT, lit(0.0))
    high_part = value - remainder
    low_part = coalesce(
        (exact_value - high_part.try_cast("decimal(14,0)")).cast(EXACT_DECIMAL_TYPE),
        remainder.cast(EXACT_DECIMAL_TYPE),
    )
    is_small = F.abs(value) < _HIGH_PART_UNIT
    return when(is_small, 0.0).otherwise(high_part), when(
        is_small, exact_value
    ).otherwise(low_part)


def rounded_mean(
    high_sum: Column, low_sum: Column, count: Column, places: int
) -> Column:
    """Return the mean of the summed ``split_for_exact_sum`` parts as a double, rounded half to even; 0 if empty."""
    carry = nanvl(high_sum % count, lit(0.0))
    high_quotient = rint((high_sum - carry) / count)
    scaled_low_quotient = _divide_half_even(
        low_sum.cast("decimal(37,18)") + carry.cast("decimal(15,0)"), count, places
    )
    # Add in units of the last decimal place so the result is rounded only once, provided the scaled value fits a double.
    scale = when(F.abs(high_quotient) < 2**52 / 10**places, 10.0**places).otherwise(1.0)
    return when(
        count > 0,
        (high_quotient * scale + scaled_low_quotient / (10**places / scale)) / scale,
    ).otherwise(0.0)


def _divide_half_even(total: Column, count: Column, places: int) -> Column:
    """Return ``total / count`` scaled by ``10**places``. Rounds using the remainder, as decimal division would round twice."""
    divisor = count.cast("decimal(15,0)") * lit(Decimal(1).scaleb(-places))
    half_divisor = count.cast("decimal(15,0)") * lit(Decimal(5).scaleb(-places - 1))
    quotient = call_function("div", F.abs(total), divisor)
    remainder = F.abs(total) % divisor
    rounds_up = (remainder > half_divisor) | (
        (remainder == half_divisor) & (quotient % 2 == 1)
    )
    return when(total < 0, -1).otherwise(1) * (quotient + rounds_up.cast("int"))


def meets_min_share(
    part: ColumnOrName, total: ColumnOrName, min_share: float
) -> Column:
    """Check ``part >= min_share * total`` without floating-point error, so 3 of 15 is exactly one fifth."""
    ratio = Fraction(min_share).limit_denominator(10**6)
    return as_column(part) * ratio.denominator >= as_column(total) * ratio.numerator


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the values, treating nulls as 0. A bigint overflow returns null instead of failing the job."""
    return try_sum(coalesce(value, lit(0)))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum the values of rows that satisfy ``condition``; 0 if none do."""
    return sum_or_zero(when(condition, as_column(value)))


def array_median(values: ColumnOrName) -> Column:
    """Return the median of a small array, averaging the two middle values if its length is even."""
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2
