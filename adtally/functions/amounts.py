"""Ratios and integer arithmetic. Monetary amounts stay decimal until they are reported."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE_INTEGER = "decimal(19,0)"


def as_double(amount: str | Column) -> Column:
    return (F.col(amount) if isinstance(amount, str) else amount).cast("double")


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Divide in double precision, returning null when ``denominator`` is zero."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    return ratio(numerator, denominator) * 100


def ctr() -> Column:
    """Compute click-through rate as a percentage from ``clicks`` and ``impressions``."""
    return percent("clicks", "impressions")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return value - F.zeroifnull(F.pmod(value, F.lit(step)))


def ratio_sort_keys(numerator: Column, denominator: Column) -> list[Column]:
    """Return exact sort keys for ratios of counts, even if they round to the same double.

    The keys hold the integer part and the first 36 decimal places, enough to distinguish any two
    fractions whose denominators are below 10^18.
    """
    keys = [integer_divide(numerator, denominator)]
    for _ in range(2):
        numerator = (numerator % denominator).cast(_WIDE_INTEGER) * F.lit(
            10**18
        ).cast(_WIDE_INTEGER)
        keys.append(integer_divide(numerator, denominator))
    return keys
