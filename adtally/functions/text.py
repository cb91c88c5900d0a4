"""Strict parsing of strings into typed values, and fixed-width formatting.

Every parser returns null for invalid input, so a malformed value never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.functions.amounts import integer_divide
from adtally.schemas import DATE, LONG, MONEY, TIME

_ID_PATTERN = "[0-9]{1,18}"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
# Captures the sign, the integer part without leading zeros, and the decimals needed for rounding.
_AMOUNT_PATTERN = r"(-?)0*([0-9]{1,8})(?:(\.[0-9]{1,3})[0-9]*)?"


def _anchor_pattern(pattern: str) -> str:
    return rf"\A{pattern}\z"


def _match_or_null(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(_anchor_pattern(pattern)), text)


def trim_to_null(text: str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def parse_id(text: Column) -> Column:
    return _match_or_null(text, _ID_PATTERN).try_cast(LONG)


def parse_date(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD`` calendar date."""
    return _match_or_null(text, _DATE_PATTERN).try_cast(DATE)


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DDTHH:MM:SS`` timestamp with up to six fractional digits."""
    return _match_or_null(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}").try_cast(TIME)


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal string of any length, rounding to cents with ties away from zero."""
    truncated = F.regexp_replace(
        _match_or_null(text, _AMOUNT_PATTERN),
        _anchor_pattern(_AMOUNT_PATTERN),
        "$1$2$3",
    )
    return truncated.try_cast(MONEY)


def normalize_name(column: str) -> Column:
    """Lowercase ASCII letters and trim and collapse spaces, leaving other characters unchanged."""
    lowercased = F.translate(
        column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.trim(F.regexp_replace(lowercased, " +", " "))


def pad_to_min_width(column: str, width: int) -> Column:
    """Right-pad to at least ``width`` characters. Unlike ``rpad``, this never truncates."""
    text = F.col(column).cast("string")
    return F.rpad(text, F.greatest(F.length(text), F.lit(width)), " ")


def format_percent(numerator: str, denominator: str) -> Column:
    """Format a ratio of counts as ``12.34%`` with exact half-even rounding; 0 if undefined."""
    scaled = F.col(numerator) * 10_000
    divisor = F.nullif(F.col(denominator), F.lit(0))
    quotient = integer_divide(scaled, divisor)
    rounds_up = (scaled % divisor) * 2 + quotient % 2 > divisor
    basis_points = F.coalesce(quotient + rounds_up.cast(LONG), F.lit(0))
    decimals = F.lpad((basis_points % 100).cast("string"), 2, "0")
    return F.concat(
        integer_divide(basis_points, 100).cast("string"),
        F.lit("."),
        decimals,
        F.lit("%"),
    )
