"""Arithmetic on timestamps without a time zone.

``date_trunc``, ``unix_micros`` and ``lit(datetime)`` apply a time zone conversion, which shifts
timestamps in a daylight saving gap. These expressions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.functions.amounts import integer_divide

MICROS_PER_SECOND = 1_000_000

GRAINS = ("day", "week", "month", "year")

_EPOCH = date(1970, 1, 1)


def timestamp_literal(value: date) -> Column:
    """Build a ``timestamp_ntz`` literal from a ``datetime``, or from a ``date`` at midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_micros(time: str, since: str | None = None) -> Column:
    """Return the microseconds from ``since`` (default: the Unix epoch) to ``time``."""
    origin = F.col(since) if since else timestamp_literal(_EPOCH)
    return integer_divide(F.col(time) - origin, F.expr("INTERVAL 1 MICROSECOND"))


def from_micros(elapsed: Column | int) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_literal(_EPOCH) + F.lit(elapsed) * F.expr("INTERVAL 1 MICROSECOND")


def to_instant(time: str, zone: str) -> Column:
    """Convert wall-clock ``time`` in ``zone`` to a UTC instant."""
    return F.to_utc_timestamp(F.timestamp_micros(to_micros(time)), zone)


def to_wall_time(instant: str, zone: str) -> Column:
    """Convert ``instant`` to wall-clock time in ``zone``."""
    return from_micros(F.unix_micros(F.from_utc_timestamp(instant, zone)))


def seconds(count: Column) -> Column:
    """Convert an integer number of seconds to an interval."""
    return count * F.expr("INTERVAL 1 SECOND")


def floor_timestamp(time: str, duration: str) -> Column:
    """Round a timestamp down to a multiple of ``duration``, such as ``"1 hour"``.

    As with any tumbling window, selecting this drops rows with a null timestamp.
    """
    return F.window(time, duration)["start"]


def month_key(time: str | Column) -> Column:
    """Return the month as a ``YYYYMM`` integer."""
    return F.year(time) * 100 + F.month(time)


def month_key_from_date(day: date) -> int:
    return day.year * 100 + day.month


def explode_periods(date_col: str) -> Column:
    """Generate a row of ``grain`` and ``period_start`` per grain. Weeks start on Monday."""
    starts = {
        grain: F.col(date_col) if grain == "day" else F.trunc(date_col, grain)
        for grain in GRAINS
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return F.inline(F.array(*periods))
