"""Time bounds for a load that can be pushed down to a Parquet scan or a database query."""

from __future__ import annotations

import calendar
import operator
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.times import timestamp_literal

_OPERATORS = {">": operator.gt, ">=": operator.ge, "<": operator.lt}


@dataclass(frozen=True)
class Bounds:
    """Bounds on event creation time: ``after`` and ``before`` are exclusive, ``since`` inclusive.

    ``arrived_since`` is an inclusive lower bound on arrival time; null arrival times are kept.
    """

    after: datetime | None = None
    since: datetime | None = None
    before: datetime | None = None
    arrived_since: datetime | None = None

    @classmethod
    def of_days(cls, first_day: date, last_day: date = date.max) -> Bounds:
        """Return bounds covering ``first_day`` through ``last_day``, inclusive."""
        end = (
            datetime.combine(last_day + timedelta(1), time.min)
            if last_day < date.max
            else None
        )
        return cls(since=datetime.combine(first_day, time.min), before=end)

    @classmethod
    def of_month(cls, month: int) -> Bounds:
        """Return bounds covering a month encoded as ``year * 100 + month``."""
        start = date(*divmod(month, 100), 1)
        return cls.of_days(
            start, start.replace(day=calendar.monthrange(*divmod(month, 100))[1])
        )

    @property
    def start(self) -> tuple[datetime, bool]:
        """Sort key for bounds with no upper limit, least restrictive first."""
        return self.after or self.since or datetime.min, self.after is not None

    @property
    def comparisons(self) -> dict[str, datetime]:
        """The creation time bounds, keyed by SQL operator."""
        bounds = {">": self.after, ">=": self.since, "<": self.before}
        return {op: bound for op, bound in bounds.items() if bound}

    def select(self, df: DataFrame, time_column: str = "created_at") -> DataFrame:
        for op, bound in self.comparisons.items():
            df = df.filter(_OPERATORS[op](F.col(time_column), timestamp_literal(bound)))
        if self.arrived_since:
            arrived_at = F.col("arrived_at")
            df = df.filter(
                arrived_at.isNull()
                | (arrived_at >= timestamp_literal(self.arrived_since))
            )
        return df


UNBOUNDED = Bounds()
