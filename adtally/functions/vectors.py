"""Vector arithmetic on numeric array columns."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence[float | None], element_type: str) -> Column:
    """Build an array literal, sent to the JVM in one call (``lit`` makes one per element)."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def array_from_template(template: str, size: int) -> Column:
    """Build an array by expanding a SQL template, such as ``avg(profile[{i}])``, for each index."""
    return F.expr(f"array({', '.join(template.format(i=i) for i in range(size))})")


def dot(left: Column | str, right: Column | str) -> Column:
    return _array_sum(F.zip_with(left, right, lambda a, b: a * b))


def squared_distance(left: Column | str, right: Column | str) -> Column:
    return _array_sum(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
