"""Range filters for data skipping when joining a small batch to a large historical table."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 32
_NUM_BUCKETS = 2**16


def compute_covering_ranges(df: DataFrame, value: Column) -> list[tuple[int, int]]:
    """Return at most ``MAX_RANGES`` inclusive ranges that cover the integer column ``value``.

    Ranges are split at the widest gaps, so an outlier adds a range instead of widening one.
    """
    low, high = df.agg(F.min(value), F.max(value)).first()
    if low is None:
        return []
    bucket = F.floor((value - float(low)) / float(high - low + 1) * _NUM_BUCKETS)
    bucket_bounds = (
        df.filter(value.isNotNull()).groupBy(bucket).agg(F.min(value), F.max(value))
    )
    _, lows, highs = zip(*sorted(bucket_bounds.collect()))
    gap_indices = range(1, len(lows))
    splits = sorted(
        heapq.nlargest(
            MAX_RANGES - 1, gap_indices, key=lambda i: lows[i] - highs[i - 1]
        )
    )
    return [
        (lows[start], highs[end - 1])
        for start, end in zip([0, *splits], [*splits, len(lows)])
    ]


def within(
    column: str,
    ranges: Sequence[tuple[int, int]],
    to_literal: Callable[[int], Column] = F.lit,
) -> Column:
    """Build a predicate that ``column`` is in any of the ranges, suitable for Parquet pushdown."""
    predicate = F.lit(False)
    for low, high in ranges:
        predicate |= F.col(column).between(to_literal(low), to_literal(high))
    return predicate


def build_id_range_filter(batch: DataFrame, column: str = "id") -> Column:
    """Build a range filter on ``column`` that covers every ``id`` in ``batch``.

    Ids increase over time and files are written in time order, so the scan can skip files.
    """
    return within(column, compute_covering_ranges(batch, F.col("id")))
