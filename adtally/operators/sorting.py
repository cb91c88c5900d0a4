"""Repartition data so that a sorted write uses bounded memory per task at any input size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# A task keeps all of its rows in memory while sorting, at about 100 bytes per fact row.
ROWS_PER_SORT = 2_000_000


def repartition_for_sort(df: DataFrame, max_rows: int, *order: str) -> DataFrame:
    """Range-partition up to ``max_rows`` rows by ``order``, at most about ``ROWS_PER_SORT`` each.

    Rows with equal sort keys share a partition, so ``order`` should end in a tie-breaker column.
    Input small enough for one task to sort is not shuffled.
    """
    if max_rows <= ROWS_PER_SORT:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(
        max(math.ceil(max_rows / ROWS_PER_SORT), parallelism), *order
    )
