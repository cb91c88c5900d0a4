"""Running aggregates over sequences that are too long for one task.

A window function sends all rows of a key to one task. Here the rows are instead range-partitioned
into slices of similar size, regardless of key. Each slice is scanned independently, and one summary
row per slice carries the result across slice boundaries. There are at most as many slices as
shuffle partitions.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.vectors import array_literal
from adtally.operators.staging import materialize
from adtally.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` over preceding rows, or following rows if ``after``."""

    combine: Callable[[Column], Column]
    value: Column
    after: bool = False

    def over(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        direction = F.desc if self.after else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return self.combine(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def assign_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition rows and materialize their slice ids for ``add_running_aggregates``.

    ``keys`` and ``order`` together must uniquely identify a row.
    """
    partitioned = rows.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()))


def add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column per aggregate, computed within each key; it is null where no row contributes.

    ``rows`` must come from ``assign_slices`` with the same keys and order, optionally filtered.
    """
    slice_keys = [*keys, SLICE_COLUMN]
    summaries = rows.groupBy(slice_keys).agg(
        *(agg.combine(agg.value).alias(name) for name, agg in aggregates.items())
    )
    carry_columns = {
        f"_carried_{name}": agg.over(F.col(name), keys, [SLICE_COLUMN])
        for name, agg in aggregates.items()
    }
    # Only a slice's first and last keys can span other slices, leaving at most two rows per slice.
    carries = (
        summaries.withColumns(carry_columns)
        .drop(*aggregates)
        .dropna("all", subset=list(carry_columns))
    )

    def merge_carry(name: str, agg: RunningAggregate) -> Column:
        local_value = F.col(name)
        carry = F.col(f"_carried_{name}")
        if agg.combine is F.sum:
            return F.coalesce(local_value + carry, local_value, carry)
        return {F.min: F.least, F.max: F.greatest}[agg.combine](local_value, carry)

    return (
        rows.withColumns(
            {
                name: agg.over(agg.value, slice_keys, order)
                for name, agg in aggregates.items()
            }
        )
        .join(F.broadcast(carries), slice_keys, "left")
        .withColumns({name: merge_carry(name, agg) for name, agg in aggregates.items()})
        .drop(*carry_columns)
    )


def add_running_totals(
    rows: DataFrame, order: Sequence[Column | str], **amounts: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Add a global cumulative sum of each amount, including the current row.

    Amounts must be non-negative integers. Also returns their grand totals.
    """
    running_window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = materialize(
        rows.repartitionByRange(*order)
        .withColumn(SLICE_COLUMN, F.spark_partition_id())
        # Otherwise the window would hash-partition the slices and put several in one task.
        .repartitionById(get_shuffle_partitions(rows.sparkSession), SLICE_COLUMN)
        .withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
    )
    summaries = sorted(
        running_sums.groupBy(SLICE_COLUMN)
        .agg(*(F.max(n).alias(n) for n in amounts))
        .collect()
    )
    totals = {}
    for name in amounts:
        *starts, totals[name] = itertools.accumulate(
            (int(s[name]) for s in summaries), initial=0
        )
        offsets = {
            summary[SLICE_COLUMN]: start for summary, start in zip(summaries, starts)
        }
        value_type = running_sums.schema[name].dataType.simpleString()
        running_sums = running_sums.withColumn(
            name, F.col(name) + lookup_slice_value(offsets, value_type)
        )
    return running_sums.drop(SLICE_COLUMN), totals


def lookup_slice_value(values: Mapping[int, int], value_type: str = "bigint") -> Column:
    """Look up the entry in ``values`` for the row's slice id."""
    dense_values = [
        values.get(slice_id) for slice_id in range(max(values, default=0) + 1)
    ]
    return array_literal(dense_values, value_type)[F.col(SLICE_COLUMN)]
