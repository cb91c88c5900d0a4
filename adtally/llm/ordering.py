"""Row ordering and distributed prefix sums for groups that are too large for one task."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.session import get_shuffle_partitions

_CELLS_PER_PARTITION = 4


@dataclass(frozen=True)
class RowOrder:
    """Sort key of ``cell``, then ``within``. A cell is a non-null bucket that fits in one task."""

    cell: Column
    within: Column


def random_order(df: DataFrame, seed: int = 0) -> RowOrder:
    """Return a pseudorandom order that depends only on ``doc_id`` and the seed."""
    id_hash = F.xxhash64(F.lit(seed), "doc_id")
    cell_bits = (
        _CELLS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    return RowOrder(F.shiftright(id_hash, 64 - cell_bits), F.struct(id_hash, "doc_id"))


def file_order(df: DataFrame) -> RowOrder | None:
    """Return the row order of the source files, or None if file metadata is unavailable."""
    try:
        metadata = df.metadataColumn("_metadata")
        path = metadata["file_path"]
        row_index = metadata["row_index"]
        df.select(row_index)
    except AnalysisException:
        return None
    # Part file numbers gain a digit after 99999, so sort by path length first.
    return RowOrder(
        F.struct(F.length(path), path, metadata["file_block_start"]), row_index
    )


def with_offsets(df: DataFrame, group_col: str, amount: Column) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``amount`` within each group.

    Requires the ``cell`` and ``within`` columns of a ``RowOrder`` and non-null group keys. Each
    window covers either one cell's rows or one group's cell totals, so no task has to sum all the
    rows of a group.
    """

    def sum_preceding(value: Column, keys: list[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum(value).over(window))

    cell_keys = [group_col, "cell"]
    cell_totals = df.groupBy(cell_keys).agg(F.sum(amount).alias("total"))
    cell_offsets = cell_totals.select(
        *cell_keys, sum_preceding(F.col("total"), [group_col], "cell").alias("offset")
    )
    offset = F.col("offset") + sum_preceding(amount, cell_keys, "within")
    return df.join(cell_offsets, cell_keys).withColumn("offset", offset)
