"""Find the k-th row of each group without sorting the group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.operators.joins import join_lookup
from adtally.operators.staging import materialize

MAX_SORTABLE_ROWS = 2**16


def select_rows_at_ranks(
    df: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    order: str,
    coarsened: Sequence[Column],
    max_sortable_rows: int = MAX_SORTABLE_ROWS,
) -> DataFrame:
    """Join each target to the row at its 1-based ``rank``, ordered by ``order`` and then ``id``.

    ``targets`` has ``keys``, ``rank`` and any additional columns. Targets whose rank exceeds the
    group size are dropped. The group size is added as ``group_rows``.

    ``coarsened`` lists order-preserving truncations of ``order`` from coarse to fine, such as day
    and second. A histogram over the first locates the bucket containing each target rank, and only
    those buckets are kept. This repeats, down to id ranges among tied values, until no bucket has
    more than ``max_sortable_rows`` rows.
    """
    levels = [
        *coarsened,
        F.col(order),
        *(F.shiftright("id", bits) for bits in (48, 32, 16)),
    ]
    rank = F.col("rank")
    size = F.col("_size")
    offset = F.col("_before")
    bucket_keys = list(keys)
    for depth, level in enumerate(levels):
        bucket_column = f"_cell{depth}"
        df = df.withColumn(bucket_column, level)
        parent_window = Window.partitionBy(bucket_keys)
        histogram = df.groupBy(*bucket_keys, bucket_column).agg(
            F.count("*").alias("_size")
        )
        histogram = histogram.withColumn(
            "_before", F.sum(size).over(parent_window.orderBy(bucket_column)) - size
        )
        if depth == 0:
            histogram = histogram.withColumn(
                "group_rows", F.sum(size).over(parent_window)
            )
        targets = materialize(
            histogram.join(targets.drop("_size"), bucket_keys)
            .filter((offset < rank) & (rank <= offset + size))
            .withColumn("rank", rank - offset)
            .drop("_before")
        )
        bucket_keys.append(bucket_column)
        df = join_lookup(
            df, targets.select(bucket_keys), bucket_keys, "id", "left_semi"
        )
        if targets.filter(size > max_sortable_rows).isEmpty():
            break
        df = materialize(df)
    bucket_window = Window.partitionBy(bucket_keys).orderBy(order, "id")
    ranked = df.withColumn("rank", F.row_number().over(bucket_window))
    return ranked.join(targets, [*bucket_keys, "rank"]).drop(
        "rank", "_size", *bucket_keys[len(keys) :]
    )
