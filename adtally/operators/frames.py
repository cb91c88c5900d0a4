"""Helpers to union DataFrames, repeat rows and build DataFrames from literals."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_REPEAT_CHUNK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def union_with_label(
    label_column: str, dfs: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def literal_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a small constant DataFrame. Unlike ``createDataFrame``, starts no Python workers."""
    records = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    typed_records = records.cast(f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_records))


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times (must be >= 1). Large counts are split across tasks."""
    chunk_starts = F.sequence(F.lit(0), num_copies - 1, F.lit(_REPEAT_CHUNK))
    chunks = df.withColumn("_from", F.explode(chunk_starts)).repartition(
        *df.columns, "_from"
    )
    copy_indices = F.sequence(
        "_from", F.least(F.col("_from") + _REPEAT_CHUNK, num_copies) - 1
    )
    return chunks.withColumn("_copy", F.explode(copy_indices)).select(df.columns)
