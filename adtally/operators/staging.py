"""Materialize or cache a DataFrame for reuse. Both approaches tolerate executor loss."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame

from adtally.session import new_scratch_path


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to the shared scratch directory and read them back.

    This truncates the lineage, freezes values that depend on partitioning, and gives the optimizer
    accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextlib.contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block that runs several actions on it."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
