"""Compact the small files produced by frequent loads."""

from __future__ import annotations

import logging
import math
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import functions as F

from adtally.operators.sorting import ROWS_PER_SORT
from adtally.schemas import TableSpec
from adtally.sources.tables import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompactionReport:
    table: str
    rows: int
    files_before: int
    files_after: int


def compact(
    warehouse: Warehouse,
    spec: TableSpec,
    months: Collection[int] | None = None,
    rows_per_file: int = ROWS_PER_SORT,
) -> CompactionReport:
    """Rewrite a table, or selected months, as a small number of globally sorted files.

    Files are replaced atomically, so an interruption neither loses nor duplicates rows.
    One task sorts each file, so ``rows_per_file`` also determines the memory needed per task.
    """
    table = warehouse.table(spec)
    df = table.scan(months)
    files_before = len(df.inputFiles())
    row_count = df.count()
    if row_count:
        # Use idle cores even for a small table, provided the file count still drops substantially.
        min_partitions = min(
            warehouse.spark.sparkContext.defaultParallelism, files_before // 4
        )
        num_partitions = max(math.ceil(row_count / rows_per_file), min_partitions)
        # Break ties by source row index, so long runs of equal sort keys are split across tasks.
        df = df.withColumn("_position", F.col("_metadata.row_index"))
        partition_columns = [spec.partitioning.column] if spec.partitioning else []
        order = [*partition_columns, *spec.sort_by, "_position"]
        table.replace(df.repartitionByRange(num_partitions, *order), months)
    report = CompactionReport(
        spec.name, row_count, files_before, len(table.read(months).inputFiles())
    )
    log.info("%s", report)
    return report
