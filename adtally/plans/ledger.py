"""Merge-on-read tables that accept frequent small changes without a rewrite per batch."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtally.operators.counts import sum_columns
from adtally.operators.frames import union_all
from adtally.operators.sorting import repartition_for_sort
from adtally.plans.progress import LoadReport, report_load
from adtally.schemas import TableSpec
from adtally.sources.tables import Table, Warehouse

FOLD_AFTER_BATCHES = 100
_MERGE_STEP = "fold"


@dataclass(frozen=True)
class MergeOnReadTable:
    """A base table plus an unpartitioned change log, ``<name>_changes``, that batches append to.

    ``combine`` merges base rows and changes into current rows. ``read`` applies it at query time,
    and ``fold`` compacts the table by storing the result. Compaction runs automatically once
    ``FOLD_AFTER_BATCHES`` batches are pending. Changes use the base table's schema unless
    ``change_schema`` is set.
    """

    spec: TableSpec
    combine: Callable[[DataFrame], DataFrame]
    change_schema: StructType | None = None

    @classmethod
    def of_counts(cls, spec: TableSpec, count: str) -> MergeOnReadTable:
        """Define a table that sums signed ``count`` deltas by the other columns, dropping zeros."""
        keys = [column for column in spec.columns if column != count]
        return cls(
            spec,
            lambda df: df.groupBy(keys)
            .agg(*sum_columns(count))
            .filter(F.col(count) != 0),
        )

    @property
    def changes(self) -> TableSpec:
        schema = self.change_schema or self.spec.schema
        return TableSpec(f"{self.spec.name}_changes", schema, self.spec.sort_by)

    def add(self, warehouse: Warehouse, changes: DataFrame) -> LoadReport:
        _, change_log = self._open(warehouse)
        if len(change_log.folders) >= FOLD_AFTER_BATCHES:
            self.fold(warehouse)
            _, change_log = self._open(warehouse)
        return report_load(change_log.spec.name, change_log.append(changes))

    def read(
        self, warehouse: Warehouse, months: Collection[int] | None = None
    ) -> DataFrame:
        """Return the current rows, optionally limited to the given month partitions."""
        if months is None and not warehouse.has(self.changes.name):
            return warehouse.read(self.spec)
        return self._current(*self._open(warehouse), months)

    def fold(self, warehouse: Warehouse) -> Table:
        """Compact the month partitions that have pending changes and return the base table."""
        warehouse = Warehouse(warehouse.spark, warehouse.root)
        if warehouse.has(self.changes.name):
            table, change_log = self._open(warehouse)
            if change_log.folders:
                months = (
                    table.partitions_of(change_log.read())
                    if self.spec.partitioning
                    else None
                )
                report_load(
                    self.spec.name,
                    table.replace(self._folded(table, change_log, months), months),
                )
                change_log.publish([])
        return warehouse.table(self.spec)

    def _open(self, warehouse: Warehouse) -> tuple[Table, Table]:
        """Return the base table and the change log, excluding batches already compacted.

        Compaction records the merged batches in the base table, so a failure before the change
        log is cleared does not cause double counting.
        """
        change_log = warehouse.table(self.changes)
        table = warehouse.during(_MERGE_STEP, " ".join(change_log.folders)).table(
            self.spec
        )
        compacted_folders = table.steps.get(_MERGE_STEP, "").split()
        change_log.folders = [
            folder for folder in change_log.folders if folder not in compacted_folders
        ]
        return table, change_log

    def _folded(
        self, table: Table, change_log: Table, months: Collection[int] | None
    ) -> DataFrame:
        """Return the current rows, repartitioned to bound the rows each write task sorts."""
        merged_df = self._current(table, change_log, months)
        if not self.spec.sort_by:
            return merged_df
        max_rows = union_all([table.read(months), change_log.read()]).count()
        time_columns = [self.spec.partitioning.source] if self.spec.partitioning else []
        return repartition_for_sort(
            merged_df, max_rows, *time_columns, *self.spec.sort_by
        )

    def _current(
        self, table: Table, change_log: Table, months: Collection[int] | None
    ) -> DataFrame:
        if not change_log.folders:
            return table.read(months)
        changes = change_log.read()
        if months is not None:
            changes = changes.filter(
                F.expr(self.spec.partitioning.expression).isin(list(months))
            )
        return self.combine(union_all([table.read(months), changes])).select(
            self.spec.columns
        )
