"""Versioned Parquet tables with staged writes and atomic commits.

Spark's ``append`` and ``overwrite`` modes leave a partially written table if a job fails during its
commit. To avoid this, each write goes to its own directory, and a versioned manifest lists the
directories that make up the table::

    fact_clicks/write=1f3a.../month=202501/part-*.parquet
    fact_clicks/_versions/7/table.json

Readers never see a partial write. Writers use optimistic concurrency control: if two runs start
from the same version, only one can commit; the other fails and leaves the table unchanged. Files
are never modified or deleted: ``Table.unused_folders`` lists what a retention job may expire.
"""

from __future__ import annotations

import bisect
import contextlib
import json
import logging
import uuid
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adtally.schemas import TableSpec
from adtally.session import new_scratch_path
from adtally.sources.folders import Folder

log = logging.getLogger(__name__)

_VERSIONS_DIR = "_versions"
_STATE_FILE = "table.json"


class ConcurrentWriteError(RuntimeError):
    """Raised when another run has committed to the table since this run opened it."""


class Table:
    """A snapshot of a table taken when it was opened, plus any writes made through this object.

    ``step`` maps a job name to its current unit of work, such as a micro-batch, and acts as an
    idempotency key: writes record it and are skipped if that step is already committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        step: dict[str, str] | None = None,
    ) -> None:
        self.spark, self.spec = spark, spec
        self.home = Folder(spark, f"{root}/{spec.name}")
        self.folders: list[str] = []
        self.steps: dict[str, str] = {}
        self.step: dict[str, str] = {}
        self.version = self._latest_version()
        if self.version < 0:
            with contextlib.suppress(ConcurrentWriteError):
                self.publish([])
            self.version = 0
        manifest = json.loads(
            self.home.read_text(f"{_VERSIONS_DIR}/{self.version}/{_STATE_FILE}")
        )
        spec.require(TableSpec.from_dict(manifest["spec"]).schema)
        self.folders = manifest["folders"]
        self.steps = manifest["steps"]
        self.step = step or {}

    @property
    def partitions(self) -> list[int]:
        """The non-empty partitions, in ascending order."""
        return sorted({_parse_partition_value(folder) for folder in self.folders})

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values of ``df``, in ascending order."""
        partitions_df = df.select(F.expr(self.spec.partitioning.expression)).distinct()
        return sorted(row[0] for row in partitions_df.collect())

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read committed rows from the given partitions, or from all partitions by default."""
        return self.scan(partitions).select(self.spec.columns)

    def scan(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Like ``read``, but include the partition column to allow partition pruning."""
        paths = [
            f"{self.home.path}/{folder}" for folder in self._folders_of(partitions)
        ]
        if not paths:
            columns = [
                F.lit(None).cast(f.dataType).alias(f.name) for f in self.spec.schema
            ]
            return self._with_partition(self.spark.range(1).select(columns).limit(0))
        reader = self.spark.read.schema(self.spec.schema).option(
            "basePath", self.home.path
        )
        return reader.parquet(*paths).drop("write")

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the number of rows written."""
        return self._write(df, replaced=[])

    def replace(self, df: DataFrame, partitions: Collection[int] | None = None) -> int:
        """Overwrite the given partitions, or the whole table by default.

        ``df`` may be derived from the table itself.
        """
        return self._write(df, replaced=self._folders_of(partitions))

    def stage(self, df: DataFrame) -> tuple[list[str], int]:
        """Write ``df`` without committing it; return the staged directories and the row count."""
        df = df.select(self.spec.columns)
        self.spec.require(df.schema)
        partitioning = self.spec.partitioning
        sort_by = self.spec.sort_by
        observation = Observation()
        partition_by = [partitioning.column] if partitioning else []
        df = self._with_partition(df).observe(observation, F.count("*").alias("rows"))
        if sort_by:
            df = df.sortWithinPartitions(*partition_by, *sort_by)
        folder = f"write={uuid.uuid4()}"
        df.write.parquet(f"{self.home.path}/{folder}", partitionBy=partition_by)
        row_count = observation.get["rows"]
        if partition_by:
            return [
                f"{folder}/{name}" for name in self.home.subfolders(folder)
            ], row_count
        return [folder] if row_count else [], row_count

    def publish(self, folders: list[str]) -> None:
        """Commit a new table version consisting of ``folders``."""
        steps = {**self.steps, **self.step}
        manifest = {
            "author": uuid.uuid4().hex,
            "spec": self.spec.to_dict(),
            "folders": folders,
            "steps": steps,
        }
        if not self.home.claim(
            f"{_VERSIONS_DIR}/{self.version + 1}", _STATE_FILE, json.dumps(manifest)
        ):
            raise ConcurrentWriteError(
                f"another run has written {self.spec.name}; run again"
            )
        self.version, self.folders, self.steps = self.version + 1, folders, steps

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and uncommitted writes, including any in progress."""
        referenced = set(self.folders)
        referenced_writes = {folder.split("/")[0] for folder in referenced}
        unreferenced = []
        for write_folder in set(self.home.subfolders()) - referenced - {_VERSIONS_DIR}:
            if write_folder in referenced_writes:
                unreferenced += {
                    f"{write_folder}/{name}"
                    for name in self.home.subfolders(write_folder)
                } - referenced
            else:
                unreferenced.append(write_folder)
        return sorted(f"{self.home.path}/{folder}" for folder in unreferenced)

    def _write(self, df: DataFrame, replaced: list[str]) -> int:
        if self.step and self.step.items() <= self.steps.items():
            log.info("%s: %s is stored already", self.spec.name, self.step)
            return 0
        added, row_count = self.stage(df)
        if added or replaced or self.step:
            self.publish(sorted({*self.folders, *added} - set(replaced)))
        return row_count

    def _with_partition(self, df: DataFrame) -> DataFrame:
        partitioning = self.spec.partitioning
        return (
            df.withColumn(partitioning.column, F.expr(partitioning.expression))
            if partitioning
            else df
        )

    def _folders_of(self, partitions: Collection[int] | None) -> list[str]:
        if partitions is None:
            return self.folders
        return [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in partitions
        ]

    def _latest_version(self) -> int:
        """Find the latest version by binary search, as versions are contiguous from 0."""

        def is_missing(version: int) -> bool:
            return not self.home.exists(f"{_VERSIONS_DIR}/{version}/{_STATE_FILE}")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(range(upper_bound), True, key=is_missing) - 1


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables under one root directory."""

    spark: SparkSession
    root: str
    step: dict[str, str] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Return the warehouse at ``root``, or a new one in the shared scratch directory."""
        return cls(spark, root or new_scratch_path(spark, "warehouse"))

    def during(self, job_name: str, step: str) -> Warehouse:
        """Return this warehouse scoped to a job step, which each table commits at most once."""
        return Warehouse(self.spark, self.root, {job_name: step})

    def table(self, spec: TableSpec) -> Table:
        """Open a table for writing, creating it if it does not exist."""
        return Table(self.spark, self.root, spec, self.step)

    def create(self, *specs: TableSpec) -> None:
        """Create missing tables and validate the schemas of existing ones."""
        for spec in specs:
            self.table(spec)

    def has(self, name: str) -> bool:
        return Folder(self.spark, self.root).exists(
            f"{name}/{_VERSIONS_DIR}/0/{_STATE_FILE}"
        )

    def specs(self) -> list[TableSpec]:
        """Return the specs of all existing tables, as declared at creation."""
        root = Folder(self.spark, self.root)
        names = filter(self.has, root.subfolders())
        manifests = (
            json.loads(root.read_text(f"{name}/{_VERSIONS_DIR}/0/{_STATE_FILE}"))
            for name in names
        )
        return [TableSpec.from_dict(manifest["spec"]) for manifest in manifests]

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view with the same name."""
        for spec in self.specs():
            self.table(spec).scan().createOrReplaceTempView(spec.name)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read an existing table."""
        if not self.has(spec.name):
            raise FileNotFoundError(f"no table {spec.name} in {self.root}")
        return self.table(spec).read()


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])
