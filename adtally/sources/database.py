"""Parallel reads from and retry-safe writes to a relational database over JDBC."""

from __future__ import annotations

import contextlib
import logging
import os
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession

from adtally.functions.times import to_instant, to_wall_time
from adtally.schemas import DATE, INT, LONG, TableSpec
from adtally.session import is_single_process
from adtally.sources.bounds import UNBOUNDED, Bounds

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """A database that accepts standard SQL. Only ``replace`` and ``execute`` need transactions.

    ``properties`` are Spark JDBC options, such as ``user`` and ``password``.
    ``table_names`` maps declared table names to their database names where the two differ.
    ``connections`` limits how many tasks read or write one table at once. Timestamps keep their
    wall-clock value, except that JDBC cannot represent times in the daylight saving gap of the
    JVM's time zone. UTC has no such gap.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    batch_size: int = 10_000

    @classmethod
    def embedded(cls, spark: SparkSession, **kwargs) -> Database:
        """Create an in-memory Derby database for testing, visible only to this process."""
        if not is_single_process(spark):
            raise RuntimeError(
                "the embedded database is visible to one process only; "
                "on a cluster, pass a Database that the executors can reach"
            )
        log.warning("using an embedded database that is visible to this process only")
        spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
        url = f"jdbc:derby:memory:adtally{uuid.uuid4().hex}"
        spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
        return cls(spark, url, **kwargs)

    def name_of(self, spec: TableSpec) -> str:
        return self.table_names.get(spec.name, spec.name)

    def columns(self, spec: TableSpec) -> list[str]:
        """Return the table's columns in the database. Raise if a required column is missing."""
        actual_columns = self._reader().load(dbtable=self.name_of(spec)).columns
        spec.require_columns(actual_columns)
        return actual_columns

    def read(self, spec: TableSpec, bounds: Bounds = UNBOUNDED) -> DataFrame:
        """Read a table in parallel, range-partitioned on its first integer column.

        ``bounds`` is pushed down to the database, and partition ranges are computed from the
        matching rows only. The first and last ranges are open-ended, so partitioning neither drops
        nor duplicates rows. A missing ``arrived_at`` column is filled with nulls, and narrower
        key types are upcast.
        """
        partition_column = next(
            f.name for f in spec.schema if f.dataType in (INT, LONG)
        )
        source_sql = f"{self.name_of(spec)}{self._where(spec, bounds)}"
        min_max_query = f'SELECT MIN("{partition_column}") AS low, MAX("{partition_column}") AS high FROM {source_sql}'
        lower_bound, upper_bound = self._reader().load(query=min_max_query).first()
        df = self._reader().load(
            dbtable=f"(SELECT * FROM {source_sql}) extracted",
            partitionColumn=partition_column,
            lowerBound=lower_bound or 0,
            upperBound=upper_bound or 0,
            numPartitions=self.connections,
        )
        return self._convert_times(df, "timestamp", to_wall_time).to(spec.schema)

    def events_by_day(
        self, spec: TableSpec, count_column: str | None = None
    ) -> dict[date, int]:
        """Count a partitioned table's rows per day, or sum ``count_column``, in the database."""
        day_expr = f'CAST("{spec.partitioning.source}" AS DATE)'
        count_expr = f'SUM("{count_column}")' if count_column else "COUNT(*)"
        table = self.name_of(spec)
        query = f"SELECT {day_expr} AS on_day, {count_expr} AS events FROM {table} GROUP BY {day_expr}"
        return {
            row[0]: int(row[1]) for row in self._reader().load(query=query).collect()
        }

    def create(self, *specs: TableSpec) -> None:
        """Create the given tables if they do not exist."""
        for spec in specs:
            self._create(self.name_of(spec), spec)

    def insert(self, spec: TableSpec, df: DataFrame) -> None:
        """Insert rows in batches, creating the table if it does not exist.

        A task that is retried after committing inserts duplicates. Use ``insert_at_most_once`` or
        ``replace`` to avoid this.
        """
        self.create(spec)
        self._append(self.name_of(spec), df.select(spec.columns))

    def insert_at_most_once(self, spec: TableSpec, df: DataFrame) -> None:
        """Insert materialized rows, writing only on each task's first attempt.

        Rows may be lost when a task is retried, so the caller must detect and resend them.
        """

        def skip_on_retry(batches: Iterator) -> Iterator:
            is_first_attempt = TaskContext.get().attemptNumber() == 0
            return (batch for batch in batches if is_first_attempt)

        first_attempt_df = df.select(spec.columns).mapInArrow(
            skip_on_retry, spec.schema
        )
        self._append(self.name_of(spec), first_attempt_df)

    def replace(
        self, spec: TableSpec, bounds: Bounds, df: DataFrame, *extra_statements: str
    ) -> int:
        """Overwrite the rows within ``bounds`` with ``df`` and return the number of rows inserted.

        Rows are first written to a staging table, where task retries may leave duplicates. A single
        transaction then replaces the target rows with the distinct staged rows and runs
        ``extra_statements``. Any duplicates in ``df`` itself are removed too.
        """
        target_table = self.name_of(spec)
        columns = ", ".join(f'"{name}"' for name in spec.columns)
        with self._staged(spec, df) as staging_table:
            _, inserted_count, *_ = self.execute(
                f"DELETE FROM {target_table}{self._where(spec, bounds)}",
                f"INSERT INTO {target_table} ({columns}) SELECT DISTINCT {columns} FROM {staging_table}",
                *extra_statements,
            )
        return inserted_count

    def execute(self, *statements: str) -> list[int]:
        """Run statements in one transaction and return the affected row count for each."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        with contextlib.closing(connection):
            connection.setAutoCommit(False)
            try:
                row_counts = [
                    connection.createStatement().executeUpdate(s) for s in statements
                ]
                connection.commit()
            except Exception:
                connection.rollback()
                raise
        return row_counts

    @contextlib.contextmanager
    def _staged(self, spec: TableSpec, df: DataFrame) -> Iterator[str]:
        staging_table = f"{self.name_of(spec)}_{uuid.uuid4().hex[:12]}"
        self._create(staging_table, spec)
        try:
            self._append(staging_table, df.select(spec.columns))
            yield staging_table
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def _where(self, spec: TableSpec, bounds: Bounds) -> str:
        time_column = spec.partitioning.source if spec.partitioning else "created_at"
        conditions = [
            f"\"{time_column}\" {op} '{bound.date() if spec.schema[time_column].dataType == DATE else bound}'"
            for op, bound in bounds.comparisons.items()
        ]
        if "arrived_at" in self.columns(spec) and bounds.arrived_since:
            arrived_at = '"arrived_at"'
            conditions.append(
                f"({arrived_at} IS NULL OR {arrived_at} >= '{bounds.arrived_since}')"
            )
        return f" WHERE {' AND '.join(conditions)}" if conditions else ""

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format("jdbc").options(**self.properties)
        return reader.options(url=self.url, fetchsize=self.batch_size)

    def _create(self, table: str, spec: TableSpec) -> None:
        empty_df = self.spark.range(0).select().to(spec.schema)
        empty_df.write.jdbc(self.url, table, "ignore", dict(self.properties))

    def _append(self, table: str, df: DataFrame) -> None:
        df = self._convert_times(df, "timestamp_ntz", to_instant)
        writer = df.write.options(
            batchsize=self.batch_size, numPartitions=self.connections
        )
        writer.jdbc(self.url, table, "append", dict(self.properties))

    def _convert_times(
        self, df: DataFrame, from_type: str, convert: Callable[[str, str], Column]
    ) -> DataFrame:
        """Convert timestamp columns, which JDBC transfers as instants in the JVM's time zone."""
        time_zone = self.spark._jvm.java.util.TimeZone.getDefault().getID()
        time_columns = [name for name, data_type in df.dtypes if data_type == from_type]
        return df.withColumns({name: convert(name, time_zone) for name in time_columns})
