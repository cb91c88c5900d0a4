"""The raw tables of the advertising platform, read with their declared schemas."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally import schemas
from adtally.functions.times import timestamp_literal
from adtally.operators.staging import materialize
from adtally.schemas import TableSpec
from adtally.sources.bounds import UNBOUNDED, Bounds
from adtally.sources.database import Database
from adtally.sources.footers import read_footer_columns
from adtally.sources.tables import Warehouse


@dataclass(frozen=True)
class Sources:
    """Storage-agnostic access to the source tables.

    ``reader`` returns a table's rows within the given bounds. ``check`` raises if a table is
    missing a declared column, without fetching any rows.
    """

    reader: Callable[[TableSpec, Bounds], DataFrame]
    check: Callable[[TableSpec], object] = lambda spec: None

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Sources:
        """Create sources backed by warehouse tables, falling back to ``<name>.parquet`` files."""
        warehouse = Warehouse(spark, folder)
        validated_tables = set()

        def scan(spec: TableSpec) -> DataFrame:
            if warehouse.has(spec.name):
                return warehouse.read(spec)
            path = f"{folder}/{spec.name}.parquet"
            df = spark.read.schema(spec.schema).parquet(path)
            # A column missing from the footer may still be a partition column.
            if spec.name not in validated_tables and set(spec.columns) - set(
                read_footer_columns(df)
            ):
                spec.require_columns(spark.read.parquet(path).columns)
            validated_tables.add(spec.name)
            return df

        return cls(lambda spec, bounds: bounds.select(scan(spec)), scan)

    @classmethod
    def in_database(cls, database: Database) -> Sources:
        """Create database-backed sources with bounds pushed down. Use a new instance per run.

        Each extract is fetched once and materialized in the scratch directory, so losing an
        executor does not rerun the query and joins are planned with accurate size statistics.
        """
        locks: dict[str, threading.Lock] = {}
        extracts: dict[tuple[str, Bounds], DataFrame] = {}

        def read(spec: TableSpec, bounds: Bounds) -> DataFrame:
            with locks.setdefault(spec.name, threading.Lock()):
                if (spec.name, bounds) not in extracts:
                    extracts[spec.name, bounds] = materialize(
                        database.read(spec, bounds)
                    )
                return extracts[spec.name, bounds]

        return cls(read, database.columns)

    @classmethod
    def of(cls, **tables: DataFrame) -> Sources:
        """Create sources from existing DataFrames, keyed by table name."""
        return cls(
            lambda spec, bounds: bounds.select(tables[spec.name]),
            lambda spec: spec.require_columns(tables[spec.name].columns),
        )

    def as_of(self, cutoff: datetime | None) -> Sources:
        """Return a point-in-time view with only the events that arrived before ``cutoff``."""
        return (
            self._events_where(F.col("arrived_at") < timestamp_literal(cutoff))
            if cutoff
            else self
        )

    def created_by(self, cutoff: datetime) -> Sources:
        """Return sources that exclude events created after ``cutoff``.

        Incremental loads resume from a high-water mark, so one event timestamped years in the
        future would block all later loads. Scheduled runs pass their start time as the cutoff,
        which defers such events until their timestamp has passed.
        """
        return self._events_where(F.col("created_at") <= timestamp_literal(cutoff))

    def with_campaign(self, campaign: DataFrame) -> Sources:
        """Return sources with the campaign table overridden by ``campaign``."""

        def read(spec: TableSpec, bounds: Bounds) -> DataFrame:
            return campaign if spec == schemas.CAMPAIGN else self.reader(spec, bounds)

        return replace(self, reader=read)

    def with_drifting_events(self) -> Sources:
        """Return sources that union each event table with its device-timestamped events."""
        drift_specs = {kind.source.name: kind.drifting for kind in schemas.EVENT_KINDS}

        def read(spec: TableSpec, bounds: Bounds) -> DataFrame:
            df = self.reader(spec, bounds)
            drift_spec = drift_specs.get(spec.name)
            return df.unionByName(self.reader(drift_spec, bounds)) if drift_spec else df

        return replace(self, reader=read)

    def read(self, spec: TableSpec, bounds: Bounds = UNBOUNDED) -> DataFrame:
        return self.reader(spec, bounds)

    @property
    def advertiser(self) -> DataFrame:
        return self.read(schemas.ADVERTISER)

    @property
    def campaign(self) -> DataFrame:
        return self.read(schemas.CAMPAIGN)

    @property
    def impressions(self) -> DataFrame:
        return self.read(schemas.AD_IMPRESSIONS)

    @property
    def clicks(self) -> DataFrame:
        return self.read(schemas.AD_CLICKS)

    @property
    def updates(self) -> DataFrame:
        return self.read(schemas.CAMPAIGN_UPDATES)

    @property
    def uploads(self) -> DataFrame:
        return self.read(schemas.CAMPAIGN_UPLOADS)

    @property
    def feed(self) -> DataFrame:
        return self.read(schemas.EVENT_FEED)

    def _events_where(self, condition: Column) -> Sources:
        event_tables = [kind.source for kind in schemas.EVENT_KINDS]

        def read(spec: TableSpec, bounds: Bounds) -> DataFrame:
            df = self.reader(spec, bounds)
            return df.filter(condition) if spec in event_tables else df

        return replace(self, reader=read)
