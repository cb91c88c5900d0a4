"""High-water marks, plans and reports for incremental loads."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.frames import union_all
from adtally.schemas import TIME, TableSpec
from adtally.sources.bounds import Bounds
from adtally.sources.inputs import Sources
from adtally.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """The result of a single table load."""

    table: str
    rows_written: int
    cutoff: datetime | None = None


@dataclass(frozen=True)
class LoadPlan:
    """A load whose source read bounds have been resolved.

    ``write`` takes the events, the campaigns, and the daily load's counts if the run shares them.
    """

    source: TableSpec
    bounds: Bounds
    write: Callable[[DataFrame, DataFrame, DataFrame | None], LoadReport]

    def run(self, sources: Sources) -> LoadReport:
        return self.write(
            sources.read(self.source, self.bounds), sources.campaign, None
        )


def report_load(
    table_name: str, rows_written: int, cutoff: datetime | None = None
) -> LoadReport:
    log.info(
        "%s: wrote %d rows (cutoff: %s)", table_name, rows_written, cutoff or "none"
    )
    return LoadReport(table_name, rows_written, cutoff)


def get_latest_timestamp(*tables: Table) -> datetime | None:
    """Return the latest timestamp across month-partitioned tables, or None if they are empty.

    Only the latest month partition is read.
    """
    last_month = sorted(month for table in tables for month in table.partitions)[-1:]
    if not last_month:
        return None
    last_month_df = union_all(table.read(last_month) for table in tables)
    return last_month_df.agg(
        F.max(tables[0].spec.partitioning.source).cast(TIME)
    ).first()[0]


def compute_cutoff(
    latest_timestamp: datetime | None, resolution: timedelta
) -> datetime | None:
    """Return the end of the latest stored second or day, or None if nothing is stored."""
    return (
        latest_timestamp
        and min(latest_timestamp, datetime.max - resolution) + resolution
    )
