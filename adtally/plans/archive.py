"""Archive old rows from the fact tables. Daily counts and dimensions are not modified."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.times import timestamp_literal, month_key, month_key_from_date
from adtally.operators.frames import union_all
from adtally.operators.sorting import repartition_for_sort
from adtally.operators.staging import materialize
from adtally.plans.progress import LoadReport, report_load
from adtally.schemas import EventKind
from adtally.sources.tables import Table, Warehouse

_ARCHIVE_STEP = "archive"


def archive_facts(
    warehouse: Warehouse, kind: EventKind, cutoff: datetime
) -> LoadReport:
    """Move facts older than ``cutoff``, unchanged, to their archive table.

    Rows are committed to the archive before they are deleted from the fact table. An interrupted
    move loses no data, and the next job that writes facts completes it. Later months are untouched.
    """
    warehouse.create(kind.archive)
    live, archive = open_fact_tables(warehouse, kind)
    months = [
        month for month in live.partitions if month <= month_key_from_date(cutoff)
    ]
    is_old = F.col("timestamp") < timestamp_literal(cutoff)
    staged_folders, moved_count = archive.stage(
        _repartition_by_time(live.read(months).filter(is_old))
    )
    if moved_count:
        live.step = archive.step = {_ARCHIVE_STEP: " ".join(staged_folders)}
        archive.publish(sorted([*archive.folders, *staged_folders]))
        live.replace(
            _repartition_by_time(live.read(months[-1:]).filter(~is_old)), months
        )
    return report_load(archive.spec.name, moved_count, cutoff)


def open_fact_tables(warehouse: Warehouse, kind: EventKind) -> list[Table]:
    """Open the fact table and its archive, if any, for writing.

    Completes any pending move first, so no fact is in both tables.
    """
    live, *archives = tables = _open(warehouse, kind)
    if pending_move := _find_pending_move(tables):
        archived_rows = _read_moved_rows(pending_move, *archives)
        months = live.partitions_of(archived_rows)
        live.step = {_ARCHIVE_STEP: pending_move}
        live.replace(
            _repartition_by_time(
                materialize(live.read(months).exceptAll(archived_rows))
            ),
            months,
        )
        return _open(warehouse, kind)
    return tables


def read_all_facts(warehouse: Warehouse, kind: EventKind) -> DataFrame:
    """Read live and archived facts with their ``month``, without duplicates from a pending move."""
    tables = _open(warehouse, kind)
    facts = union_all(table.scan() for table in tables)
    if pending_move := _find_pending_move(tables):
        archived_rows = _read_moved_rows(pending_move, tables[-1]).withColumn(
            "month", month_key("timestamp")
        )
        return facts.exceptAll(archived_rows)
    return facts


def _open(warehouse: Warehouse, kind: EventKind) -> list[Table]:
    live = warehouse.table(kind.facts)
    return (
        [live, warehouse.table(kind.archive)]
        if warehouse.has(kind.archive.name)
        else [live]
    )


def _repartition_by_time(facts: DataFrame) -> DataFrame:
    """Repartition file-backed facts for a sorted rewrite. The source row index breaks ties."""
    return repartition_for_sort(
        facts, facts.count(), "timestamp", "_metadata.row_index"
    )


def _find_pending_move(tables: list[Table]) -> str | None:
    """Return the folders of the last archive move if it is not yet applied to the fact table."""
    last_move = tables[-1].steps.get(_ARCHIVE_STEP)
    return last_move if last_move != tables[0].steps.get(_ARCHIVE_STEP) else None


def _read_moved_rows(move: str, archive: Table) -> DataFrame:
    """Read only the rows of ``move``, so facts loaded later are not mistaken for duplicates."""
    paths = [f"{archive.home.path}/{folder}" for folder in move.split()]
    return archive.spark.read.schema(archive.spec.schema).parquet(
        *paths, recursiveFileLookup=True
    )
