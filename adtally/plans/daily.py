"""Load the daily tables, which hold event counts per known campaign and day."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.times import month_key_from_date
from adtally.operators.counts import daily_counts, filter_known_campaigns
from adtally.operators.frames import union_with_label, union_all
from adtally.operators.sorting import repartition_for_sort
from adtally.operators.staging import materialize
from adtally.plans.ledger import MergeOnReadTable
from adtally.plans.progress import (
    LoadPlan,
    LoadReport,
    compute_cutoff,
    get_latest_timestamp,
    report_load,
)
from adtally.schemas import EVENT_KINDS, EventKind
from adtally.sources.bounds import Bounds
from adtally.sources.database import Database
from adtally.sources.inputs import Sources
from adtally.sources.tables import Table, Warehouse

DAILY_KEY = ["campaign_id", "created_at"]


def daily_ledger(kind: EventKind) -> MergeOnReadTable:
    """Return a merge-on-read view of a daily table and its pending streaming changes."""
    return MergeOnReadTable.of_counts(kind.daily, kind.count_column)


def materialize_daily_counts(events: DataFrame) -> DataFrame:
    """Materialize ``count`` per ``campaign_id`` and ``day`` for reuse, keeping unknown campaigns."""
    return materialize(daily_counts(count=events))


def build_daily_rows(
    events: DataFrame,
    campaign: DataFrame,
    kind: EventKind,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Aggregate ``events`` into daily table rows. Days without events are omitted.

    If ``counts`` from ``materialize_daily_counts`` is given, the events are not read again.
    """
    counts = daily_counts(count=events) if counts is None else counts
    column_mapping = {"day": "created_at", "count": kind.count_column}
    return filter_known_campaigns(counts.withColumnsRenamed(column_mapping), campaign)


def load_daily(warehouse: Warehouse, sources: Sources, kind: EventKind) -> LoadReport:
    """Append counts of the events strictly after the midnight that ends the latest stored day.

    Existing rows are never updated, so a partially loaded day remains undercounted until
    ``restate_daily`` recomputes it.
    """
    return daily_load(warehouse, kind).run(sources)


def restate_daily(
    warehouse: Warehouse, sources: Sources, kind: EventKind, since: date
) -> LoadReport:
    """Recompute daily counts from ``since`` onward. Earlier months are neither read nor written."""
    return _plan_recount(daily_ledger(kind).fold(warehouse), kind, since).run(sources)


def daily_load(
    warehouse: Warehouse, kind: EventKind, restate_since: date | None = None
) -> LoadPlan:
    """Plan the next incremental load.

    A restatement starts no later than the latest stored day, so that no days are skipped.
    """
    table = daily_ledger(kind).fold(warehouse)
    latest = get_latest_timestamp(table)
    if latest and restate_since:
        return _plan_recount(table, kind, min(restate_since, latest.date()))
    cutoff = compute_cutoff(latest, timedelta(days=1))

    def append_counts(
        events: DataFrame, campaign: DataFrame, counts: DataFrame | None
    ) -> LoadReport:
        daily_rows = _prepare_daily_write(events, campaign, kind, counts)
        return report_load(table.spec.name, table.append(daily_rows), cutoff)

    return LoadPlan(kind.source, Bounds(after=cutoff), append_counts)


def read_daily_tables(store: Warehouse | Database) -> DataFrame:
    """Read the counts of both event kinds as ``kind``, ``campaign_id``, ``day`` and ``events``."""
    columns = ["campaign_id", "day", "events"]
    tables = {kind.name: store.read(kind.daily).toDF(*columns) for kind in EVENT_KINDS}
    return union_with_label("kind", tables)


def _plan_recount(table: Table, kind: EventKind, since: date) -> LoadPlan:
    bounds = Bounds.of_days(since)
    first_month = month_key_from_date(since)

    def replace_counts(
        events: DataFrame, campaign: DataFrame, counts: DataFrame | None
    ) -> LoadReport:
        retained_rows = table.read([first_month]).filter(
            F.col("created_at") < F.lit(since)
        )
        months = [month for month in table.partitions if month >= first_month]
        daily_rows = _prepare_daily_write(events, campaign, kind, counts, retained_rows)
        return report_load(
            table.spec.name, table.replace(daily_rows, months), bounds.since
        )

    return LoadPlan(kind.source, bounds, replace_counts)


def _prepare_daily_write(
    events: DataFrame,
    campaign: DataFrame,
    kind: EventKind,
    counts: DataFrame | None,
    *retained_rows: DataFrame,
) -> DataFrame:
    """Union the daily rows of ``events`` with ``retained_rows``; repartition to bound sort memory."""
    counts = materialize_daily_counts(events) if counts is None else counts
    daily_rows = union_all(
        [*retained_rows, build_daily_rows(events, campaign, kind, counts)]
    )
    max_rows = union_all([*retained_rows, counts]).count()
    return repartition_for_sort(daily_rows, max_rows, "created_at", "campaign_id")
