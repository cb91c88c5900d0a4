"""Reconcile the warehouse with its sources and backfill data missed by incremental loads."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.times import floor_timestamp, month_key
from adtally.operators.counts import (
    count_events,
    daily_counts,
    filter_known_campaigns,
    merge_counts,
)
from adtally.operators.frames import repeat_rows, union_all
from adtally.operators.joins import join_lookup
from adtally.operators.sorting import repartition_for_sort
from adtally.operators.staging import materialize
from adtally.plans.archive import read_all_facts, open_fact_tables
from adtally.plans.daily import DAILY_KEY, daily_ledger
from adtally.plans.facts import prepare_facts_for_write
from adtally.plans.progress import LoadReport, report_load
from adtally.schemas import EventKind
from adtally.sources.bounds import UNBOUNDED, Bounds
from adtally.sources.inputs import Sources
from adtally.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)

_CAMPAIGN_DAY_KEY = ["campaign_id", "day"]


@dataclass(frozen=True)
class RepairReport:
    """A repair's load reports and the ``reconcile`` rows where a stored count exceeds the source."""

    facts: LoadReport
    daily: LoadReport
    surplus: DataFrame


def reconcile(
    warehouse: Warehouse, sources: Sources, kind: EventKind, bounds: Bounds = UNBOUNDED
) -> DataFrame:
    """Return the campaign days whose source, fact and daily table counts do not all match."""
    source_counts = daily_counts(source_count=sources.read(kind.source, bounds))
    facts = read_all_facts(warehouse, kind).withColumnRenamed("timestamp", "created_at")
    merged_counts = merge_counts(
        _CAMPAIGN_DAY_KEY,
        filter_known_campaigns(source_counts, sources.campaign),
        daily_counts(fact_count=bounds.select(facts)),
        bounds.select(daily_ledger(kind).read(warehouse)).toDF(
            *_CAMPAIGN_DAY_KEY, "daily_count"
        ),
    )
    count_columns = ["source_count", "fact_count", "daily_count"]
    return merged_counts.filter(F.least(*count_columns) != F.greatest(*count_columns))


def backfill_facts(
    warehouse: Warehouse, sources: Sources, kind: EventKind, months: Collection[int]
) -> LoadReport:
    """Overwrite the fact partitions for ``months`` (each ``year * 100 + month``) from the source.

    The new facts use current bids and budgets. Other months are neither read nor modified.
    """
    table, *archives = open_fact_tables(warehouse, kind)
    if not months or any(
        month in archive.partitions for archive in archives for month in months
    ):
        raise ValueError(
            "a backfill needs months that hold no archived facts; a repair takes any"
        )
    events = union_all(
        sources.read(kind.source, Bounds.of_month(month)) for month in set(months)
    )
    facts = prepare_facts_for_write(events, sources.campaign, kind.facts)
    return report_load(table.spec.name, table.replace(facts, months))


def repair(
    warehouse: Warehouse, sources: Sources, kind: EventKind, since: date | None = None
) -> RepairReport:
    """Append missing facts and correct daily undercounts, for all days or from ``since`` onward.

    Existing facts are unchanged, including their prices; missing facts use current prices.
    Campaign days where a stored count exceeds the source are reported but never reduced, because
    the source may have expired its old rows.
    """
    bounds = Bounds.of_days(since) if since else UNBOUNDED
    fact_tables = open_fact_tables(warehouse, kind)
    daily_table = daily_ledger(kind).fold(warehouse)
    mismatches = materialize(reconcile(warehouse, sources, kind, bounds))
    source_count = F.col("source_count")
    surplus = mismatches.filter(F.greatest("fact_count", "daily_count") > source_count)
    if surplus_count := surplus.count():
        log.warning(
            "%d campaign days have more stored %ss than the source",
            surplus_count,
            kind.name,
        )

    fact_mismatches = mismatches.filter(
        (F.col("fact_count") != source_count) & (source_count > 0)
    )
    missing_events = _find_missing_events(
        sources.read(kind.source, bounds),
        fact_tables,
        fact_mismatches.select(_CAMPAIGN_DAY_KEY),
    )
    fact_rows_written = fact_tables[0].append(
        prepare_facts_for_write(missing_events, sources.campaign, kind.facts)
    )
    corrected_counts = mismatches.filter(F.col("daily_count") < source_count).select(
        *_CAMPAIGN_DAY_KEY, source_count
    )
    daily_rows_written = _replace_days(
        daily_table, corrected_counts.toDF(*daily_table.spec.columns)
    )
    return RepairReport(
        report_load(kind.facts.name, fact_rows_written),
        report_load(kind.daily.name, daily_rows_written),
        surplus,
    )


def _find_missing_events(
    events: DataFrame, fact_tables: list[Table], mismatched_days: DataFrame
) -> DataFrame:
    """Return a synthetic event for each source event missing from the fact tables.

    Facts have no ids, so missing events are found by comparing counts per campaign and second.
    """
    months = [
        month
        for (month,) in mismatched_days.select(month_key("day")).distinct().collect()
    ]
    first_day, last_day = mismatched_days.agg(F.min("day"), F.max("day")).first()
    if not months:
        return events.limit(0)

    def filter_mismatched_days(df: DataFrame) -> DataFrame:
        dated_df = (
            Bounds.of_days(first_day, last_day)
            .select(df)
            .withColumn("day", F.to_date("created_at"))
        )
        return join_lookup(
            dated_df, mismatched_days, _CAMPAIGN_DAY_KEY, "created_at", "left_semi"
        )

    stored_facts = union_all(table.read(months) for table in fact_tables)
    counts_per_second = count_events(
        floor_timestamp("created_at", "1 second").alias("created_at"),
        wanted=filter_mismatched_days(events),
        stored=filter_mismatched_days(
            stored_facts.withColumnRenamed("timestamp", "created_at")
        ),
    )
    missing_count = F.col("wanted") - F.col("stored")
    missing_events = repeat_rows(
        counts_per_second.filter(missing_count > 0), missing_count
    ).select("campaign_id", "created_at")
    return materialize(missing_events.withColumn("id", F.monotonically_increasing_id()))


def _replace_days(table: Table, counts: DataFrame) -> int:
    months = table.partitions_of(counts)
    stored_counts = table.read(months)
    upserted_counts = stored_counts.join(counts, DAILY_KEY, "left_anti").unionByName(
        counts
    )
    max_rows = stored_counts.unionByName(counts).count()
    return table.replace(
        repartition_for_sort(upserted_counts, max_rows, "created_at", "campaign_id"),
        months,
    )
