"""Fact table loads: one row per event, enriched with campaign attributes as of load time."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.times import floor_timestamp
from adtally.operators.counts import campaign_lookup, filter_complete_events
from adtally.operators.joins import fits_broadcast, join_lookup, find_orphans
from adtally.operators.ranges import build_id_range_filter
from adtally.operators.sorting import ROWS_PER_SORT, repartition_for_sort
from adtally.operators.staging import materialize
from adtally.plans.archive import open_fact_tables
from adtally.plans.progress import (
    LoadPlan,
    LoadReport,
    compute_cutoff,
    get_latest_timestamp,
    report_load,
)
from adtally.schemas import (
    AD_CLICKS,
    AD_IMPRESSIONS,
    FACT_IMPRESSIONS,
    INT,
    LONG,
    TIME,
    EventKind,
    TableSpec,
    build_schema,
)
from adtally.sources.bounds import Bounds
from adtally.sources.inputs import Sources
from adtally.sources.tables import Table, Warehouse

TRACKED_IMPRESSIONS = replace(
    FACT_IMPRESSIONS,
    name="fact_impressions_tracked",
    schema=build_schema(
        impression_id=LONG,
        advertiser_id=LONG,
        campaign_id=LONG,
        timestamp=TIME,
        load_run=INT,
    ),
)
HELD_IMPRESSIONS = replace(AD_IMPRESSIONS, name="held_impressions")

_CAMPAIGN_ATTRIBUTES = ("advertiser_id", "bid", "budget")
_TRACKED_LOAD_STEP = "tracked_load"
_WRITE_ORDER = ("timestamp", "id")


def build_facts(
    events: DataFrame,
    campaign: DataFrame,
    spec: TableSpec,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Enrich events with the campaign columns in ``spec``, dropping incomplete or unmatched events.

    ``timestamp`` is the event time truncated to the second. All event columns are preserved.
    Pass event ``counts`` by ``campaign_id`` so the join does not have to scan for skewed keys.
    """
    timestamped_events = filter_complete_events(events).withColumn(
        "timestamp", floor_timestamp("created_at", "1 second")
    )
    lookup = _select_campaign_attributes(campaign, spec)
    return join_lookup(
        timestamped_events, lookup, ["campaign_id"], spread_by="id", counts=counts
    )


def prepare_facts_for_write(
    events: DataFrame,
    campaign: DataFrame,
    spec: TableSpec,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run ``build_facts`` and repartition the result to bound the rows each write task sorts.

    ``counts`` must cover all of the events and may cover a superset. If it is omitted, the events
    are counted first, so they should be cheap to recompute.
    """
    facts = build_facts(events, campaign, spec, counts)
    max_rows = (
        events.count()
        if counts is None
        else (counts.agg(F.sum("count")).first()[0] or 0)
    )
    if max_rows <= ROWS_PER_SORT and not fits_broadcast(
        _select_campaign_attributes(campaign, spec)
    ):
        # After a shuffle by campaign, every task would write a file to every month partition.
        return facts.repartitionByRange(*_WRITE_ORDER)
    return repartition_for_sort(facts, max_rows, *_WRITE_ORDER)


def load_facts(warehouse: Warehouse, sources: Sources, kind: EventKind) -> LoadReport:
    """Append events created after the high-water mark, the end of the latest stored second.

    This reads little data, but permanently skips late-arriving events and those that follow a
    future-dated event. The ``repair`` module recovers them; ``load_tracked_impressions`` and the
    streaming jobs avoid the problem.
    """
    return fact_load(warehouse, kind).run(sources)


def fact_load(warehouse: Warehouse, kind: EventKind) -> LoadPlan:
    """Plan the next incremental load. Archived facts count as stored and are never reloaded."""
    table, *archives = open_fact_tables(warehouse, kind)
    cutoff = compute_cutoff(
        get_latest_timestamp(table, *archives), timedelta(seconds=1)
    )

    def append_facts(
        events: DataFrame, campaign: DataFrame, counts: DataFrame | None
    ) -> LoadReport:
        if cutoff and counts is not None:
            counts = counts.filter(F.col("day") >= F.lit(cutoff.date()))
        facts = prepare_facts_for_write(events, campaign, kind.facts, counts)
        return report_load(table.spec.name, table.append(facts), cutoff)

    return LoadPlan(kind.source, Bounds(after=cutoff), append_facts)


def load_tracked_impressions(
    warehouse: Warehouse, sources: Sources, arrived_since: datetime | None = None
) -> list[LoadReport]:
    """Load every impression exactly once, deduplicating by id instead of using a time cutoff.

    Impressions with no matching campaign are held in a side table and retried by each later run.
    ``arrived_since`` skips source rows that arrived earlier; pass the start time of the last
    completed run. Stored ids are read only in ranges around the candidate ids, so a row that
    remains held does not cause extra scans of historical data.
    """
    fact_table = warehouse.table(TRACKED_IMPRESSIONS)
    held_table = warehouse.table(HELD_IMPRESSIONS)
    run_number = int(fact_table.steps.get(_TRACKED_LOAD_STEP, 0)) + 1
    fact_table.step = {_TRACKED_LOAD_STEP: str(run_number)}

    pending_events = filter_complete_events(
        sources.read(AD_IMPRESSIONS, Bounds(arrived_since=arrived_since))
    )
    if held_table.folders:
        pending_events = materialize(
            pending_events.unionByName(held_table.read()).dropDuplicates(["id"])
        )
    campaign = sources.campaign
    candidates = build_facts(pending_events, campaign, TRACKED_IMPRESSIONS)
    new_facts = _exclude_stored_events(
        candidates.drop("created_at", "arrived_at"), fact_table
    ).withColumns({"impression_id": F.col("id"), "load_run": F.lit(run_number)})
    new_facts = repartition_for_sort(new_facts, pending_events.count(), *_WRITE_ORDER)
    unmatched_events = find_orphans(
        pending_events, campaign_lookup(campaign), "campaign_id", spread_by="id"
    )
    # Write the facts first: a failure between the writes may retry loaded rows, but loses no data.
    return [
        report_load(fact_table.spec.name, fact_table.append(new_facts)),
        report_load(held_table.spec.name, held_table.replace(unmatched_events)),
    ]


def extract_clicks_after(sources: Sources, cutoff: datetime) -> DataFrame:
    """Extract the known campaigns' clicks created strictly after ``cutoff``, at full precision."""
    advertiser_lookup = campaign_lookup(sources.campaign, "advertiser_id")
    recent_clicks = sources.read(AD_CLICKS, Bounds(after=cutoff))
    clicks = join_lookup(
        recent_clicks, advertiser_lookup, ["campaign_id"], spread_by="id"
    )
    click_id = F.col("id").alias("click_id")
    return clicks.select(click_id, "advertiser_id", "campaign_id", "created_at")


def _select_campaign_attributes(campaign: DataFrame, spec: TableSpec) -> DataFrame:
    return campaign_lookup(
        campaign, *(c for c in _CAMPAIGN_ATTRIBUTES if c in spec.columns)
    )


def _exclude_stored_events(candidates: DataFrame, fact_table: Table) -> DataFrame:
    if not fact_table.folders:
        return candidates
    candidates = materialize(candidates)
    stored_ids = fact_table.read(fact_table.partitions_of(candidates)).select(
        F.col("impression_id").alias("id")
    )
    return candidates.join(
        stored_ids.filter(build_id_range_filter(candidates)), "id", "left_anti"
    )
