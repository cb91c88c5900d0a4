"""Backfill the star schema from the event tables, then update it from the live feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.intake.feed import (
    QUARANTINED_MESSAGES,
    deduplicate_deliveries,
    parse_messages,
    get_rejected_messages,
    get_valid_messages,
)
from adtally.operators.ranges import build_id_range_filter
from adtally.operators.sorting import repartition_for_sort
from adtally.operators.staging import cached
from adtally.plans.daily import daily_ledger, build_daily_rows
from adtally.plans.facts import prepare_facts_for_write
from adtally.plans.progress import report_load
from adtally.plans.refresh import refresh
from adtally.schemas import EVENT_KINDS, LONG, EventKind, TableSpec, build_schema
from adtally.session import run_concurrently
from adtally.sources.inputs import Sources
from adtally.sources.tables import Warehouse
from adtally.streaming.runner import start

_INITIAL_LOAD_STEP = "first_load"


def get_seen_ids_spec(kind: EventKind) -> TableSpec:
    """Return the table spec for all event ids seen so far, loaded or not. Fact rows have no id."""
    return TableSpec(f"seen_{kind.name}_ids", build_schema(id=LONG), sort_by=("id",))


def load_then_follow(
    warehouse: Warehouse,
    feed: DataFrame,
    campaign: DataFrame,
    impressions: DataFrame,
    clicks: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Run the initial load if needed, then append new feed events with no cutoff for late data.

    The feed may overlap the tables and contain duplicates. The first version seen of each event is
    kept, so messages should be delivered in the order they were received. The event tables must
    not change until the initial load completes.
    """
    sources = Sources.of(
        campaign=campaign, ad_impressions=impressions, ad_clicks=clicks
    )
    _ensure_initial_load(warehouse, sources)

    def write_batch(tables: Warehouse, batch: DataFrame) -> None:
        with cached(parse_messages(batch)) as messages:
            quarantine = tables.table(QUARANTINED_MESSAGES)
            report_load(
                quarantine.spec.name, quarantine.append(get_rejected_messages(messages))
            )
            add_events = partial(
                _add_new_events, tables, get_valid_messages(messages), campaign
            )
            run_concurrently(
                tables.spark, [partial(add_events, kind) for kind in EVENT_KINDS]
            )

    return start("star_schema", feed, warehouse, write_batch, every)


def _ensure_initial_load(warehouse: Warehouse, sources: Sources) -> None:
    step_warehouse = warehouse.during(_INITIAL_LOAD_STEP, "done")
    seen_ids_tables = [
        step_warehouse.table(get_seen_ids_spec(kind)) for kind in EVENT_KINDS
    ]
    if not all(_INITIAL_LOAD_STEP in table.steps for table in seen_ids_tables):
        refresh(warehouse, sources)
        for kind, table in zip(EVENT_KINDS, seen_ids_tables):
            table.append(_prepare_ids_for_write(sources.read(kind.source)))


def _add_new_events(
    tables: Warehouse, messages: DataFrame, campaign: DataFrame, kind: EventKind
) -> None:
    seen_ids_table = tables.table(get_seen_ids_spec(kind))
    deliveries = messages.filter(F.col("kind") == kind.name)
    seen_ids = seen_ids_table.read().filter(build_id_range_filter(deliveries))
    # Deduplicate on the join key so both steps share one shuffle and sort.
    first_deliveries = deduplicate_deliveries(deliveries, key=["id"])
    with cached(first_deliveries.join(seen_ids, "id", "left_anti")) as new_events:
        facts = prepare_facts_for_write(new_events, campaign, kind.facts)
        report_load(kind.facts.name, tables.table(kind.facts).append(facts))
        daily_ledger(kind).add(tables, build_daily_rows(new_events, campaign, kind))
        seen_ids_table.append(_prepare_ids_for_write(new_events))


def _prepare_ids_for_write(events: DataFrame) -> DataFrame:
    return repartition_for_sort(events.select("id"), events.count(), "id")
