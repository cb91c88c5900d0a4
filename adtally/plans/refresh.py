"""Scheduled job that refreshes all six tables of the star schema."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.times import month_key
from adtally.operators.counts import daily_counts, filter_known_campaigns
from adtally.operators.frames import union_with_label
from adtally.operators.staging import materialize
from adtally.plans.daily import materialize_daily_counts, daily_load
from adtally.plans.dimensions import CALENDAR_END, load_calendar, load_new_campaigns
from adtally.plans.facts import fact_load
from adtally.plans.progress import LoadReport
from adtally.schemas import (
    CAMPAIGN,
    CAMPAIGN_DIMENSION,
    EVENT_KINDS,
    TIME_DIMENSION,
    EventKind,
    SchemaMismatchError,
)
from adtally.session import run_concurrently
from adtally.sources.bounds import Bounds
from adtally.sources.inputs import Sources
from adtally.sources.tables import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Load reports and deferred (``held``) event counts by ``kind``, ``campaign_id`` and ``day``."""

    loads: list[LoadReport]
    held_back: DataFrame


def refresh(
    warehouse: Warehouse,
    sources: Sources,
    restate_since: date | None = None,
    calendar_end: datetime = CALENDAR_END,
) -> list[LoadReport]:
    """Run the six loads, creating missing tables, and report the rows written by each.

    Every load derives its starting point from its target table, so the same call handles initial
    loads, incremental loads and restarts after a failure. With ``restate_since``, non-empty daily
    tables are recomputed from that date or their latest day, whichever is earlier, instead of only
    appended to. Each event source is read once, from the earlier of its daily and fact cutoffs.
    A source with a missing column, bid or budget fails validation before anything is written.

    Writes use optimistic concurrency: a load commits only if its table is unchanged since it was
    opened. When two runs overlap, one commits and the other raises ``ConcurrentWriteError``.
    """
    spark = warehouse.spark
    checks = [partial(sources.check, kind.source) for kind in EVENT_KINDS]
    campaign, *_ = run_concurrently(
        spark, [partial(_read_validated_campaigns, sources), *checks]
    )

    def load_events(kind: EventKind) -> list[LoadReport]:
        planners = partial(daily_load, restate_since=restate_since), fact_load
        plans = run_concurrently(
            spark, [partial(planner, warehouse, kind) for planner in planners]
        )
        widest_bounds = min(
            (plan.bounds for plan in plans), key=lambda bounds: bounds.start
        )
        events = sources.read(kind.source, widest_bounds)
        # Reuse the daily counts to size and balance the fact write, unless the facts start earlier.
        counts = (
            materialize_daily_counts(events)
            if widest_bounds == plans[0].bounds
            else None
        )
        jobs = [
            partial(plan.write, plan.bounds.select(events), campaign, counts)
            for plan in plans
        ]
        return run_concurrently(spark, jobs)

    calendar_report, campaign_report, *reports_by_kind = run_concurrently(
        spark,
        [
            partial(load_calendar, warehouse, end=calendar_end),
            partial(load_new_campaigns, warehouse, campaign),
            *(partial(load_events, kind) for kind in EVENT_KINDS),
        ],
    )
    daily_reports, fact_reports = zip(*reports_by_kind)
    return [calendar_report, campaign_report, *daily_reports, *fact_reports]


def refresh_at(
    warehouse: Warehouse,
    sources: Sources,
    started_at: datetime,
    lookback: timedelta = timedelta(days=8),
    calendar_end: datetime = CALENDAR_END,
) -> RunReport:
    """Run a refresh that tolerates future-dated events and outages.

    Events dated after ``started_at`` are deferred to a later run. The daily tables are recomputed
    over the ``lookback`` window, or from their latest stored day if that is earlier.
    """
    restate_since = started_at.date() - lookback
    load_reports = refresh(
        warehouse, sources.created_by(started_at), restate_since, calendar_end
    )
    future_counts = {
        kind.name: daily_counts(
            held=sources.read(kind.source, Bounds(after=started_at))
        )
        for kind in EVENT_KINDS
    }
    deferred_counts = materialize(
        filter_known_campaigns(
            union_with_label("kind", future_counts), sources.campaign
        )
    )
    totals = dict(deferred_counts.groupBy("kind").sum("held").collect())
    log.info("events held back by the run of %s: %s", started_at, totals or "none")
    return RunReport(load_reports, deferred_counts)


def summarize_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return row and event counts per table and month, using month 0 if there is no time column."""
    month, zero = F.col("month"), F.lit(0)
    measures = [
        (TIME_DIMENSION, month_key("timestamp"), zero),
        (CAMPAIGN_DIMENSION, zero, zero),
        *((kind.daily, month, F.col(kind.count_column)) for kind in EVENT_KINDS),
        *((kind.facts, month, F.lit(1)) for kind in EVENT_KINDS),
    ]
    tables = {
        spec.name: warehouse.table(spec).scan().select(*columns).toDF("month", "events")
        for spec, *columns in measures
    }
    return (
        union_with_label("table_name", tables)
        .groupBy("table_name", "month")
        .agg(F.count("*").alias("row_count"), F.sum("events").alias("events"))
    )


def _read_validated_campaigns(sources: Sources) -> DataFrame:
    """Read the campaigns, raising ``SchemaMismatchError`` if any bid or budget is null.

    A column missing from only some files is read as nulls, which a load would store permanently.
    """
    campaign = sources.read(CAMPAIGN)
    invalid_campaigns = campaign.filter(
        F.col("bid").isNull() | F.col("budget").isNull()
    )
    if invalid_rows := invalid_campaigns.select("id").take(1):
        raise SchemaMismatchError(
            f"campaign: no bid or budget for id {invalid_rows[0].id}"
        )
    return campaign
