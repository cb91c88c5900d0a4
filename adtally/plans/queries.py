"""End-to-end queries that run loads on a directory of source tables and return the stored results.

Each query starts from an empty warehouse: the one in ``warehouse_dir``, or else a new one in the
session's scratch directory. Those with ``first_run_at`` replay a schedule using event arrival
times: the first run reads the events that had arrived by then, and the second has access to all
events. This shows which events a load strategy captures or misses before it goes into production.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.amounts import as_double
from adtally.operators.counts import (
    daily_counts,
    filter_known_campaigns,
    merge_counts,
    sum_columns,
)
from adtally.operators.frames import union_with_label
from adtally.operators.staging import materialize
from adtally.plans import archive, daily, dimensions, facts, repair, versions
from adtally.plans.progress import LoadReport
from adtally.plans.refresh import summarize_warehouse, refresh, refresh_at
from adtally.schemas import (
    CAMPAIGN_DIMENSION,
    CLICK,
    EVENT_KINDS,
    IMPRESSION,
    TIME,
    EventKind,
)
from adtally.session import run_concurrently
from adtally.sources.database import Database
from adtally.sources.inputs import Sources
from adtally.sources.tables import Warehouse

FIRST_RUN_AT = datetime(2025, 1, 15, 12)


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_run_at: datetime = FIRST_RUN_AT,
) -> DataFrame:
    """Return row counts per table and month after initial and incremental runs of all six loads."""
    warehouse, sources = _open(spark, source_dir, warehouse_dir)
    refresh(warehouse, sources.as_of(first_run_at))
    refresh(warehouse, sources)
    return summarize_warehouse(warehouse)


def load_time_dimension(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    start: datetime = dimensions.CALENDAR_START,
    end: datetime = dimensions.CALENDAR_END,
    steps: Sequence[str] = tuple(dimensions.CALENDAR_STEPS),
) -> DataFrame:
    """Load and return the day, month, quarter and year calendars, with event counts per period."""
    warehouse, sources = _open(spark, source_dir, warehouse_dir)
    loads = [
        partial(dimensions.load_calendar, warehouse, start, end, step) for step in steps
    ]
    run_concurrently(spark, loads)
    counts = daily_counts(impressions=sources.impressions, clicks=sources.clicks)
    sum_exprs = sum_columns("impressions", "clicks")
    daily_totals = materialize(
        filter_known_campaigns(counts, sources.campaign).groupBy("day").agg(*sum_exprs)
    )

    def read_calendar_with_counts(step: str) -> DataFrame:
        period_start = F.col("day") if step == "day" else F.trunc("day", step)
        period_totals = daily_totals.groupBy(
            period_start.cast(TIME).alias("timestamp")
        ).agg(*sum_exprs)
        calendar = warehouse.read(dimensions.get_calendar_spec(step))
        return calendar.join(period_totals, "timestamp", "left").fillna(0)

    return union_with_label(
        "step", {step: read_calendar_with_counts(step) for step in steps}
    )


def load_campaign_dimension(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the campaign dimension after its initial load."""
    warehouse, sources = _open(spark, source_dir, warehouse_dir)
    dimensions.load_new_campaigns(warehouse, sources.campaign)
    return warehouse.read(CAMPAIGN_DIMENSION)


def load_fact_impressions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the impression facts after their initial load."""
    warehouse, sources = _open(spark, source_dir, warehouse_dir)
    facts.load_facts(warehouse, sources, IMPRESSION)
    return warehouse.read(IMPRESSION.facts)


def load_fact_clicks(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the click facts after their initial load."""
    warehouse, sources = _open(spark, source_dir, warehouse_dir)
    facts.load_facts(warehouse, sources, CLICK)
    return warehouse.read(CLICK.facts)


def load_daily_impressions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the daily impression counts after their initial load."""
    warehouse, sources = _open(spark, source_dir, warehouse_dir)
    daily.load_daily(warehouse, sources, IMPRESSION)
    return warehouse.read(IMPRESSION.daily)


def load_daily_clicks(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the daily click counts after their initial load."""
    warehouse, sources = _open(spark, source_dir, warehouse_dir)
    daily.load_daily(warehouse, sources, CLICK)
    return warehouse.read(CLICK.daily)


def campaign_dimension_increment(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the campaign dimension after inserting campaigns that appear only in the updates."""
    warehouse, sources = _open(spark, source_dir, warehouse_dir)
    dimensions.load_new_campaigns(warehouse, sources.campaign)
    latest_updates = versions.to_campaign_schema(
        versions.latest(versions.select_price_columns(sources.updates))
    )
    dimensions.load_new_campaigns(warehouse, latest_updates)
    return warehouse.read(CAMPAIGN_DIMENSION)


def fact_impressions_increment(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_run_at: datetime = FIRST_RUN_AT,
) -> DataFrame:
    """Return the impression facts after an incremental load from the latest stored timestamp."""
    warehouse, sources = _open(spark, source_dir, warehouse_dir)
    replay(facts.load_facts, warehouse, sources, IMPRESSION, first_run_at)
    return warehouse.read(IMPRESSION.facts)


def fact_clicks_increment(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_run_at: datetime = FIRST_RUN_AT,
) -> DataFrame:
    """Return the click facts after an incremental load from the latest stored timestamp."""
    warehouse, sources = _open(spark, source_dir, warehouse_dir)
    replay(facts.load_facts, warehouse, sources, CLICK, first_run_at)
    return warehouse.read(CLICK.facts)


def daily_impressions_increment(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_run_at: datetime = FIRST_RUN_AT,
) -> DataFrame:
    """Return the daily impression counts after an incremental load from the latest stored day."""
    warehouse, sources = _open(spark, source_dir, warehouse_dir)
    replay(daily.load_daily, warehouse, sources, IMPRESSION, first_run_at)
    return warehouse.read(IMPRESSION.daily)


def daily_clicks_increment(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_run_at: datetime = FIRST_RUN_AT,
) -> DataFrame:
    """Return the daily click counts after an incremental load from the latest stored day."""
    warehouse, sources = _open(spark, source_dir, warehouse_dir)
    replay(daily.load_daily, warehouse, sources, CLICK, first_run_at)
    return warehouse.read(CLICK.daily)


def fact_prices_at_load_time(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_run_at: datetime = FIRST_RUN_AT,
) -> DataFrame:
    """Return impressions and cost per campaign, bid and budget, with updates between two loads."""
    warehouse, sources = _open(spark, source_dir, warehouse_dir)
    facts.load_facts(warehouse, sources.as_of(first_run_at), IMPRESSION)
    updated_sources = sources.with_campaign(
        versions.current_campaigns(sources.campaign, sources.updates)
    )
    facts.load_facts(warehouse, updated_sources, IMPRESSION)
    return (
        warehouse.read(IMPRESSION.facts)
        .groupBy("campaign_id", "bid", "budget")
        .agg(F.count("*").alias("impressions"))
        .withColumn("cost", as_double(F.col("impressions") * F.col("bid")))
    )


def upsert_campaigns(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert updates into the campaign dimension and return it with each row's merge outcome."""
    warehouse, sources = _open(spark, source_dir, warehouse_dir)
    dimensions.load_new_campaigns(warehouse, sources.campaign)
    current_prices = versions.get_current_prices(sources.campaign, sources.updates)
    return dimensions.merge_campaigns(warehouse, current_prices)


def campaign_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the SCD Type 2 campaign dimension, with the validity period of each bid and budget."""
    warehouse, sources = _open(spark, source_dir, warehouse_dir)
    dimensions.load_campaign_history(warehouse, sources.campaign, sources.updates)
    return warehouse.read(dimensions.CAMPAIGN_HISTORY)


def restate_daily_counts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_run_at: datetime = FIRST_RUN_AT,
    lookback_days: int = 8,
) -> DataFrame:
    """Return both daily tables after a second run has recomputed the lookback window."""
    warehouse, sources = _open(spark, source_dir, warehouse_dir)
    restate_since = first_run_at.date() - timedelta(lookback_days)

    def load_and_restate(kind: EventKind) -> None:
        daily.load_daily(warehouse, sources.as_of(first_run_at), kind)
        daily.restate_daily(warehouse, sources, kind, restate_since)

    run_concurrently(spark, [partial(load_and_restate, kind) for kind in EVENT_KINDS])
    return daily.read_daily_tables(warehouse)


def lossless_fact_increment(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_run_at: datetime = FIRST_RUN_AT,
) -> DataFrame:
    """Return impression facts loaded by id, with events and campaigns arriving between two runs."""
    warehouse, sources = _open(spark, source_dir, warehouse_dir)
    facts.load_tracked_impressions(warehouse, sources.as_of(first_run_at))
    updated_sources = sources.with_campaign(
        versions.with_new_campaigns(sources.campaign, sources.updates)
    )
    facts.load_tracked_impressions(
        warehouse, updated_sources, arrived_since=first_run_at
    )
    return warehouse.read(facts.TRACKED_IMPRESSIONS)


def backfill_month(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_run_at: datetime = datetime(2025, 1, 1),
    month: int = 202412,
) -> DataFrame:
    """Count impression facts per campaign and month, before and after backfilling one month."""
    warehouse, sources = _open(spark, source_dir, warehouse_dir)
    facts.load_facts(warehouse, sources.as_of(first_run_at), IMPRESSION)
    snapshots = {"rows_before": warehouse.table(IMPRESSION.facts).scan()}
    repair.backfill_facts(warehouse, sources, IMPRESSION, [month])
    snapshots["rows_after"] = warehouse.table(IMPRESSION.facts).scan()
    return (
        union_with_label("state", snapshots)
        .groupBy("campaign_id", "month")
        .agg(*(F.count_if(F.col("state") == state).alias(state) for state in snapshots))
    )


def repair_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_run_at: datetime = FIRST_RUN_AT,
) -> DataFrame:
    """Run two refreshes, then count stored events per table and month before and after a repair."""
    warehouse, sources = _open(spark, source_dir, warehouse_dir)
    refresh(warehouse, sources.as_of(first_run_at))
    refresh(warehouse, sources)

    def count_stored_events(count_column: str) -> DataFrame:
        monthly_counts = summarize_warehouse(warehouse).filter(F.col("events") > 0)
        return monthly_counts.select(
            "table_name", "month", F.col("events").alias(count_column)
        )

    counts_before = count_stored_events("events_before")
    run_concurrently(
        spark,
        [partial(repair.repair, warehouse, sources, kind) for kind in EVENT_KINDS],
    )
    return merge_counts(
        ["table_name", "month"], counts_before, count_stored_events("events_after")
    )


def replay(
    load: Callable[[Warehouse, Sources, EventKind], LoadReport],
    warehouse: Warehouse,
    sources: Sources,
    kind: EventKind,
    *run_times: datetime,
) -> list[LoadReport]:
    """Run a load on the sources as of each of ``run_times``, then on the current sources."""
    return [
        load(warehouse, sources.as_of(run_time), kind)
        for run_time in (*run_times, None)
    ]


def _open(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> tuple[Warehouse, Sources]:
    warehouse = Warehouse.at(spark, warehouse_dir)
    if warehouse.specs():
        raise FileExistsError(
            f"{warehouse.root} holds tables already; a replay needs an empty one"
        )
    return warehouse, Sources.in_folder(spark, source_dir)
