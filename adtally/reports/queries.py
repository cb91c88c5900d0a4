"""Entry points that run each report directly on a directory of source tables.

Reports that persist data write to the given directory, or by default to the session's scratch
directory.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators.counts import (
    daily_counts,
    lifetime_counts,
    filter_known_campaigns,
)
from adtally.operators.frames import union_with_label
from adtally.operators.staging import materialize
from adtally.plans.daily import load_daily
from adtally.plans.dimensions import CALENDAR_END, build_calendar, campaign_dimension
from adtally.plans.facts import load_facts
from adtally.plans.queries import FIRST_RUN_AT, replay
from adtally.plans.refresh import refresh
from adtally.plans.repair import reconcile
from adtally.plans.versions import get_current_prices
from adtally.reports import (
    budgets,
    clicks,
    costs,
    flights,
    rates,
    star,
    stats,
    summaries,
    traffic,
)
from adtally.schemas import EVENT_KINDS, IMPRESSION
from adtally.session import run_concurrently, new_scratch_path
from adtally.sources.inputs import Sources
from adtally.sources.tables import Warehouse


def daily_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the click-through rate per campaign and day, highest first."""
    return rates.daily_ctr(
        _count_known_campaign_events(Sources.in_folder(spark, source_dir))
    )


def ctr_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the click-through rate per campaign by day, week, month and year."""
    return rates.ctr_by_period(
        _count_known_campaign_events(Sources.in_folder(spark, source_dir))
    )


def rolling_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each campaign's click-through rate over the trailing seven days."""
    return rates.rolling_ctr(
        _count_known_campaign_events(Sources.in_folder(spark, source_dir))
    )


def top_campaigns_by_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each month's top ten campaigns by click-through rate."""
    return rates.top_campaigns_by_ctr(
        _count_known_campaign_events(Sources.in_folder(spark, source_dir))
    )


def daily_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load both daily tables, then return impressions and clicks per campaign and day."""
    warehouse = Warehouse.at(spark)
    sources = Sources.in_folder(spark, source_dir)
    run_concurrently(
        spark, [partial(load_daily, warehouse, sources, kind) for kind in EVENT_KINDS]
    )
    return star.dashboard(warehouse)


def stored_campaign_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star schema, then query each campaign's cost per click and budget utilization."""
    warehouse = Warehouse.at(spark)
    refresh(warehouse, Sources.in_folder(spark, source_dir))
    return star.campaign_kpis(warehouse)


def source_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return row counts of the four source tables and the overall click-through rate."""
    return stats.source_stats(Sources.in_folder(spark, source_dir))


def campaign_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each campaign's advertiser, lifetime counts and click-through rate, ordered by id."""
    return stats.campaign_stats(Sources.in_folder(spark, source_dir)).orderBy("id")


def campaign_stats_text(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the campaign statistics as fixed-width text, and return the lines."""
    metrics = stats.campaign_stats(Sources.in_folder(spark, source_dir))
    lines = materialize(stats.format_stats_lines(metrics))
    stats.write_lines(lines, output_dir or new_scratch_path(spark, "campaign-stats"))
    return lines


def campaign_impressions(
    spark: SparkSession, source_dir: str, campaign_id: int | None = None
) -> DataFrame:
    """Return the impressions of one campaign, by default the one with the smallest id."""
    sources = Sources.in_folder(spark, source_dir)
    if campaign_id is None:
        campaign_id = sources.campaign.agg(F.min("id")).first()[0]
    return stats.campaign_impressions(sources.impressions, campaign_id)


def cost_per_click(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each campaign's cost per click, with clicks priced at the bid."""
    sources = Sources.in_folder(spark, source_dir)
    counts = lifetime_counts(clicks=sources.clicks)
    return costs.cost_per_click(counts, campaign_dimension(sources.campaign))


def stale_dimension_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find campaigns with stale budget metrics because the insert-only dimension missed an update."""
    sources = Sources.in_folder(spark, source_dir)
    return costs.stale_dimension_cost(
        lifetime_counts(impressions=sources.impressions),
        stored=campaign_dimension(sources.campaign),
        current=campaign_dimension(
            get_current_prices(sources.campaign, sources.updates)
        ),
    )


def advertiser_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return lifetime KPIs per campaign, per advertiser and in total."""
    sources = Sources.in_folder(spark, source_dir)
    counts = lifetime_counts(impressions=sources.impressions, clicks=sources.clicks)
    return costs.advertiser_rollup(counts, sources.campaign)


def spend_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank campaigns by cost, with their cumulative share of total spend."""
    sources = Sources.in_folder(spark, source_dir)
    counts = lifetime_counts(impressions=sources.impressions)
    return costs.spend_concentration(counts, campaign_dimension(sources.campaign))


def spend_at_event_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily cost at both the bid effective at event time and the stored bid."""
    sources = Sources.in_folder(spark, source_dir)
    return costs.spend_at_event_time(
        sources.impressions, sources.campaign, sources.updates
    )


def budget_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the share of each campaign's budget that has been spent."""
    sources = Sources.in_folder(spark, source_dir)
    counts = lifetime_counts(impressions=sources.impressions)
    return budgets.budget_utilization(counts, campaign_dimension(sources.campaign))


def budget_exhaustion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report when each campaign exceeded its budget, and by how much."""
    sources = Sources.in_folder(spark, source_dir)
    return budgets.budget_exhaustion(
        sources.impressions, campaign_dimension(sources.campaign)
    )


def budget_pacing(
    spark: SparkSession, source_dir: str, calendar_end: datetime = CALENDAR_END
) -> DataFrame:
    """Compare cumulative cost with even pacing for each day of each flight."""
    sources = Sources.in_folder(spark, source_dir)
    return budgets.budget_pacing(
        _count_daily_impressions(sources), sources.campaign, calendar_end
    )


def advertiser_monthly_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly cost per advertiser, split into spend within and over campaign budgets."""
    sources = Sources.in_folder(spark, source_dir)
    return budgets.advertiser_monthly_statement(
        _count_daily_impressions(sources), sources.campaign, sources.advertiser
    )


def impressions_with_flight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return impressions denormalized with their campaigns' prices and flight dates."""
    sources = Sources.in_folder(spark, source_dir)
    return flights.impressions_with_flight(sources.impressions, sources.campaign)


def flight_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the count and cost of each campaign's out-of-flight impressions."""
    sources = Sources.in_folder(spark, source_dir)
    return flights.flight_compliance(sources.impressions, sources.campaign)


def campaigns_in_flight(
    spark: SparkSession, source_dir: str, calendar_end: datetime = CALENDAR_END
) -> DataFrame:
    """Count the campaigns booked for each calendar day, and how many of them were idle."""
    sources = Sources.in_folder(spark, source_dir)
    return flights.campaigns_in_flight(
        _count_daily_impressions(sources), sources.campaign, calendar_end
    )


def overlapping_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each campaign, count the same advertiser's other flights that overlap its own."""
    return flights.overlapping_flights(Sources.in_folder(spark, source_dir).campaign)


def facts_by_calendar(
    spark: SparkSession, source_dir: str, calendar_end: datetime = CALENDAR_END
) -> DataFrame:
    """Aggregate traffic and cost by calendar year, month and weekday."""
    sources = Sources.in_folder(spark, source_dir)
    dimension = campaign_dimension(sources.campaign)
    return traffic.facts_by_calendar(
        _count_daily_events(sources), dimension, build_calendar(spark, end=calendar_end)
    )


def hourly_traffic(
    spark: SparkSession, source_dir: str, calendar_end: datetime = CALENDAR_END
) -> DataFrame:
    """Return platform traffic for every calendar hour, including hours with no events."""
    sources = Sources.in_folder(spark, source_dir)
    return traffic.hourly_traffic(
        sources.impressions, sources.clicks, sources.campaign, calendar_end
    )


def hour_of_week_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate each advertiser's traffic by weekday and hour, with subtotals."""
    sources = Sources.in_folder(spark, source_dir)
    return traffic.hour_of_week_cube(
        sources.impressions, sources.clicks, sources.campaign
    )


def week_over_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each advertiser's weekly traffic and its week-over-week change."""
    sources = Sources.in_folder(spark, source_dir)
    return traffic.week_over_week(_count_daily_events(sources), sources.campaign)


def advertiser_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute advertiser retention by monthly cohort, based on delivered impressions."""
    sources = Sources.in_folder(spark, source_dir)
    return traffic.advertiser_retention(
        _count_daily_impressions(sources), sources.campaign
    )


def daily_traffic_anomalies(
    spark: SparkSession, source_dir: str, report_date: date = date(2025, 2, 28)
) -> DataFrame:
    """Detect spikes and drops in the daily impressions of running campaigns."""
    sources = Sources.in_folder(spark, source_dir)
    return traffic.daily_traffic_anomalies(
        _count_daily_impressions(sources), sources.campaign, report_date
    )


def delivery_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each campaign's continuous delivery runs and the gaps between them."""
    return traffic.delivery_runs(Sources.in_folder(spark, source_dir).impressions)


def click_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute each click to the latest impression in its lookback window."""
    sources = Sources.in_folder(spark, source_dir)
    return clicks.click_attribution(sources.clicks, sources.impressions)


def click_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match clicks to impressions one-to-one."""
    sources = Sources.in_folder(spark, source_dir)
    return clicks.click_matching(sources.clicks, sources.impressions)


def click_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return clicks that end a burst exceeding the campaign's recent impression count."""
    sources = Sources.in_folder(spark, source_dir)
    return clicks.click_bursts(sources.clicks, sources.impressions)


def reconcile_warehouse(
    spark: SparkSession, source_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Replay two incremental impression loads and return the days that differ from the source."""
    warehouse = Warehouse.at(spark)
    sources = Sources.in_folder(spark, source_dir)
    replays = [
        partial(replay, load, warehouse, sources, IMPRESSION, first_run_at)
        for load in (load_facts, load_daily)
    ]
    run_concurrently(spark, replays)
    return reconcile(warehouse, sources, IMPRESSION)


def approx_active_campaigns(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store daily HyperLogLog sketches and use them to estimate active campaigns per period."""
    table = Warehouse.at(spark, warehouse_dir).table(summaries.CAMPAIGN_SKETCHES)
    table.replace(
        summaries.campaign_sketches(Sources.in_folder(spark, source_dir).impressions)
    )
    return summaries.active_campaigns(table.read())


def approx_bid_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily percentiles of the price paid per impression."""
    sources = Sources.in_folder(spark, source_dir)
    return summaries.bid_quantiles(
        _count_daily_impressions(sources), campaign_dimension(sources.campaign)
    )


def heavy_hitter_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find campaigns with at least one percent of a month's impressions."""
    return summaries.heavy_hitters(Sources.in_folder(spark, source_dir).impressions)


def _count_daily_events(sources: Sources) -> DataFrame:
    return daily_counts(impressions=sources.impressions, clicks=sources.clicks)


def _count_known_campaign_events(sources: Sources) -> DataFrame:
    return filter_known_campaigns(_count_daily_events(sources), sources.campaign)


def _count_daily_impressions(sources: Sources) -> DataFrame:
    return daily_counts(impressions=sources.impressions)


def _read_all_events(sources: Sources) -> DataFrame:
    return union_with_label(
        "kind", {kind.name: sources.read(kind.source) for kind in EVENT_KINDS}
    )
