"""KPIs served from the stored star schema without reading the source tables.

Results include archived facts and streaming counts that have not been merged yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from adtally.operators.counts import count_events, merge_counts
from adtally.plans.archive import read_all_facts
from adtally.plans.daily import daily_ledger
from adtally.reports import budgets, costs, rates, traffic
from adtally.schemas import CAMPAIGN_DIMENSION, CLICK, IMPRESSION, TIME_DIMENSION
from adtally.sources.tables import Warehouse


def dashboard(warehouse: Warehouse) -> DataFrame:
    """Return impression and click counts per campaign and day."""
    return merge_counts(
        ["campaign_id", "day"],
        daily_ledger(IMPRESSION)
        .read(warehouse)
        .toDF("campaign_id", "day", "impressions"),
        daily_ledger(CLICK).read(warehouse).toDF("campaign_id", "day", "clicks"),
    )


def daily_ctr(warehouse: Warehouse) -> DataFrame:
    """Return the click-through rate per campaign and day, highest first."""
    return rates.daily_ctr(dashboard(warehouse))


def ctr_by_period(warehouse: Warehouse) -> DataFrame:
    """Return the click-through rate per campaign by day, week, month and year."""
    return rates.ctr_by_period(dashboard(warehouse))


def cost_per_click(warehouse: Warehouse) -> DataFrame:
    """Return each campaign's cost per click."""
    dimension = warehouse.read(CAMPAIGN_DIMENSION)
    return costs.cost_per_click(
        count_events(clicks=read_all_facts(warehouse, CLICK)), dimension
    )


def budget_utilization(warehouse: Warehouse) -> DataFrame:
    """Return each campaign's budget utilization, priced at the dimension's bid."""
    dimension = warehouse.read(CAMPAIGN_DIMENSION)
    counts = count_events(impressions=read_all_facts(warehouse, IMPRESSION))
    return budgets.budget_utilization(counts, dimension)


def campaign_kpis(warehouse: Warehouse) -> DataFrame:
    """Return cost per click and budget utilization; null where a campaign has no matching facts."""
    return cost_per_click(warehouse).join(
        budget_utilization(warehouse), "campaign_id", "full"
    )


def facts_by_calendar(warehouse: Warehouse) -> DataFrame:
    """Aggregate traffic and cost by calendar year, month and weekday."""
    return traffic.facts_by_calendar(
        dashboard(warehouse),
        warehouse.read(CAMPAIGN_DIMENSION),
        warehouse.read(TIME_DIMENSION),
    )
