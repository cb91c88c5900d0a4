"""Spend-versus-budget reports, with each impression priced at its campaign's bid."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.amounts import (
    as_double,
    floor_to_multiple,
    percent,
    integer_divide,
    ratio,
)
from adtally.functions.times import MICROS_PER_SECOND, to_micros, month_key
from adtally.operators.counts import (
    campaign_lookup,
    filter_complete_events,
    sum_columns,
)
from adtally.operators.frames import union_all
from adtally.operators.selection import select_rows_at_ranks
from adtally.plans.dimensions import CALENDAR_END
from adtally.reports.costs import impression_cost
from adtally.reports.flights import filter_flights_in_calendar


def budget_utilization(counts: DataFrame, campaign_dim: DataFrame) -> DataFrame:
    """Return the percentage of budget used by each campaign with ``impressions``; may exceed 100."""
    return counts.join(campaign_dim, "campaign_id").select(
        "campaign_id",
        percent(impression_cost(), "budget").alias("budget_used_pct"),
        as_double(impression_cost()).alias("cost"),
        as_double("budget").alias("budget"),
    )


def budget_exhaustion(impressions: DataFrame, campaign_dim: DataFrame) -> DataFrame:
    """Return each campaign's first over-budget impression, excess impression count and overspend.

    All of a campaign's impressions cost the same, so that impression's rank can be computed
    directly and no running sum is needed.
    """
    max_impressions = F.greatest(
        integer_divide(F.col("budget"), F.col("bid")), F.lit(0)
    )
    campaign_limits = campaign_dim.filter(F.col("bid") > 0).withColumn(
        "affordable", max_impressions
    )
    overruns = select_rows_at_ranks(
        filter_complete_events(impressions).select("id", "campaign_id", "created_at"),
        campaign_limits.withColumn("rank", F.col("affordable") + 1),
        keys=["campaign_id"],
        order="created_at",
        coarsened=[
            F.to_date("created_at"),
            floor_to_multiple(to_micros("created_at"), MICROS_PER_SECOND),
        ],
    )
    return overruns.select(
        "campaign_id",
        F.col("id").alias("impression_id"),
        F.col("created_at").alias("exceeded_at"),
        (F.col("group_rows") - F.col("affordable")).alias("impressions_over"),
        as_double(F.col("group_rows") * F.col("bid") - F.col("budget")).alias(
            "overspend"
        ),
    )


def budget_pacing(
    daily_impressions: DataFrame,
    campaign: DataFrame,
    calendar_end: datetime = CALENDAR_END,
) -> DataFrame:
    """Compare cumulative cost with even pacing per calendar day, excluding open-ended flights.

    ``daily_impressions`` has ``impressions`` per ``campaign_id`` and ``day``.
    """
    bounded_flights = campaign_lookup(
        campaign, "bid", "budget", "start_date", "end_date"
    ).dropna()
    flight_days = filter_flights_in_calendar(bounded_flights, calendar_end).select(
        *bounded_flights.columns,
        F.explode(F.sequence("first_day", "last_day")).alias("day"),
    )
    campaign_window = Window.partitionBy("campaign_id").orderBy("day")
    cost_windows = {
        "cost": campaign_window.rangeBetween(0, 0),
        "cost_to_date": campaign_window,
    }
    cost_columns = [
        as_double(
            F.coalesce(F.sum("impressions").over(window), F.lit(0)) * F.col("bid")
        ).alias(name)
        for name, window in cost_windows.items()
    ]
    elapsed_days, total_days = (
        F.datediff(end, "start_date") + 1 for end in ("day", "end_date")
    )
    planned_cost = ratio(F.col("budget") * elapsed_days, total_days)
    return (
        union_all([flight_days, daily_impressions])
        .select(
            "campaign_id", "day", *cost_columns, planned_cost.alias("planned_to_date")
        )
        .filter(F.col("planned_to_date").isNotNull())
        .withColumn("pace_pct", percent("cost_to_date", "planned_to_date"))
    )


def advertiser_monthly_statement(
    daily_impressions: DataFrame, campaign: DataFrame, advertiser: DataFrame
) -> DataFrame:
    """Return each advertiser's monthly cost, split into within-budget and over-budget amounts.

    Each budget is applied to its own campaign's months in chronological order. Negative bids and
    budgets are treated as 0.
    """
    clamped_amounts = [
        F.greatest(name, F.lit(0)).alias(name) for name in ("bid", "budget")
    ]
    cumulative_cost = F.sum("cost").over(
        Window.partitionBy("campaign_id").orderBy("month")
    )
    covered_cost = F.least(cumulative_cost, "budget") - F.least(
        cumulative_cost - F.col("cost"), "budget"
    )
    advertiser_names = advertiser.select(
        F.col("id").alias("advertiser_id"), F.col("name").alias("advertiser")
    )
    return (
        daily_impressions.groupBy("campaign_id", month_key("day").alias("month"))
        .agg(*sum_columns("impressions"))
        .join(
            campaign_lookup(campaign, "advertiser_id", *clamped_amounts), "campaign_id"
        )
        .withColumn("cost", impression_cost())
        .withColumn("covered", covered_cost)
        .groupBy("advertiser_id", "month")
        .agg(
            F.count("*").alias("campaigns"),
            *sum_columns("impressions", "cost", "covered"),
        )
        .join(advertiser_names, "advertiser_id")
        .select(
            "advertiser_id",
            "month",
            "advertiser",
            "campaigns",
            "impressions",
            as_double("cost").alias("cost"),
            as_double("covered").alias("covered"),
            as_double(F.col("cost") - F.col("covered")).alias("over_budget"),
        )
    )
