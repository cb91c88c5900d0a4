"""Time-series traffic reports.

``traffic`` and ``daily`` are counts per ``campaign_id`` and ``day``. Every window here runs over
pre-aggregated counts, so it holds one row per period regardless of campaign or advertiser volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.amounts import as_double, ctr, percent
from adtally.functions.times import (
    MICROS_PER_SECOND,
    floor_timestamp,
    to_micros,
    month_key,
)
from adtally.operators.counts import (
    campaign_lookup,
    count_events,
    filter_known_campaigns,
    filter_complete_events,
    sum_columns,
    with_advertiser,
)
from adtally.plans.dimensions import CALENDAR_END, build_calendar
from adtally.reports.costs import impression_cost
from adtally.schemas import INT, LONG

_COUNT_COLUMNS = ("impressions", "clicks")


def facts_by_calendar(
    traffic: DataFrame,
    dimension: DataFrame,
    calendar: DataFrame,
    attributes: Sequence[str] = ("year", "month", "weekday"),
) -> DataFrame:
    """Aggregate counts, cost and CTR by ``attributes``, dropping days not in ``calendar``."""
    daily_totals = (
        traffic.join(dimension, "campaign_id")
        .groupBy(F.col("day").alias("date"))
        .agg(*sum_columns(*_COUNT_COLUMNS), F.sum(impression_cost()).alias("cost"))
    )
    return (
        daily_totals.join(calendar.withColumn("date", F.to_date("timestamp")), "date")
        .groupBy(*attributes)
        .agg(*sum_columns(*_COUNT_COLUMNS), as_double(F.sum("cost")).alias("cost"))
        .withColumn("ctr", ctr())
    )


def hourly_traffic(
    impressions: DataFrame,
    clicks: DataFrame,
    campaign: DataFrame,
    calendar_end: datetime = CALENDAR_END,
) -> DataFrame:
    """Count platform-wide events and active campaigns for every calendar hour."""
    hour = floor_timestamp("created_at", "1 hour").alias("timestamp")
    hourly_counts = (
        filter_known_campaigns(
            count_events(hour, impressions=impressions, clicks=clicks), campaign
        )
        .groupBy("timestamp")
        .agg(*sum_columns(*_COUNT_COLUMNS), F.count("*").alias("campaigns"))
    )
    hour_spine = build_calendar(
        campaign.sparkSession, end=calendar_end, step=timedelta(hours=1)
    )
    return (
        hour_spine.select("timestamp", "weekday")
        .join(hourly_counts, "timestamp", "left")
        .fillna(0)
    )


def hour_of_week_cube(
    impressions: DataFrame, clicks: DataFrame, campaign: DataFrame
) -> DataFrame:
    """Aggregate advertiser traffic by weekday and hour. Subtotals use -1 for rolled-up columns."""
    counts = count_events(
        F.weekday("created_at").alias("weekday"),
        F.hour("created_at").alias("hour"),
        impressions=filter_complete_events(impressions),
        clicks=filter_complete_events(clicks),
    )
    grouping_sets = [
        ["advertiser_id", *keys]
        for keys in (["weekday", "hour"], ["weekday"], ["hour"], [])
    ]
    return (
        with_advertiser(counts, campaign)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(*sum_columns(*_COUNT_COLUMNS))
        .fillna(-1, ["weekday", "hour"])
        .withColumn("ctr", ctr())
    )


def week_over_week(traffic: DataFrame, campaign: DataFrame) -> DataFrame:
    """Compare each advertiser's weekly counts with the previous calendar week."""
    window = Window.partitionBy("advertiser_id").orderBy(F.unix_date("week_start"))
    previous_counts = {
        f"previous_{name}": F.coalesce(
            F.sum(name).over(window.rangeBetween(-7, -7)), F.lit(0)
        )
        for name in _COUNT_COLUMNS
    }
    pct_changes = {
        f"{name}_change_pct": percent(F.col(name) - F.col(previous_name), previous_name)
        for name, previous_name in zip(_COUNT_COLUMNS, previous_counts)
    }
    return (
        with_advertiser(traffic, campaign)
        .groupBy("advertiser_id", F.trunc("day", "week").alias("week_start"))
        .agg(*sum_columns(*_COUNT_COLUMNS))
        .withColumns(previous_counts)
        .withColumns(pct_changes)
    )


def advertiser_retention(daily: DataFrame, campaign: DataFrame) -> DataFrame:
    """Compute monthly advertiser retention, with cohorts defined by month of first delivery."""
    active_months = with_advertiser(daily, campaign).select(
        "advertiser_id", F.trunc("day", "month").alias("month")
    )
    # Every member of a cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_advertisers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("advertiser_id")))
        .groupBy(
            month_key("cohort").alias("cohort_month"),
            F.months_between("month", "cohort").cast(INT).alias("months_since"),
        )
        .agg(F.count("*").alias("active_advertisers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention_pct", percent("active_advertisers", "cohort_size"))
    )


def daily_traffic_anomalies(
    daily: DataFrame,
    campaign: DataFrame,
    report_date: date,
    factor: int = 3,
    min_total: int = 35,
) -> DataFrame:
    """Find days with impressions more than ``factor`` times above or below the prior week's mean.

    A day is evaluated, even if it has no impressions, when the campaign is still running and
    delivered on each of the previous seven days, totaling at least ``min_total`` impressions.
    """
    window = Window.partitionBy("campaign_id").orderBy(F.unix_date("day"))
    week_window = window.rangeBetween(-6, 0)
    impressions = F.col("impressions")
    total = F.col("total")
    candidates = daily.select(
        "campaign_id",
        F.date_add("day", 1).alias("examined"),
        F.coalesce(F.sum(impressions).over(window.rangeBetween(1, 1)), F.lit(0)).alias(
            "own"
        ),
        F.sum(impressions).over(week_window).alias("total"),
        F.count("*").over(week_window).alias("active_days"),
    ).withColumnsRenamed({"examined": "day", "own": "impressions"})
    anomaly = F.when(impressions * 7 > total * factor, "spike").when(
        impressions * 7 * factor < total, "drop"
    )
    return (
        candidates.filter(
            (F.col("active_days") == 7) & (total >= min_total) & anomaly.isNotNull()
        )
        .join(campaign_lookup(campaign, "end_date"), "campaign_id")
        .filter(F.col("day") <= F.least("end_date", F.lit(report_date)))
        .withColumns({"baseline": total / 7, "anomaly": anomaly})
        .select("campaign_id", "day", "impressions", "baseline", "anomaly")
    )


def delivery_runs(impressions: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """Sessionize each campaign's impressions into runs, splitting at gaps over ``max_gap_seconds``.

    A time bucket of that width cannot contain such a gap, so each bucket is pre-aggregated to its
    first timestamp, last timestamp and count.
    """
    buckets = (
        filter_complete_events(impressions)
        .withColumn("span", floor_timestamp("created_at", f"{max_gap_seconds} seconds"))
        .groupBy("campaign_id", "span")
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            F.count("*").alias("impressions"),
        )
    )
    window = Window.partitionBy("campaign_id").orderBy("started_at")
    gap_us = to_micros("started_at") - F.lag(to_micros("ended_at")).over(window)
    return (
        buckets.withColumn(
            "pause_us",
            F.when(gap_us > max_gap_seconds * MICROS_PER_SECOND, gap_us).cast(LONG),
        )
        .withColumn("run", F.count("pause_us").over(window))
        .groupBy("campaign_id", "run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sum_columns("impressions", "pause_us"),
        )
        .drop("run")
    )
