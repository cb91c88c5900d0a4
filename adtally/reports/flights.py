"""Campaign flight reports.

A flight includes both ``start_date`` and ``end_date``, and a null date leaves that side unbounded.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.amounts import as_double
from adtally.operators.counts import campaign_lookup, count_events, sum_columns
from adtally.operators.frames import union_all
from adtally.operators.joins import join_lookup
from adtally.plans.dimensions import CALENDAR_END, CALENDAR_START, build_calendar
from adtally.schemas import LONG

# Sentinel epoch day for unbounded flights, larger than that of any real date.
_OPEN_END = 2**31 - 1


def filter_flights_in_calendar(
    campaigns: DataFrame, calendar_end: datetime
) -> DataFrame:
    """Keep flights that overlap the calendar; ``first_day`` and ``last_day`` bound the overlap."""
    overlap = {
        "first_day": F.greatest("start_date", F.lit(CALENDAR_START.date())),
        "last_day": F.least("end_date", F.lit(calendar_end.date())),
    }
    return campaigns.withColumns(overlap).filter(
        F.col("first_day") <= F.col("last_day")
    )


def impressions_with_flight(impressions: DataFrame, campaign: DataFrame) -> DataFrame:
    """Enrich impressions with advertiser, prices and flight dates, dropping unknown campaigns."""
    flight_columns = ["bid", "budget", "start_date", "end_date"]
    lookup = campaign_lookup(campaign, "advertiser_id", *flight_columns)
    joined = join_lookup(impressions, lookup, ["campaign_id"], spread_by="id")
    return joined.select("advertiser_id", "campaign_id", *flight_columns, "created_at")


def flight_compliance(impressions: DataFrame, campaign: DataFrame) -> DataFrame:
    """Count impressions before, during and after each campaign's flight, with out-of-flight cost."""
    day = F.col("day")
    phase = (
        F.when(day.isNull(), "untimed")
        .when(day < F.col("start_date"), "before_flight")
        .when(day > F.col("end_date"), "after_flight")
        .otherwise("in_flight")
    )
    phase_counts = [
        F.coalesce(F.sum(F.when(phase == name, F.col("impressions"))), F.lit(0)).alias(
            name
        )
        for name in ("untimed", "before_flight", "in_flight", "after_flight")
    ]
    daily = count_events(F.to_date("created_at").alias("day"), impressions=impressions)
    out_of_flight_count = F.col("before_flight") + F.col("after_flight")
    return (
        campaign_lookup(campaign, "bid", "start_date", "end_date")
        .join(daily, "campaign_id", "left")
        .groupBy("campaign_id", "bid")
        .agg(*phase_counts)
        .withColumn("cost_outside", as_double(out_of_flight_count * F.col("bid")))
        .drop("bid")
    )


def campaigns_in_flight(
    daily: DataFrame, campaign: DataFrame, calendar_end: datetime = CALENDAR_END
) -> DataFrame:
    """Compute booked campaigns, advertisers and budget, plus idle campaigns, per calendar day.

    ``daily`` has a row per ``campaign_id`` and ``day`` with impressions. Each flight becomes two
    deltas, on its first day and the day after its last, which avoids exploding it into daily rows.
    """
    flights = filter_flights_in_calendar(
        campaign_lookup(campaign, "advertiser_id", "budget", "start_date", "end_date"),
        calendar_end,
    )

    def build_delta(day: Column, sign: int) -> Column:
        budget = F.col("budget") * sign
        return F.struct(
            day.alias("day"), F.lit(sign).alias("campaigns"), budget.alias("budget")
        )

    flight_deltas = F.array(
        build_delta(F.col("first_day"), 1), build_delta(F.date_add("last_day", 1), -1)
    )
    active_count = F.sum("campaigns").over(
        Window.partitionBy("advertiser_id").orderBy("day")
    )
    advertiser_delta = (active_count > 0).cast(LONG) - (
        active_count > F.col("campaigns")
    ).cast(LONG)
    metrics = ["campaigns", "advertisers", "budget"]
    daily_deltas = (
        flights.select("advertiser_id", F.inline(flight_deltas))
        .groupBy("advertiser_id", "day")
        .agg(*sum_columns("campaigns", "budget"))
        .withColumn(
            "advertisers", F.when(F.col("advertiser_id").isNotNull(), advertiser_delta)
        )
        .groupBy("day")
        .agg(*sum_columns(*metrics))
    )
    # Repeat each delta on January 1 of every later year so the window can be partitioned by year.
    years = F.sequence(
        F.year("day"), F.greatest(F.year("day"), F.lit(calendar_end.year))
    )
    daily_deltas = daily_deltas.withColumn("year", F.explode(years)).select(
        F.greatest("day", F.make_date("year", F.lit(1), F.lit(1))).alias("day"),
        *metrics,
    )
    delivery_days = (
        daily.join(flights, "campaign_id")
        .filter(F.col("day").between(F.col("first_day"), F.col("last_day")))
        .select("day", F.lit(1).alias("delivering"))
    )
    date_spine = build_calendar(campaign.sparkSession, end=calendar_end).select(
        F.to_date("timestamp").alias("day"),
        *(F.lit(0).alias(c) for c in [*metrics, "delivering"]),
    )
    year_to_date = Window.partitionBy(F.year("day")).orderBy("day")
    return (
        union_all([date_spine, daily_deltas, delivery_days])
        .filter(F.col("day") <= F.lit(calendar_end.date()))
        .groupBy("day")
        .agg(*sum_columns(*metrics, "delivering"))
        .withColumns({column: F.sum(column).over(year_to_date) for column in metrics})
        .withColumn("budget", as_double("budget"))
        .select(
            "day",
            *metrics,
            (F.col("campaigns") - F.col("delivering")).alias("idle_campaigns"),
        )
    )


def overlapping_flights(campaign: DataFrame) -> DataFrame:
    """For each campaign, count the same advertiser's other flights that overlap its own.

    The overlaps are the flights started by its last day, minus those that ended before its first.
    Both are running counts over the advertiser's dates, which avoids a pairwise self-join.
    """
    flights = campaign_lookup(
        campaign,
        "advertiser_id",
        F.coalesce(F.unix_date("start_date"), F.lit(-_OPEN_END)).alias("first_day"),
        F.coalesce(F.unix_date("end_date"), F.lit(_OPEN_END)).alias("last_day"),
    ).filter(
        F.col("advertiser_id").isNotNull() & (F.col("first_day") <= F.col("last_day"))
    )
    boundary = F.col("edge")
    cumulative_window = Window.partitionBy("advertiser_id").orderBy("day")
    running_counts = (
        flights.unpivot("advertiser_id", ["first_day", "last_day"], "edge", "day")
        .groupBy("advertiser_id", "day")
        .agg(
            F.count_if(boundary == "first_day").alias("beginning"),
            F.count_if(boundary == "last_day").alias("ending"),
        )
        .withColumn("begun", F.sum("beginning").over(cumulative_window))
        .withColumn("over", F.sum("ending").over(cumulative_window) - F.col("ending"))
    )
    for day_column, count_column in (("last_day", "begun"), ("first_day", "over")):
        lookup = running_counts.select(
            "advertiser_id", F.col("day").alias(day_column), count_column
        )
        flights = join_lookup(
            flights, lookup, ["advertiser_id", day_column], spread_by="campaign_id"
        )
    overlap_count = F.col("begun") - F.col("over") - 1
    return flights.select(
        "campaign_id", "advertiser_id", overlap_count.alias("overlapping")
    )
