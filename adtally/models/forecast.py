"""Forecast one week of daily impressions for each active campaign.

Expected daily impressions are the product of a campaign level, a weekday factor and a factor for
the day's position relative to the flight dates, since delivery starts slightly early and tails off
afterwards. The factors are pooled across campaigns, and the level is estimated per campaign.

The full impression history is used, with exponentially decaying weights. Days without impressions
are included without generating a row for each: the weights of days with the same weekday and
flight position are summed as a geometric series.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.times import timestamp_literal
from adtally.operators.counts import campaign_lookup, daily_counts, sum_columns
from adtally.operators.frames import union_all
from adtally.operators.staging import materialize

log = logging.getLogger(__name__)

HORIZON_DAYS = 7
HALF_LIFE_DAYS = 14.0

# Days further outside the flight than this share one factor on each side.
_FLIGHT_MARGIN_DAYS = 8


@dataclass(frozen=True)
class ForecastErrors:
    """Total absolute errors of the forecast and of the seasonal naive (last week) baseline."""

    forecast: float
    last_week: int


def forecast_week(
    impressions: DataFrame,
    campaign: DataFrame,
    start: date,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast seven days from ``start`` for campaigns with impressions in the previous seven.

    The ``forecast`` uses only impressions created before ``start``. Each row also has the day's
    ``actual`` count and the count from seven days earlier as ``last_week``.
    """
    if not 0 < half_life_days < math.inf:
        raise ValueError(
            f"the half-life must be positive and finite, got {half_life_days}"
        )
    campaigns = _active_campaigns(impressions, campaign, start)
    days = _with_exposure(_campaign_days(campaigns, start, 0.5 ** (1 / half_life_days)))
    past_counts = F.col("past")
    exposure = F.col("exposure")

    def estimate_level(counts: Column) -> Column:
        return _campaign_total(counts * F.col("weight")) / _campaign_total(
            exposure * F.col("span")
        )

    # Spikes are poor predictors of next week, so cap each count at about twice its expected value.
    capped_counts = F.least(past_counts, F.col("rough_level") * exposure * 2 + 3)
    return (
        days.withColumn("rough_level", estimate_level(past_counts))
        .withColumn("forecast", estimate_level(capped_counts) * exposure)
        .filter(F.col("actual").isNotNull())
        .select("campaign_id", "day", "actual", "last_week", "forecast")
    )


def evaluate(forecasts: DataFrame) -> ForecastErrors:
    errors = [
        F.zeroifnull(F.sum(F.abs(F.col(column) - F.col("actual"))))
        for column in ("forecast", "last_week")
    ]
    result = ForecastErrors(*forecasts.agg(*errors).first())
    log.info("%s", result)
    return result


def _active_campaigns(
    impressions: DataFrame, campaign: DataFrame, start: date
) -> DataFrame:
    """Return active campaigns with flight dates and ``counts`` keyed by days since ``start``."""
    end = start + timedelta(HORIZON_DAYS)
    offset = F.datediff("day", F.lit(start))
    return materialize(
        daily_counts(
            impressions=impressions.filter(F.col("created_at") < timestamp_literal(end))
        )
        .groupBy("campaign_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(offset, "impressions"))).alias(
                "counts"
            ),
            F.bool_or(offset.between(-7, -1)).alias("active"),
        )
        .filter("active")
        .join(campaign_lookup(campaign, "start_date", "end_date"), "campaign_id")
    )


def _campaign_days(campaigns: DataFrame, start: date, decay: float) -> DataFrame:
    """Union three row types, each with a ``day`` and its distance ``outside`` the flight.

    Historical days with impressions have a count in ``past`` and a decay ``weight``. Groups of
    similar historical days, with or without impressions, have their total weight in ``span``.
    Days in the forecast horizon have ``actual`` and ``last_week``. ``outside`` is negative before
    the flight and 0 during it.
    """
    offset = F.col("offset")
    flight_cols = ["campaign_id", "start_date", "end_date"]
    observed = campaigns.select(
        *flight_cols, F.explode("counts").alias("offset", "past")
    )
    horizon = campaigns.withColumn(
        "offset", F.explode(F.lit(list(range(HORIZON_DAYS))))
    ).select(
        *flight_cols,
        offset,
        F.zeroifnull(F.col("counts")[offset]).alias("actual"),
        F.zeroifnull(F.col("counts")[offset - 7]).alias("last_week"),
    )
    dfs = [
        observed.filter(offset < 0).withColumn("weight", F.pow(decay, -offset)),
        _group_similar_days(campaigns.select(flight_cols), start, decay),
        horizon,
    ]
    days_since_start = F.datediff("day", "start_date")
    days_since_end = F.datediff("day", "end_date")
    days_outside_flight = (
        F.when(
            days_since_start < 0,
            F.greatest(days_since_start, F.lit(-_FLIGHT_MARGIN_DAYS)),
        )
        .when(days_since_end > 0, F.least(days_since_end, F.lit(_FLIGHT_MARGIN_DAYS)))
        .otherwise(0)
    )
    days = union_all(dfs).withColumn("day", F.date_add(F.lit(start), offset))
    return days.withColumns(
        {"weekday": F.weekday("day"), "outside": days_outside_flight}
    )


def _group_similar_days(flights: DataFrame, start: date, decay: float) -> DataFrame:
    """Group all historical days by weekday and flight position, and sum their decay weights.

    There are at most 35 groups per campaign, each identified by the ``offset`` of its latest day.
    """
    flight_start, flight_end = (
        F.datediff(column, F.lit(start)) for column in ("start_date", "end_date")
    )
    margin_edges = [
        edge
        for n in range(_FLIGHT_MARGIN_DAYS)
        for edge in (flight_start - n, flight_end + n + 1)
    ]
    edges = F.array(F.lit((date.min - start).days), *margin_edges, F.lit(0))
    bin_edges = F.array_sort(F.array_distinct(F.filter(edges, lambda edge: edge <= 0)))
    bin_start = F.col("oldest")
    bin_end = F.get("cuts", F.col("cut") + 1)
    num_weeks = F.floor((F.col("offset") - bin_start) / 7) + 1
    geometric_sum = (1 - F.pow(decay, 7 * num_weeks)) / (1 - decay**7)
    return (
        flights.withColumn("cuts", bin_edges)
        .select("*", F.posexplode("cuts").alias("cut", "oldest"))
        .withColumn(
            "offset",
            F.explode(F.sequence(F.greatest(bin_start, bin_end - 7), bin_end - 1)),
        )
        .select(
            *flights.columns,
            "offset",
            (F.pow(decay, -F.col("offset")) * geometric_sum).alias("span"),
        )
    )


def _with_exposure(days: DataFrame) -> DataFrame:
    """Add ``exposure``, the product of the weekday and flight position factors.

    Each factor is the ratio of observed impressions to those expected from in-flight means.
    """
    in_flight = F.col("outside") == 0
    total_weight = F.col("span")
    observed = F.col("seen")
    in_flight_mean = F.try_divide(
        _campaign_total(F.when(in_flight, observed)),
        _campaign_total(F.when(in_flight, total_weight)),
    )
    # At most 7 weekdays times 17 positions relative to the flight.
    pooled = materialize(
        days.withColumn("seen", F.zeroifnull(F.col("past") * F.col("weight")))
        .withColumn("usual", in_flight_mean)
        .filter(F.col("usual") > 0)
        .withColumn("due", F.zeroifnull(total_weight) * F.col("usual"))
        .groupBy("weekday", "outside")
        .agg(*sum_columns("seen", "due"))
    )
    exposure = F.lit(1.0)
    for key, totals in (("weekday", pooled.filter(in_flight)), ("outside", pooled)):
        factor = ((F.sum(observed) + 1) / (F.sum("due") + 1)).alias(f"{key}_factor")
        days = days.join(F.broadcast(totals.groupBy(key).agg(factor)), key, "left")
        exposure *= F.coalesce(f"{key}_factor", F.lit(1.0))
    return days.withColumn("exposure", exposure)


def _campaign_total(value: Column) -> Column:
    return F.sum(value).over(Window.partitionBy("campaign_id"))
