"""Correlate clicks with impressions by timestamp. The source has no foreign key between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.times import MICROS_PER_SECOND, to_micros
from adtally.operators.joins import join_lookup
from adtally.operators.matching import match_in_order
from adtally.operators.nearby import (
    INSTANT,
    Lookback,
    find_latest_event,
    filter_to_probe_buckets,
    to_timeline,
    with_trailing_count,
)
from adtally.operators.staging import materialize

# Attribution window: the minimum and maximum delay from an impression to its click.
CLICK_DELAY = Lookback(nearest=1 * MICROS_PER_SECOND, farthest=120 * MICROS_PER_SECOND)


def click_attribution(
    clicks: DataFrame, impressions: DataFrame, lookback: Lookback = CLICK_DELAY
) -> DataFrame:
    """Attribute each click to the latest impression in its lookback window, if any."""
    attributions = find_latest_event(
        to_timeline(clicks), to_timeline(impressions), lookback
    )
    clicks_with_micros = clicks.withColumn("at", to_micros("created_at"))
    return join_lookup(
        clicks_with_micros, materialize(attributions), INSTANT, "id", "left"
    ).select(
        F.col("id").alias("click_id"),
        "campaign_id",
        F.col("created_at").alias("clicked_at"),
        F.col("event_id").alias("impression_id"),
        (F.col("at") - F.col("event_at")).alias("delay_us"),
    )


def click_matching(
    clicks: DataFrame, impressions: DataFrame, lookback: Lookback = CLICK_DELAY
) -> DataFrame:
    """Match each click, in order, to the earliest unmatched impression in its lookback window."""
    pairs = match_in_order(to_timeline(clicks), to_timeline(impressions), lookback)
    return pairs.withColumnsRenamed({"id": "click_id", "event_id": "impression_id"})


def click_bursts(
    clicks: DataFrame,
    impressions: DataFrame,
    min_clicks: int = 10,
    click_seconds: int = 60,
    impression_seconds: int = 180,
) -> DataFrame:
    """Return clicks that end a burst of at least ``min_clicks`` exceeding recent impressions.

    Bursts are rare, so they are detected first and only nearby impressions are shuffled.
    """
    click_timeline = to_timeline(clicks)
    impression_window_us = impression_seconds * MICROS_PER_SECOND
    click_times = click_timeline.select(INSTANT).distinct()
    click_counts = with_trailing_count(
        click_times, click_timeline, click_seconds * MICROS_PER_SECOND, "recent_clicks"
    )
    bursts = materialize(click_counts.filter(F.col("recent_clicks") >= min_clicks))

    nearby_impressions = filter_to_probe_buckets(
        to_timeline(impressions), bursts, Lookback(0, impression_window_us)
    )
    burst_counts = with_trailing_count(
        bursts, nearby_impressions, impression_window_us, "recent_impressions"
    )
    anomalies = materialize(
        burst_counts.filter(F.col("recent_clicks") > F.col("recent_impressions"))
    )
    clicks_with_micros = clicks.withColumn("at", to_micros("created_at"))
    return join_lookup(clicks_with_micros, anomalies, INSTANT, spread_by="id").select(
        F.col("id").alias("click_id"),
        "campaign_id",
        "created_at",
        "recent_clicks",
        "recent_impressions",
    )
