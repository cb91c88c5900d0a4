"""Entry points that fit and apply the models on a directory of source tables.

Artifacts are written to the given directory, or to the session's scratch directory by default.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.models import click_rate, forecast, hours, segments, smoothing
from adtally.operators.counts import (
    campaign_lookup,
    daily_counts,
    attach_campaign_counts,
    hour_of_day_counts,
    lifetime_counts,
    filter_known_campaigns,
)
from adtally.operators.staging import materialize
from adtally.session import new_scratch_path
from adtally.sources.inputs import Sources
from adtally.sources.tables import Warehouse


def smoothed_campaign_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each campaign's CTR, smoothed toward a prior to stabilize low-volume campaigns."""
    sources = Sources.in_folder(spark, source_dir)
    counts = lifetime_counts(impressions=sources.impressions, clicks=sources.clicks)
    counts = materialize(
        attach_campaign_counts(campaign_lookup(sources.campaign), counts)
    )
    return smoothing.smoothed_ctr(counts, smoothing.fit_prior(counts))


def hour_adjusted_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each campaign's CTR, adjusted for hour-of-day effects."""
    sources = Sources.in_folder(spark, source_dir)
    hourly_counts = hour_of_day_counts(
        impressions=sources.impressions, clicks=sources.clicks
    )
    return hours.hour_adjusted_ctr(
        filter_known_campaigns(hourly_counts, sources.campaign)
    )


def click_rate_model(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    train_before: date = date(2025, 2, 1),
) -> DataFrame:
    """Train and save a click rate model, then load it and score days from ``train_before`` on."""
    sources = Sources.in_folder(spark, source_dir)
    traffic = daily_counts(impressions=sources.impressions, clicks=sources.clicks)
    examples = materialize(click_rate.build_examples(traffic, sources.campaign))
    is_training = F.col("day") < F.lit(train_before)

    model_dir = model_dir or new_scratch_path(spark, "click-rate-model")
    click_rate.ClickRateModel.fit(examples.filter(is_training)).save(model_dir)
    model = click_rate.ClickRateModel.load(spark, model_dir)
    scored = materialize(model.score(examples.filter(~is_training)))
    model.evaluate(scored)
    return scored.select(
        "campaign_id", "day", "impressions", "clicks", "click_probability"
    )


def forecast_daily_impressions(
    spark: SparkSession,
    source_dir: str,
    start: date = date(2025, 2, 22),
    half_life_days: float = forecast.HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast a week of impressions per active campaign, alongside the actual counts."""
    sources = Sources.in_folder(spark, source_dir)
    week_forecast = forecast.forecast_week(
        sources.impressions, sources.campaign, start, half_life_days
    )
    forecasts = materialize(week_forecast)
    forecast.evaluate(forecasts)
    return forecasts


def campaign_segments(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Cluster campaigns into four segments by hourly delivery profile, and save the centroids."""
    sources = Sources.in_folder(spark, source_dir)
    hourly_counts = hour_of_day_counts(impressions=sources.impressions)
    profiles = filter_known_campaigns(
        segments.delivery_profiles(hourly_counts), sources.campaign
    )
    assignments = segments.assign_segments(materialize(profiles), seed=seed)
    table = Warehouse.at(spark, warehouse_dir).table(segments.SEGMENT_PROFILES)
    table.replace(segments.segment_profiles(assignments))
    return segments.with_distance(assignments, table.read())
