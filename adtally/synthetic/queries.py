"""Sampling and data generation, scaled to the source tables in a directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from adtally.operators.counts import (
    campaign_lookup,
    count_events,
    attach_campaign_counts,
)
from adtally.operators.joins import join_lookup
from adtally.operators.sampling import exact_sample
from adtally.operators.staging import materialize
from adtally.plans.progress import report_load
from adtally.schemas import LONG, TIME, TableSpec, build_schema
from adtally.sources.inputs import Sources
from adtally.sources.tables import Warehouse
from adtally.synthetic.generator import Generator, sample_clicks

GENERATED_CLICKS = TableSpec(
    "generated_clicks", build_schema(id=LONG, campaign_id=LONG, created_at=TIME)
)


def sample_per_campaign(
    spark: SparkSession, source_dir: str, ratio: float = 0.1, seed: int = 0
) -> DataFrame:
    """Randomly sample an exact fraction of each campaign's impressions without replacement."""
    impressions = Sources.in_folder(spark, source_dir).impressions
    return exact_sample(impressions.drop("arrived_at"), "campaign_id", ratio, seed)


def generate_clicks(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    ratio: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write clicks at the target CTR for each known campaign; return them with impression ids."""
    sources = Sources.in_folder(spark, source_dir)
    # Campaigns are sampled independently, so drop unknown ones after sampling to join fewer rows.
    clicks = materialize(sample_clicks(sources.impressions, ratio, seed))
    known_campaigns = campaign_lookup(sources.campaign)
    clicks = join_lookup(clicks, known_campaigns, ["campaign_id"], spread_by="id")
    table = Warehouse.at(spark, warehouse_dir).table(GENERATED_CLICKS)
    report_load(table.spec.name, table.replace(clicks))
    return clicks


def generate_dataset(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = datetime(2025, 3, 1),
    seed: int = 0,
) -> DataFrame:
    """Generate a dataset with as many advertisers as the source; return a per-campaign summary."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    num_advertisers = Sources.in_folder(spark, source_dir).advertiser.count()
    Generator(warehouse, now, seed).add_dataset(num_advertisers)

    generated = Sources.in_folder(spark, warehouse.root)
    summary_columns = [
        "advertiser_id",
        "name",
        "bid",
        "budget",
        "start_date",
        "end_date",
    ]
    counts = count_events(impressions=generated.impressions, clicks=generated.clicks)
    campaigns = campaign_lookup(generated.campaign, *summary_columns)
    return attach_campaign_counts(campaigns, counts).drop("campaign_id")
