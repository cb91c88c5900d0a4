"""Statistics on the raw source tables. Counts include events with a null timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.amounts import ctr
from adtally.functions.text import pad_to_min_width, format_percent
from adtally.operators.counts import (
    campaign_lookup,
    count_events,
    attach_campaign_counts,
    sum_columns,
)
from adtally.operators.frames import union_all
from adtally.operators.joins import join_lookup
from adtally.schemas import LONG
from adtally.sources.inputs import Sources

# Minimum width of each field of the text report. Names are also truncated to their width.
_FIELD_WIDTHS = {"id": 5, "name": 20, "advertiser": 15, "impressions": 12, "clicks": 8}
TEXT_HEADER = " ".join(
    [*(name.ljust(width) for name, width in _FIELD_WIDTHS.items()), "ctr"]
)


def source_stats(sources: Sources) -> DataFrame:
    """Return one row with each source table's row count and the overall click-through rate."""
    tables = {
        "advertisers": sources.advertiser,
        "campaigns": sources.campaign,
        "impressions": sources.impressions,
        "clicks": sources.clicks,
    }
    row_counts = union_all(
        df.agg(F.count("*").alias(name)) for name, df in tables.items()
    )
    return row_counts.agg(*sum_columns(*tables)).withColumn("overall_ctr", ctr())


def campaign_stats(sources: Sources) -> DataFrame:
    """Return lifetime counts and CTR per campaign with a known advertiser; 0 if it has no events."""
    advertisers = sources.advertiser.select(
        F.col("id").alias("advertiser_id"), F.col("name").alias("advertiser")
    )
    campaigns = campaign_lookup(sources.campaign, "name", "advertiser_id")
    enriched_campaigns = join_lookup(
        campaigns, advertisers, ["advertiser_id"], spread_by="campaign_id"
    )
    counts = count_events(impressions=sources.impressions, clicks=sources.clicks)
    return attach_campaign_counts(enriched_campaigns, counts).select(
        F.col("campaign_id").alias("id"),
        "name",
        "advertiser",
        "impressions",
        "clicks",
        F.coalesce(ctr(), F.lit(0.0)).alias("ctr"),
    )


def format_stats_lines(stats: DataFrame) -> DataFrame:
    """Format ``campaign_stats`` as one fixed-width ``line`` per ``id``."""
    truncated = {
        name: F.substring(name, 1, _FIELD_WIDTHS[name])
        for name in ("name", "advertiser")
    }
    fields = [pad_to_min_width(name, width) for name, width in _FIELD_WIDTHS.items()]
    line = F.concat_ws(" ", *fields, format_percent("clicks", "impressions"))
    return stats.withColumns(truncated).select("id", line.alias("line"))


def write_lines(lines: DataFrame, output_dir: str) -> None:
    """Write the lines to a new directory of UTF-8 files, sorted by id when read in filename order."""
    lines.orderBy("id").select("line").write.text(output_dir)


def campaign_impressions(impressions: DataFrame, campaign_id: int | None) -> DataFrame:
    """Return one campaign's impressions, with the total count on every row."""
    filtered = impressions.filter(F.col("campaign_id") == F.lit(campaign_id).cast(LONG))
    return filtered.select(
        "id", "created_at", F.lit(filtered.count()).cast(LONG).alias("impression_count")
    )
