"""Event counts per campaign, the first step of most loads and reports.

Events are aggregated before they are joined to the campaign table. Map-side partial aggregation
reduces a hot campaign to one row per period within each scan task, which avoids skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.times import floor_timestamp
from adtally.operators.frames import union_all


def filter_complete_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``campaign_id`` and ``created_at``."""
    return events.filter(
        F.col("campaign_id").isNotNull() & F.col("created_at").isNotNull()
    )


def campaign_lookup(campaign: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``columns`` from the campaign table, keyed by ``campaign_id``."""
    return campaign.select(F.col("id").alias("campaign_id"), *columns)


def filter_known_campaigns(counts: DataFrame, campaign: DataFrame) -> DataFrame:
    return counts.join(campaign_lookup(campaign), "campaign_id", "left_semi")


def with_advertiser(counts: DataFrame, campaign: DataFrame) -> DataFrame:
    """Add ``advertiser_id``, dropping rows whose campaign is unknown or has no advertiser."""
    advertiser_lookup = campaign_lookup(campaign, "advertiser_id").filter(
        F.col("advertiser_id").isNotNull()
    )
    return counts.join(advertiser_lookup, "campaign_id")


def attach_campaign_counts(campaigns: DataFrame, counts: DataFrame) -> DataFrame:
    """Left-join lifetime ``counts`` to ``campaigns``, filling in 0 for campaigns without events."""
    zero_filled = {
        c: F.coalesce(c, F.lit(0)) for c in counts.columns if c != "campaign_id"
    }
    return campaigns.join(counts, "campaign_id", "left").withColumns(zero_filled)


def sum_columns(*columns: str) -> list[Column]:
    """Build a sum expression for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]


def merge_counts(keys: list[str], *count_dfs: DataFrame) -> DataFrame:
    """Sum counts by key across DataFrames, treating missing counts as 0."""
    unioned = union_all(count_dfs)
    count_cols = [column for column in unioned.columns if column not in keys]
    return unioned.fillna(0, count_cols).groupBy(keys).agg(*sum_columns(*count_cols))


def count_events(*keys: Column, **events: DataFrame) -> DataFrame:
    """Count events from several tables by campaign and additional ``keys``, in a single shuffle.

    Each keyword names a count column, as in ``count_events(impressions=..., clicks=...)``.
    """
    unioned = union_all(
        df.select("campaign_id", *keys, F.lit(source_idx).alias("_side"))
        for source_idx, df in enumerate(events.values())
    ).filter(F.col("campaign_id").isNotNull())
    counts = [
        F.count_if(F.col("_side") == source_idx).alias(name)
        for source_idx, name in enumerate(events)
    ]
    return unioned.groupBy(unioned.columns[:-1]).agg(*counts)


def lifetime_counts(**events: DataFrame) -> DataFrame:
    """Count events per ``campaign_id``, excluding those with a null timestamp."""
    return count_events(
        **{name: filter_complete_events(df) for name, df in events.items()}
    )


def daily_counts(**events: DataFrame) -> DataFrame:
    """Count events per ``campaign_id`` and ``day``."""
    counts = count_events(floor_timestamp("created_at", "1 day").alias("day"), **events)
    return counts.withColumn("day", F.col("day").cast("date"))


def hour_of_day_counts(**events: DataFrame) -> DataFrame:
    """Count events per ``campaign_id`` and ``hour`` (0 to 23)."""
    complete_events = {name: filter_complete_events(df) for name, df in events.items()}
    return count_events(F.hour("created_at").alias("hour"), **complete_events)
