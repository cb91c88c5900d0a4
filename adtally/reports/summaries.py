"""Reports built from sketches and histograms that stay small regardless of campaign cardinality."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from adtally.functions.times import floor_timestamp, month_key, explode_periods
from adtally.operators.counts import filter_complete_events, sum_columns
from adtally.schemas import DATE, LONG, TableSpec, build_schema

CAMPAIGN_SKETCHES = TableSpec(
    "daily_campaign_sketches",
    build_schema(day=DATE, impressions=LONG, sketch=BinaryType()),
    sort_by=("day",),
)

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
_SKETCH_BITS = 14


def campaign_sketches(impressions: DataFrame) -> DataFrame:
    """Return each day's impression count and a mergeable HyperLogLog sketch of its campaign ids."""
    return (
        filter_complete_events(impressions)
        .select("campaign_id", floor_timestamp("created_at", "1 day").alias("day"))
        .groupBy("day")
        .agg(
            F.count("*").alias("impressions"),
            F.hll_sketch_agg("campaign_id", _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("day", F.col("day").cast(DATE))
    )


def active_campaigns(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct campaigns per day, week, month and year by merging daily sketches."""
    campaign_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.select("*", explode_periods("day"))
        .groupBy("grain", "period_start")
        .agg(*sum_columns("impressions"), campaign_count.alias("campaigns"))
    )


def bid_quantiles(
    daily: DataFrame,
    dimension: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute daily bid percentiles, weighted by impressions.

    Bids are whole cents, so a histogram with one row per day and bid is compact and lossless.
    It is built from daily counts; a sketch would require joining the bid to every impression.
    """
    day_window = Window.partitionBy("day")
    weight = F.col("weight")
    cumulative_weight = F.col("reached")
    scaled_rank = F.col("impressions") * F.col("percentile")
    return (
        daily.join(dimension, "campaign_id")
        .groupBy("day", "bid")
        .agg(F.sum("impressions").alias("weight"))
        .withColumn("reached", F.sum(weight).over(day_window.orderBy("bid")))
        .withColumn("impressions", F.sum(weight).over(day_window))
        .withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .filter(
            ((cumulative_weight - weight) * 100 < scaled_rank)
            & (scaled_rank <= cumulative_weight * 100)
        )
        .select("day", "percentile", "impressions", "bid")
    )


def heavy_hitters(impressions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all campaigns with at least ``min_share`` of a month's impressions.

    No campaign below half of ``min_share`` is returned. A frequent-items sketch with
    ``40 / min_share`` counters has an error below ``min_share / 10``, so a threshold of
    ``0.75 * min_share`` satisfies both guarantees.
    """
    threshold = 0.75 * min_share
    k = math.ceil(2 / min_share)
    counters = math.ceil(40 / min_share)
    top_k = F.expr(f"approx_top_k(campaign_id, {k}, {counters})")
    return (
        filter_complete_events(impressions)
        .groupBy(month_key("created_at").alias("month"))
        .agg(top_k.alias("top"), F.count("*").alias("month_impressions"))
        .select(
            "month",
            F.inline("top").alias("campaign_id", "impressions"),
            "month_impressions",
        )
        .filter(F.col("impressions") >= F.col("month_impressions") * threshold)
    )
