"""Campaign cost reports.

``counts`` are lifetime event counts per ``campaign_id``, and ``dimension`` has each campaign's
``bid`` and ``budget``. The bid is the price of an impression, except in ``cost_per_click``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.amounts import as_double, ctr, percent, ratio
from adtally.operators.counts import (
    campaign_lookup,
    attach_campaign_counts,
    filter_complete_events,
    sum_columns,
)
from adtally.operators.frames import literal_rows, union_all
from adtally.operators.joins import join_lookup
from adtally.operators.ordered import (
    RunningAggregate,
    add_running_aggregates,
    add_running_totals,
    assign_slices,
)
from adtally.plans.versions import (
    union_campaign_versions,
    deduplicate_versions,
    select_price_columns,
)
from adtally.schemas import LONG, TIME


def impression_cost(bid_column: str = "bid") -> Column:
    """Return the exact cost of a row's ``impressions``."""
    return F.col("impressions") * F.col(bid_column)


def cost_per_click(counts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the mean CPC of campaigns with clicks. Each click costs the bid, so the two are equal.

    For impression cost per click, see ``effective_cpc`` in ``advertiser_rollup``.
    """
    clicked_campaigns = counts.filter(F.col("clicks") > 0).join(
        dimension, "campaign_id"
    )
    return clicked_campaigns.select(
        "campaign_id", as_double("bid").alias("cost_per_click")
    )


def stale_dimension_cost(
    counts: DataFrame, stored: DataFrame, current: DataFrame
) -> DataFrame:
    """Compare cost and budget utilization where the stored and current dimension rows differ."""
    snapshots = {"stored": stored, "current": current}
    stored_prices, current_prices = (
        dimension.select("campaign_id", F.struct("bid", "budget").alias(name))
        for name, dimension in snapshots.items()
    )
    stale = stored_prices.join(current_prices, "campaign_id").filter(
        F.col("stored") != F.col("current")
    )
    return attach_campaign_counts(stale, counts).select(
        "campaign_id",
        "impressions",
        *(as_double(impression_cost(f"{s}.bid")).alias(f"{s}_cost") for s in snapshots),
        *(
            percent(impression_cost(f"{s}.bid"), f"{s}.budget").alias(f"{s}_used_pct")
            for s in snapshots
        ),
    )


def advertiser_rollup(counts: DataFrame, campaign: DataFrame) -> DataFrame:
    """Roll up lifetime KPIs of campaigns with an advertiser into subtotals and a grand total."""
    has_advertiser = F.col("advertiser_id").isNotNull()
    campaigns = campaign_lookup(campaign, "advertiser_id", "bid").filter(has_advertiser)
    # A placeholder row with a null advertiser guarantees a grand total even with no campaigns.
    zero_row = literal_rows(
        counts.sparkSession, [(0, 0, 0)], "impressions int, clicks int, cost int"
    )
    level = F.array(*map(F.lit, ("campaign", "advertiser", "total")))[
        F.bit_count(F.grouping_id())
    ]
    return (
        union_all(
            [
                attach_campaign_counts(campaigns, counts).withColumn(
                    "cost", impression_cost()
                ),
                zero_row,
            ]
        )
        .rollup("advertiser_id", "campaign_id")
        .agg(level.alias("level"), *sum_columns("impressions", "clicks", "cost"))
        .filter(has_advertiser | (F.col("level") == "total"))
        .select(
            "level",
            "advertiser_id",
            "campaign_id",
            "impressions",
            "clicks",
            as_double("cost").alias("cost"),
            ctr().alias("ctr"),
            ratio("cost", "clicks").alias("effective_cpc"),
        )
    )


def spend_concentration(counts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Rank campaigns with a positive cost, with their individual and cumulative share of spend."""
    cents = (F.col("cost") * 100).cast("decimal(28,0)")
    costs = counts.join(dimension, "campaign_id").select(
        "campaign_id", impression_cost().alias("cost")
    )
    ranked, totals = add_running_totals(
        costs.filter(F.col("cost") > 0),
        [F.desc("cost"), "campaign_id"],
        position=F.lit(1).cast(LONG),
        cents_so_far=cents,
    )
    total_cents = F.lit(float(totals["cents_so_far"]))
    return ranked.select(
        "campaign_id",
        "position",
        as_double("cost").alias("cost"),
        percent(cents, total_cents).alias("share_pct"),
        percent("cents_so_far", total_cents).alias("cumulative_pct"),
    )


def spend_at_event_time(
    impressions: DataFrame, campaign: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute daily cost at both the bid effective at event time and the stored bid.

    Impressions that predate every version of their campaign fall back to the stored bid. Exact
    timestamps matter only on days when a campaign changes; every other day is pre-aggregated to
    one row before the as-of join.
    """
    versions = deduplicate_versions(
        select_price_columns(union_campaign_versions(campaign, updates))
    ).select(
        "campaign_id",
        F.col("updated_at").alias("at"),
        "bid",
        F.lit(0).alias("impressions"),
    )
    change_days = versions.select(
        "campaign_id", F.to_date("at").alias("day"), F.lit(True).alias("changes")
    ).distinct()
    events = filter_complete_events(impressions).withColumn(
        "day", F.to_date("created_at")
    )
    as_of_time = F.when(F.col("changes"), F.col("created_at")).otherwise(
        F.col("day").cast(TIME)
    )
    impression_counts = (
        join_lookup(events, change_days, ["campaign_id", "day"], "id", "left")
        .groupBy("campaign_id", as_of_time.alias("at"))
        .agg(F.count("*").alias("impressions"))
    )

    # Version rows have zero impressions, so they sort before impressions with the same timestamp.
    partition_by = ["campaign_id"]
    order_by = ["at", "impressions"]
    effective_version = RunningAggregate(
        F.max, F.when(F.col("impressions") == 0, F.struct("at", "bid"))
    )
    timeline = assign_slices(
        union_all([versions, impression_counts]), partition_by, order_by
    )
    priced = add_running_aggregates(
        timeline, partition_by, order_by, version=effective_version
    )
    unpriced_count = F.when(F.col("version").isNull(), F.col("impressions")).otherwise(
        0
    )
    daily_costs = (
        priced.filter(F.col("impressions") > 0)
        .groupBy("campaign_id", F.to_date("at").alias("day"))
        .agg(
            *sum_columns("impressions"),
            F.coalesce(F.sum(impression_cost("version.bid")), F.lit(0)).alias("cost"),
            F.sum(unpriced_count).alias("unpriced"),
        )
    )
    return daily_costs.join(campaign_lookup(campaign, "bid"), "campaign_id").select(
        "campaign_id",
        "day",
        "impressions",
        as_double(F.col("cost") + F.col("unpriced") * F.col("bid")).alias("cost"),
        as_double(impression_cost()).alias("cost_at_stored_bid"),
    )
