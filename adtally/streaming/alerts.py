"""Emit an alert when a campaign's spend reaches a given percentage of its budget."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.amounts import as_double, integer_divide
from adtally.operators.counts import campaign_lookup, lifetime_counts
from adtally.operators.staging import cached
from adtally.plans.progress import report_load
from adtally.schemas import DOUBLE, INT, LONG, TableSpec, build_schema
from adtally.sources.tables import Warehouse
from adtally.streaming.runner import start

BUDGET_ALERTS = TableSpec(
    "budget_alerts",
    build_schema(
        campaign_id=LONG,
        threshold_pct=INT,
        impressions_needed=LONG,
        cost_at_alert=DOUBLE,
    ),
    sort_by=("campaign_id", "threshold_pct"),
)


def find_reached_thresholds(
    counts: DataFrame, campaign: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Return the budget thresholds each campaign has reached, given its ``impressions`` count."""
    bid, budget = F.col("bid"), F.col("budget")
    threshold_cents = budget * F.col("threshold_pct")
    bid_cents = bid * 100
    impressions_needed = integer_divide(threshold_cents, bid_cents) + (
        threshold_cents % bid_cents > 0
    ).cast(LONG)
    billable_campaigns = campaign_lookup(campaign, "bid", "budget").filter(
        (bid > 0) & (budget > 0)
    )
    return (
        counts.join(billable_campaigns, "campaign_id")
        .withColumn("threshold_pct", F.explode(F.lit(list(thresholds))))
        .withColumn("impressions_needed", impressions_needed)
        .filter(F.col("impressions") >= F.col("impressions_needed"))
        .withColumn("cost_at_alert", as_double(F.col("impressions_needed") * bid))
    )


def stream_budget_alerts(
    warehouse: Warehouse,
    impressions: DataFrame,
    campaign: DataFrame,
    thresholds: Sequence[int] = (50, 80, 100),
    every: str | None = None,
) -> StreamingQuery:
    """Append each alert once, in the micro-batch where its threshold is reached.

    Spark's state store holds one counter per campaign, and each batch emits only updated counters.
    """

    def write_batch(batch_warehouse: Warehouse, batch: DataFrame) -> None:
        alerts_table = batch_warehouse.table(BUDGET_ALERTS)
        with cached(batch) as updated_totals:
            # Consume the batch to commit its state: on a replay, the write would skip reading it.
            updated_totals.count()
            alerts = find_reached_thresholds(updated_totals, campaign, thresholds)
            new_alerts = alerts.join(
                alerts_table.read(), ["campaign_id", "threshold_pct"], "left_anti"
            )
            report_load(alerts_table.spec.name, alerts_table.append(new_alerts))

    totals = lifetime_counts(impressions=impressions)
    return start(
        BUDGET_ALERTS.name, totals, warehouse, write_batch, every, output_mode="update"
    )
