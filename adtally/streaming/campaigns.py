"""Maintain a replica of the campaign table from a change stream."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.plans.ledger import MergeOnReadTable
from adtally.plans.progress import report_load
from adtally.plans.versions import latest
from adtally.schemas import CAMPAIGN_UPDATES, LONG
from adtally.sources.tables import Warehouse
from adtally.streaming.runner import start

# Store change_id so that ties are broken the same way across batches as within one.
CURRENT_CAMPAIGNS = MergeOnReadTable(
    replace(CAMPAIGN_UPDATES, name="current_campaigns", sort_by=("campaign_id",)),
    latest,
)


def stream_campaign_upserts(
    warehouse: Warehouse,
    updates: DataFrame,
    campaign: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert possibly out-of-order or duplicate changes into a table seeded from ``campaign``."""
    table = warehouse.table(CURRENT_CAMPAIGNS.spec)
    if not table.folders:
        seed_columns = {"campaign_id": F.col("id"), "change_id": F.lit(None).cast(LONG)}
        report_load(table.spec.name, table.append(campaign.withColumns(seed_columns)))

    def write_batch(batch_warehouse: Warehouse, batch: DataFrame) -> None:
        CURRENT_CAMPAIGNS.add(batch_warehouse, latest(batch))

    return start(table.spec.name, updates, warehouse, write_batch, every)
