"""Streaming counts. Each micro-batch is aggregated and appended to a merge-on-read table."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.amounts import ctr
from adtally.functions.times import floor_timestamp
from adtally.operators.counts import (
    daily_counts,
    filter_complete_events,
    merge_counts,
    sum_columns,
)
from adtally.operators.frames import union_with_label
from adtally.plans.daily import daily_ledger, build_daily_rows
from adtally.plans.ledger import MergeOnReadTable
from adtally.plans.progress import report_load
from adtally.schemas import (
    AD_IMPRESSIONS,
    DATE,
    DOUBLE,
    LONG,
    TIME,
    EventKind,
    TableSpec,
    partition_by_month,
    build_schema,
)
from adtally.sources.tables import Warehouse
from adtally.streaming.runner import start


def _merge_window_counts(windows: DataFrame) -> DataFrame:
    totals = windows.groupBy("campaign_id", "window_start").agg(
        *sum_columns("impressions", "clicks")
    )
    return totals.withColumn("ctr", ctr())


ON_TIME_COUNTS = MergeOnReadTable.of_counts(
    TableSpec(
        "daily_impressions_on_time",
        build_schema(campaign_id=LONG, day=DATE, on_time=LONG),
        sort_by=("campaign_id", "day"),
        partitioning=partition_by_month("day"),
    ),
    "on_time",
)
LATE_IMPRESSIONS = replace(AD_IMPRESSIONS, name="late_impressions")
SLIDING_CTR = MergeOnReadTable(
    TableSpec(
        "sliding_ctr",
        build_schema(
            campaign_id=LONG,
            window_start=TIME,
            impressions=LONG,
            clicks=LONG,
            ctr=DOUBLE,
        ),
        sort_by=("campaign_id", "window_start"),
        partitioning=partition_by_month("window_start"),
    ),
    _merge_window_counts,
)


def stream_daily_counts(
    warehouse: Warehouse,
    events: DataFrame,
    campaign: DataFrame,
    kind: EventKind,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the daily table for ``kind``. Late events count on their event date."""

    def write_batch(batch_warehouse: Warehouse, batch: DataFrame) -> None:
        daily_ledger(kind).add(batch_warehouse, build_daily_rows(batch, campaign, kind))

    return start(kind.daily.name, events, warehouse, write_batch, every)


def stream_closed_days(
    warehouse: Warehouse,
    impressions: DataFrame,
    grace: timedelta = timedelta(hours=24),
    every: str | None = None,
) -> StreamingQuery:
    """Write daily counts that are final ``grace`` after the day ends; store late rows separately.

    Lateness is based on each row's ``arrived_at``, so it does not depend on processing time.
    """
    cutoff = F.date_add(F.to_date("created_at"), 1).cast(TIME) + F.lit(grace)
    is_late = F.coalesce(F.col("arrived_at") >= cutoff, F.lit(False))

    def write_batch(batch_warehouse: Warehouse, batch: DataFrame) -> None:
        ON_TIME_COUNTS.add(
            batch_warehouse, daily_counts(on_time=batch.filter(~is_late))
        )
        report_load(
            LATE_IMPRESSIONS.name,
            batch_warehouse.table(LATE_IMPRESSIONS).append(batch.filter(is_late)),
        )

    return start(
        "closed_days",
        filter_complete_events(impressions),
        warehouse,
        write_batch,
        every,
    )


def read_closed_day_counts(warehouse: Warehouse) -> DataFrame:
    """Return the ``on_time`` and ``late`` impression counts per campaign and day."""
    late_counts = daily_counts(late=warehouse.table(LATE_IMPRESSIONS).read())
    return merge_counts(
        ["campaign_id", "day"], ON_TIME_COUNTS.read(warehouse), late_counts
    )


def stream_sliding_ctr(
    warehouse: Warehouse,
    impressions: DataFrame,
    clicks: DataFrame,
    slide_hours: int = 6,
    slides_per_window: int = 4,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain per-campaign counts and CTR over sliding windows (24 hours by default).

    Events are pre-aggregated per slide interval, so only the counts are expanded into windows.
    """
    slide_duration = f"{slide_hours} hours"
    window_duration = f"{slide_hours * slides_per_window} hours"
    streams = {"impressions": impressions, "clicks": clicks}

    def write_batch(batch_warehouse: Warehouse, batch: DataFrame) -> None:
        windows = (
            batch.select(
                "side",
                "campaign_id",
                floor_timestamp("created_at", slide_duration).alias("slide"),
            )
            .groupBy("campaign_id", "slide")
            .agg(*(F.count_if(F.col("side") == side).alias(side) for side in streams))
            .withColumn(
                "window_start",
                F.window("slide", window_duration, slide_duration)["start"],
            )
        )
        SLIDING_CTR.add(batch_warehouse, _merge_window_counts(windows))

    return start(
        SLIDING_CTR.spec.name,
        filter_complete_events(union_with_label("side", streams)),
        warehouse,
        write_batch,
        every,
    )
