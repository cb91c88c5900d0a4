"""Deduplicate the raw event feed and count events per campaign and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.intake.feed import (
    QUARANTINED_MESSAGES,
    deduplicate_deliveries,
    parse_messages,
    get_rejected_messages,
    get_valid_messages,
)
from adtally.operators.counts import filter_complete_events, sum_columns
from adtally.operators.ranges import build_id_range_filter
from adtally.operators.staging import cached
from adtally.plans.ledger import MergeOnReadTable
from adtally.plans.progress import report_load
from adtally.schemas import (
    DATE,
    EVENT_KINDS,
    LONG,
    TEXT,
    TIME,
    TableSpec,
    partition_by_month,
    build_schema,
)
from adtally.sources.tables import Warehouse
from adtally.streaming.runner import start

FEED_COUNTS = MergeOnReadTable.of_counts(
    TableSpec(
        "daily_feed_counts",
        build_schema(kind=TEXT, campaign_id=LONG, day=DATE, events=LONG),
        sort_by=("campaign_id", "day"),
        partitioning=partition_by_month("day"),
    ),
    "events",
)
COUNTED_DELIVERIES = TableSpec(
    "counted_deliveries",
    build_schema(
        kind=TEXT,
        id=LONG,
        received_at=TIME,
        message_id=LONG,
        campaign_id=LONG,
        created_at=TIME,
    ),
    sort_by=("kind", "id"),
)


def stream_event_feed(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Parse the feed, quarantine invalid messages, deduplicate events and update daily counts.

    Each event is counted from its earliest received message. If that message is processed after a
    duplicate was counted, the duplicate is retracted, which ``dropDuplicates`` cannot do.
    """
    return start("event_feed", feed, warehouse, _write_batch, every)


def _write_batch(tables: Warehouse, batch: DataFrame) -> None:
    counted_table = tables.table(COUNTED_DELIVERIES)
    with (
        cached(parse_messages(batch)) as messages,
        cached(
            _find_new_first_deliveries(
                get_valid_messages(messages), counted_table.read()
            )
        ) as changes,
    ):
        quarantine = tables.table(QUARANTINED_MESSAGES)
        report_load(
            quarantine.spec.name, quarantine.append(get_rejected_messages(messages))
        )
        FEED_COUNTS.add(tables, _compute_count_deltas(changes))
        counted_table.append(changes.select("kind", "id", "new.*"))


def _find_new_first_deliveries(
    deliveries: DataFrame, counted_deliveries: DataFrame
) -> DataFrame:
    """Return events with a ``new`` earliest delivery and the ``old`` one it supersedes, if any."""
    event_key = ["kind", "id"]
    delivery = F.struct(*COUNTED_DELIVERIES.columns[2:])
    incoming = deduplicate_deliveries(deliveries).select(
        *event_key, delivery.alias("new")
    )
    id_range_filter = F.lit(False)
    for is_kind in (F.col("kind") == kind.name for kind in EVENT_KINDS):
        id_range_filter |= is_kind & build_id_range_filter(deliveries.filter(is_kind))
    existing = counted_deliveries.filter(id_range_filter).select(
        *event_key, delivery.alias("old")
    )
    return (
        incoming.join(existing, event_key, "left")
        .groupBy(*event_key, "new")
        .agg(F.min("old").alias("old"))
        .filter(F.col("old").isNull() | (F.col("new") < F.col("old")))
    )


def _compute_count_deltas(changes: DataFrame) -> DataFrame:
    deltas = changes.selectExpr(
        "kind", "stack(2, new, 1, old, -1) AS (delivery, events)"
    )
    return (
        filter_complete_events(deltas.select("kind", "delivery.*", "events"))
        .groupBy("kind", "campaign_id", F.to_date("created_at").alias("day"))
        .agg(*sum_columns("events"))
    )
