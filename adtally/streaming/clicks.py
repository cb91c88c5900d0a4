"""Detect clicks in the event streams that have no matching recent impression.

A stream-stream join emits a final result once and needs a watermark to do so. Here results are
provisional: an unmatched click is recorded immediately and retracted if its impression arrives.

Only the first and last impression timestamps are stored per time bucket. A bucket is as long as
a click's lookback window, so the window covers the end of one bucket and the start of the next.
A batch reads only the stored buckets near its clicks and the unmatched clicks near its impressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.times import from_micros, to_micros, seconds
from adtally.operators.counts import filter_complete_events, sum_columns
from adtally.operators.frames import union_with_label
from adtally.operators.joins import join_lookup
from adtally.operators.nearby import BUCKET
from adtally.operators.ranges import compute_covering_ranges, within
from adtally.operators.staging import cached
from adtally.plans.ledger import MergeOnReadTable
from adtally.reports.clicks import CLICK_DELAY
from adtally.schemas import INT, LONG, TIME, TableSpec, partition_by_month, build_schema
from adtally.sources.tables import Warehouse
from adtally.streaming.runner import start

_CLICK_SCHEMA = build_schema(click_id=LONG, campaign_id=LONG, created_at=TIME)


def _merge_unmatched_changes(rows: DataFrame) -> DataFrame:
    """Keep clicks whose inserts (+1) outnumber their retractions (-1). Base rows count as +1."""
    net_changes = (
        rows.fillna({"change": 1})
        .groupBy(_CLICK_SCHEMA.names)
        .agg(*sum_columns("change"))
    )
    return net_changes.filter(F.col("change") > 0)


UNMATCHED_CLICKS = MergeOnReadTable(
    TableSpec(
        "unmatched_clicks",
        _CLICK_SCHEMA,
        ("created_at",),
        partition_by_month("created_at"),
    ),
    _merge_unmatched_changes,
    build_schema(_CLICK_SCHEMA, change=INT),
)
IMPRESSION_BUCKETS = TableSpec(
    "impression_buckets",
    build_schema(campaign_id=LONG, bucket=LONG, first_at=TIME, last_at=TIME),
    sort_by=("bucket",),
    partitioning=partition_by_month("first_at"),
)


def stream_unmatched_clicks(
    warehouse: Warehouse,
    clicks: DataFrame,
    impressions: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of clicks with no same-campaign impression 1 to 120 seconds earlier."""
    events = filter_complete_events(
        union_with_label("kind", {"click": clicks, "impression": impressions})
    )
    return start(
        UNMATCHED_CLICKS.spec.name,
        events.drop("arrived_at"),
        warehouse,
        _write_batch,
        every,
    )


def _write_batch(tables: Warehouse, batch: DataFrame) -> None:
    is_click = F.col("kind") == "click"
    created_at = F.col("created_at")
    clicks = batch.filter(is_click).select(
        F.col("id").alias("click_id"), "campaign_id", created_at
    )
    impression_buckets = (
        batch.filter(~is_click)
        .groupBy(
            "campaign_id", CLICK_DELAY.bucket(to_micros("created_at")).alias("bucket")
        )
        .agg(F.min(created_at).alias("first_at"), F.max(created_at).alias("last_at"))
    )
    buckets_table = tables.table(IMPRESSION_BUCKETS)
    max_offset = CLICK_DELAY.farthest + CLICK_DELAY.length
    with cached(clicks) as new_clicks, cached(impression_buckets) as new_buckets:
        event_times = new_clicks.select("created_at").union(
            new_buckets.select("first_at")
        )
        months = tables.table(UNMATCHED_CLICKS.spec).partitions_of(
            _expand_to_nearby_times(event_times)
        )
        click_ranges = [
            (lo, hi + max_offset)
            for lo, hi in compute_covering_ranges(new_buckets, F.col("bucket"))
        ]
        bucket_ranges = [
            (lo - max_offset, hi)
            for lo, hi in compute_covering_ranges(new_clicks, to_micros("created_at"))
        ]
        # Snapshot before appending so that this batch's buckets are not read back from storage.
        candidate_buckets = (
            buckets_table.read(months)
            .unionByName(new_buckets)
            .filter(within("bucket", bucket_ranges))
        )
        buckets_table.append(new_buckets)

        previously_unmatched = UNMATCHED_CLICKS.read(tables, months)
        retractions = _find_matched_clicks(
            previously_unmatched.filter(
                within("created_at", click_ranges, from_micros)
            ),
            new_buckets,
        )
        matched_clicks = _find_matched_clicks(new_clicks, candidate_buckets)
        unmatched_clicks = new_clicks.join(
            matched_clicks.select("click_id"), "click_id", "left_anti"
        )
        changes = {-1: retractions.distinct(), 1: unmatched_clicks}
        UNMATCHED_CLICKS.add(tables, union_with_label("change", changes))


def _expand_to_nearby_times(event_times: DataFrame) -> DataFrame:
    """Shift each timestamp five minutes both ways, enough to cover a click's candidate buckets."""
    created_at = F.col("created_at")
    margin = seconds(F.lit(300))
    return event_times.select(
        F.explode(F.array(created_at - margin, created_at + margin)).alias("created_at")
    )


def _find_matched_clicks(clicks: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return the clicks that have an impression in their lookback window.

    Checking each bucket's first and last impression is sufficient: a window that contains any
    impression from the bucket must contain one of those two.
    """

    def in_lookback_window(time_column: str) -> Column:
        return to_micros("created_at", since=time_column).between(
            CLICK_DELAY.nearest, CLICK_DELAY.farthest
        )

    click_buckets = clicks.withColumn(
        "bucket", CLICK_DELAY.buckets_seen_from(to_micros("created_at"))
    )
    candidates = join_lookup(click_buckets, buckets, BUCKET, spread_by="click_id")
    return candidates.filter(
        in_lookback_window("first_at") | in_lookback_window("last_at")
    ).select(_CLICK_SCHEMA.names)
