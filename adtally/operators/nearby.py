"""As-of joins and trailing counts over short lookback windows within a campaign.

Inputs have ``campaign_id`` and ``at``, a timestamp in microseconds. Time is bucketed by the window
length, so each probe reads two buckets and a busy campaign is distributed over many tasks. Events
with the same timestamp are pre-aggregated into one row, which bounds a bucket's row count by its
duration. Probe-event pairs are never generated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.amounts import floor_to_multiple
from adtally.functions.times import to_micros
from adtally.operators.counts import filter_complete_events
from adtally.operators.frames import union_all
from adtally.operators.joins import join_lookup

INSTANT = ["campaign_id", "at"]
BUCKET = ["campaign_id", "bucket"]


@dataclass(frozen=True)
class Lookback:
    """The window from ``farthest`` to ``nearest`` microseconds before a probe, inclusive."""

    nearest: int
    farthest: int

    @property
    def length(self) -> int:
        return self.farthest - self.nearest

    def bucket(self, at: Column) -> Column:
        """Return the start of the bucket containing a timestamp."""
        return floor_to_multiple(at, self.length)

    def buckets_seen_from(self, at: Column) -> Column:
        """Explode a probe timestamp into the two buckets that its lookback window overlaps."""
        return F.explode(
            F.array(self.bucket(at - self.farthest), self.bucket(at - self.nearest))
        )


def to_timeline(events: DataFrame) -> DataFrame:
    """Select ``id``, ``campaign_id`` and ``at`` for events that have a campaign and a timestamp."""
    # Make the column non-nullable so that joins add no null checks that would re-evaluate it.
    at = F.zeroifnull(to_micros("created_at"))
    return filter_complete_events(events).select("id", "campaign_id", at.alias("at"))


def filter_to_probe_buckets(
    events: DataFrame, probes: DataFrame, lookback: Lookback
) -> DataFrame:
    """Keep events in buckets that overlap a probe's lookback window. No other event can match."""
    probe_buckets = probes.select(
        "campaign_id", lookback.buckets_seen_from(F.col("at")).alias("bucket")
    )
    bucketed = events.withColumn("bucket", lookback.bucket(F.col("at")))
    return join_lookup(
        bucketed, probe_buckets.distinct(), BUCKET, "id", "left_semi"
    ).drop("bucket")


def find_latest_event(
    probes: DataFrame, events: DataFrame, lookback: Lookback
) -> DataFrame:
    """As-of join each distinct campaign and probe time to the latest event in its lookback window.

    Adds ``event_id`` and ``event_at``. Ties go to the greatest id. Unmatched probes are dropped.
    """
    at = F.col("at")
    candidates = (
        filter_to_probe_buckets(events, probes, lookback)
        .groupBy(INSTANT)
        .agg(F.max("id").alias("id"))
    )
    candidates = candidates.select(
        "campaign_id",
        lookback.bucket(at).alias("bucket"),
        at.alias("position"),
        F.struct(at.alias("event_at"), F.col("id").alias("event_id")).alias("event"),
    )
    probe_times = probes.select(INSTANT).distinct()
    probe_times = probe_times.select(
        *INSTANT,
        lookback.buckets_seen_from(at).alias("bucket"),
        (at - lookback.nearest).alias("position"),
    )
    return (
        union_all([candidates, probe_times])
        .withColumn(
            "event", F.max("event").over(Window.partitionBy(BUCKET).orderBy("position"))
        )
        .filter(F.col("event.event_at") >= at - lookback.farthest)
        .select(*INSTANT, "event.*")
        .groupBy(INSTANT)
        .agg(
            F.max_by("event_id", "event_at").alias("event_id"),
            F.max("event_at").alias("event_at"),
        )
    )


def with_trailing_count(
    instants: DataFrame, events: DataFrame, duration: int, output_column: str
) -> DataFrame:
    """Add the event count in the trailing window ``(at - duration, at]`` to each distinct instant.

    Each event also emits an expiry row in the next bucket, at the time it leaves the window, so
    the count can be computed from two window sums per bucket.
    """
    at, count = F.col("at"), F.col("count")

    def make_delta(timestamp: Column, added: Column, expired: Column) -> Column:
        return F.struct(
            timestamp.alias("at"), added.alias("enters"), expired.alias("leaves")
        )

    deltas = F.inline(
        F.array(
            make_delta(at, count, F.lit(0)), make_delta(at + duration, F.lit(0), count)
        )
    )
    changes = events.groupBy(INSTANT).count().select("campaign_id", deltas)
    running_window = Window.partitionBy(BUCKET).orderBy("at")
    bucket_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    initial_count = F.sum("leaves").over(bucket_window)
    net_change = F.sum(F.col("enters") - F.col("leaves")).over(running_window)
    return (
        union_all([instants, changes])
        .withColumn("bucket", floor_to_multiple(at, duration))
        .withColumn(
            output_column, F.zeroifnull(initial_count) + F.zeroifnull(net_change)
        )
        .filter(F.col("enters").isNull())
        .select(*instants.columns, output_column)
    )
