"""Parallel FIFO matching of probes to earlier events.

In time order, each probe is matched to the oldest unmatched event in its lookback window. A naive
implementation needs one sequential pass per campaign, and a busy campaign has no gaps to split on.

Instead, all events are numbered by campaign and time. The probe with sequence number ``turn`` has
a range ``first..last`` of candidate events, and both bounds are non-decreasing. If ``used`` events
are matched or expired after a probe, then ``used = min(last, max(previous used + 1, first))``.
Substituting ``lead = used - turn`` gives

    lead = clamp(previous lead, first - turn, last - turn)

A composition of clamps is itself a clamp. Each slice (range partition) of probes can therefore be
prefix-scanned without its initial lead, and one pair of bounds per slice gives all initial leads.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.operators.frames import union_all
from adtally.operators.nearby import Lookback, filter_to_probe_buckets
from adtally.operators.ordered import (
    SLICE_COLUMN,
    lookup_slice_value,
    add_running_totals,
)
from adtally.operators.staging import materialize
from adtally.schemas import LONG, build_schema

# Sort order of markers with the same timestamp, which makes both lookback bounds inclusive.
_OPENS, _EVENT, _CLOSES = range(3)


def match_in_order(
    probes: DataFrame, events: DataFrame, lookback: Lookback
) -> DataFrame:
    """Return each probe's ``id``, ``campaign_id`` and matched ``event_id`` (null if unmatched).

    Both inputs have ``id``, ``campaign_id`` and ``at``. Timestamp ties go to the smaller id.
    """
    marker = F.col("mark")

    def to_markers(df: DataFrame, marker_type: int, offset: int) -> DataFrame:
        return df.withColumns({"at": F.col("at") - offset, "mark": F.lit(marker_type)})

    def get_marker_value(marker_type: int, column: str) -> Column:
        return F.max(F.when(marker == marker_type, F.col(column)))

    timeline, _ = add_running_totals(
        union_all(
            [
                to_markers(probes, _OPENS, lookback.farthest),
                to_markers(
                    filter_to_probe_buckets(events, probes, lookback), _EVENT, 0
                ),
                to_markers(probes, _CLOSES, lookback.nearest),
            ]
        ),
        ["campaign_id", "at", "mark", "id"],
        number=(marker == _EVENT).cast(LONG),
        turn=(marker == _CLOSES).cast(LONG),
    )
    candidate_ranges = (
        timeline.filter(marker != _EVENT)
        .groupBy("id", "campaign_id")
        .agg(
            get_marker_value(_CLOSES, "turn").alias("turn"),
            (get_marker_value(_OPENS, "number") + 1).alias("first"),
            get_marker_value(_CLOSES, "number").alias("last"),
        )
    )
    # Give each unmatched probe a unique join key that matches no event, to avoid null-key skew.
    next_number = F.greatest(F.col("lead") + F.col("turn"), "first")
    matched_number = F.when(next_number <= F.col("last"), next_number).otherwise(
        -F.col("turn")
    )
    numbered_events = timeline.filter(marker == _EVENT).select(
        "number", F.col("id").alias("event_id")
    )
    return (
        _with_lead(candidate_ranges)
        .select("id", "campaign_id", matched_number.alias("number"))
        .join(numbered_events, "number", "left")
        .drop("number")
    )


def _with_lead(candidate_ranges: DataFrame) -> DataFrame:
    """Add the value of ``lead`` just before each probe is matched."""

    def compose_clamps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append the exclusive and inclusive prefix compositions of the slice's clamps."""
        carry = np.array([[np.iinfo(np.int64).min], [np.iinfo(np.int64).max]])
        for batch in batches:
            turn, first, last = (
                batch[name].to_numpy() for name in ("turn", "first", "last")
            )
            clamps = np.hstack([carry, [np.minimum(first, last) - turn, last - turn]])
            for stride in (2**power for power in range(len(turn).bit_length())):
                clamps[:, stride:] = np.clip(clamps[:, :-stride], *clamps[:, stride:])
            carry = clamps[:, -1:]
            names = [*batch.schema.names, "low_before", "high_before", "low", "high"]
            yield pa.record_batch(
                [*batch.columns, *clamps[:, :-1], *clamps[:, 1:]], names=names
            )

    schema = build_schema(
        candidate_ranges.schema, low_before=LONG, high_before=LONG, low=LONG, high=LONG
    )
    prefix_clamps = materialize(
        candidate_ranges.repartitionByRange("turn")
        .sortWithinPartitions("turn")
        .mapInArrow(compose_clamps, schema)
        .withColumn(SLICE_COLUMN, F.spark_partition_id())
    )
    slice_clamps = prefix_clamps.groupBy(SLICE_COLUMN).agg(
        F.max_by("low", "turn"), F.max_by("high", "turn")
    )
    lead, initial_leads = 0, {}
    for slice_id, low, high in sorted(slice_clamps.collect()):
        initial_leads[slice_id] = lead
        lead = min(high, max(lead, low))
    probe_lead = F.least(
        "high_before", F.greatest(lookup_slice_value(initial_leads), "low_before")
    )
    return prefix_clamps.withColumn("lead", probe_lead)
