"""Mix sources to target weights using proportionate-fair scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks. Block ``j`` of a source with weight ``w`` is released
at slot ``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Each slot is assigned to the
released block with the earliest deadline. This guarantees that after any ``t`` slots, each source
has received more than ``w * t - 1`` and fewer than ``w * t + 1`` of them.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.frames import pack_columns, broadcast_if_small, stored, unpack_columns
from adtally.llm.ordering import random_order, with_offsets
from adtally.session import get_shuffle_partitions

Weights = Mapping[str | None, float]

MAX_SOURCES = 100_000
STRETCH_SLOTS = 2**16
# Non-integer weights are normalized and scaled by this factor to get integer shares.
_WEIGHT_SCALE = 10**12


def capped_weights(
    docs: DataFrame, block_size: int, cap: float = 2.0
) -> dict[str | None, int]:
    """Weight each source by its block count, capped at ``cap`` times the mean.

    A mixture with these weights includes sources below the cap in full and downsamples the rest.
    """
    row_counts = docs.groupBy("source").count().take(MAX_SOURCES + 1)
    if len(row_counts) > MAX_SOURCES:
        raise ValueError(
            f"group the sources into at most {MAX_SOURCES} before mixing them"
        )
    block_counts = {
        source: math.ceil(n_rows / block_size) for source, n_rows in row_counts
    }
    max_weight = math.ceil(cap * sum(block_counts.values()) / max(len(block_counts), 1))
    return {source: min(count, max_weight) for source, count in block_counts.items()}


def schedule_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Build the mixing schedule, with one row per ``doc_id`` and ``source``.

    Weights are relative. Weights and ``block_size`` are measured in rows, or in units of ``size``
    such as tokens; a document belongs to the block in which it starts. The output adds the source's
    normalized ``weight``, the ``block`` with its ``release``, ``deadline`` and ``slot``, and the
    document's ``position``, the mixture's sort key. Deadline ties are broken by source sort order.

    Documents are sampled without replacement, so the mixture ends when an exhausted source is due
    to release a block. Remaining documents have a null slot and position. Documents from sources
    without a positive weight also have a null block, and weights of sources without documents are
    ignored. Null is a valid source. Rows with the same ID and source (null-safe) are merged into
    one document with their total size, and every row has a size of at least 1. Text and other
    columns affect the result only through ``size``. Empty input produces empty output.
    """
    if block_size < 1 or not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError(
            "blocks need a positive size, and weights must be finite and not negative"
        )
    spark = docs.sparkSession
    row_size = F.lit(1) if size is None else F.greatest(size.cast("long"), F.lit(1))
    sized_rows = docs.select("doc_id", "source", row_size.alias("size"))
    doc_sizes = stored(
        sized_rows.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    )

    source_sizes = _get_source_sizes(
        doc_sizes, [source for source, weight in weights.items() if weight > 0]
    )
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    shares = _to_integer_shares([weights[source] for source in sources])
    total = sum(shares)
    block_counts = [-(-source_sizes[source] // block_size) for source in sources]
    n_slots = min(
        (count * total // share for count, share in zip(block_counts, shares)),
        default=0,
    )

    source_lookup = pa.table(
        {"name": sources, "lane": range(len(sources)), "share": shares}
    )
    source_lookup = spark.createDataFrame(
        source_lookup, "name string, lane int, share long"
    )
    order = random_order(doc_sizes, seed)
    keyed_docs = doc_sizes.join(
        F.broadcast(source_lookup), F.col("source").eqNullSafe(F.col("name")), "left"
    ).withColumns(
        {"lane": F.nvl("lane", F.lit(-1)), "cell": order.cell, "within": order.within}
    )
    block = F.when(F.col("lane") >= 0, F.expr(f"offset div {block_size:d}"))
    scaled_block_sql = f"cast(block as decimal(19)) * {total}"
    return (
        with_offsets(keyed_docs, "lane", F.col("size"))
        .withColumn("turn", F.expr(f"offset div {block_size:d}"))
        .join(stored(_generate_slots(spark, shares, n_slots)), ["lane", "turn"], "left")
        .withColumn("block", block)
        .select(
            "doc_id",
            "source",
            F.zeroifnull(F.try_divide("share", F.lit(total))).alias("weight"),
            "block",
            F.expr(f"{scaled_block_sql} div share").alias("release"),
            F.expr(f"({scaled_block_sql} + {total} + share - 1) div share").alias(
                "deadline"
            ),
            "slot",
            (F.col("slot") * block_size + F.col("offset") % block_size).alias(
                "position"
            ),
        )
    )


def apply_schedule(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the rows that have a position in ``schedule``, unchanged and sorted by position."""
    join_key = F.struct("doc_id", F.xxhash64("source").alias("source"))
    positions = broadcast_if_small(
        schedule.select(join_key.alias("key"), "position").dropna()
    )
    return unpack_columns(
        pack_columns(docs, key=join_key).join(positions, "key").orderBy("position")
    )


def earliest_deadline_first(
    shares: Sequence[int], start: int
) -> Iterator[tuple[int, int]]:
    """Yield (source index, block) for each slot from ``start``, without replaying from slot 0.

    A warm-up as long as the longest scheduling window is sufficient, provided it begins with the
    correct number of pending blocks. Which blocks are pending does not matter: they are all due by
    ``start`` and delay later blocks by the same amount.
    """
    total = sum(shares)
    warmup_start = max(0, start - _longest_window(shares))
    next_block = [warmup_start * share // total for share in shares]

    def release_key(source_idx: int) -> tuple[int, int]:
        return next_block[source_idx] * total // shares[source_idx], source_idx

    def deadline_key(source_idx: int) -> tuple[int, int]:
        return (
            -(-(next_block[source_idx] + 1) * total // shares[source_idx]),
            source_idx,
        )

    eligible = [
        source_idx
        for source_idx, share in enumerate(shares)
        if warmup_start * share % total
    ]
    for source_idx in sorted(eligible, key=deadline_key)[
        : warmup_start - sum(next_block)
    ]:
        next_block[source_idx] += 1
    unreleased = sorted(map(release_key, range(len(shares))))
    released = []
    for slot in itertools.count(warmup_start):
        while unreleased and unreleased[0][0] <= slot:
            heapq.heappush(released, deadline_key(heapq.heappop(unreleased)[1]))
        _, source_idx = heapq.heappop(released)
        if slot >= start:
            yield source_idx, next_block[source_idx]
        next_block[source_idx] += 1
        heapq.heappush(unreleased, release_key(source_idx))


def _generate_slots(spark: SparkSession, shares: list[int], length: int) -> DataFrame:
    """Generate the first ``length`` slots. Tasks compute disjoint ranges of the same schedule."""
    range_size = max(STRETCH_SLOTS, _longest_window(shares))

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            schedule = earliest_deadline_first(shares, start)
            stop = min(start + range_size, length)
            for batch_start in range(start, stop, STRETCH_SLOTS):
                slots = range(batch_start, min(batch_start + STRETCH_SLOTS, stop))
                source_indices, blocks = zip(*itertools.islice(schedule, len(slots)))
                yield pa.record_batch(
                    {
                        "lane": pa.array(source_indices, pa.int32()),
                        "turn": blocks,
                        "slot": slots,
                    }
                )

    n_partitions = min(length // range_size + 1, get_shuffle_partitions(spark))
    return spark.range(0, length, range_size, n_partitions).mapInArrow(
        assign_slots, "lane int, turn long, slot long"
    )


def _longest_window(shares: Sequence[int]) -> int:
    """Return an upper bound on the number of slots between a block's release and its deadline."""
    return sum(shares) // min(shares, default=1) + 2


def _get_source_sizes(
    doc_sizes: DataFrame, sources: list[str | None]
) -> dict[str | None, int]:
    """Return the total size of each requested source, omitting sources without documents."""
    names = doc_sizes.sparkSession.createDataFrame(
        pa.table({"name": sources}), "name string"
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size"))
    join_condition = F.col("source").eqNullSafe(F.col("name"))
    return dict(
        source_sizes.join(F.broadcast(names), join_condition, "left_semi").collect()
    )


def _to_integer_shares(weights: list[float]) -> list[int]:
    if all(weight == int(weight) for weight in weights):
        return [int(weight) for weight in weights]
    total = sum(weights)
    return [max(round(weight / total * _WEIGHT_SCALE), 1) for weight in weights]
