"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and the number of shards, with no hash ring or lookup table.
When shards are added, a row either stays in its shard or moves to a new one, and only the fraction
of rows needed to fill the new shards moves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from adtally.llm.frames import pack_columns, unpack_columns
from adtally.llm.ordering import RowOrder, random_order, with_offsets

# The multiplier of the published algorithm's random number generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key, using a vectorised jump consistent hash."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_indices):
        state = state * _MULTIPLIER + 1
        next_shard = (shard_ids[active_indices] + 1.0) * (2.0**31 / ((state >> 33) + 1))
        in_range = next_shard < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shard[in_range]
    return shard_ids


def compute_shard(df: DataFrame, num_shards: int, key: str = "doc_id") -> Column:
    """Return each row's shard. Integer keys are used directly (null as 0); others are hashed first."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")

    def hash_batch(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), num_shards))

    is_integral = isinstance(df.schema[key].dataType, IntegralType)
    return F.arrow_udf(hash_batch, "int")(
        F.zeroifnull(key).cast("long") if is_integral else F.xxhash64(key)
    )


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", order: RowOrder | None = None
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's consecutive zero-based position within its shard.

    Slots follow ``order``, which defaults to a deterministic shuffle of ``doc_id``. Rows with equal
    keys, including duplicate rows and null keys, share a shard but get distinct slots. Text is not
    inspected unless it is the key. Other columns pass through, and empty input gives empty output.
    """
    order = order or random_order(df)
    sharded_df = pack_columns(
        df,
        shard=compute_shard(df, num_shards, key),
        cell=order.cell,
        within=order.within,
    )
    return unpack_columns(
        with_offsets(sharded_df, "shard", F.lit(1)),
        "shard",
        F.col("offset").alias("slot"),
    )


def find_moved_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move from ``shard`` to ``new_shard`` when the shard count changes."""
    sharded_df = pack_columns(
        df,
        shard=compute_shard(df, num_shards, key),
        new_shard=compute_shard(df, new_num_shards, key),
    )
    return unpack_columns(
        sharded_df.filter(F.col("shard") != F.col("new_shard")), "shard", "new_shard"
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_part: int = 100_000
) -> None:
    """Write the result of ``assign_shards`` to a new directory as ``shard=S/part=P``, in slot order.

    Each part holds consecutive slots and is written by one task, so shards can be of any size.
    """
    parts_df = sharded_df.withColumn("part", F.floor(F.col("slot") / rows_per_part))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)
