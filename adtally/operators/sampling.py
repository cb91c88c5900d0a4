"""Stratified sampling with exact sample sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.draws import random_long
from adtally.operators.joins import fits_broadcast
from adtally.operators.staging import materialize
from adtally.session import get_shuffle_partitions

# Narrow buckets cover the sampling ratio plus this margin. With 5,000 or more rows, the chance of
# needing the overflow bucket is below one in ten billion, and that only affects performance.
_MARGIN = 0.05
_BUCKETS_PER_PARTITION = 4


def exact_sample(df: DataFrame, key: str, ratio: float, seed: int) -> DataFrame:
    """Sample ``floor(n * ratio)`` of each key's ``n`` rows and number them from 1 as ``pick``.

    Rows need a unique ``id``. The rows with the lowest seeded hashes of ``id`` in each group are
    selected, so the result is deterministic for a given seed.

    Each group is bucketed by hash range: narrow buckets for the expected sample, and one overflow
    bucket for the rest. The first scan counts the rows per bucket to compute offsets. The second
    sorts the buckets that contain sampled rows and drops the others.
    """
    if not 0 <= ratio <= 1:
        raise ValueError(f"ratio must lie between 0 and 1, got {ratio}")
    num_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    bucket_keys = [key, "_pile"]
    id_hash = F.shiftrightunsigned(random_long("id", "ticket", seed), 1)
    bucket_width = 2.0**63 * min(ratio + _MARGIN, 1) / num_buckets
    bucket_id = F.least(F.floor(id_hash / bucket_width), F.lit(num_buckets))
    bucketed = df.filter(F.col(key).isNotNull()).withColumn("_pile", bucket_id)

    group_window = Window.partitionBy(key)
    bucket_size = F.col("_size")
    stat_columns = {
        "_before": F.sum(bucket_size).over(group_window.orderBy("_pile")) - bucket_size,
        "_quota": F.floor(F.sum(bucket_size).over(group_window) * float(ratio)),
    }
    bucket_stats = materialize(
        bucketed.groupBy(bucket_keys)
        .agg(F.count("*").alias("_size"))
        .withColumns(stat_columns)
    )
    is_sampled = F.col("_before") < F.col("_quota")
    if not fits_broadcast(bucket_stats):
        # The join will shuffle, so drop the largest unsampled buckets first to avoid skew.
        largest_unsampled = (
            bucket_stats.filter(~is_sampled)
            .orderBy(bucket_size.desc(), *bucket_keys)
            .limit(num_buckets)
        )
        bucketed = bucketed.join(
            F.broadcast(largest_unsampled.select(bucket_keys)), bucket_keys, "left_anti"
        )

    rank_in_bucket = F.row_number().over(
        Window.partitionBy(bucket_keys).orderBy(id_hash, "id")
    )
    return (
        bucketed.join(bucket_stats.filter(is_sampled), bucket_keys)
        .withColumn("pick", F.col("_before") + rank_in_bucket)
        .filter(F.col("pick") <= F.col("_quota"))
        .select(key, "pick", *(column for column in df.columns if column != key))
    )
