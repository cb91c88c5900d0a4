"""Many-to-one joins that handle skewed join keys on the large side."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.operators.staging import materialize
from adtally.session import get_shuffle_partitions

_SAMPLE_FRACTION = 0.02
# Maximum estimated lookup bytes per task for a hash join. Above it, use sort-merge, which can spill.
_MAX_HASH_JOIN_BYTES = 16 * 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    spread_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` that has few rows per key, salting hot keys if needed.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Skew is harmless while either
    side is within the broadcast threshold. Otherwise each hot key, including null, is salted with
    a hash of the ``spread_by`` column, and its lookup rows are replicated for every salt. Milder
    skew is left to adaptive query execution.

    Hot keys are detected from ``counts``, which has the ``join_keys`` and a ``count`` to sum per
    key. If it is omitted, ``df`` is sampled and should be cheap to compute twice. Detection only
    affects partition balance, never the result.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), join_keys, how)
    if fits_broadcast(df):
        return df.join(lookup, join_keys, how)

    # Hashes depend on the data type, so cast both sides' keys to the type they are compared in.
    key_schema = df.select(join_keys).union(lookup.select(join_keys)).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in key_schema)
    )
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_salts = _salt_counts(df, key_hash, num_partitions, counts)

    salted = df.withColumn("_salt", F.zeroifnull(F.pmod(F.hash(spread_by), num_salts)))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    if estimated_bytes(lookup) <= num_partitions * _MAX_HASH_JOIN_BYTES:
        replicated_lookup = replicated_lookup.hint("shuffle_hash")
    return salted.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def find_orphans(
    df: DataFrame, parents: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Return the rows whose ``key`` is not null and does not occur in ``parents``.

    If ``parents`` is too large to broadcast, the distinct keys are anti-joined first. Usually few
    keys are missing, which avoids shuffling the full rows.
    """
    df = df.filter(F.col(key).isNotNull())
    parents = parents.select(key)
    if fits_broadcast(parents):
        return df.join(F.broadcast(parents), key, "left_anti")
    missing_keys = df.select(key).distinct().join(parents.distinct(), key, "left_anti")
    return join_lookup(df, materialize(missing_keys), [key], spread_by, "left_semi")


def _salt_counts(
    df: DataFrame, key: Column, num_partitions: int, counts: DataFrame | None
) -> Column:
    """Return the number of salts per key, limiting each to about a quarter of an average partition.

    Keys smaller than half an average partition get one salt. At most ``2 * num_partitions`` keys
    can reach that threshold.
    """
    if counts is None:
        sample = df.select(key.alias("key")).sample(_SAMPLE_FRACTION, seed=0)
        totals = sample.rollup("key").count()
    else:
        totals = (
            counts.withColumn("key", key)
            .rollup("key")
            .agg(F.sum("count").alias("count"))
        )
    top_counts = totals.orderBy(F.desc("count"), F.asc_nulls_first("key")).take(
        2 * num_partitions + 1
    )
    keys_by_salt_count = defaultdict(list)
    for key_value, count in top_counts[1:]:
        skew_ratio = count / top_counts[0]["count"] * num_partitions
        if skew_ratio >= 0.5:
            keys_by_salt_count[2 ** math.ceil(math.log2(4 * skew_ratio))].append(
                key_value
            )
    num_salts = F.lit(1)
    for salt_count, hot_keys in keys_by_salt_count.items():
        num_salts = F.when(key.isin(hot_keys), salt_count).otherwise(num_salts)
    return num_salts
