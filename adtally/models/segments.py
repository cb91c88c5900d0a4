"""Cluster campaigns by their hour-of-day delivery profiles, using k-means."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from adtally.functions.vectors import array_from_template, squared_distance
from adtally.models.hours import HOURS, hourly_counts_array
from adtally.operators.counts import sum_columns
from adtally.operators.staging import cached, materialize
from adtally.schemas import DOUBLE, INT, LONG, TableSpec, build_schema
from adtally.session import run_concurrently

SEGMENT_PROFILES = TableSpec(
    "segment_profiles",
    build_schema(segment=INT, campaigns=LONG, mean_profile=ArrayType(DOUBLE)),
)

_PROFILES_PER_TASK = 200_000
_MIN_TASKS = 4


def delivery_profiles(hourly_counts: DataFrame, min_impressions: int = 50) -> DataFrame:
    """Compute a ``profile`` of hourly impression shares for campaigns reaching ``min_impressions``."""
    return (
        hourly_counts.groupBy("campaign_id")
        .agg(
            *sum_columns("impressions"),
            hourly_counts_array("impressions").alias("profile"),
        )
        .filter(F.col("impressions") >= min_impressions)
        .withColumn(
            "profile",
            F.transform("profile", lambda count: count / F.col("impressions")),
        )
    )


def assign_segments(
    profiles: DataFrame, k: int = 4, seed: int = 0, num_runs: int = 3
) -> DataFrame:
    """Assign a ``segment`` to each profile, using the best of ``num_runs`` k-means runs."""
    num_profiles = profiles.count()
    if not num_profiles:
        return profiles.withColumn("segment", F.lit(0))
    # K-means initialization depends on partitioning and row order, so make both deterministic.
    num_partitions = max(math.ceil(num_profiles / _PROFILES_PER_TASK), _MIN_TASKS)
    partitioned = profiles.repartition(
        num_partitions, "campaign_id"
    ).sortWithinPartitions("campaign_id")
    with cached(
        partitioned.withColumn("features", array_to_vector("profile"))
    ) as points:
        kmeans = KMeans(
            k=k, predictionCol="segment", initSteps=5, maxIter=200, tol=1e-6
        )
        seeds = range(seed * num_runs, (seed + 1) * num_runs)
        fit_jobs = [
            partial(kmeans.fit, points, {kmeans.seed: run_seed}) for run_seed in seeds
        ]
        models = run_concurrently(points.sparkSession, fit_jobs)
        # Round so that runs with identical clusters tie regardless of floating-point summation order.
        best_model = min(
            models,
            key=lambda model: round(model.summary.trainingCost / num_profiles, 9),
        )
        return materialize(best_model.transform(points).drop("features"))


def segment_profiles(assignments: DataFrame) -> DataFrame:
    """Compute the campaign count and centroid (unweighted mean profile) of each segment."""
    centroid = array_from_template("avg(profile[{i}])", HOURS).alias("mean_profile")
    return assignments.groupBy("segment").agg(F.count("*").alias("campaigns"), centroid)


def with_distance(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each campaign's squared distance to its centroid, broadcasting the ``k`` centroids."""
    distance = squared_distance("profile", "mean_profile")
    return assignments.join(F.broadcast(centroids), "segment").select(
        "campaign_id", "impressions", "segment", distance.alias("distance")
    )
