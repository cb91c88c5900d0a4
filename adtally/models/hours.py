"""Adjust campaign click-through rates for hour-of-day effects."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.vectors import array_literal, array_from_template, dot
from adtally.operators.counts import sum_columns
from adtally.operators.staging import materialize

HOURS = 24


def hourly_counts_array(count_col: str) -> Column:
    """Build an aggregate expression that sums ``count_col`` into an array indexed by ``hour``."""
    return array_from_template(f"sum(if(hour = {{i}}, {count_col}, 0))", HOURS)


def hour_adjusted_ctr(hourly_counts: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit ``clicks = impressions * campaign rate * hour factor`` by iterative proportional fitting.

    ``hourly_counts`` has ``impressions`` and ``clicks`` per ``campaign_id`` and ``hour``. A
    campaign's ``adjusted_ctr`` is its expected rate under the platform-wide hourly distribution.

    Each campaign's hourly counts are held in one row, so its rate depends only on that row and the
    24 factors. Each iteration is a single scan computing 24 sums, and rates are never materialized
    or joined.
    """
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed, got {iterations}")
    campaigns = materialize(
        hourly_counts.filter(F.col("impressions") > 0)
        .groupBy("campaign_id")
        .agg(
            *sum_columns("impressions", "clicks"),
            hourly_counts_array("impressions").alias("shown"),
            hourly_counts_array("clicks").alias("clicked"),
        )
    )
    hourly_impressions, hourly_clicks = _hourly_sums(
        campaigns, "shown[{i}]", "clicked[{i}]"
    )
    factors = np.ones(HOURS)
    for _ in range(iterations):
        rate = F.zeroifnull(
            F.try_divide("clicks", dot("shown", array_literal(factors, "double")))
        )
        (expected_clicks,) = _hourly_sums(
            campaigns.withColumn("rate", rate), "shown[{i}] * rate"
        )
        factors = np.divide(
            hourly_clicks,
            expected_clicks,
            out=np.zeros(HOURS),
            where=expected_clicks > 0,
        )

    mean_factor = float(factors @ hourly_impressions / max(hourly_impressions.sum(), 1))
    adjusted_ctr = rate * 100 * mean_factor
    return campaigns.select(
        "campaign_id", "impressions", "clicks", adjusted_ctr.alias("adjusted_ctr")
    )


def _hourly_sums(campaigns: DataFrame, *templates: str) -> np.ndarray:
    """Sum each SQL expression template across all campaigns, for every hour ``{i}``."""
    totals = [
        array_from_template(f"coalesce(sum({template}), 0)", HOURS)
        for template in templates
    ]
    return np.array(
        campaigns.agg(F.array(*totals).alias("totals")).collect()[0].totals, float
    )
