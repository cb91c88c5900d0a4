"""Click-through rate (CTR) reports.

``traffic`` is one row per ``campaign_id`` and ``day`` with ``impressions`` and ``clicks``. Rates
are ratios of sums in percent. They can exceed 100, as a click may occur the day after its
impression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.amounts import ctr, percent, ratio_sort_keys
from adtally.functions.times import month_key, explode_periods
from adtally.operators.counts import sum_columns


def daily_ctr(traffic: DataFrame) -> DataFrame:
    """Return the CTR of each campaign day that has both impressions and clicks, highest first."""
    return (
        traffic.filter((F.col("impressions") > 0) & (F.col("clicks") > 0))
        .select(
            "campaign_id",
            F.col("day").alias("created_at"),
            F.col("clicks").alias("count_of_clicks"),
            F.col("impressions").alias("count_of_impressions"),
            ctr().alias("ctr"),
        )
        .orderBy(F.desc("ctr"), "campaign_id", "created_at")
    )


def ctr_by_period(traffic: DataFrame) -> DataFrame:
    """Return each campaign's CTR by day, week, month and year."""
    return (
        traffic.select("*", explode_periods("day"))
        .groupBy("grain", "campaign_id", "period_start")
        .agg(*sum_columns("impressions", "clicks"))
        .withColumn("ctr", ctr())
    )


def rolling_ctr(traffic: DataFrame, days: int = 7) -> DataFrame:
    """Return the CTR over the trailing ``days`` calendar days for each campaign day with traffic."""
    window = (
        Window.partitionBy("campaign_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    impressions_column = f"impressions_{days}d"
    clicks_column = f"clicks_{days}d"
    return traffic.select(
        "campaign_id",
        "day",
        F.sum("impressions").over(window).alias(impressions_column),
        F.sum("clicks").over(window).alias(clicks_column),
    ).withColumn(f"ctr_{days}d", percent(clicks_column, impressions_column))


def top_campaigns_by_ctr(
    traffic: DataFrame, top_n: int = 10, min_impressions: int = 100
) -> DataFrame:
    """Return each month's top campaigns by CTR; break ties by most impressions, then lowest id."""
    exact_ctr_keys = ratio_sort_keys(F.col("clicks"), F.col("impressions"))
    rank_window = Window.partitionBy("month").orderBy(
        *(key.desc() for key in exact_ctr_keys), F.desc("impressions"), "campaign_id"
    )
    # Spark pushes the top-N filter down to each task before shuffling by month.
    return (
        traffic.groupBy(month_key("day").alias("month"), "campaign_id")
        .agg(*sum_columns("impressions", "clicks"))
        .filter(F.col("impressions") >= max(min_impressions, 1))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(
            "month",
            "position",
            "campaign_id",
            "impressions",
            "clicks",
            ctr().alias("ctr"),
        )
    )
