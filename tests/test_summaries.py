"""Test that approximate aggregates stay within their error bounds of the exact results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adtally.functions.times import timestamp_literal
from adtally.reports import queries, summaries
from tests.support import at, collect_sorted_rows, run_sql

EXACT_ACTIVE_CAMPAIGNS_SQL = """
    SELECT grain, date_trunc(grain, created_at)::DATE, count(*), count(DISTINCT campaign_id)
    FROM ad_impressions, (VALUES ('day'), ('week'), ('month'), ('year')) AS grains(grain)
    WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
"""
EXACT_MONTHLY_COUNTS_SQL = """
    SELECT year(created_at) * 100 + month(created_at) AS month, campaign_id, count(*),
           (sum(count(*)) OVER (PARTITION BY month))::BIGINT
    FROM ad_impressions
    WHERE campaign_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY 1, 2
"""


@pytest.fixture
def long_tail(spark):
    """Return 1M impressions: 1% for campaign -1, just under 0.5% for -2, one per other campaign."""
    id = F.col("id")
    campaign_id = (
        F.when(id % 100 == 0, -1).when((id % 200 == 1) & (id > 1), -2).otherwise(id)
    )
    return spark.range(1_000_000, numPartitions=8).select(
        campaign_id.alias("campaign_id"),
        (timestamp_literal(at("2025-01-06")) + id % 3 * F.expr("INTERVAL 1 DAY")).alias(
            "created_at"
        ),
    )


def test_approx_active_campaigns_are_within_tolerance(spark, any_dir):
    estimates = collect_sorted_rows(queries.approx_active_campaigns(spark, any_dir))
    exact = collect_sorted_rows(run_sql(any_dir, EXACT_ACTIVE_CAMPAIGNS_SQL))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert all(
        abs(a[3] - b[3]) <= max(2, 0.05 * b[3]) for a, b in zip(estimates, exact)
    )


def test_merged_sketches_estimate_high_cardinality(long_tail):
    sketches_df = summaries.campaign_sketches(long_tail)
    weekly_row = (
        summaries.active_campaigns(sketches_df).filter("grain = 'week'").first()
    )
    assert weekly_row.campaigns == pytest.approx(985_003, rel=0.03)
    assert max(len(sketch) for *_, sketch in collect_sorted_rows(sketches_df)) < 17_000


def test_heavy_hitters_are_within_error_bounds(spark, any_dir):
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.heavy_hitter_campaigns(spark, any_dir))
    }
    for month, campaign_id, count, total in collect_sorted_rows(
        run_sql(any_dir, EXACT_MONTHLY_COUNTS_SQL)
    ):
        if estimate := estimates.pop((month, campaign_id), None):
            assert count >= 0.005 * total
            assert estimate == (pytest.approx(count, abs=0.005 * total), total)
        else:
            assert count < 0.01 * total
    assert not estimates


def test_heavy_hitters_are_detected_when_campaigns_outnumber_counters(long_tail):
    expected = (202501, -1, pytest.approx(10_000, abs=1000), 1_000_000)
    assert collect_sorted_rows(summaries.heavy_hitters(long_tail)) == [expected]
