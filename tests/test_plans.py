"""Test physical plans for predicate pushdown, column pruning and aggregation before shuffles."""

from __future__ import annotations

import re

import pytest

from adtally import Sources
from adtally.plans.facts import build_facts
from adtally.reports import queries
from adtally.schemas import AD_IMPRESSIONS, FACT_IMPRESSIONS
from adtally.sources.bounds import Bounds
from tests.support import at, data_dir, get_physical_plan, collect_sorted_rows


@pytest.fixture
def tables() -> str:
    return data_dir("sf0.001")


def test_incremental_load_pushes_down_cutoff_filter(spark, tables):
    sources = Sources.in_folder(spark, tables)
    recent_df = sources.read(AD_IMPRESSIONS, Bounds(after=at("2025-01-15 12:00")))
    facts_df = build_facts(recent_df, sources.campaign, FACT_IMPRESSIONS).select(
        FACT_IMPRESSIONS.columns
    )
    plan = get_physical_plan(facts_df)
    assert "GreaterThan(created_at,2025-01-15T12:00)" in plan
    assert "ReadSchema: struct<campaign_id:bigint,created_at:timestamp_ntz>" in plan


def test_campaign_lookup_pushes_down_id_filter(spark, tables):
    assert "EqualTo(campaign_id,3)" in get_physical_plan(
        queries.campaign_impressions(spark, tables, 3)
    )


def test_top_campaigns_applies_partial_limit_before_shuffle(spark, tables):
    assert "row_number(), 10, Partial" in get_physical_plan(
        queries.top_campaigns_by_ctr(spark, tables)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.daily_ctr,
        queries.ctr_by_period,
        queries.cost_per_click,
        queries.budget_utilization,
        queries.budget_pacing,
        queries.campaign_stats,
        queries.campaigns_in_flight,
        queries.delivery_runs,
        queries.flight_compliance,
        queries.hourly_traffic,
        queries.rolling_ctr,
    ],
)
def test_events_are_aggregated_before_any_shuffle(spark, tables, query, as_if_large):
    tree, details = get_physical_plan(query(spark, tables)).split("\n\n", 1)
    nodes = re.findall(r"(\w+)[\w ]* \((\d+)\)", tree)
    event_scans = re.findall(
        r"\((\d+)\) Scan parquet \nOutput \[\d\]: \[campaign_id", details
    )
    assert event_scans
    for scan in event_scans:
        preceding_nodes = [name for name, _ in nodes[: nodes.index(("Scan", scan))]]
        assert [
            name for name in preceding_nodes if name in ("Exchange", "HashAggregate")
        ][-1] != "Exchange"
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", tree + details)


def test_text_report_is_written_in_id_order(spark, awkward_dir, tmp_path, as_if_large):
    lines = collect_sorted_rows(
        queries.campaign_stats_text(spark, awkward_dir, str(tmp_path / "report"))
    )
    written = b"".join(
        path.read_bytes() for path in sorted(tmp_path.glob("report/part-*"))
    )
    assert written.decode() == "".join(f"{line}\n" for _, line in lines)
