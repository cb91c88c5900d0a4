"""Test that streaming matches batch results regardless of arrival order, batching or restarts."""

from __future__ import annotations

import json
import random
import re
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adtally import Sources
from adtally.intake.feed import QUARANTINED_MESSAGES
from adtally.intake.queries import parse_event_feed
from adtally.operators.counts import filter_complete_events
from adtally.plans import ledger
from adtally.plans import queries as loads
from adtally.plans.daily import daily_ledger
from adtally.plans.versions import union_campaign_versions, latest
from adtally.reports.queries import click_attribution
from adtally.schemas import (
    AD_CLICKS,
    AD_IMPRESSIONS,
    CLICK,
    DAILY_CLICKS,
    EVENT_FEED,
    EVENT_KINDS,
)
from adtally.sources.tables import Table
from adtally.streaming import following
from adtally.streaming.alerts import BUDGET_ALERTS
from adtally.streaming.campaigns import CURRENT_CAMPAIGNS
from adtally.streaming.clicks import IMPRESSION_BUCKETS, UNMATCHED_CLICKS
from adtally.streaming.counts import LATE_IMPRESSIONS, ON_TIME_COUNTS, SLIDING_CTR
from adtally.streaming.feed import COUNTED_DELIVERIES, FEED_COUNTS
from adtally.streaming.jobs import STREAM_JOBS
from tests.support import (
    make_arrow_table,
    at,
    campaign,
    make_event,
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    stop_before_publishing,
    update,
)


class LandingFolder:
    """A landing directory that tests populate incrementally."""

    def __init__(self, folder: Path, warehouse, sources: Sources) -> None:
        self.folder = folder
        self.warehouse = warehouse
        self.sources = sources

    def deliver(self, spec, rows) -> None:
        table_dir = self.folder / spec.name
        table_dir.mkdir(parents=True, exist_ok=True)
        filename = f"{len(list(table_dir.iterdir()))}.parquet"
        temp_path = self.folder / "draft"
        pq.write_table(make_arrow_table(spec, rows), temp_path)
        temp_path.rename(table_dir / filename)

    def run(self, job: str) -> None:
        STREAM_JOBS[job].start(
            self.warehouse, str(self.folder), self.sources
        ).awaitTermination()

    def run_with_mishaps(self, job: str, interrupted_spec) -> None:
        """Run three shuffled micro-batches, with an interruption, a ledger merge and a replay."""
        for batch_index in range(3):
            for spec in STREAM_JOBS[job].streamed:
                rows = self.sources.read(spec).toArrow().to_pylist()
                random.Random(0).shuffle(rows)
                self.deliver(spec, rows[batch_index::3])
            if batch_index == 1:
                with stop_before_publishing(interrupted_spec):
                    self.run(job)
                STREAM_JOBS[job].fold(self.warehouse)
            self.run(job)
        # Without this commit file in the checkpoint, Spark replays the last batch as unfinished.
        for commit_file in Path(
            self.warehouse.root, "_checkpoints", job, "commits"
        ).glob("*2*"):
            commit_file.unlink()
        self.run(job)


@pytest.fixture
def landing(spark, tmp_path, warehouse, awkward_dir, daylight_saving) -> LandingFolder:
    return LandingFolder(
        tmp_path / "landing", warehouse, Sources.in_folder(spark, awkward_dir)
    )


def make_message(
    message_id: int, event_id: int, campaign_id: int | None, event_date: str
) -> dict:
    created_at = f"{event_date}T10:00:00"
    payload = json.dumps(
        {"id": event_id, "campaign_id": campaign_id, "created_at": created_at}
    )
    received_at = at("2025-03-01") + timedelta(seconds=message_id)
    return {
        "message_id": message_id,
        "kind": "click",
        "received_at": received_at,
        "payload": payload,
    }


@pytest.mark.parametrize("kind", EVENT_KINDS, ids=lambda kind: kind.name)
def test_streamed_facts_match_initial_batch_load(
    spark, landing, warehouse, awkward_dir, kind
):
    landing.run_with_mishaps(kind.facts.name, kind.facts)
    batch_df = getattr(loads, f"load_{kind.facts.name}")(spark, awkward_dir)
    assert collect_sorted_rows(warehouse.read(kind.facts)) == collect_sorted_rows(
        batch_df
    )


@pytest.mark.parametrize("kind", EVENT_KINDS, ids=lambda kind: kind.name)
def test_streamed_counts_match_initial_batch_load(
    spark, landing, warehouse, awkward_dir, kind
):
    counts = daily_ledger(kind)
    landing.run_with_mishaps(kind.daily.name, counts.changes)
    batch_rows = collect_sorted_rows(
        getattr(loads, f"load_{kind.daily.name}")(spark, awkward_dir)
    )
    assert collect_sorted_rows(counts.read(warehouse)) == batch_rows
    assert collect_sorted_rows(counts.fold(warehouse).read()) == batch_rows


@pytest.mark.parametrize(
    "job",
    [
        "daily_clicks",
        "closed_days",
        "sliding_ctr",
        "event_feed",
        "current_campaigns",
        "unmatched_clicks",
    ],
)
def test_single_new_row_has_bounded_write_amplification(landing, monkeypatch, job):
    streamed_specs = STREAM_JOBS[job].streamed
    original_stage = Table.stage
    write_counts = []
    for spec in streamed_specs:
        landing.deliver(spec, landing.sources.read(spec).toArrow().to_pylist())
    landing.run(job)
    STREAM_JOBS[job].fold(landing.warehouse)

    def stage_spy(table, df):
        staged_dirs, count = original_stage(table, df)
        write_counts.append(count)
        return staged_dirs, count

    monkeypatch.setattr(Table, "stage", stage_spy)
    fields = update(10**6, 1, "2030-01-01", "9.00") | make_event(
        10**6, 1, "2025-01-20 07:07"
    )
    landing.deliver(
        streamed_specs[0], [fields | make_message(10**6, 10**6, 1, "2025-01-20")]
    )
    landing.run(job)
    assert 1 <= sum(write_counts) <= 4


def test_changes_merge_automatically_and_exactly_once_despite_interruptions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(ledger, "FOLD_AFTER_BATCHES", 2)
    counts = daily_ledger(CLICK)
    old_day = date(2024, 12, 1)
    new_day = date(2025, 1, 1)

    def add_click(day: date) -> None:
        row = {"campaign_id": 1, "created_at": day, "count_of_clicks": 1}
        counts.add(warehouse, make_dataframe(spark, DAILY_CLICKS, [row]))

    for day in (old_day, new_day, new_day):
        add_click(day)
    assert collect_sorted_rows(warehouse.read(DAILY_CLICKS)) == [
        (1, old_day, 1),
        (1, new_day, 1),
    ]
    december_files = warehouse.table(DAILY_CLICKS).read([202412]).inputFiles()
    for stopped_at in (counts.spec, counts.changes):
        with stop_before_publishing(stopped_at):
            counts.fold(warehouse)
        assert collect_sorted_rows(counts.read(warehouse)) == [
            (1, old_day, 1),
            (1, new_day, 2),
        ]
    add_click(new_day)
    assert collect_sorted_rows(counts.fold(warehouse).read()) == [
        (1, old_day, 1),
        (1, new_day, 3),
    ]
    assert warehouse.table(DAILY_CLICKS).read([202412]).inputFiles() == december_files


def test_feed_deduplication_shuffles_each_join_side_once(
    tmp_path, warehouse, make_sources, monkeypatch, as_if_large
):
    original_cached, plans = following.cached, []

    def cached_spy(df):
        plans.append(get_physical_plan(df.select("*")))
        return original_cached(df)

    monkeypatch.setattr(following, "cached", cached_spy)
    sources = make_sources(
        campaign=[campaign(1)], ad_clicks=[make_event(1, 1, "2025-02-28")]
    )
    landing = LandingFolder(tmp_path / "landing", warehouse, sources)
    landing.deliver(
        EVENT_FEED, [make_message(id, id, 1, "2025-03-01") for id in (1, 2)]
    )
    landing.run("star_schema")
    (plan,) = (plan for plan in plans if "LeftAnti" in plan)
    assert re.findall(r"hashpartitioning\((\w+)", plan) == ["id", "id"]


def test_impressions_are_split_into_on_time_and_late_by_arrival_time(
    landing, warehouse
):
    landing.run_with_mishaps("closed_days", LATE_IMPRESSIONS)
    rows = collect_sorted_rows(filter_complete_events(landing.sources.impressions))
    late_rows = [
        row for row in rows if row[3] and (row[3].date() - row[2].date()).days >= 2
    ]
    on_time_counts = Counter(
        (row[1], row[2].date()) for row in set(rows) - set(late_rows)
    )

    assert collect_sorted_rows(warehouse.read(LATE_IMPRESSIONS)) == late_rows
    assert {
        row[:2]: row[2] for row in collect_sorted_rows(ON_TIME_COUNTS.read(warehouse))
    } == on_time_counts


def test_each_event_counts_in_four_sliding_windows(landing, warehouse):
    landing.run_with_mishaps("sliding_ctr", SLIDING_CTR.changes)
    impressions, clicks = (
        Counter(
            (
                id,
                ts.replace(minute=0, second=0, microsecond=0)
                - timedelta(hours=ts.hour % 6 + offset),
            )
            for _, id, ts, _ in collect_sorted_rows(filter_complete_events(events_df))
            for offset in (0, 6, 12, 18)
        )
        for events_df in (landing.sources.impressions, landing.sources.clicks)
    )
    assert collect_sorted_rows(SLIDING_CTR.read(warehouse)) == [
        (
            *key,
            impressions[key],
            clicks[key],
            clicks[key] / impressions[key] * 100 if impressions[key] else None,
        )
        for key in sorted(impressions | clicks)
    ]


@pytest.mark.parametrize("stopped_at", [FEED_COUNTS.changes, COUNTED_DELIVERIES])
def test_feed_counts_only_first_delivery_of_each_event(
    spark, landing, warehouse, awkward_dir, stopped_at
):
    landing.run_with_mishaps("event_feed", stopped_at)
    messages_df = parse_event_feed(spark, awkward_dir).join(
        landing.sources.feed, "message_id"
    )
    events_df = filter_complete_events(messages_df.filter("status = 'ok'"))
    counts_df = events_df.groupBy(
        "kind", "campaign_id", F.to_date("created_at")
    ).count()
    invalid_df = messages_df.filter("status LIKE 'bad%'").select(
        QUARANTINED_MESSAGES.columns
    )

    assert collect_sorted_rows(FEED_COUNTS.read(warehouse)) == collect_sorted_rows(
        counts_df
    )
    assert collect_sorted_rows(
        warehouse.read(QUARANTINED_MESSAGES)
    ) == collect_sorted_rows(invalid_df)


def test_out_of_order_updates_converge_to_latest_versions(landing, warehouse):
    landing.run_with_mishaps("current_campaigns", CURRENT_CAMPAIGNS.changes)
    expected_df = latest(
        union_campaign_versions(landing.sources.campaign, landing.sources.updates)
    )
    actual_df = CURRENT_CAMPAIGNS.read(warehouse)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        expected_df.select(actual_df.columns)
    )


@pytest.mark.parametrize("stopped_at", [IMPRESSION_BUCKETS, UNMATCHED_CLICKS.changes])
def test_unmatched_clicks_equal_unattributed_batch_clicks(
    spark, landing, warehouse, awkward_dir, stopped_at
):
    landing.run_with_mishaps("unmatched_clicks", stopped_at)
    unattributed_df = click_attribution(spark, awkward_dir).filter(
        "impression_id IS NULL"
    )
    expected_df = unattributed_df.select(
        "click_id", "campaign_id", "clicked_at"
    ).dropna()
    assert collect_sorted_rows(UNMATCHED_CLICKS.read(warehouse)) == collect_sorted_rows(
        expected_df
    )


def test_late_impression_matches_click_across_month_boundary(landing, warehouse):
    clicks = [
        make_event(1, 1, "2025-02-01 00:01:59"),
        make_event(2, 1, "2025-02-01 00:02:00"),
    ]
    landing.deliver(AD_CLICKS, clicks)
    landing.deliver(AD_IMPRESSIONS, [])
    landing.run("unmatched_clicks")
    assert UNMATCHED_CLICKS.read(warehouse).count() == 2

    landing.deliver(AD_IMPRESSIONS, [make_event(1, 1, "2025-01-31 23:59:59")])
    landing.run("unmatched_clicks")
    assert [
        row[0] for row in collect_sorted_rows(UNMATCHED_CLICKS.read(warehouse))
    ] == [2]


def test_batch_reads_only_bucket_files_from_previous_batches(
    landing, warehouse, monkeypatch
):
    original_stage = Table.stage
    files_read = set()
    previous_files = set()

    def stage_spy(table, df):
        files_read.update(
            path for path in df.inputFiles() if f"/{IMPRESSION_BUCKETS.name}/" in path
        )
        return original_stage(table, df)

    monkeypatch.setattr(Table, "stage", stage_spy)
    for id in (1, 2):
        landing.deliver(AD_IMPRESSIONS, [make_event(id, id, "2025-01-01 10:00:00")])
        landing.deliver(AD_CLICKS, [make_event(id, 1, "2025-01-01 10:00:30")])
        landing.run("unmatched_clicks")
        assert files_read == previous_files
        previous_files = set(warehouse.read(IMPRESSION_BUCKETS).inputFiles())
    assert UNMATCHED_CLICKS.read(warehouse).isEmpty()


def test_new_clicks_are_evaluated_per_id_and_incomplete_events_are_skipped(
    landing, warehouse, as_if_large
):
    impression_ts = "2025-01-01 10:00:00"
    in_window_ts = "2025-01-01 10:00:30"
    later_ts = "2025-01-01 11:00:00"
    duplicates = [
        make_event(1, 1, later_ts),
        make_event(1, 1, later_ts),
        make_event(2, 1, in_window_ts),
        make_event(2, 1, later_ts),
    ]
    incomplete = [make_event(3, None, in_window_ts), make_event(4, 1, None)]
    landing.deliver(
        AD_CLICKS, [*duplicates, *incomplete, make_event(None, 1, in_window_ts)]
    )
    landing.deliver(
        AD_IMPRESSIONS,
        [make_event(1, 1, impression_ts), make_event(1, 1, impression_ts), *incomplete],
    )
    landing.run("unmatched_clicks")
    landing.deliver(AD_CLICKS, [])
    landing.run("unmatched_clicks")
    assert collect_sorted_rows(UNMATCHED_CLICKS.read(warehouse)) == [
        (None, 1, at(in_window_ts)),
        (1, 1, at(later_ts)),
    ]


def test_each_alert_fires_once_in_batch_that_reaches_threshold(
    tmp_path, warehouse, make_sources
):
    campaigns = [
        campaign(1, "0.10", "1.00"),
        campaign(2, "3.00", "2.00"),
        campaign(3, "1.00", "0"),
    ]
    landing = LandingFolder(
        tmp_path / "landing", warehouse, make_sources(campaign=campaigns)
    )
    expected = []
    for campaign_ids, alerts in [
        ([1] * 4 + [3, 9], []),
        ([1, 2], [(1, 50, 5, 0.5), (2, 50, 1, 3.0), (2, 80, 1, 3.0), (2, 100, 1, 3.0)]),
        ([1] * 7 + [2], [(1, 80, 8, 0.8), (1, 100, 10, 1.0)]),
    ]:
        impressions = [
            make_event(n, id, "2025-01-01") for n, id in enumerate(campaign_ids)
        ]
        landing.deliver(AD_IMPRESSIONS, [*impressions, make_event(99, 1, None)])
        with stop_before_publishing(BUDGET_ALERTS):
            landing.run("budget_alerts")
        landing.run("budget_alerts")
        expected += alerts
        assert collect_sorted_rows(warehouse.read(BUDGET_ALERTS)) == sorted(expected)


def test_alerts_are_unaffected_by_restarts_and_replays(landing, warehouse):
    landing.run_with_mishaps("budget_alerts", BUDGET_ALERTS)
    impression_counts = Counter(
        row[1]
        for row in collect_sorted_rows(
            filter_complete_events(landing.sources.impressions)
        )
    )
    expected = [
        (id, threshold)
        for id, bid, budget in collect_sorted_rows(
            landing.sources.campaign.select("id", "bid", "budget")
        )
        for threshold in (50, 80, 100)
        if bid > 0
        and budget > 0
        and impression_counts[id] * bid * 100 >= budget * threshold
    ]
    assert [
        row[:2] for row in collect_sorted_rows(warehouse.read(BUDGET_ALERTS))
    ] == expected


def test_running_stream_ingests_new_files_and_preserves_session_config(
    spark, landing, warehouse
):
    conf_before = spark.conf.getAll
    landing.deliver(AD_CLICKS, [])
    job = STREAM_JOBS["daily_clicks"]
    query = job.start(
        warehouse, str(landing.folder), landing.sources, every="100 milliseconds"
    )
    try:
        for count in (1, 2):
            landing.deliver(AD_CLICKS, [make_event(count, 1, "2025-01-01")])
            # The first call may return based on a listing that began before the new file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert daily_ledger(CLICK).read(warehouse).first().count_of_clicks == count
    finally:
        query.stop()
    assert spark.conf.getAll == conf_before
