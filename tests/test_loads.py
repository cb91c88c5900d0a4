"""Test batch load cutoffs, reruns, restarts and repairs against known expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from adtally import Sources, Warehouse, refresh
from adtally.plans import archive, daily, dimensions, facts, queries, repair
from adtally.plans.progress import LoadReport
from adtally.plans.refresh import refresh_at
from adtally.plans.versions import get_current_prices
from adtally.reports import star, stats
from adtally.schemas import (
    CAMPAIGN,
    CAMPAIGN_DIMENSION,
    DAILY_IMPRESSIONS,
    FACT_IMPRESSIONS,
    IMPRESSION,
    STAR_TABLES,
    TIME_DIMENSION,
    SchemaMismatchError,
)
from adtally.sources.tables import Table
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    campaign,
    with_read_counter,
    make_event,
    collect_sorted_rows,
    stop_before_publishing,
    update,
    write_sources,
)


@pytest.fixture
def year_end(make_sources) -> Sources:
    """Four campaigns around New Year: over budget, zero budget, no events, and no advertiser."""
    return make_sources(
        advertiser=[{"id": 1, "name": "A"}, {"id": 2, "name": "B"}],
        campaign=[
            campaign(1, "1.10", "2.00"),
            campaign(2, "2.00", "0.00"),
            campaign(3, "0.50", "50.00", advertiser_id=2),
            campaign(4, "5.00", "500.00", advertiser_id=None),
        ],
        ad_impressions=[
            make_event(1, 1, "2024-12-31 10:00:00.2"),
            make_event(2, 1, "2024-12-31 10:00:00.7"),
            make_event(3, 1, "2024-12-31 23:59:30"),
            make_event(4, 2, "2025-01-01 00:00:00"),
            make_event(5, 2, None),
            make_event(6, 4, "2025-01-02 08:00:00"),
            make_event(7, None, "2025-01-02 09:00:00"),
        ],
        ad_clicks=[
            make_event(1, 1, "2024-12-31 10:00:30"),
            make_event(2, 1, "2025-01-01 00:00:30"),
            make_event(3, 4, "2025-01-02 08:00:10"),
            make_event(4, 4, "2025-01-02 08:00:20"),
        ],
    )


def test_initial_refresh_reports_row_counts_and_produces_kpis(warehouse, year_end):
    assert {
        report.table: report.rows_written for report in refresh(warehouse, year_end)
    } == {
        "time_dimension": 2558,
        "campaign_dimension": 4,
        "daily_impressions": 3,
        "daily_clicks": 3,
        "fact_impressions": 5,
        "fact_clicks": 4,
    }
    assert_same_rows(
        star.daily_ctr(warehouse).collect(),
        [(4, date(2025, 1, 2), 2, 1, 200.0), (1, date(2024, 12, 31), 1, 3, 100 / 3)],
    )
    assert collect_sorted_rows(star.cost_per_click(warehouse)) == [(1, 1.1), (4, 5.0)]
    assert_same_rows(
        collect_sorted_rows(star.budget_utilization(warehouse)),
        [(1, 165.0, 3.3, 2.0), (2, None, 2.0, 0.0), (4, 1.0, 5.0, 500.0)],
    )
    assert_same_rows(
        collect_sorted_rows(star.facts_by_calendar(warehouse)),
        [
            (2024, 12, 1, 3, 1, 3.3, 100 / 3),
            (2025, 1, 2, 1, 1, 2.0, 100.0),
            (2025, 1, 3, 1, 2, 5.0, 200.0),
        ],
    )
    assert repair.reconcile(warehouse, year_end, IMPRESSION).isEmpty()


def test_source_stats_include_rows_dropped_by_loads(year_end):
    assert_same_rows(
        collect_sorted_rows(stats.source_stats(year_end)), [(2, 4, 7, 4, 400 / 7)]
    )
    assert [
        line
        for _, line in collect_sorted_rows(
            stats.format_stats_lines(stats.campaign_stats(year_end))
        )
    ] == [
        "1     Campaign 1           A               3            2        66.67%",
        "2     Campaign 2           A               2            0        0.00%",
        "3     Campaign 3           B               0            0        0.00%",
    ]


def test_refresh_without_new_rows_is_a_noop(warehouse, year_end):
    refresh(warehouse, year_end.as_of(at("2025-01-01")))
    refresh(warehouse, year_end)
    versions = [warehouse.table(spec).version for spec in STAR_TABLES]
    assert [report.rows_written for report in refresh(warehouse, year_end)] == [0] * 6
    assert [warehouse.table(spec).version for spec in STAR_TABLES] == versions


def test_fact_cutoff_is_exclusive_and_one_second_after_latest_fact(
    warehouse, make_sources
):
    sources = make_sources(
        campaign=[campaign(1)],
        ad_impressions=[
            make_event(1, 1, "2025-01-01 10:00:00.9"),
            make_event(2, 1, "2025-01-01 09:00:00", arrived="2025-01-03"),
            make_event(3, 1, "2025-01-01 10:00:01", arrived="2025-01-03"),
            make_event(4, 1, "2025-01-01 10:00:01.000001", arrived="2025-01-03"),
        ],
    )
    assert queries.replay(
        facts.load_facts, warehouse, sources, IMPRESSION, at("2025-01-02")
    ) == [
        LoadReport("fact_impressions", 1, None),
        LoadReport("fact_impressions", 1, at("2025-01-01 10:00:01")),
    ]


def test_restatement_recovers_event_skipped_by_daily_cutoff(warehouse, year_end):
    reports = queries.replay(
        daily.load_daily, warehouse, year_end, IMPRESSION, at("2025-01-01")
    )
    assert reports[1] == LoadReport("daily_impressions", 1, at("2025-01-01"))
    december_files = warehouse.table(DAILY_IMPRESSIONS).read([202412]).inputFiles()

    for _ in range(2):
        refresh(warehouse, year_end, restate_since=date(2025, 1, 1))
        assert collect_sorted_rows(warehouse.read(DAILY_IMPRESSIONS)) == [
            (1, date(2024, 12, 31), 3),
            (2, date(2025, 1, 1), 1),
            (4, date(2025, 1, 2), 1),
        ]
    assert (
        warehouse.table(DAILY_IMPRESSIONS).read([202412]).inputFiles() == december_files
    )


def test_cutoff_handles_maximum_timestamp(warehouse, make_sources):
    max_time_event = make_event(1, 1, "9999-12-31 23:59:59.5")
    sources = make_sources(campaign=[campaign(1)], ad_impressions=[max_time_event])
    for load in (facts.load_facts, daily.load_daily):
        assert [
            load(warehouse, sources, IMPRESSION).rows_written for _ in range(2)
        ] == [1, 0]


def test_backfill_overwrites_one_partition_and_is_idempotent(warehouse, year_end):
    facts.load_facts(warehouse, year_end.as_of(at("2025-01-02")), IMPRESSION)
    december_files = warehouse.table(FACT_IMPRESSIONS).read([202412]).inputFiles()
    for _ in range(2):
        assert (
            repair.backfill_facts(
                warehouse, year_end, IMPRESSION, [202501]
            ).rows_written
            == 2
        )
        assert warehouse.read(FACT_IMPRESSIONS).count() == 5
    assert (
        warehouse.table(FACT_IMPRESSIONS).read([202412]).inputFiles() == december_files
    )


def test_repair_rewrites_only_mismatched_partitions(warehouse, year_end):
    refresh(warehouse, year_end.as_of(at("2025-01-01")))
    refresh(warehouse, year_end)
    december_files = warehouse.table(DAILY_IMPRESSIONS).read([202412]).inputFiles()

    for expected_daily_rows in (2, 0):
        result = repair.repair(warehouse, year_end, IMPRESSION)
        assert (result.facts.rows_written, result.daily.rows_written) == (
            0,
            expected_daily_rows,
        )
    assert (
        warehouse.table(DAILY_IMPRESSIONS).read([202412]).inputFiles() == december_files
    )


def test_repair_inserts_missing_facts_preserves_bids_and_reports_surplus(
    warehouse, make_sources
):
    expired = make_event(1, 1, "2025-01-02")
    retained = make_event(2, 1, "2025-01-20 10:00:00.5")
    refresh(
        warehouse,
        make_sources(
            campaign=[campaign(1, "1.00")], ad_impressions=[expired, retained]
        ),
    )
    late_events = [
        make_event(3, 1, "2025-01-20 10:00:00.1"),
        *(make_event(id, 1, "2025-01-05") for id in (4, 5)),
    ]
    current_sources = make_sources(
        campaign=[campaign(1, "9.00")], ad_impressions=[retained, *late_events]
    )

    for since, missing_count in ((date(2025, 1, 6), 1), (None, 2), (None, 0)):
        result = repair.repair(warehouse, current_sources, IMPRESSION, since)
        assert result.facts.rows_written == missing_count
    assert result.daily.rows_written == 0
    assert collect_sorted_rows(result.surplus) == [(1, date(2025, 1, 2), 0, 1, 1)]
    stored_df = warehouse.read(FACT_IMPRESSIONS).selectExpr("day(timestamp)", "bid")
    assert collect_sorted_rows(stored_df) == [(2, 1), (5, 9), (5, 9), (20, 1), (20, 9)]
    assert [
        row[2] for row in collect_sorted_rows(warehouse.read(DAILY_IMPRESSIONS))
    ] == [1, 2, 2]


def test_refresh_catches_up_after_outage_longer_than_lookback(
    spark, warehouse, make_sources
):
    impressions = [
        make_event(n, 1, str(datetime(2024, 12, 30) + timedelta(hours=12 * n)))
        for n in range(50)
    ]
    sources = make_sources(campaign=[campaign(1)], ad_impressions=impressions)
    reference_warehouse = Warehouse.at(spark)
    refresh(reference_warehouse, sources.created_by(at("2025-01-20 12:00")))
    refresh_at(warehouse, sources, at("2024-12-31 06:00"))
    for expected_written in (41, 0):
        run = refresh_at(warehouse, sources, at("2025-01-20 12:00"))
        loads = {load.table: load for load in run.loads}
        assert loads["fact_impressions"].rows_written == expected_written
        assert sum(row.held for row in run.held_back.collect()) == 6
        for spec in (DAILY_IMPRESSIONS, FACT_IMPRESSIONS):
            assert collect_sorted_rows(warehouse.read(spec)) == collect_sorted_rows(
                reference_warehouse.read(spec)
            )
    assert loads["daily_impressions"].cutoff == at("2025-01-12")


def test_refresh_scans_events_once_each_for_daily_facts_and_held_counts(
    warehouse, year_end, as_if_large
):
    impressions_df, read_counter = with_read_counter(year_end.impressions)
    tables = {"campaign": year_end.campaign, "ad_clicks": year_end.clicks}
    for started_at in ("2024-12-31 12:00", "2025-01-02 08:30"):
        reads_before = read_counter.value
        refresh_at(
            warehouse,
            Sources.of(ad_impressions=impressions_df, **tables),
            at(started_at),
        )
        assert read_counter.value - reads_before == 3 * year_end.impressions.count()


def test_refresh_keeps_duplicates_and_skips_events_with_invalid_campaign_or_time(
    warehouse, make_sources
):
    morning = "2025-01-01 08:00"
    evening = "2025-01-01 20:00"
    future = "2030-01-01"
    valid_events = [
        make_event(1, 1, morning),
        make_event(1, 1, evening),
        make_event(None, 1, evening),
    ]
    invalid_events = [
        make_event(2, None, evening),
        make_event(3, 1, None),
        make_event(4, 9, evening),
        make_event(5, 9, future),
    ]
    impressions = [*valid_events, *invalid_events, make_event(6, 1, future)] * 2
    sources = make_sources(campaign=[campaign(1)], ad_impressions=impressions)
    for started_at, stored_count, held_count in (
        ("2025-01-01 12:00", 2, 6),
        ("2025-01-02 12:00", 6, 2),
    ):
        run = refresh_at(warehouse, sources, at(started_at))
        assert warehouse.read(FACT_IMPRESSIONS).count() == stored_count
        assert collect_sorted_rows(warehouse.read(DAILY_IMPRESSIONS)) == [
            (1, date(2025, 1, 1), stored_count)
        ]
        assert sum(row.held for row in run.held_back.collect()) == held_count


@pytest.mark.parametrize("faulty_file", ["a.parquet", "c.parquet"])
def test_file_missing_bid_column_is_rejected_before_any_write(
    spark, warehouse, tmp_path, faulty_file
):
    folder = tmp_path / "source"
    write_sources(folder, campaign=[campaign(1)])
    valid_file = (folder / "campaign.parquet").rename(folder / "sound")
    (folder / "campaign.parquet").mkdir()
    valid_file.rename(folder / "campaign.parquet" / "b.parquet")
    invalid_table = make_arrow_table(CAMPAIGN, [campaign(2)]).drop_columns("bid")
    pq.write_table(invalid_table, folder / "campaign.parquet" / faulty_file)
    with pytest.raises(SchemaMismatchError, match="bid"):
        refresh(warehouse, Sources.in_folder(spark, str(folder)))
    assert not warehouse.specs()


@pytest.mark.parametrize(
    "stopped_at", [IMPRESSION.archive, IMPRESSION.facts], ids=lambda s: s.name
)
def test_interrupted_archival_does_not_lose_or_duplicate_rows(
    warehouse, year_end, stopped_at
):
    facts.load_facts(warehouse, year_end, IMPRESSION)
    original_rows = sorted(
        collect_sorted_rows(warehouse.read(FACT_IMPRESSIONS)), key=lambda fact: fact[2]
    )
    retention_cutoff = at("2025-01-02")
    with stop_before_publishing(stopped_at):
        archive.archive_facts(warehouse, IMPRESSION, retention_cutoff)
    assert archive.read_all_facts(warehouse, IMPRESSION).count() == len(original_rows)
    # Before the restart, load a new fact identical to one that was being archived.
    table = warehouse.table(FACT_IMPRESSIONS)
    table.append(table.read().orderBy("timestamp").limit(1))

    archive.archive_facts(warehouse, IMPRESSION, retention_cutoff)
    assert (
        archive.archive_facts(warehouse, IMPRESSION, retention_cutoff).rows_written == 0
    )
    assert collect_sorted_rows(warehouse.read(IMPRESSION.archive)) == [
        original_rows[0],
        *original_rows[:4],
    ]
    assert collect_sorted_rows(warehouse.read(FACT_IMPRESSIONS)) == original_rows[4:]


def test_archived_facts_are_included_in_reports_and_never_reloaded(warehouse, year_end):
    refresh(warehouse, year_end)
    utilization_before = collect_sorted_rows(star.budget_utilization(warehouse))
    assert (
        archive.archive_facts(warehouse, IMPRESSION, at("2026-01-01")).rows_written == 5
    )
    assert not any(report.rows_written for report in refresh(warehouse, year_end))
    assert repair.repair(warehouse, year_end, IMPRESSION).facts.rows_written == 0
    with pytest.raises(ValueError, match="archived"):
        repair.backfill_facts(warehouse, year_end, IMPRESSION, [202501])
    assert collect_sorted_rows(star.budget_utilization(warehouse)) == utilization_before


def test_future_dated_event_is_deferred_without_blocking_later_loads(
    warehouse, make_sources
):
    timestamps = ["2025-01-01 10:00", "2028-01-01 10:00", "2025-01-02 10:00"]
    impressions = [
        make_event(id, 1, timestamp) for id, timestamp in enumerate(timestamps)
    ]
    sources = make_sources(campaign=[campaign(1)], ad_impressions=impressions)
    for run_at in ("2025-01-02", "2025-01-03", "2028-01-02"):
        eligible_sources = sources.created_by(at(run_at))
        assert (
            facts.load_facts(warehouse, eligible_sources, IMPRESSION).rows_written == 1
        )


def test_held_impressions_are_loaded_once_their_campaign_exists(
    warehouse, make_sources
):
    initial_events = [
        make_event(1, 1, "2025-01-01"),
        make_event(2, 2, "2025-01-01"),
        make_event(3, 3, "2025-01-01"),
    ]
    late_event = make_event(4, 1, "2024-06-01", arrived="2025-01-05")
    facts.load_tracked_impressions(
        warehouse, make_sources(campaign=[campaign(1)], ad_impressions=initial_events)
    )
    # The source has since dropped its old rows, so impression 2 exists only in HELD_IMPRESSIONS.
    current_sources = make_sources(
        campaign=[campaign(1), campaign(2)], ad_impressions=[late_event]
    )
    with stop_before_publishing(facts.HELD_IMPRESSIONS):
        facts.load_tracked_impressions(
            warehouse, current_sources, arrived_since=at("2025-01-02")
        )
    for arrived_since in (at("2025-01-02"), None):
        loaded, held = facts.load_tracked_impressions(
            warehouse, current_sources, arrived_since
        )
        assert (loaded.rows_written, held.rows_written) == (0, 1)

    stored_df = warehouse.read(facts.TRACKED_IMPRESSIONS).select(
        "impression_id", "load_run"
    )
    assert collect_sorted_rows(stored_df) == [(1, 1), (2, 2), (4, 2)]


def test_unresolved_held_row_does_not_trigger_partition_scan(
    warehouse, make_sources, monkeypatch
):
    impressions = [
        make_event(1, 1, "2024-06-01"),
        make_event(2, 9, "2024-06-02"),
        make_event(3, 1, "2025-01-05"),
    ]
    sources = make_sources(campaign=[campaign(1)], ad_impressions=impressions)
    original_scan, scan_calls = Table.scan, []
    facts.load_tracked_impressions(warehouse, sources.as_of(at("2025-01-01")))

    def spy_scan(table, months=None):
        scan_calls.append((table.spec, months))
        return original_scan(table, months)

    monkeypatch.setattr(Table, "scan", spy_scan)
    loaded, held = facts.load_tracked_impressions(warehouse, sources, at("2025-01-01"))
    assert (loaded.rows_written, held.rows_written) == (1, 1)
    assert [
        months for spec, months in scan_calls if spec == facts.TRACKED_IMPRESSIONS
    ] == [[202501]]


def test_campaign_upsert_is_atomic_and_idempotent(warehouse, make_sources):
    sources = make_sources(
        campaign=[campaign(1), campaign(2, updated_at=at("2025-02-01"))],
        campaign_updates=[
            update(1, 1, None, "3.00"),
            update(2, 2, "2025-01-01", "4.00"),
            update(3, 9, "2025-01-01", "5.00"),
        ],
    )
    current_prices_df = get_current_prices(sources.campaign, sources.updates)
    dimensions.load_new_campaigns(warehouse, sources.campaign)
    with stop_before_publishing(CAMPAIGN_DIMENSION):
        dimensions.merge_campaigns(warehouse, current_prices_df)
    assert [
        bid for _, bid, _ in collect_sorted_rows(warehouse.read(CAMPAIGN_DIMENSION))
    ] == [1, 1]

    for expected_actions in (["updated", "unchanged", "inserted"], ["unchanged"] * 3):
        merged = collect_sorted_rows(
            dimensions.merge_campaigns(warehouse, current_prices_df)
        )
        assert [row[1] for row in merged] == [Decimal(3), Decimal(1), Decimal(5)]
        assert [row[3] for row in merged] == expected_actions


def test_calendar_includes_both_bounds_and_ignores_dst(spark, daylight_saving):
    start = datetime(2025, 3, 9, 1)
    hourly_df = dimensions.build_calendar(
        spark, start, datetime(2025, 3, 9, 3), timedelta(hours=1)
    )
    assert collect_sorted_rows(hourly_df) == [
        (start + timedelta(hours=n), 2025, 3, 9, 6) for n in range(3)
    ]
    assert dimensions.build_calendar(spark, start, start - timedelta(1)).isEmpty()


@pytest.mark.parametrize(
    ("start", "end", "step", "last_days", "expected"),
    [
        ("2024-02-28 01:00", "2024-03-01", "day", False, "2024-02-29 2024-03-01"),
        (
            "2024-01-31",
            "2024-04-01",
            "month",
            False,
            "2024-02-01 2024-03-01 2024-04-01",
        ),
        ("2023-12-31", "2024-03-30", "month", True, "2023-12-31 2024-01-31 2024-02-29"),
        (
            "2024-04-02",
            "2025-01-01",
            "quarter",
            False,
            "2024-07-01 2024-10-01 2025-01-01",
        ),
        ("2024-02-29", "2024-09-29", "quarter", True, "2024-03-31 2024-06-30"),
        ("2024-02-29", "2026-12-31", "year", False, "2025-01-01 2026-01-01"),
        ("2024-02-29", "2025-12-31", "year", True, "2024-12-31 2025-12-31"),
        ("2026-01-01", "2024-01-01", "year", False, ""),
    ],
)
def test_named_calendar_steps(
    spark, daylight_saving, start, end, step, last_days, expected
):
    rows = collect_sorted_rows(
        dimensions.build_calendar(spark, at(start), at(end), step, last_days)
    )
    assert rows == [
        (t, t.year, t.month, t.day, t.weekday()) for t in map(at, expected.split())
    ]


def test_extending_calendar_adds_only_new_days(warehouse):
    dimensions.load_calendar(warehouse)
    assert (
        dimensions.load_calendar(warehouse, end=datetime(2027, 1, 11)).rows_written
        == 10
    )
    assert warehouse.read(TIME_DIMENSION).distinct().count() == 2568


def test_replay_rejects_non_empty_warehouse(spark, warehouse, empty_dir):
    warehouse.create(FACT_IMPRESSIONS)
    with pytest.raises(FileExistsError):
        queries.backfill_month(spark, empty_dir, warehouse.root)
