"""Test reports on small datasets against manually calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from adtally.reports import queries
from tests.support import (
    assert_same_rows,
    at,
    campaign,
    make_event,
    collect_sorted_rows,
    update,
    write_sources,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: collect_sorted_rows(
        query(spark, write_sources(tmp_path, **tables))
    )


def january(day: int | None) -> date | None:
    return day and date(2025, 1, day)


def make_flight(id: int, start_day: int | None, end_day: int | None, **fields) -> dict:
    return campaign(
        id, start_date=january(start_day), end_date=january(end_day), **fields
    )


def make_events(campaign_id: int, *timestamps: str, first_id: int = 1) -> list[dict]:
    return [
        make_event(id, campaign_id, ts) for id, ts in enumerate(timestamps, first_id)
    ]


def test_budget_pacing_includes_spend_before_flight_start(run):
    campaigns = [
        make_flight(1, 1, 3, bid="2.50", budget="30"),
        make_flight(2, 5, 5, budget="0"),
    ]
    impressions = make_events(
        1, "2024-12-31 23:59:59", "2025-01-01", "2025-01-03", "2025-01-03", "2025-01-04"
    )
    invalid_flights = [make_flight(3, 9, 8), make_flight(4, None, 8)]
    assert_same_rows(
        run(
            queries.budget_pacing,
            campaign=campaigns + invalid_flights,
            ad_impressions=impressions,
        ),
        [
            (1, january(1), 2.5, 5.0, 10.0, 50.0),
            (1, january(2), 0.0, 5.0, 20.0, 25.0),
            (1, january(3), 5.0, 10.0, 30.0, 100 / 3),
            (2, january(5), 0.0, 0.0, 0.0, None),
        ],
    )


def test_budget_exhaustion_requires_cost_strictly_above_budget(run):
    campaigns = [
        campaign(1, "0.10", "0.30"),
        campaign(2, "0.10", "0.30"),
        campaign(3, "2", "-1"),
    ]
    impressions = [
        *make_events(
            1, "2025-01-09", "2025-01-02", "2025-01-02", "2025-01-01", "2025-01-02"
        ),
        *make_events(2, "2025-01-01", "2025-01-02", "2025-01-03", None, first_id=11),
        *make_events(3, "2025-01-05", first_id=21),
    ]
    assert run(
        queries.budget_exhaustion, campaign=campaigns, ad_impressions=impressions
    ) == [
        (1, 5, at("2025-01-02"), 2, 0.2),
        (3, 21, at("2025-01-05"), 1, 3.0),
    ]


def test_spend_uses_bid_effective_at_event_time(run):
    updates = [
        update(1, 1, "2025-01-02 12:00", "2.00"),
        update(3, 1, "2025-01-03", "5.00"),
        update(3, 1, "2025-01-03", "5.00"),
        update(2, 1, "2025-01-03", "4.00"),
    ]
    impressions = make_events(
        1, "2024-12-01", "2025-01-02 11:59:59.999999", "2025-01-02 12:00", "2025-01-03"
    )
    campaigns = [campaign(1, "1.00", updated_at=at("2025-01-01"))]
    tables = {
        "campaign": campaigns,
        "campaign_updates": updates,
        "ad_impressions": impressions,
    }
    assert run(queries.spend_at_event_time, **tables) == [
        (1, date(2024, 12, 1), 1, 1.0, 1.0),
        (1, january(2), 2, 3.0, 2.0),
        (1, january(3), 1, 5.0, 1.0),
    ]


def test_click_burst_requires_ten_clicks_per_minute_and_more_clicks_than_impressions(
    run,
):
    timestamps = [
        "2025-01-01 10:00:00",
        *["2025-01-01 10:00:30"] * 8,
        *["2025-01-01 10:01:00"] * 2,
    ]
    clicks = make_events(1, *timestamps) + make_events(2, *timestamps, first_id=21)
    impressions = make_events(
        1, "2025-01-01 09:58:00", "2025-01-01 09:58:00.000001", "2025-01-01 10:01:00"
    )
    impressions += make_events(2, *["2025-01-01 10:00:00"] * 10, first_id=21)
    assert run(queries.click_bursts, ad_clicks=clicks, ad_impressions=impressions) == [
        (10, 1, at("2025-01-01 10:01"), 10, 2),
        (11, 1, at("2025-01-01 10:01"), 10, 2),
    ]


def test_flight_date_ranges_are_inclusive_and_may_be_open_ended(run):
    campaigns = [
        make_flight(1, 2, 3, budget="10"),
        make_flight(2, 3, None, budget="20"),
        make_flight(3, None, 2, budget="40", advertiser_id=None),
        make_flight(4, 3, 2, budget="80"),
    ]
    impressions = make_events(1, "2025-01-03 08:00", "2025-01-03 09:00", "2025-01-04")
    rows = run(
        queries.campaigns_in_flight, campaign=campaigns, ad_impressions=impressions
    )
    assert len(rows) == 2558
    assert [row[1:] for row in rows if january(1) <= row[0] <= january(4)] == [
        (1, 0, 40.0, 1),
        (2, 1, 50.0, 2),
        (2, 1, 30.0, 1),
        (1, 1, 20.0, 1),
    ]


def test_flights_overlap_when_they_share_a_day(run):
    same_advertiser = [
        make_flight(1, 1, 3),
        make_flight(2, 3, 5),
        make_flight(3, 6, None),
        make_flight(4, None, None),
    ]
    other_flights = [make_flight(5, 4, 2), make_flight(6, 1, 9, advertiser_id=2)]
    other_flights += [make_flight(7, 1, 9, advertiser_id=None)]
    rows = run(queries.overlapping_flights, campaign=same_advertiser + other_flights)
    assert rows == [(1, 1, 2), (2, 1, 2), (3, 1, 1), (4, 1, 3), (6, 2, 0)]


def test_delivery_run_spans_midnight_and_gap_of_exactly_30_minutes(run):
    timestamps = (
        "2025-01-01 23:45",
        "2025-01-02 00:15",
        "2025-01-02 00:15",
        "2025-01-02 00:45:00.000001",
    )
    assert run(queries.delivery_runs, ad_impressions=make_events(1, *timestamps)) == [
        (1, at(timestamps[0]), at(timestamps[1]), 3, None),
        (1, at(timestamps[3]), at(timestamps[3]), 1, 1_800_000_001),
    ]


def test_monthly_statement_applies_each_campaign_budget_to_earliest_months(run):
    tables = {
        "advertiser": [{"id": 1, "name": "A"}],
        "campaign": [campaign(1, "2.00", "5.00"), campaign(2, "1.00", "100.00")],
        "ad_impressions": [
            *make_events(1, "2024-12-01", "2024-12-31", "2025-01-01", "2025-01-02"),
            *make_events(2, "2025-01-05", first_id=11),
        ],
    }
    assert run(queries.advertiser_monthly_statement, **tables) == [
        (1, 202412, "A", 1, 2, 4.0, 4.0, 0.0),
        (1, 202501, "A", 2, 3, 5.0, 2.0, 3.0),
    ]
