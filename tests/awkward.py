"""Small synthetic source tables that cover the jobs' edge cases.

Timestamps cluster around cutoffs, midnights, the calendar bounds, the Unix epoch and a daylight
saving gap, offset by exactly the lookback intervals and a microsecond to either side. Keys are
skewed: one campaign has a third of the events and updates, one advertiser a third of the campaigns.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

HOT_CAMPAIGN = -7
HOT_ADVERTISER = 1

_ANCHOR_TIMES = [
    datetime(1970, 1, 1),
    datetime(2020, 1, 1),
    datetime(2024, 12, 1),
    datetime(2025, 1, 1),
    datetime(2025, 1, 7),
    datetime(2025, 1, 15, 12),
    datetime(2025, 1, 16),
    datetime(2025, 2, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2027, 1, 1, 1),
    datetime(2027, 1, 2),
]
_OFFSET_SECONDS = [0, 0, 1, 1, 2, 59, 60, 119, 120, 121, 180, 238, 1800, 3600]
_NAMES = ["Acme", " acme ", "ACME", "a  b", "A b", "", "  ", "Émile", "émile"]
_NAMES += ["NULL", "a\tb", "x\ny"]
_LONG_NAMES = ["🛒" * 21, "é" * 12, "n" * 255]
_BIDS = ["0.00", "-1.25", "0.01", "0.50", "1.10", "1.10", "2.00", "99999999.99"]
_BUDGETS = ["0.00", "-3.00", "0.01", "2.20", "11.00", "50.00", "300.00", "99999999.99"]
_DATES = [None, date(1, 1, 1), date(2019, 12, 31), date(2024, 12, 31), date(2025, 1, 1)]
_DATES += [
    date(2025, 1, 15),
    date(2025, 2, 24),
    date(2027, 1, 1),
    date(2027, 1, 2),
    date.max,
]

# Synthetic upload fields and payloads, most of them intentionally malformed.
_ID_TEXTS = [
    "900",
    "0900",
    " 901 ",
    "3",
    "9" * 18,
    "9" * 19,
    "-5",
    "+5",
    "٣",
    "902\n",
    "",
    None,
]
_AMOUNT_TEXTS = [
    "1",
    " 2.5 ",
    "1.005",
    "-1.005",
    "1.00499999999999999999999999999999999999999999",
]
_AMOUNT_TEXTS += ["0" * 50 + "7.1", "99999999.994", "-0.004", "0"]
_BAD_AMOUNT_TEXTS = [
    "99999999.995",
    "-100000000",
    "1.",
    ".5",
    "1,5",
    "1e2",
    "1\n",
    "\t1",
    "",
    None,
]
_DATE_TEXTS = ["2025-04-03", " 2024-02-29 ", "0001-01-01", "1582-10-10", "", None]
_BAD_DATE_TEXTS = [
    "2025-02-29",
    "0000-01-01",
    "2025-4-3",
    "2025-04-03T00",
    "12025-01-01",
]
_BAD_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '[{"id":1}]',
    '{"id":1} x',
    '{"id":1},{"id":2}',
    '{"id":',
]
_BAD_PAYLOADS += [
    '{"id":"1"}',
    '{"id":1.0}',
    '{"id":9223372036854775808}',
    "{'id':1}",
    '{"ID":1}',
]
_BAD_PAYLOADS += [
    '{"id":1,"campaign_id":"2"}',
    '{"id":1,"campaign_id":{}}',
    '{"id":1}]}',
]
_BAD_TIMES = [
    5,
    "",
    "2025-02-30T10:00:00",
    "2025-03-01T24:00:00",
    "2025-03-01 10:00:00",
]
_BAD_TIMES += [
    "2025-03-01T10:00:60",
    "2025-03-01T10:00:00.1234567",
    "2025-03-01T10:00:00Z",
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    campaign_ids = [HOT_CAMPAIGN, *range(40), 2**40]
    referenced_ids = [HOT_CAMPAIGN] * 18 + [*range(30), 2**40, 70, 71, 99, None]
    impressions = _make_events(rng, 4000, referenced_ids) + _make_steady_impressions(
        rng
    )
    clicks = _make_events(rng, 1500, referenced_ids) + _make_burst_events(rng)
    for events in (impressions, clicks):
        for row, id in zip(events, rng.sample(range(-1000, 30_000), len(events))):
            row["id"] = id * rng.choice([1, 2**45 + 1])
    return {
        "advertiser": [
            {"id": id, "name": rng.choice(_NAMES + _LONG_NAMES)} for id in range(30)
        ],
        "campaign": [{"id": id, **_make_campaign_fields(rng)} for id in campaign_ids],
        "ad_impressions": impressions,
        "ad_clicks": clicks,
        "campaign_updates": _make_updates(
            rng, [id for id in referenced_ids if id not in (99, None)]
        ),
        "campaign_uploads": [
            _make_upload(rng, line_id) for line_id in rng.sample(range(1000), 400)
        ],
        "event_feed": [
            _make_message(rng, id, impressions[:40] + clicks[:40]) for id in range(900)
        ],
        "drift_impressions": _make_clock_drift_events(rng, 400, referenced_ids),
        "drift_clicks": _make_clock_drift_events(rng, 200, referenced_ids),
    }


def _make_clock_drift_events(
    rng: random.Random, count: int, campaign_ids: list
) -> list[dict]:
    """Generate events with normal arrival times and clock drift in ``created_at``."""
    events = _make_events(rng, count, campaign_ids)
    for id, row in enumerate(events):
        drift = timedelta(hours=rng.choice([-240, -1, 0, 12, 24, 45 * 24, 30_000]))
        row.update(id=id, created_at=row["created_at"] and row["created_at"] + drift)
    return events


def _random_time(rng: random.Random) -> datetime:
    seconds = rng.choice(_OFFSET_SECONDS) * rng.choice([-1, 1])
    return rng.choice(_ANCHOR_TIMES) + timedelta(
        seconds=seconds, microseconds=rng.choice([-1, 0, 0, 1])
    )


def _maybe_null(rng: random.Random, value):
    return value if rng.random() > 0.05 else None


def _make_event(
    rng: random.Random, campaign_id: int | None, created_at: datetime
) -> dict:
    lag = rng.choice(
        [timedelta(seconds=s) for s in (0, 0, 0.5, 3, -1, 86_400, 172_800, 3e6)]
    )
    return {
        "campaign_id": campaign_id,
        "created_at": _maybe_null(rng, created_at),
        "arrived_at": _maybe_null(rng, created_at + lag),
    }


def _make_events(rng: random.Random, count: int, campaign_ids: list) -> list[dict]:
    return [
        _make_event(rng, rng.choice(campaign_ids), _random_time(rng))
        for _ in range(count)
    ]


def _make_steady_impressions(rng: random.Random) -> list[dict]:
    """Generate several weeks of daily impressions with a few spikes and outages."""
    return [
        _make_event(
            rng, campaign_id, datetime(2025, 2, 5) + timedelta(days=day + rng.random())
        )
        for campaign_id in range(12)
        for day in range(27)
        for _ in range(rng.choice([5] * 8 + [6] * 8 + [0, 1, 15, 16, 40]))
    ]


def _make_burst_events(rng: random.Random) -> list[dict]:
    burst_starts = [
        (campaign_id, _random_time(rng)) for campaign_id in (3, 4, 5, 6, 35, 99)
    ]
    return [
        _make_event(
            rng,
            campaign_id,
            start + timedelta(seconds=rng.choice([0, 0, 1, 30, 60, 61])),
        )
        for campaign_id, start in burst_starts
        for _ in range(20)
    ]


def _make_campaign_fields(rng: random.Random) -> dict:
    return {
        "name": rng.choice(_NAMES + _LONG_NAMES),
        "bid": Decimal(rng.choice(_BIDS)),
        "budget": Decimal(rng.choice(_BUDGETS)),
        "start_date": rng.choice(_DATES[:-2] + _DATES),
        "end_date": rng.choice(_DATES[5:] + _DATES),
        "advertiser_id": rng.choice([HOT_ADVERTISER] * 3 + [2, 3, 4, 5, 77, None]),
        "updated_at": rng.choice(
            [
                None,
                *_ANCHOR_TIMES[2:5],
                _random_time(rng),
                _random_time(rng),
                _random_time(rng),
            ]
        ),
        "created_at": _maybe_null(rng, _random_time(rng)),
    }


def _make_updates(rng: random.Random, campaign_ids: list[int]) -> list[dict]:
    updates = []
    for change_id in rng.sample(range(-50, 500), 220):
        row = {
            "change_id": change_id,
            "campaign_id": rng.choice(campaign_ids),
            **_make_campaign_fields(rng),
        }
        if rng.random() < 0.5:
            row.update(bid=Decimal("1.10"), budget=Decimal("11.00"))
        updates.append(row)
    return updates + rng.sample(updates, 30)


def _make_upload(rng: random.Random, line_id: int) -> dict:
    def choose_value(valid: list, invalid: list):
        return rng.choice(valid if rng.random() < 0.85 else invalid)

    return {
        "line_id": line_id,
        "id": rng.choice([str(1000 + line_id), rng.choice(_ID_TEXTS)]),
        "name": choose_value([*_NAMES, "🛒" * 255], [None, "n" * 256]),
        "bid": choose_value(_AMOUNT_TEXTS, _BAD_AMOUNT_TEXTS),
        "budget": choose_value(_AMOUNT_TEXTS, _BAD_AMOUNT_TEXTS),
        "start_date": choose_value(_DATE_TEXTS, _BAD_DATE_TEXTS),
        "end_date": choose_value(_DATE_TEXTS, _BAD_DATE_TEXTS),
        "advertiser_id": choose_value(
            ["1", "1", " 02 ", " ", None], ["77", "one", "1.0"]
        ),
    }


def _make_message(
    rng: random.Random, message_id: int, existing_events: list[dict]
) -> dict:
    body = {
        "debug": {"id": "not the event's", "created_at": []},
        "id": rng.choice(
            [rng.choice(existing_events)["id"], 40_000, 40_000 + rng.randrange(150)]
        ),
        "campaign_id": rng.choice([HOT_CAMPAIGN, 1, 99, None]),
        "created_at": _maybe_null(rng, _random_time(rng).isoformat()),
    }
    if rng.random() < 0.1:
        body["created_at"] = rng.choice(_BAD_TIMES)
    fields = rng.sample(list(body.items()), rng.choice([3, 4, 4, 4]))
    payload = json.dumps(dict(fields), indent=rng.choice([None, 1]))
    return {
        "message_id": message_id,
        "kind": rng.choice(
            ["impression", "click"] * 10 + ["Click", "click ", "", None]
        ),
        "received_at": rng.choice(_ANCHOR_TIMES),
        "payload": payload if rng.random() < 0.85 else rng.choice(_BAD_PAYLOADS),
    }
