"""Test the parsers against Python's standard library on thousands of fuzzed inputs."""

from __future__ import annotations

import json
import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from adtally.functions.text import parse_amount, parse_date, parse_id, trim_to_null
from adtally.intake.feed import parse_messages
from adtally.schemas import CAMPAIGN_UPLOADS, EVENT_FEED
from tests.support import make_dataframe, collect_sorted_rows

# Synthetic seed payloads and the fragments used to mutate them.
PAYLOADS = [
    '{"id":7,"campaign_id":3,"created_at":"2025-03-02T10:00:00.25"}',
    '{ "created_at": "2024-02-29T23:59:59", "id": -9223372036854775808, "campaign_id": null }',
    '{"debug":{"id":"x","list":[1.5,true,"\\u00e9\\n","c:\\\\users"]},"id":9223372036854775807}',
]
LARGE_PAYLOADS = [
    '{"id":1,"x":' + "[" * 1100 + "]" * 1100 + "}",
    '{"x":' + '{"]":' * 1100 + "0" + "}" * 1100 + ',"id":2,"campaign_id":3}',
    '{"id":3,"x":' + "7" * 1500 + ',"created_at":"2025-03-02T10:00:00"}',
    '{"id":4,"' + "x" * 60_000 + '":0.' + "7" * 1500 + "}",
    '{"id":' + "7" * 1500 + "}",
]
FRAGMENTS = [
    *'{}[]",:.-+eT \t\n\\/\0\ufeff\u0663',
    *"0123456789",
    "null",
    "NaN",
    "9" * 9,
    "",
]


def fuzz_texts(originals: list[str], count: int):
    rng = random.Random(0)
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index] + rng.choice(FRAGMENTS) + text[index + rng.randrange(2) :]
            )
        yield text


def reference_parse_payload(payload: str) -> tuple:
    def is_int64(value) -> bool:
        return type(value) is int and -(2**63) <= value < 2**63

    try:
        body = json.loads(payload, parse_constant=int)
        id, campaign_id, created_at = (
            body["id"],
            body.get("campaign_id"),
            body.get("created_at"),
        )
        if created_at is not None:
            pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
            created_at = datetime.fromisoformat(
                re.fullmatch(pattern, created_at, re.ASCII)[0]
            )
        if is_int64(id) and (campaign_id is None or is_int64(campaign_id)):
            return None, id, campaign_id, created_at
    except (KeyError, TypeError, ValueError):
        pass
    return "bad_payload", None, None, None


def read_id(text: str) -> int | None:
    return int(text) if text.isascii() and text.isdigit() and len(text) <= 18 else None


def read_amount(text: str) -> Decimal | None:
    if not re.fullmatch(r"-?\d+(\.\d+)?", text, re.ASCII):
        return None
    amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=200))
    return amount if abs(amount) < 10**8 else None


def read_date(text: str) -> date | None:
    try:
        parsed_date = date.fromisoformat(text)
    except ValueError:
        return None
    return parsed_date if parsed_date.isoformat() == text else None


@pytest.mark.parametrize(
    ("originals", "count"), [(PAYLOADS, 30_000), (LARGE_PAYLOADS, 1000)]
)
def test_payload_parser_matches_reference(spark, originals, count):
    payloads = [*originals, *fuzz_texts(originals, count)]
    payloads += [" " * 1000 + payload for payload in payloads[:3000]]
    rows = [
        {"message_id": n, "kind": "click", "payload": text}
        for n, text in enumerate(payloads)
    ]
    parsed_df = parse_messages(make_dataframe(spark, EVENT_FEED, rows))
    results = collect_sorted_rows(
        parsed_df.select("message_id", "fault", "id", "campaign_id", "created_at")
    )
    for payload, result in zip(payloads, results, strict=True):
        assert result[1:] == reference_parse_payload(payload), repr(payload)


@pytest.mark.parametrize(
    ("parse", "read", "originals"),
    [
        (parse_id, read_id, ["42", "123456789012345678"]),
        (parse_amount, read_amount, ["1.005", "-0.0049", "99999999.994", "000000012"]),
        (
            parse_date,
            read_date,
            ["2024-02-29", "0001-01-01", "1500-02-28", "9999-12-31"],
        ),
    ],
    ids=["ids", "amounts", "dates"],
)
def test_upload_field_parsers_match_reference(spark, parse, read, originals):
    texts = list(fuzz_texts(originals, 10_000))
    uploads_df = make_dataframe(
        spark, CAMPAIGN_UPLOADS, [{"line_id": n, "id": t} for n, t in enumerate(texts)]
    )
    results = collect_sorted_rows(
        uploads_df.select("line_id", parse(trim_to_null("id")))
    )
    for text, (_, value) in zip(texts, results, strict=True):
        assert value == read(text.strip(" ")), repr(text)
