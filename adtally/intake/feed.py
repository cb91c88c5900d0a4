"""Parse and deduplicate the raw JSON event feed, which has at-least-once delivery."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.text import parse_timestamp
from adtally.operators.frames import union_with_label
from adtally.operators.ranges import build_id_range_filter
from adtally.operators.staging import materialize
from adtally.plans.progress import LoadReport, report_load
from adtally.schemas import (
    EVENT_FEED,
    EVENT_KINDS,
    TEXT,
    EventKind,
    TableSpec,
    build_schema,
)
from adtally.session import run_concurrently
from adtally.sources.tables import Warehouse

QUARANTINED_MESSAGES = TableSpec(
    "quarantined_messages", build_schema(EVENT_FEED.schema, status=TEXT)
)

_ENVELOPE_SCHEMA = "items array<struct<id bigint, campaign_id bigint, created_at string>>, corrupt string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# The JSON parser incorrectly accepts some non-ASCII characters as hexadecimal digits.
_INVALID_ESCAPE_PATTERN = r"(?<!\\)(?:\\\\)*+\\u(?![0-9a-fA-F]{4})"
# Shorter payloads cannot hit the JSON parser's nesting depth or token length limits.
_LONG_PAYLOAD_THRESHOLD = 1000


def parse_messages(feed: DataFrame) -> DataFrame:
    """Parse each message's ``id``, ``campaign_id`` and ``created_at``, or set its ``fault``.

    ``fault`` is ``bad_kind`` or ``bad_payload``. A valid payload is a single JSON object with an
    integer ``id``; ``campaign_id`` and ``created_at`` may be null or missing, but must otherwise
    have the expected type. Only invalid messages retain their ``payload``.

    Extra fields are ignored regardless of depth or length. They can exceed Spark's parser limits,
    so long messages that it rejects, and only those, are retried with the extra fields pruned.
    """
    is_long = F.zeroifnull(F.octet_length("payload")) > _LONG_PAYLOAD_THRESHOLD
    first_pass = _parse_payload(feed, F.col("payload"))
    to_retry = _parse_payload(feed.filter(is_long), F.col("payload")).filter(
        F.col("fault").isNotNull()
    )
    parsed = first_pass.filter(~is_long | F.col("fault").isNull()).unionByName(
        _parse_payload(to_retry, _prune_payload("payload"))
    )
    is_valid = F.col("fault").isNull()
    event = F.get("parsed.items", 0)
    return parsed.select(
        "message_id",
        "kind",
        "received_at",
        "fault",
        F.when(~is_valid, F.col("payload")).alias("payload"),
        F.when(is_valid, event["id"]).alias("id"),
        F.when(is_valid, event["campaign_id"]).alias("campaign_id"),
        F.when(is_valid, F.col("time")).alias("created_at"),
    )


def _parse_payload(feed: DataFrame, text: Column) -> DataFrame:
    """Parse ``text`` as the payload, adding the ``parsed``, ``time`` and ``fault`` columns."""
    # from_json ignores trailing content after the first value. To detect it, wrap the payload in an
    # array and require the next element to be a sentinel holding the payload's hash.
    payload = F.col("text")
    payload_hash = F.xxhash64("text")
    envelope = F.concat(
        F.lit('{"items":['), payload, F.lit(',{"id":'), payload_hash, F.lit("}]}")
    )
    event = F.get("parsed.items", 0)
    sentinel = F.get("parsed.items", 1)
    is_valid = (
        F.col("parsed.corrupt").isNull()
        & (sentinel["id"] == payload_hash)
        & ~(payload.contains("\\u") & payload.rlike(_INVALID_ESCAPE_PATTERN))
        & event["id"].isNotNull()
        & (event["created_at"].isNull() | F.col("time").isNotNull())
    )
    is_known_kind = F.col("kind").isin([kind.name for kind in EVENT_KINDS])
    error_code = F.when(_not_true(is_known_kind), "bad_kind").when(
        _not_true(is_valid), "bad_payload"
    )
    return (
        feed.withColumn("text", text)
        .withColumn(
            "parsed", F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        .withColumn("time", parse_timestamp(event["created_at"]))
        .withColumn("fault", error_code)
    )


def _prune_payload(column: str) -> Column:
    """Prune a payload to the event fields, returning null if it is not a JSON object.

    Each array or object is validated as soon as it closes and replaced with an empty array, which
    avoids recursion on deeply nested input.
    """

    def prune(payload: str) -> str | None:
        stack, value = [[]], None
        try:
            for token in re.findall(
                r'"(?:[^"\\]|\\.)*+"?|[^][{}"]+|.', payload, re.DOTALL
            ):
                if token in ("[", "{"):
                    stack.append([])
                stack[-1].append(token)
                if token in ("]", "}"):
                    fragment = "".join(stack.pop())
                    value = json.loads(
                        fragment, parse_int=lambda n: int(n[:30]), parse_constant=int
                    )
                    stack[-1].append("[]")
            if len(stack) == 1 and json.loads("".join(stack[0])) == []:
                return json.dumps(
                    {f: value.get(f) for f in ("id", "campaign_id", "created_at")}
                )
        except (AttributeError, IndexError, ValueError):
            pass
        return None

    def prune_batch(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [text and prune(text) for text in payloads.to_pylist()], pa.string()
        )

    return F.arrow_udf(prune_batch, "string")(column)


def get_valid_messages(messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("fault").isNull())


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return invalid messages with their original feed columns and ``fault`` as ``status``."""
    rejected = messages.filter(F.col("fault").isNotNull())
    return rejected.select(*EVENT_FEED.columns, F.col("fault").alias("status"))


def deduplicate_deliveries(
    deliveries: DataFrame, key: Sequence[str] = ("kind", "id")
) -> DataFrame:
    """Keep the earliest received message per event, breaking ties by lowest message id.

    ``key`` is the deduplication key. For deliveries of a single kind, the id alone is sufficient.
    """
    earliest = F.min(F.struct("received_at", "message_id", "campaign_id", "created_at"))
    deduplicated = deliveries.groupBy(*key).agg(earliest.alias("first"))
    return deduplicated.select(*key, "first.*")


def with_message_status(messages: DataFrame) -> DataFrame:
    """Set each parsed message's ``status`` to its error code, ``duplicate`` or ``ok``."""
    accepted = deduplicate_deliveries(get_valid_messages(messages)).select(
        "message_id", F.lit("ok").alias("verdict")
    )
    return messages.join(accepted, "message_id", "left").select(
        "message_id",
        F.coalesce("fault", "verdict", F.lit("duplicate")).alias("status"),
        F.col("id").alias("event_id"),
        "campaign_id",
        "created_at",
    )


def merge_messages(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Insert new events into the event tables and quarantine invalid messages.

    ``messages`` is the output of ``parse_messages`` and is read several times. The merge is
    insert-only and idempotent. Returns the inserted events.
    """

    def insert_new_events(kind: EventKind) -> DataFrame:
        table = warehouse.table(kind.source)
        deliveries = get_valid_messages(messages).filter(F.col("kind") == kind.name)
        existing = table.read().filter(build_id_range_filter(deliveries))
        events = deduplicate_deliveries(deliveries).withColumnRenamed(
            "received_at", "arrived_at"
        )
        new_events = materialize(
            events.join(existing, "id", "left_anti").select(table.spec.columns)
        )
        report_load(table.spec.name, table.append(new_events))
        return new_events

    def quarantine_rejected() -> LoadReport:
        table = warehouse.table(QUARANTINED_MESSAGES)
        new_rejects = get_rejected_messages(messages).join(
            table.read(), "message_id", "left_anti"
        )
        return report_load(table.spec.name, table.append(new_rejects))

    jobs = [
        *(partial(insert_new_events, kind) for kind in EVENT_KINDS),
        quarantine_rejected,
    ]
    *inserted, _ = run_concurrently(warehouse.spark, jobs)
    return union_with_label(
        "kind", {kind.name: df for kind, df in zip(EVENT_KINDS, inserted)}
    )


def _not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)
