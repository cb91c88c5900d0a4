import itertools
import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adtally.llm import mixing
from adtally.llm.mixing import (
    capped_weights,
    earliest_deadline_first,
    apply_schedule,
    schedule_sources,
)
from tests.llm.corpus import collect_records, table, with_clashing_columns

SOURCE_DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def allocate_slots_sequentially(
    shares: list[int], num_slots: int
) -> list[tuple[int, int]]:
    weights = [Fraction(share, sum(shares)) for share in shares]
    block_counts, assignments = [0] * len(shares), []
    for slot in range(num_slots):
        eligible = [
            n
            for n, weight in enumerate(weights)
            if math.floor(block_counts[n] / weight) <= slot
        ]
        source_index = min(
            eligible, key=lambda n: math.ceil((block_counts[n] + 1) / weights[n])
        )
        assignments.append((source_index, block_counts[source_index]))
        block_counts[source_index] += 1
        assert all(
            abs(count - weight * (slot + 1)) < 1
            for count, weight in zip(block_counts, weights)
        )
    return assignments


def make_corpus(spark, **source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return table(
        spark,
        [(n, source, "x" * (n % 7)) for n, source in enumerate(sources)],
        SOURCE_DOCUMENT_SCHEMA,
    )


@given(st.lists(st.integers(1, 60), min_size=1, max_size=7), st.integers(0, 250))
@settings(database=None, deadline=None, max_examples=150)
def test_schedule_from_any_offset_matches_sequential_allocation(shares, start):
    actual = list(itertools.islice(earliest_deadline_first(shares, start), 30))
    assert actual == allocate_slots_sequentially(shares, start + 30)[start:]


def test_schedules_blocks_by_weight_until_a_source_is_exhausted(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(mixing, "STRETCH_SLOTS", 16)
    docs = make_corpus(spark, a=500, b=40, c=300, unlisted=5)
    rows = collect_records(
        schedule_sources(docs, {"a": 0.7, "b": 0.1, "c": 0.2, "absent": 5}, 2)
    )
    scheduled = sorted(
        (row for row in rows if row["slot"] is not None), key=lambda r: r["position"]
    )
    assert len(rows) == 845 and [row["position"] for row in scheduled] == list(
        range(400)
    )
    assignments = [("abc".index(row["source"]), row["block"]) for row in scheduled[::2]]
    assert assignments == allocate_slots_sequentially([7, 1, 2], 200)
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in scheduled)
    assert {(r["weight"], r["block"]) for r in rows if r["source"] == "unlisted"} == {
        (0, None)
    }


def test_supports_weighting_by_character_count(spark):
    rows = [(n, "long", "x" * 50) for n in range(60)] + [
        (-n, "short", "x") for n in range(1, 501)
    ]
    docs = table(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    mixed_df = apply_schedule(
        docs, schedule_sources(docs, {"long": 1, "short": 1}, 100, F.length("text"))
    )
    runs = itertools.groupby(row.source for row in mixed_df.collect())
    assert [(source, len(list(run))) for source, run in runs] == [
        ("long", 2),
        ("short", 100),
    ] * 5


def test_capped_weights_downsample_only_the_dominant_source(spark):
    docs = make_corpus(spark, hot=400, a=40, b=20, c=20, tiny=1)
    mixed_df = apply_schedule(docs, schedule_sources(docs, capped_weights(docs, 4), 4))
    source_counts = Counter(row.source for row in mixed_df.collect())
    assert source_counts == {"hot": 196, "a": 40, "b": 20, "c": 20, "tiny": 1}


def test_handles_edge_case_rows_and_empty_inputs(spark):
    rows = [(1, None, None), (2, "a", ""), (2, "a", ""), (None, "a", "long " * 200_000)]
    docs = with_clashing_columns(table(spark, rows, SOURCE_DOCUMENT_SCHEMA))
    mixed_df = apply_schedule(docs, schedule_sources(docs, capped_weights(docs, 1), 1))
    assert collect_records(mixed_df) == collect_records(docs)
    empty_df = docs.limit(0)
    assert (
        apply_schedule(
            empty_df, schedule_sources(empty_df, capped_weights(empty_df, 1), 1)
        ).count()
        == 0
    )
    assert apply_schedule(docs, schedule_sources(docs, {"a": 0}, 1)).count() == 0
    with pytest.raises(ValueError, match="negative"):
        schedule_sources(docs, {"a": -1}, 1)
