import math
import random
from fractions import Fraction

import pytest

from adtally.llm import decontamination, frames
from adtally.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents,
    apply_random_edits,
    random_words,
    collect_records,
    table,
    with_clashing_columns,
)
from tests.support import get_physical_plan

ITEM_SCHEMA = "item_id long, text string"


def brute_force_matches(
    words: list[str], items: list[list[str]], containment: Fraction
) -> tuple[set, set]:
    """Return the contaminated word positions and the IDs of the matching benchmark items."""
    positions, item_ids = set(), set()
    for item_id, item in enumerate(items):
        for window in (item[i : i + 10] for i in range(max(len(item) - 9, 1))):
            width = min(len(window), 3)
            offsets = range(len(window) - width + 1)
            min_matches = math.ceil(containment * len(offsets))
            for start in range(len(words) - len(window) + 1):
                candidate = words[start : start + len(window)]
                if (
                    sum(
                        candidate[n : n + width] == window[n : n + width]
                        for n in offsets
                    )
                    >= min_matches
                ):
                    positions.update(range(start, start + len(window)))
                    item_ids.add(item_id)
    return positions, item_ids


@pytest.mark.parametrize(
    ("vocabulary", "share", "blocks"), [(300, 1, 2**20), (3, 1, 1), (6, 0.6, 4)]
)
def test_contamination_matches_brute_force(
    spark, as_if_large, monkeypatch, vocabulary, share, blocks
):
    monkeypatch.setattr(decontamination, "FILTER_BLOCKS", blocks)
    rng = random.Random(vocabulary)
    items = [random_words(rng, length, vocabulary) for length in (4, 9, 10, 11, 18, 25)]
    items += [["lone"], ["two", "words"], items[-1][5:20]]
    texts = [items[3]] * 20
    for _ in range(60):
        excerpt = rng.choice(items)[rng.choice((0, 0, 1, 6)) :]
        padding = [random_words(rng, rng.randrange(12), vocabulary) for _ in range(2)]
        texts.append(
            padding[0]
            + apply_random_edits(rng, excerpt, rng.randrange(2), vocabulary)
            + padding[1]
        )
    benchmark = table(spark, list(enumerate(map(" ".join, items))), ITEM_SCHEMA)
    docs = make_documents(spark, [", ".join(words).upper() for words in texts])
    for row, words in zip(
        collect_records(find_contamination(docs, benchmark, containment=share)), texts
    ):
        positions, item_ids = brute_force_matches(words, items, Fraction(str(share)))
        assert [n for s in row["spans"] for n in range(s["start"], s["end"])] == sorted(
            positions
        )
        assert (row["n_words"], row["n_hit"]) == (len(words), len(positions))
        assert (row["item_ids"], row["contaminated"]) == (
            sorted(item_ids),
            bool(positions),
        )


def test_handles_edge_case_rows(spark):
    items = [
        (1, "Café au_lait"),
        (1, "Café au_lait"),
        (None, "no id"),
        (2, None),
        (3, "?!"),
    ]
    benchmark = with_clashing_columns(table(spark, items, ITEM_SCHEMA))
    rows = [
        *enumerate(BLANK_TEXTS),
        (3, "CAFé, au lait."),
        (3, "CAFé, au lait."),
        (4, "CAFÉ au lait"),
        (5, "filler " * 260_000 + "no id " * 20_000),
        (None, "un café au lait"),
    ]
    docs = with_clashing_columns(table(spark, rows))
    actual = collect_records(find_contamination(docs, benchmark))
    assert [(row["n_words"], row["n_hit"], row["item_ids"]) for row in actual] == [
        *[(0, 0, [])] * 3,
        *[(3, 3, [1])] * 2,
        (3, 0, []),
        (300_000, 40_000, []),
        (4, 3, [1]),
    ]
    assert [
        row["doc_id"] for row in collect_records(drop_contaminated(docs, benchmark))
    ] == [0, 1, 2, 4]


def test_handles_empty_inputs_and_uses_no_python_udfs(spark, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return frames.stored(df)

    monkeypatch.setattr(decontamination, "stored", capture_plan_and_materialize)
    docs = make_documents(spark, ["some text"])
    benchmark = table(spark, [(1, "text")], ITEM_SCHEMA)
    assert find_contamination(docs.limit(0), benchmark).count() == 0
    assert (
        not capture_plan_and_materialize(find_contamination(docs, benchmark.limit(0)))
        .first()
        .contaminated
    )
    assert not any(
        keyword in plan for plan in plans for keyword in ("Python", "Arrow", "Pandas")
    )
