import random

import numpy as np
import pyarrow as pa
import pytest

from adtally.llm import toxicity
from adtally.llm.toxicity import fit_toxicity, score_toxicity
from adtally.llm.training import SampleLimit, sample_by_label
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents,
    prose,
    collect_records,
    table,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# Nonsense words used as placeholders for abusive language.
TOXIC_WORDS = ("blorg", "snarfle", "wug", "zib", "грюк")


def rude(chance: random.Random, words: int) -> str:
    tokens = prose(chance, words).split()
    for _ in range(2 + words // 50):
        tokens.insert(chance.randrange(words), chance.choice(TOXIC_WORDS))
    return " ".join(tokens)


def make_labelled_texts(seed: int, count: int) -> list[str]:
    """Generate synthetic texts, inserting toxic words into every fifth one."""
    rng = random.Random(seed)
    return [(prose if n % 5 else rude)(rng, rng.randint(20, 400)) for n in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    texts = make_labelled_texts(0, 500)
    duplicates = [f"{texts[0]} harmless signature"] * 200
    labels = [(n, int(n % 5 == 0 or n >= 500)) for n in range(700)] + [
        (1, None),
        (None, 1),
    ]
    docs = with_clashing_columns(make_documents(spark, [*texts, *duplicates, None]))
    return fit_toxicity(
        docs, with_clashing_columns(table(spark, labels * 2, LABEL_SCHEMA))
    )


@pytest.mark.parametrize("dictionary_bytes", [2048, 16384])
def test_only_toxic_words_yield_compression_savings_across_dictionary_sizes(
    monkeypatch, dictionary_bytes
):
    monkeypatch.setattr(toxicity, "DICTIONARY_BYTES", dictionary_bytes)
    words = toxicity._tokenize(pa.array(make_labelled_texts(0, 500)))
    dictionaries = toxicity._DictionaryTrainer(
        words, np.arange(500) % 5 == 0
    ).dictionaries(np.ones(500, bool))
    text = prose(random.Random(1), 32 * 200)
    _, savings = dictionaries.savings(pa.array([f"{text} blorg"]))
    assert np.mean(savings[:-1] == 0) > 0.98 and savings[-1] >= 3


def test_classifies_unseen_texts(spark, model):
    actual = collect_records(
        score_toxicity(make_documents(spark, make_labelled_texts(1, 300)), model)
    )
    assert sum(row["predicted"] != (row["doc_id"] % 5 == 0) for row in actual) <= 3
    assert all(0 <= row["score"] <= 1 for row in actual)


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    rng = random.Random(2)
    long_text = prose(rng, 400_000)
    texts = [
        long_text,
        f"{long_text} {rude(rng, 300).upper()}",
        "harmless signature " * 20,
    ]
    actual = collect_records(score_toxicity(make_documents(spark, texts), model))
    assert [row["predicted"] for row in actual] == [0, 1, 0]


def test_handles_edge_case_rows_and_empty_inputs(spark, model):
    rows = [*enumerate(BLANK_TEXTS), (3, "?!"), *[(None, "Zib, wug!")] * 2]
    docs = with_clashing_columns(table(spark, rows)).selectExpr("*", "'old' AS score")
    actual = collect_records(score_toxicity(docs, model))
    assert [row["score"] for row in actual[:4]] == [0.0] * 4
    assert [row["predicted"] for row in actual] == [0, 0, 0, 0, 1, 1]
    assert score_toxicity(docs.limit(0), model).count() == 0
    untrained_model = fit_toxicity(docs.limit(0), table(spark, [], LABEL_SCHEMA))
    assert not any(
        row["predicted"]
        for row in collect_records(score_toxicity(docs, untrained_model))
    )


def test_sampling_respects_row_and_byte_limits_without_truncating_texts(spark):
    docs = make_documents(spark, ["x" * 10] * 50 + ["y" * 100] * 50 + ["z" * 5000])
    examples = docs.selectExpr(
        "doc_id", "int(doc_id >= 50) AS label", "length(text) AS size"
    )
    sample = sample_by_label(
        docs.union(docs), examples, SampleLimit(rows=20, text_bytes=350)
    )
    assert sample["text"].to_pylist() == ["x" * 10] * 20 + ["y" * 100] * 3
