import itertools
import random

import numpy as np
import pytest

from adtally.llm.language import viterbi_decode, fit_languages, identify_languages
from adtally.llm.words import counts_to_offsets
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents,
    prose,
    collect_records,
    table,
    with_clashing_columns,
)

LABELLED_SCHEMA = "lang string, text string"
# Syllables for four synthetic languages in three scripts.
SYLLABLES = {
    "aa": "ka lo mi nu pe ra si to",
    "bb": "sch ung ei ber tz ach ka lo",
    "cc": "да не ко ли мо ру",
    "dd": "का ले मि नु पो री",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    languages = [*SYLLABLES, "aa"] * 20
    rows = [(lang, prose(rng, 100, SYLLABLES[lang])) for lang in languages]
    rows += [(None, "unlabelled"), ("ee", None), ("ff", "123"), rows[0]]
    return fit_languages(with_clashing_columns(table(spark, rows, LABELLED_SCHEMA)))


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = counts_to_offsets(np.array([0, *rng.integers(0, 7, 60), 0]))
    scores = -rng.exponential(2, (3, offsets[-1]))
    labels = viterbi_decode(scores, offsets, 1.5)
    for start, end in itertools.pairwise(offsets):
        paths = np.array(list(itertools.product(range(3), repeat=end - start)), int)
        path_scores = scores[paths, np.arange(start, end)].sum(1) - 1.5 * (
            np.diff(paths) != 0
        ).sum(1)
        assert labels[start:end].tolist() == paths[path_scores.argmax()].tolist()


def test_identifies_language_of_unseen_short_texts(spark, model):
    rng = random.Random(1)
    languages = list(SYLLABLES) * 30
    docs = make_documents(spark, [prose(rng, 6, SYLLABLES[lang]) for lang in languages])
    assert model.languages == tuple(SYLLABLES)
    assert [
        row["lang_pred"] for row in collect_records(identify_languages(docs, model))
    ] == languages


def test_spans_split_on_language_switches_but_not_single_loanwords(spark, model):
    segments = {
        "aa": "Minu pera sito tomi schung rasi nupe misi tora pemi nuto",
        "cc": "дане",
        "bb": "schungei bertz achung eiber tzach",
    }
    text = "🙂 " + ", 42 ".join(segments.values()) + "!"
    (row,) = collect_records(identify_languages(make_documents(spark, [text]), model))
    assert [(s["lang"], text[s["start"] : s["end"]]) for s in row["spans"]] == list(
        segments.items()
    )
    assert row["lang_pred"] == "aa" and row["score"] == pytest.approx(
        46 / (46 + 4 + 29)
    )


def test_handles_edge_case_rows_and_empty_inputs(spark, model):
    rng = random.Random(2)
    long_text = prose(rng, 20_000) + " " + prose(rng, 60_000, SYLLABLES["bb"])
    rows = [
        *enumerate(BLANK_TEXTS),
        (3, "12 ?! \u0301"),
        (4, long_text),
        *[(None, "日本語")] * 2,
    ]
    docs = with_clashing_columns(table(spark, rows)).selectExpr("*", "'old' AS spans")
    actual = collect_records(identify_languages(docs, model))
    assert [(r["lang_pred"], r["score"], r["spans"]) for r in actual[:4]] == [
        ("und", 0, [])
    ] * 4
    assert [row["lang_pred"] for row in actual[4:]] == ["bb", "aa", "aa"]
    assert actual[-1]["score"] < 0.5
    assert identify_languages(docs.limit(0), model).count() == 0
    untrained_model = fit_languages(table(spark, [], LABELLED_SCHEMA))
    assert {
        row["lang_pred"]
        for row in collect_records(identify_languages(docs, untrained_model))
    } == {"und"}


def test_invalid_utf8_bytes_are_not_treated_as_letters(spark):
    # The text deliberately contains invalid UTF-8.
    docs = spark.sql(
        "SELECT 'aa' AS lang, concat('kalo', string(X'FFC3'), 'mi') AS text"
    )
    assert (
        identify_languages(docs, fit_languages(docs)).select("lang_pred").first()[0]
        == "aa"
    )
