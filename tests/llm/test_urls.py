import itertools
import math
import random

import pytest

from adtally.llm.queries import URL_RULES
from adtally.llm.urls import classify_urls, segment
from tests.llm.corpus import (
    make_documents,
    collect_records,
    table,
    with_clashing_columns,
)

# All URLs in this module are fictitious.
PAGE_SCHEMA = "page_id long, url string"
CORPUS = [
    "best bonus lucky garden tools city news roads cross crossroads daily the of " * 5,
    None,
]


def make_pages(spark, urls):
    return table(spark, list(enumerate(urls)), PAGE_SCHEMA)


def test_viterbi_finds_maximum_likelihood_segmentation():
    rng = random.Random(0)
    words = ("".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(25))
    word_counts = {word: rng.randint(1, 100) for word in words}

    def compute_likelihood(segmentation: list[str]) -> float:
        return math.prod(
            word_counts.get(word, 10.0 ** -len(word)) / 5001 for word in segmentation
        )

    for _ in range(60):
        name = "".join(rng.choices("abcd", k=rng.randint(1, 9)))
        separator_choices = itertools.product(("", " "), repeat=len(name))
        segmentations = (
            "".join(map("".join, zip(name, separators))).split()
            for separators in separator_choices
        )
        actual = segment(name, word_counts, 5000)
        assert "".join(actual) == name
        assert math.isclose(
            compute_likelihood(actual), max(map(compute_likelihood, segmentations))
        )


def test_seed_terms_match_only_whole_words(spark, as_if_large):
    hosts = [
        "bestcasinobonus",
        "luckypoker24",
        "crossroads",
        "gardentools",
        "dailycitynews",
    ]
    urls = [f"https://www.{host}.test/citynews/{n}" for host in hosts for n in range(5)]
    actual = collect_records(
        classify_urls(make_pages(spark, urls), make_documents(spark, CORPUS)), "page_id"
    )[::5]
    assert actual[0]["host_words"] == ["www", "best", "casino", "bonus", "test"]
    assert actual[0]["path_words"] == ["city", "news"]
    assert [row["verdict"] for row in actual] == [
        "block",
        "block",
        "allow",
        "allow",
        "allow",
    ]


def test_block_probability_matches_naive_bayes(spark):
    labelled_urls = [
        ("x://luckybonus", True),
        ("x://citynews", False),
        ("x://luckygarden/news", False),
    ]
    examples = table(
        spark, [*labelled_urls, ("x://tools", None)], "url string, blocked boolean"
    )
    unseen_pages = make_pages(spark, ["x://bonusluckybonus/tools"])
    (row,) = collect_records(
        classify_urls(unseen_pages, make_documents(spark, CORPUS), examples=examples),
        "page_id",
    )
    bonus_ratio = (0.45 + 0.1 / 7) / (0.1 / 7)
    lucky_ratio = (0.45 + 0.2 / 7) / (0.18 + 0.2 / 7)
    odds = 2 / 3 * bonus_ratio**2 * lucky_ratio
    assert (row["block_probability"], row["verdict"]) == (
        pytest.approx(odds / (1 + odds)),
        "block",
    )


def test_applies_rules_and_handles_edge_case_rows(spark):
    long_path = "/" + "gardentools" * 30_000
    cases = {
        "HTTP://M.Example.NET/en/A?/de/#y": (
            "m.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
        "a://É.Planet/b://c\nd": ("É.planet", "/b://c\nd", None, "allow"),
        f"http://net:80{long_path}": ("net:80", long_path, None, "allow"),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), (None, None), (None, None)]
    pages = with_clashing_columns(table(spark, rows, PAGE_SCHEMA)).selectExpr(
        "*", "'old' AS host"
    )
    actual = collect_records(
        classify_urls(pages, make_documents(spark, CORPUS), URL_RULES), "page_id"
    )
    verdicts = [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in actual
    ]
    assert verdicts == [cases[url] for _, url in rows]


def test_handles_empty_inputs(spark):
    assert (
        classify_urls(
            make_pages(spark, []), make_documents(spark, []), seed_terms=()
        ).count()
        == 0
    )
