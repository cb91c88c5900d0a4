"""Classify pages as allowed or blocked based on their URLs.

Host names often concatenate words, as in ``bestcasinobonus``. Viterbi segmentation splits each
letter run into its most likely words under a unigram model of the corpus, and multinomial naive
Bayes scores the host and path words. Manual rules override the score.

Word counts and classifier weights are kept in DataFrames, so neither has to fit in memory.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import ascii_lower, pack_columns, stored, unpack_columns
from adtally.operators.frames import union_with_label, union_all

ALLOW, BLOCK = "allow", "block"
# Words in host names that mark unwanted sites: adult, gambling, pills, piracy, ads and spam.
SEED_TERMS = (
    *("adult", "escort", "porn", "xxx"),
    *("bets", "betting", "casino", "gambling", "jackpot", "poker", "slots"),
    *("pills", "viagra"),
    *("keygen", "warez"),
    *("ads", "adserver", "spam"),
)
MAX_WORD_LETTERS = 24
# An out-of-vocabulary word costs as much as the rarest known word, plus this penalty per letter.
_UNKNOWN_LETTER_COST = math.log(10)
# Interpolation weight for smoothing each class's word frequencies with the pooled frequencies.
_SMOOTHING = 0.1
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Letter runs longer than the maximum DNS label length are segmented in chunks of that length.
_LETTERS_PATTERN = r"\p{L}{1,63}"
_URL_PARTS = ("host", "path")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, on paths starting with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def split_url(url_col: str) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``. Both are empty without ``://``."""
    host, path = (
        F.nvl(F.regexp_extract(url_col, _URL_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    return {"host": ascii_lower(host), "path": path}


def extract_visible_text(html: Column) -> Column:
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?(</\1>|$)|<[^<>]*>", " ")


def classify_urls(
    pages: DataFrame,
    corpus: DataFrame,
    rules: Sequence[Rule] = (),
    examples: DataFrame | None = None,
    seed_terms: Sequence[str] = SEED_TERMS,
) -> DataFrame:
    """Classify each page as allowed or blocked based on its ``url``.

    Word frequencies come from the ``text`` column of ``corpus``, hyphenated host names and
    ``seed_terms``. The classifier is trained on ``examples``, with columns ``url`` and ``blocked``.
    If omitted, it is trained on the pages themselves, labeling those with a seed term in their
    host as blocked, and so learns the words that co-occur with seed terms.

    Adds ``host``, ``path``, ``host_words``, ``path_words``, the classifier's ``block_probability``,
    the matching ``rule`` and the ``verdict``. The longest matching rule takes precedence, with ties
    going to the first listed. If no rule matches, a page is blocked if its probability exceeds 0.5.

    A null URL, or one without ``://``, has no words and gets the class prior as its probability.
    URLs with the same host and path share a verdict and are deduplicated for training. If only one
    class has examples, words do not affect the score. URLs are not truncated, other columns pass
    through, and empty input produces empty output.
    """
    page_urls = _parse_urls(pages, F.lit(None))
    all_urls = (
        page_urls
        if examples is None
        else page_urls.union(_parse_urls(examples, F.col("blocked")))
    )
    distinct_urls = all_urls.groupBy(*_URL_PARTS).agg(F.max("blocked").alias("blocked"))
    urls = stored(distinct_urls.withColumn("address", F.monotonically_increasing_id()))
    tokenized = _with_words(urls, _word_counts(corpus, urls, seed_terms))
    if examples is None:
        tokenized = tokenized.withColumn(
            "blocked", F.arrays_overlap("host_words", _string_array(seed_terms))
        )
    scored = stored(_score_with_naive_bayes(stored(tokenized)))

    matched_rule = F.lit(None).cast("struct<name string, verdict string>")
    for rule in reversed(sorted(rules, key=lambda rule: -len(rule.name))):
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        matched_rule = F.when(
            rule.fits(F.col("host"), F.col("path")), rule_struct
        ).otherwise(matched_rule)
    predicted_verdict = F.when(F.col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return unpack_columns(
        pack_columns(pages, **split_url("url")).join(scored, list(_URL_PARTS)),
        *scored.columns,
        matched_rule["name"].alias("rule"),
        F.coalesce(matched_rule["verdict"], predicted_verdict).alias("verdict"),
    )


def segment(name: str, counts: Mapping[str, int], total_count: int) -> list[str]:
    """Split a name into its most likely words, given unigram counts out of ``total_count``."""
    singleton_cost = math.log(total_count + 1)

    def word_cost(word: str) -> float:
        count = counts.get(word)
        return (
            singleton_cost - math.log(count)
            if count
            else singleton_cost + _UNKNOWN_LETTER_COST * len(word)
        )

    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        starts = range(max(end - MAX_WORD_LETTERS, 0), end)
        best.append(
            min(
                (best[start][0] + word_cost(name[start:end]), start) for start in starts
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct ``name`` into ``words``, using a table of ``word`` and ``count``."""
    total_count = word_counts.agg(F.sum("count")).first()[0] or 0

    def segment_batch(name_batch: pa.Array, candidate_batch: pa.Array) -> pa.Array:
        count_maps = (
            {entry["word"]: entry["count"] for entry in entries}
            for entries in candidate_batch.to_pylist()
        )
        splits = [
            segment(name, counts, total_count)
            for name, counts in zip(name_batch.to_pylist(), count_maps)
        ]
        return pa.array(splits, pa.list_(pa.string()))

    max_length = F.least(F.length("name") - F.col("start") + 1, F.lit(MAX_WORD_LETTERS))
    known_words = F.collect_set(F.when(F.col("count") > 0, F.struct("word", "count")))
    return (
        names.select(
            "name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start")
        )
        .withColumn("letters", F.explode(F.sequence(F.lit(1), max_length)))
        .select("name", F.substr("name", "start", "letters").alias("word"))
        .join(word_counts, "word", "left")
        .groupBy("name")
        .agg(known_words.alias("known"))
        .select(
            "name",
            F.arrow_udf(segment_batch, "array<string>")("name", "known").alias("words"),
        )
    )


def _parse_urls(df: DataFrame, blocked: Column) -> DataFrame:
    parts = (column.alias(name) for name, column in split_url("url").items())
    return df.select(*parts, blocked.cast("boolean").alias("blocked"))


def _string_array(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _extract_letter_runs(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_LETTERS_PATTERN), 0)


def _word_counts(
    corpus: DataFrame, urls: DataFrame, seed_terms: Sequence[str]
) -> DataFrame:
    host_labels = urls.select(F.explode(F.split("host", r"\.")).alias("text"))
    hyphenated = host_labels.filter(F.col("text").contains("-")).distinct()
    seeds = corpus.sparkSession.range(1).select(
        F.explode(_string_array(seed_terms)).alias("text")
    )
    texts = union_all([corpus.select("text"), hyphenated, seeds])
    words = texts.select(F.explode(_extract_letter_runs("text")).alias("word"))
    return stored(words.groupBy("word").count())


def _with_words(urls: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Add ``host_words`` and ``path_words``, segmenting each distinct letter run only once."""
    letter_runs = F.concat(*map(_extract_letter_runs, _URL_PARTS))
    names = urls.select("address", F.posexplode(letter_runs).alias("place", "name"))
    splits = stored(segment_names(names.select("name").distinct(), word_counts))
    sorted_runs = F.sort_array(F.collect_list(F.struct("place", "words"))).alias("runs")
    segmented_runs = names.join(splits, "name").groupBy("address").agg(sorted_runs)
    num_host_runs = F.size(_extract_letter_runs("host"))
    words = F.coalesce("runs.words", F.array())
    return (
        urls.join(segmented_runs, "address", "left")
        .withColumn("host_words", F.flatten(F.slice(words, 1, num_host_runs)))
        .withColumn(
            "path_words", F.flatten(F.slice(words, num_host_runs + 1, F.size(words)))
        )
        .drop("runs")
    )


def _score_with_naive_bayes(urls: DataFrame) -> DataFrame:
    """Train on the labeled URLs and replace ``blocked`` with ``block_probability`` in all rows."""
    tokens_by_part = {
        part: urls.select(
            "address", "blocked", F.explode(f"{part}_words").alias("word")
        )
        for part in _URL_PARTS
    }
    tokens = union_with_label("part", tokens_by_part)
    class_aggs = [
        F.count_if("blocked").alias(BLOCK),
        F.count_if(~F.col("blocked")).alias(ALLOW),
    ]
    token_counts = stored(
        tokens.dropna(subset="blocked").groupBy("part", "word").agg(*class_aggs)
    )
    token_totals = token_counts.agg(
        *(F.zeroifnull(F.sum(label)).alias(label) for label in (BLOCK, ALLOW))
    ).first()
    class_counts = urls.agg(*class_aggs).first()
    prior_log_odds = math.log((class_counts[BLOCK] + 1) / (class_counts[ALLOW] + 1))

    def log_likelihood(label: str) -> Column:
        pooled_freq = F.try_divide(
            F.col(BLOCK) + F.col(ALLOW), F.lit(sum(token_totals))
        )
        class_freq = F.try_divide(F.col(label), F.lit(token_totals[label]))
        return F.log((1 - _SMOOTHING) * class_freq + _SMOOTHING * pooled_freq)

    log_likelihood_ratio = log_likelihood(BLOCK) - log_likelihood(ALLOW)
    tokens_with_counts = tokens.join(token_counts, ["part", "word"])
    evidence = tokens_with_counts.groupBy("address").agg(
        F.sum(log_likelihood_ratio).alias("evidence")
    )
    probability = 1 / (1 + F.exp(-prior_log_odds - F.zeroifnull("evidence")))
    return urls.join(evidence, "address", "left").select(
        *_URL_PARTS, "host_words", "path_words", probability.alias("block_probability")
    )
