"""Language identification with support for code-switching within a text.

Each word's script restricts its candidate languages, and a character n-gram model scores the word
for each candidate. Viterbi decoding then finds the best language sequence over all words in the
text, applying a penalty for every language switch.
"""

from __future__ import annotations

import functools
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import pack_columns, unpack_columns
from adtally.llm.words import (
    counts_to_offsets,
    counts_to_group_ids,
    apply_text_udf,
    iter_chunk_slices,
    concat_ranges,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Inclusive code point ranges of each script's Unicode blocks. Unlisted scripts share one ID.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x137F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)),
}
_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_MARK = _OTHER_SCRIPT + 1
# Minimum fraction of a language's words in a script for it to be a candidate for that script.
_MIN_SCRIPT_SHARE = 0.01

_MAX_NGRAM_ORDER = 4
_NGRAM_HASH_BITS = 17
_NGRAM_BUCKETS = 2**_NGRAM_HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Per-word penalties in nats: the n-gram penalty cap for candidates, and the non-candidate penalty.
_MOST_EVIDENCE, _RULED_OUT = 8.0, 1000.0
_LATTICE_BYTES = 16 * 2**20
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start int, end int, lang string>>"


class ScriptLookup:
    """Lookup table from code point to script ID (0 for non-letters), built lazily in each task."""

    def __getstate__(self) -> dict:
        return {}

    @functools.cached_property
    def scripts(self) -> np.ndarray:
        table = np.full(0x110000, _OTHER_SCRIPT, np.uint8)
        for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=1):
            for first, last in blocks:
                table[first : last + 1] = script_id
        table[~np.char.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))] = 0
        table[
            [
                code
                for code in range(0x2000)
                if unicodedata.category(chr(code))[0] == "M"
            ]
        ] = _MARK
        return table


class ScriptWords:
    """Texts tokenized into lowercase runs of same-script letters, including combining marks."""

    def __init__(self, texts: pa.Array, script_lookup: ScriptLookup) -> None:
        lowercased = pc.utf8_lower(texts.fill_null(""))
        text_starts = counts_to_offsets(pc.utf8_length(lowercased).to_numpy() + 1)
        joined = "\n".join([*lowercased.to_numpy(zero_copy_only=False), ""])
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        scripts = script_lookup.scripts.take(codes)
        marks = np.flatnonzero(scripts == _MARK)
        mark_run_starts = np.maximum.accumulate(
            np.where(np.diff(marks, prepend=-2) > 1, marks, 0)
        )
        scripts[marks] = scripts[mark_run_starts - 1]

        run_offsets = np.append(
            np.flatnonzero(np.diff(scripts, prepend=np.uint8(0))), len(codes)
        )
        word_runs = np.flatnonzero(scripts[run_offsets[:-1]])
        buffers = [
            None,
            pa.py_buffer(run_offsets * codes.itemsize),
            pa.py_buffer(codes),
        ]
        runs = pa.Array.from_buffers(pa.large_binary(), len(run_offsets) - 1, buffers)
        encoded = runs.take(word_runs).dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self._vocabulary = encoded.dictionary
        self.scripts = scripts[run_offsets[word_runs]]
        self.offsets = np.searchsorted(run_offsets[word_runs], text_starts)
        self.owners = counts_to_group_ids(np.diff(self.offsets))
        self.starts = run_offsets[word_runs] - text_starts[self.owners]
        self.ends = run_offsets[word_runs + 1] - text_starts[self.owners]

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return vocabulary n-gram hashes by (order, position), and each word's position count.

        Words are padded with a space on each side. N-grams that extend past the padding map to 0.
        """
        lengths = pc.binary_length(self._vocabulary).to_numpy() // 4
        offsets = counts_to_offsets(lengths)
        codes = np.frombuffer(
            self._vocabulary.buffers()[2] or b"", np.uint32, offsets[-1]
        )
        padded = np.append(
            np.insert(codes, offsets[:-1], 32), np.full(_MAX_NGRAM_ORDER, 32, np.uint32)
        )
        remaining = np.repeat(lengths + 2, lengths + 1) - concat_ranges(0, lengths + 1)
        hashes = np.zeros(len(remaining), np.uint32)
        ngrams = []
        for shift in range(_MAX_NGRAM_ORDER):
            hashes = (
                hashes ^ (hashes >> 15) ^ padded[shift : shift + len(remaining)]
            ) * _HASH_MULTIPLIER
            ngrams.append(
                np.where(remaining > shift, hashes >> (32 - _NGRAM_HASH_BITS), 0)
            )
        return np.array(ngrams, np.intp), lengths + 1

    def counts(self) -> np.ndarray:
        """Return the n-gram counts concatenated with the word counts per script."""
        ngrams, position_counts = self.grams()
        frequencies = np.tile(
            np.repeat(np.bincount(self.ids), position_counts), _MAX_NGRAM_ORDER
        )
        script_counts = np.bincount(self.scripts, minlength=_MARK)
        ngram_counts = np.bincount(ngrams.ravel(), frequencies, _NGRAM_BUCKETS).astype(
            np.int64
        )
        return np.concatenate([ngram_counts, script_counts])


@dataclass(frozen=True)
class LanguageModel:
    """Log priors, n-gram log frequencies and a script mask for each language."""

    languages: tuple[str, ...]
    priors: np.ndarray
    gram_scores: np.ndarray
    writes: np.ndarray
    alphabet: ScriptLookup = ScriptLookup()

    @classmethod
    def from_counts(
        cls, languages: tuple[str, ...], counts: np.ndarray
    ) -> LanguageModel:
        ngram_counts = counts[:, :_NGRAM_BUCKETS]
        script_counts = counts[:, _NGRAM_BUCKETS:]
        frequencies = ngram_counts / np.maximum(
            ngram_counts[:, 1:].sum(axis=1, keepdims=True), 1
        )
        scores = (
            np.log(frequencies + 0.01 * frequencies.mean(axis=0) + 1e-9)
            / _MAX_NGRAM_ORDER
        )
        scores[:, 0] = 0
        n_words = script_counts.sum(axis=1) + 1
        script_mask = script_counts >= _MIN_SCRIPT_SHARE * n_words[:, None]
        return cls(
            languages,
            np.log(n_words / n_words.sum()),
            scores.astype(np.float32),
            script_mask,
        )

    def word_scores(self, words: ScriptWords) -> np.ndarray:
        """Return scores by (language, word). All languages tie on words in an unknown script."""
        ngrams, position_counts = words.grams()
        starts = counts_to_offsets(position_counts)[:-1]
        scripts = np.zeros(len(starts), np.intp)
        scripts[words.ids] = words.scripts
        raw_scores = np.array(
            [
                np.add.reduceat(table.take(ngrams).sum(axis=0), starts)
                for table in self.gram_scores
            ]
        )
        is_candidate = self.writes[:, scripts]
        best = raw_scores.max(axis=0, where=is_candidate, initial=-np.inf)
        scores = np.where(
            is_candidate, np.maximum(raw_scores - best, -_MOST_EVIDENCE), -_RULED_OUT
        )
        return (scores * is_candidate.any(axis=0)).take(words.ids, axis=1)

    def identify(self, texts: pa.Array, switch_penalty: float) -> pa.Array:
        words = ScriptWords(texts, self.alphabet)
        scores = self.word_scores(words)
        is_first_word = np.diff(words.owners, prepend=-1) != 0
        scores[:, is_first_word] += self.priors[:, None]
        labels = viterbi_decode(scores, words.offsets, switch_penalty)

        letter_counts = np.zeros((len(texts), len(self.languages)), np.int64)
        np.add.at(letter_counts, (words.owners, labels), words.ends - words.starts)
        predictions = letter_counts.argmax(axis=1)
        is_match = labels == predictions[words.owners]
        totals = np.array(
            [np.bincount(words.owners, row * is_match, len(texts)) for row in scores]
        )
        normalizer = np.logaddexp.reduce(totals, dtype=float)
        confidence = np.exp(totals[predictions, np.arange(len(texts))] - normalizer)
        coverage = letter_counts.max(axis=1) / np.maximum(letter_counts.sum(axis=1), 1)

        lang_names = pa.array(self.languages)
        first = np.flatnonzero(is_first_word | (np.diff(labels, prepend=-1) != 0))
        last = first + np.diff(first, append=len(labels)) - 1
        bounds = [
            pa.array(bound, pa.int32())
            for bound in (words.starts[first], words.ends[last])
        ]
        spans = pa.StructArray.from_arrays(
            [*bounds, lang_names.take(labels[first])], ["start", "end", "lang"]
        )
        fields = [
            pc.if_else(coverage > 0, lang_names.take(predictions), UNDETERMINED),
            pa.array(np.minimum(coverage * confidence, 1.0)),
            pa.ListArray.from_arrays(np.searchsorted(first, words.offsets), spans),
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "spans"])


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return each word's Viterbi label, given (label, word) scores and per-text word offsets.

    Decoding is vectorized across texts, sorted longest first: step ``t`` processes word ``t`` of
    every text that is long enough.
    """
    lengths = np.diff(offsets)
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    steps = counts_to_offsets(n_active).tolist()
    order = offsets[
        np.argsort(-lengths)[concat_ranges(0, n_active)]
    ] + counts_to_group_ids(n_active)
    lattice = scores.take(order, axis=1)
    prev_column = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, end in zip(steps, steps[1:]):
        column = lattice[:, start:end]
        column += np.maximum(prev_column[:, : end - start], -switch_penalty)
        column -= np.maximum.reduce(column)
        prev_column = column

    path = lattice.argmax(axis=0)
    no_switch = lattice >= -switch_penalty
    indices = np.arange(len(order))
    for prev_start, start, end in zip(steps[-3::-1], steps[-2::-1], steps[::-1]):
        prev_slice = slice(prev_start, prev_start + end - start)
        next_labels = path[start:end]
        np.copyto(
            path[prev_slice],
            next_labels,
            where=no_switch[next_labels, indices[prev_slice]],
        )
    labels = np.empty_like(path)
    labels[order] = path
    return labels


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fit a model on n-gram and script counts from all rows with non-null ``text`` and ``lang``.

    If none of those rows contains a letter, the model labels every text as undetermined.
    """
    labelled = docs.select(F.col("lang").cast("string"), "text").dropna()
    labelled = labelled.withColumn("text", F.make_valid_utf8("text"))
    if docs.select("lang").dropna().distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    partial_counts = labelled.mapInArrow(
        _count_features, "lang string, feature long, n long"
    )
    totals = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = tuple(sorted(totals["lang"].unique().to_pylist())) or (UNDETERMINED,)
    counts = np.zeros((len(languages), _NGRAM_BUCKETS + _MARK))
    lang_idx = pc.index_in(totals["lang"], pa.array(languages)).to_numpy()
    counts[lang_idx, totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return LanguageModel.from_counts(languages, counts)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add single-language ``spans``, ``lang_pred`` and ``score``, computed from the full text only.

    Spans use zero-based, end-exclusive character offsets. ``lang_pred`` is the language with the
    most letters, with ties broken alphabetically. ``score`` is its fraction of the letters
    multiplied by its probability on those words. Null texts and texts without letters get ``und``,
    a score of 0 and no spans. Letters in a script unseen in training take the language of adjacent
    words, falling back to the most common language. Duplicate rows get the same result regardless
    of ID. Other columns pass through, and empty input produces empty output.
    """
    identify = functools.partial(model.identify, switch_penalty=switch_penalty)
    prediction = apply_text_udf(
        identify, _RESULT_SCHEMA, _LATTICE_BYTES // max(len(model.languages), 4)
    )
    return unpack_columns(pack_columns(docs, found=prediction), "found.*")


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    script_lookup = ScriptLookup()
    totals = defaultdict(int)
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in iter_chunk_slices(texts):
                totals[lang.as_py()] += ScriptWords(
                    texts[chunk], script_lookup
                ).counts()
    for lang, counts in totals.items():
        feature_ids = np.flatnonzero(counts)
        lang_names = pa.repeat(lang, len(feature_ids))
        yield pa.record_batch(
            {"lang": lang_names, "feature": feature_ids, "n": counts[feature_ids]}
        )
