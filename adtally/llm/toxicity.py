"""Toxicity classification by compression distance.

One zstandard dictionary is trained on ordinary text and one on toxic text. A window is suspect if
the toxic dictionary reduces its compressed size by at least a calibrated number of bytes. A document
is scored by its densest run of suspect windows, wherever it occurs in the text.

Toxic text consists mostly of ordinary words, whose chance matches would obscure the signal. Three
measures reduce this noise: words are encoded as fixed-width hashes, so only whole words match; the
toxic dictionary is trained without the words that are similarly frequent in ordinary texts; and it
is concatenated with the ordinary dictionary, so common words cost the same in both compressions.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import (
    pack_columns,
    broadcast_if_small,
    select_non_null_texts,
    stored,
    unpack_columns,
)
from adtally.llm.training import (
    SparseFeatures,
    SampleLimit,
    fit_logistic,
    sample_by_label,
    sigmoid,
)
from adtally.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    counts_to_group_ids,
    apply_text_udf,
    concat_ranges,
    ngram_hashes,
    flag_duplicates,
)
from adtally.operators.frames import union_all

WINDOW_WORDS = 16
RUN_WINDOWS = 32
DICTIONARY_BYTES = 16 * 2**10
# Candidate thresholds for calibration, in bytes saved per window.
THRESHOLDS = tuple(range(1, 11))
_FOLDS = 2
_CODE_BYTES = 8
# Makes every window compressible. Otherwise zstandard would store it uncompressed and hide a match.
_COMPRESSIBLE_TAIL = bytes(32)
# The three repeat offsets that end the header of a trained zstandard dictionary.
_END_OF_HEADER = struct.pack("<3I", 1, 4, 8)
# The frequency ratio and log-likelihood ratio (in nats) a word must exceed to be a toxicity marker.
_MARK_RATIO, _MARK_EVIDENCE = 8.0, 6.5


@dataclass(frozen=True)
class CompressionDictionaries:
    ordinary: bytes
    toxic: bytes

    def savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the window count per text and the bytes the toxic dictionary saves per window."""
        words = _tokenize(texts)
        window_counts = -(-words.counts // WINDOW_WORDS)
        text_indices = counts_to_group_ids(window_counts)
        starts = (
            words.offsets[text_indices] + concat_ranges(0, window_counts) * WINDOW_WORDS
        )
        ends = np.minimum(starts + WINDOW_WORDS, words.offsets[text_indices + 1])
        encoded = words.hashes().tobytes()
        byte_ranges = (np.column_stack([starts, ends]) * _CODE_BYTES).tolist()
        windows = [
            encoded[start:end] + _COMPRESSIBLE_TAIL for start, end in byte_ranges
        ]
        baseline_lengths = _compressed_lengths(windows, self.ordinary)
        return window_counts, baseline_lengths - _compressed_lengths(
            windows, self.toxic + self.ordinary
        )

    def evidence(self, texts: pa.Array) -> pa.Array:
        """Return each text's length class and peak suspect-window count per candidate threshold."""
        window_counts, savings = self.savings(texts)
        peaks = np.column_stack(
            [
                _max_suspect_windows(window_counts, savings >= threshold)
                for threshold in THRESHOLDS
            ]
        )
        peak_lists = pa.FixedSizeListArray.from_arrays(
            pa.array(peaks.ravel()), len(THRESHOLDS)
        )
        fields = [
            pa.array(_length_class(window_counts)),
            peak_lists.cast(pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(fields, ["length", "peaks"])


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, the bytes-saved threshold for suspect windows, and logistic weights."""

    dictionaries: CompressionDictionaries
    threshold: int
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        window_counts, savings = self.dictionaries.savings(texts)
        peaks = _max_suspect_windows(window_counts, savings >= self.threshold)
        margins = (
            _build_score_features(peaks, _length_class(window_counts)) @ self.weights
        )
        return pa.array(np.where(window_counts > 0, sigmoid(margins), 0.0))


def fit_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, sample_limit: SampleLimit = SampleLimit()
) -> ToxicityModel:
    """Fit a model on the documents that ``labels_df`` labels, by ``doc_id``, as ``toxic`` 0 or 1.

    The dictionaries are trained on a sample capped by ``sample_limit``. The threshold and score are
    calibrated on all labelled documents, each measured with out-of-fold dictionaries. Rows with a
    null id, text or label are ignored, and a document with conflicting labels counts as toxic. If
    there are no toxic examples, no text scores as toxic.
    """
    label = F.max(F.col("toxic").cast("boolean").cast("int")).alias("label")
    doc_labels_df = broadcast_if_small(labels_df.groupBy("doc_id").agg(label).dropna())
    labelled_df = select_non_null_texts(docs_df).join(doc_labels_df, "doc_id")
    labelled_df = labelled_df.withColumn(
        "fold", F.pmod(F.hash("doc_id"), F.lit(_FOLDS))
    )
    size = F.max(F.octet_length("text")).alias("size")
    examples_df = stored(labelled_df.groupBy("doc_id", "label", "fold").agg(size))

    sample = sample_by_label(docs_df, examples_df, sample_limit)
    words = _tokenize(sample["text"].combine_chunks())
    trainer = _DictionaryTrainer(words, sample["label"].to_numpy() == 1)
    evidence_dfs = []
    for fold in range(_FOLDS):
        out_of_fold_dictionaries = trainer.dictionaries(
            sample["fold"].to_numpy() != fold
        )
        evidence = apply_text_udf(
            out_of_fold_dictionaries.evidence, "length long, peaks array<long>"
        ).alias("evidence")
        evidence_dfs.append(
            labelled_df.filter(F.col("fold") == fold).select("label", evidence)
        )
    final_dictionaries = trainer.dictionaries(np.ones(len(sample), bool))
    return ToxicityModel(final_dictionaries, *_calibrate(union_all(evidence_dfs)))


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, cutoff: float = 0.3
) -> DataFrame:
    """Add ``score``, the toxicity probability, and ``predicted``, which is 1 if ``score >= cutoff``.

    The score depends only on the full text, so duplicate rows score the same and ids may be null.
    Null texts and texts without words score 0. Other columns pass through, and empty input gives
    empty output.
    """
    scored_df = pack_columns(docs_df, score=apply_text_udf(model.scores, "double"))
    return unpack_columns(
        scored_df, "score", (F.col("score") >= cutoff).cast("int").alias("predicted")
    )


class _DictionaryTrainer:
    """Trains compression dictionaries on any subset of a sample of texts."""

    def __init__(self, words: TokenizedTexts, is_toxic: np.ndarray) -> None:
        self._words, self._codes = words, words.hashes()
        self._owners = counts_to_group_ids(words.counts)
        self._toxic = is_toxic[self._owners]
        # Count a word at most once per text and per bigram, so duplicate texts do not inflate counts.
        bigram_hashes = ngram_hashes(np.append(self._codes, np.uint64(0)), 2)
        first_occurrences = np.flatnonzero(~flag_duplicates(bigram_hashes, self._toxic))
        self._counted = np.zeros(len(self._codes), bool)
        self._counted[first_occurrences] = ~flag_duplicates(
            self._codes[first_occurrences], self._owners[first_occurrences]
        )

    def dictionaries(self, text_mask: np.ndarray) -> CompressionDictionaries:
        word_mask = text_mask[self._owners]
        ordinary_mask = word_mask & ~self._toxic
        toxic_mask = word_mask & self._toxic
        is_marker = _flag_toxic_words(
            *(self._frequencies(mask) for mask in (toxic_mask, ordinary_mask))
        )
        marker_mask = toxic_mask & is_marker[self._words.ids]
        return CompressionDictionaries(
            _train_dictionary(self._codes[ordinary_mask]),
            _train_dictionary(self._codes[marker_mask]),
        )

    def _frequencies(self, word_mask: np.ndarray) -> np.ndarray:
        word_ids = self._words.ids[word_mask & self._counted]
        return np.bincount(word_ids, minlength=len(self._words.vocabulary))


def _flag_toxic_words(
    toxic_counts: np.ndarray, ordinary_counts: np.ndarray
) -> np.ndarray:
    """Flag words that are far more frequent in toxic text, using a likelihood-ratio test."""
    toxic_fraction = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + ordinary_counts.sum() + 2
    )
    total_counts = np.maximum(toxic_counts + ordinary_counts, 1)
    log_likelihood_ratio = sum(
        count * np.log(np.maximum(count, 1) / (total_counts * expected_fraction))
        for count, expected_fraction in (
            (toxic_counts, toxic_fraction),
            (ordinary_counts, 1 - toxic_fraction),
        )
    )
    return (
        toxic_counts / toxic_fraction
        > _MARK_RATIO * ordinary_counts / (1 - toxic_fraction)
    ) & (log_likelihood_ratio > _MARK_EVIDENCE)


def _train_dictionary(word_hashes: np.ndarray) -> bytes:
    """Train a raw-content dictionary on encoded text. Text that already fits is returned as is.

    The header is stripped because its entropy tables would shift every window's compressed length.
    """
    encoded = word_hashes.tobytes()
    window_bytes = WINDOW_WORDS * _CODE_BYTES
    if len(encoded) <= DICTIONARY_BYTES:
        return encoded
    windows = [
        encoded[start : start + window_bytes]
        for start in range(0, len(encoded), window_bytes)
    ]
    params = {"k": 4 * _CODE_BYTES, "d": _CODE_BYTES, "split_point": 1.0}
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES, windows, **params
    ).as_bytes()
    return dictionary[dictionary.index(_END_OF_HEADER) + len(_END_OF_HEADER) :]


def _compressed_lengths(windows: list[bytes], dictionary: bytes) -> np.ndarray:
    """Return each window's compressed length in bytes.

    Uses the greedy strategy, the fastest one that tries a match at every position.
    """
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=17,
        hash_log=16,
        chain_log=16,
        search_log=3,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64)


def _calibrate(evidence_df: DataFrame) -> tuple[int, np.ndarray]:
    """Return the threshold with the lowest logistic loss, along with its fitted weights.

    Spark counts documents by threshold, label, length class and peak, so at most 22,000 rows are
    collected to the driver.
    """
    exploded_df = evidence_df.select(
        "label",
        "evidence.length",
        F.posexplode("evidence.peaks").alias("choice", "peak"),
    )
    count_rows = (
        exploded_df.groupBy("choice", "peak", "length", "label").count().collect()
    )
    fits = []
    for threshold_index, threshold in enumerate(THRESHOLDS):
        # One synthetic non-toxic example keeps the fit defined when there are no labels.
        training_rows = [
            (0, 0, 0, 1),
            *(tuple(row[1:]) for row in count_rows if row["choice"] == threshold_index),
        ]
        peaks, length_classes, labels, counts = np.array(sorted(training_rows)).T
        features = SparseFeatures.of(_build_score_features(peaks, length_classes))
        weights, loss = fit_logistic(
            features, labels, counts, penalty=0.1 / counts.sum()
        )
        fits.append((loss, threshold, weights))
    return min(fits)[1:]


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase tokens of Unicode letters, marks and digits."""
    return TokenizedTexts.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+ ?", " ")
    )


def _max_suspect_windows(counts: np.ndarray, is_suspect: np.ndarray) -> np.ndarray:
    """Return each text's maximum suspect count over any ``RUN_WINDOWS`` consecutive windows."""
    text_indices = counts_to_group_ids(counts)
    prefix_sums = counts_to_offsets(is_suspect)
    ends = np.minimum(
        np.arange(len(text_indices)) + RUN_WINDOWS,
        counts_to_offsets(counts)[text_indices + 1],
    )
    peaks = np.zeros(len(counts), np.int64)
    np.maximum.at(peaks, text_indices, prefix_sums[ends] - prefix_sums[:-1])
    return peaks


def _length_class(counts: np.ndarray) -> np.ndarray:
    return np.log2(counts + 1).astype(np.int64)


def _build_score_features(peaks: np.ndarray, length_classes: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(peaks)), np.log1p(peaks), np.log1p(length_classes)]
    )
