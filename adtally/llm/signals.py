"""Inputs to the quality classifier: heuristic labelling functions and hashed text features."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adtally.llm.training import SparseFeatures
from adtally.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    counts_to_group_ids,
    ngram_hashes,
    scrambled,
    flag_duplicates,
)

GOOD, JUNK, ABSTAIN = 1, -1, 0
FEATURE_BITS = 16
# ASCII symbols that are rare in prose.
_SYMBOLS = "!#$%&*+<=>@[\\]^_`{|}~"
_SHORT_WORD_BYTES = 3
_REPEAT_WINDOW_WORDS = 8
# Added to the word count when normalising features, so very short texts score close to the bias.
_SMOOTHING_WORDS = 4


class QualitySignals:
    """Per-word signals that distinguish prose from junk, computed for a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        words = TokenizedTexts.of(texts)
        self.counts = words.counts
        self.owners = counts_to_group_ids(words.counts)
        self.hashes = words.hashes()

        lengths = pc.binary_length(words.vocabulary).to_numpy()
        offsets = counts_to_offsets(lengths)
        vocab_bytes = np.frombuffer(words.vocabulary.buffers()[2] or b"", np.uint8)[
            : offsets[-1]
        ]

        def count_chars(characters: str) -> np.ndarray:
            return np.diff(
                counts_to_offsets(_character_mask(vocab_bytes, characters))[offsets]
            )

        symbols, digits, capitals = map(
            count_chars, (_SYMBOLS, string.digits, string.ascii_uppercase)
        )
        letters = lengths - digits - count_chars(string.punctuation)
        last_bytes = vocab_bytes[offsets[1:] - 1]
        shape = np.where(
            _character_mask(last_bytes, string.punctuation), last_bytes, 0
        ).astype(np.int64)
        for char_counts, max_count in (
            (symbols, 3),
            (capitals, 2),
            (digits, 1),
            (letters, 1),
        ):
            shape = shape * (max_count + 1) + np.minimum(char_counts, max_count)

        self.shape = shape[words.ids]
        self.length = lengths[words.ids]
        self.symbols, self.short = symbols[words.ids], self.length <= _SHORT_WORD_BYTES
        self.odd = ((letters == 0) | (symbols + digits > 0))[words.ids]
        self.shouted = ((capitals > 1) & (count_chars(string.ascii_lowercase) == 0))[
            words.ids
        ]

    def share(self, values: np.ndarray) -> np.ndarray:
        """Average per-word values over each text."""
        return np.bincount(self.owners, values, len(self.counts)) / np.maximum(
            self.counts, 1
        )

    def echo(self) -> np.ndarray:
        """Return each word's distance to its previous occurrence in the lookback window, or 0."""
        keys = self.hashes ^ scrambled(self.owners)
        distance = np.zeros(len(keys), np.int8)
        for lag in range(_REPEAT_WINDOW_WORDS, 0, -1):
            distance[lag:][keys[lag:] == keys[:-lag]] = lag
        return distance

    def repeated_phrase(self) -> np.ndarray:
        """Flag words that start a trigram seen earlier in the same text."""
        trigram_hashes = ngram_hashes(np.append(self.hashes, np.zeros(2, np.uint64)), 3)
        within_text = self.owners == np.append(self.owners, [-1, -1])[2:]
        return within_text & flag_duplicates(trigram_hashes, self.owners)

    def top_word_share(self) -> np.ndarray:
        """Return the fraction of each text's words that are repeats of its most frequent word."""
        group_ids = (
            pa.array(self.hashes ^ scrambled(self.owners)).dictionary_encode().indices
        )
        max_repeats = np.zeros(len(self.counts), np.int64)
        np.maximum.at(max_repeats, self.owners, np.bincount(group_ids)[group_ids] - 1)
        return max_repeats / np.maximum(self.counts, 1)

    def symbol_share(self) -> np.ndarray:
        return self.share(self.symbols) / np.maximum(self.share(self.length), 1)


@dataclass(frozen=True)
class Labeller:
    """Labelling function that votes good on a low metric and junk on a high one, given enough words."""

    name: str
    measure: Callable[[QualitySignals], np.ndarray]
    good_up_to: float
    junk_from: float
    junk_words: int = 6

    def votes(self, signals: QualitySignals) -> np.ndarray:
        metric = self.measure(signals)
        is_good = (metric <= self.good_up_to) & (signals.counts > 0)
        is_junk = (metric >= self.junk_from) & (signals.counts >= self.junk_words)
        return np.select([is_good, is_junk], [GOOD, JUNK], ABSTAIN).astype(np.int8)


# Each kind of junk should trigger several labellers, as their accuracy is estimated from agreement.
LABELLERS = (
    Labeller("symbols", QualitySignals.symbol_share, 0.03, 0.07),
    Labeller("odd_words", lambda s: s.share(s.odd), 0.2, 0.4),
    Labeller("shouting", lambda s: s.share(s.shouted), 0.2, 0.5),
    Labeller("top_word", QualitySignals.top_word_share, 0.15, 0.3, junk_words=12),
    Labeller("stutter", lambda s: s.share(s.echo() == 1), 0.1, 0.3),
    Labeller("echo", lambda s: s.share(s.echo() > 0), 0.25, 0.4),
    Labeller("repeated_phrases", lambda s: s.share(s.repeated_phrase()), 0.2, 0.5),
    Labeller(
        "no_short_words", lambda s: s.share(s.odd | ~s.short), 0.9, 0.97, junk_words=30
    ),
)


def hashed_features(texts: pa.Array) -> SparseFeatures:
    """Return frequencies of word shapes, shape bigrams, short words and repeats. Column 0 is the bias."""
    signals = QualitySignals(texts)
    is_first_word = np.diff(signals.owners, prepend=-1) != 0
    previous_shape = np.where(is_first_word, -1, np.roll(signals.shape, 1))
    capped_length = np.minimum(signals.length, 20).astype(np.uint64)
    feature_groups = (
        signals.shape,
        signals.shape + (previous_shape << 16),
        np.where(signals.short, signals.hashes, capped_length),
        signals.echo(),
        signals.repeated_phrase(),
    )
    salts = scrambled(np.arange(len(feature_groups)))
    salted_values = np.concatenate(
        [group.astype(np.uint64) ^ salt for group, salt in zip(feature_groups, salts)]
    )
    columns = np.maximum(scrambled(salted_values) >> (64 - FEATURE_BITS), 1).astype(
        np.int64
    )
    frequency = (1 / (signals.counts + _SMOOTHING_WORDS))[signals.owners]
    text_indices = np.arange(len(texts))
    return SparseFeatures(
        np.concatenate([text_indices, *[signals.owners] * len(feature_groups)]),
        np.concatenate([np.zeros_like(text_indices), columns]),
        np.concatenate([np.ones(len(texts)), *[frequency] * len(feature_groups)]),
        (len(texts), 2**FEATURE_BITS),
    )


def _character_mask(byte_values: np.ndarray, characters: str) -> np.ndarray:
    lookup_table = bytes(byte in characters.encode() for byte in range(256))
    return np.frombuffer(byte_values.tobytes().translate(lookup_table), bool)
