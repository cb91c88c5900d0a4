"""The words of many texts at once, as NumPy arrays. This runs inside tasks."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Text worked on at once. The working arrays take some tens of times as much.
CHUNK_BYTES = 2**20
_ROW_BYTES = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut an array into at least one run of about ``limit`` bytes. No text is cut."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES)
    cuts = np.flatnonzero(np.diff(ends // limit)) + 1
    yield from itertools.starmap(
        slice, itertools.pairwise([0, *cuts.tolist(), len(texts)])
    )
    release_memory()


def release_memory() -> None:
    """Hand freed memory back. A worker outlives its task, and would keep its peak while idle."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str, limit: int = CHUNK_BYTES
) -> Column:
    """The column that ``function`` computes from ``text``, one bounded piece at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[piece]) for piece in iter_chunk_slices(texts, limit)]
        )

    return F.arrow_udf(apply, result_type)(F.make_valid_utf8("text"))


def scrambled(values: np.ndarray) -> np.ndarray:
    """An evenly spread 64-bit hash of each number, by the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + _HASH_MULTIPLIER
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """For runs of these lengths laid end to end, the run that each item belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``range(start, start + count)`` for each start and count, laid end to end."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def shifted_views(values: np.ndarray, size: int) -> list[np.ndarray]:
    """Views of the first, second and further items of every run of ``size`` values."""
    runs = max(len(values) - size + 1, 0)
    return [values[shift : shift + runs] for shift in range(size)]


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` hashes, at the position where the run starts."""
    first, *others = shifted_views(hashes, size)
    combined = first.copy()
    for following in others:
        combined *= _HASH_MULTIPLIER
        combined += following
    return combined


def flag_duplicates(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Whether the same owner has the same hash at an earlier position."""
    return pd.Index(hashes ^ scrambled(owners)).duplicated()


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of text ``t`` are ``vocabulary[ids[offsets[t]:offsets[t + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split at ASCII white space. A null text has no words."""
        lists = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
        tokens = lists.flatten()
        filled = pc.binary_length(tokens).to_numpy() > 0
        encoded = (
            tokens if filled.all() else tokens.filter(filled)
        ).dictionary_encode()
        offsets = counts_to_offsets(filled)[lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """A hash of every word. Unlike ``ids``, these mean the same in all tasks."""
        spellings = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, spellings), np.uint64)[
            self.ids
        ]

    def padded(self, size: int) -> TokenizedTexts:
        """Fill up the texts that have some words, but fewer than ``size``, with empty words."""
        missing = np.where(self.counts > 0, np.maximum(size - self.counts, 0), 0)
        ids = np.insert(
            self.ids, np.repeat(self.offsets[1:], missing), len(self.vocabulary)
        )
        vocabulary = pa.concat_arrays(
            [self.vocabulary, pa.array([""], self.vocabulary.type)]
        )
        return TokenizedTexts(vocabulary, ids, counts_to_offsets(self.counts + missing))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and the first word of every run of ``size`` words within one text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return counts_to_group_ids(counts), concat_ranges(self.offsets[:-1], counts)

    def number_windows(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Number windows from 0, so that two get the same number exactly if their words are equal.

        They are sorted by hash, and by their words as soon as two different ones share a hash.
        """
        hashes = ngram_hashes(scrambled(self.ids), size)[starts]
        order = np.argsort(hashes)
        differs = np.diff(hashes[order]) != 0
        left = starts[order[:-1][~differs]]
        right = starts[order[1:][~differs]]
        columns = shifted_views(self.ids, size)
        if any((column[left] != column[right]).any() for column in columns):
            spelled = np.column_stack([column[starts] for column in columns])
            return np.unique(spelled, axis=0, return_inverse=True)[1]
        numbers = np.empty(len(starts), np.int64)
        numbers[order] = counts_to_offsets(differs)
        return numbers

    def joined(self, starts: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Runs of words as strings, with one space between words."""
        words = self.vocabulary.take(self.ids[concat_ranges(starts, counts)])
        lists = pa.LargeListArray.from_arrays(counts_to_offsets(counts), words)
        return pc.binary_join(lists, pa.scalar(" ", words.type))
