"""Task-local steps of the Jaccard similarity join, which partitions shingle sets into segments."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from adtally.llm.buckets import group_doc_id_bounds, factorize_keys
from adtally.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    ngram_hashes,
    scrambled,
    flag_duplicates,
)

SUBSETS_SCHEMA = "id long, band long, slack long, subset long"
DELETIONS_SCHEMA = "subset long, smaller long, sets long"
SKETCH_SCHEMA = "size long, bitmap binary"
CANDIDATE_PAIRS_SCHEMA = "id long, other long, has_more boolean"
LINKS_SCHEMA = "id long, other long, similarity double"
_BITMAP_BYTES = 256
_PAIR_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class PartitionedSets:
    """Shingle sets, each partitioned once per size band in which it could have a match.

    ``text``, ``band``, ``distance`` (the maximum Hamming distance to a match in that band) and
    ``segments`` have one entry per (set, band) pair. ``subsets`` holds the signature of each
    segment of each entry: the sum of its token hashes and a salt. ``tokens`` holds those hashes,
    and ``slots`` maps each one to its segment.
    """

    text: np.ndarray
    band: np.ndarray
    distance: np.ndarray
    segments: np.ndarray
    subsets: np.ndarray
    tokens: np.ndarray
    slots: np.ndarray


@dataclass(frozen=True)
class SimilarityScheme:
    """Similarity join operations for a given shingle size and Jaccard threshold."""

    shingle_words: int
    threshold: Fraction

    def max_distance(self, total_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between two similar sets, given their total size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_size * (denominator - numerator) // (denominator + numerator)

    def partition(self, texts: pa.Array) -> PartitionedSets:
        """Partition each text's shingle set into segments, once per size band.

        A pair is compared in the band of its larger set. Bands are wide enough that each set needs
        at most two.
        """
        tokens, sizes = self._sets(texts)
        ratio = max(math.ceil(1 / self.threshold), 2)
        band_limits = ratio ** np.arange(math.ceil(math.log(2**32, ratio)) + 2)
        max_match_size = sizes * self.threshold.denominator // self.threshold.numerator
        lower = np.searchsorted(band_limits, sizes)
        upper = np.searchsorted(band_limits, max_match_size)
        non_empty = np.flatnonzero(sizes)
        multi_band = np.flatnonzero(upper > lower)
        text_idx = np.concatenate([non_empty, multi_band])
        band = np.concatenate([lower[non_empty], upper[multi_band]])
        distance = self.max_distance(
            sizes[text_idx] + np.minimum(max_match_size[text_idx], band_limits[band])
        )
        # Use more segments than the pigeonhole principle requires, so sets can skip frequent ones.
        n_segments = self.max_distance(2 * band_limits[band]) * 9 // 8 + 3

        entry_idx = counts_to_group_ids(sizes[text_idx])
        tokens = tokens[
            concat_ranges(counts_to_offsets(sizes)[text_idx], sizes[text_idx])
        ]
        hash_bits = (scrambled(tokens) >> 33).astype(np.int64)
        segment_idx = counts_to_offsets(n_segments)[entry_idx] + (
            hash_bits * n_segments[entry_idx] >> 31
        )
        signatures = scrambled(concat_ranges(band << 40, n_segments))
        np.add.at(signatures, segment_idx, tokens)
        signed_hashes = signatures.view(np.int64), tokens.view(np.int64)
        return PartitionedSets(
            text_idx, band, distance, n_segments, *signed_hashes, segment_idx
        )

    def screening_items(self, docs: pa.RecordBatch, buckets: int) -> pa.Table:
        """Return non-empty segment signatures, each with the overlap its set needs for a match.

        A set that could match without sharing a signature gets an extra item with a null key, which
        marks it as having already passed screening.
        """
        parts = self.partition(docs["text"])
        non_empty = np.flatnonzero(np.bincount(parts.slots))
        entry_idx = counts_to_group_ids(parts.segments)[non_empty]
        min_overlap = np.bincount(entry_idx, minlength=len(parts.text)) - parts.distance
        entry_idx = np.append(entry_idx, np.flatnonzero(min_overlap < 1))
        keys = np.resize(parts.subsets[non_empty], len(entry_idx))
        return pa.table(
            {
                "doc_id": docs["doc_id"].to_numpy()[parts.text[entry_idx]],
                "needed": min_overlap[entry_idx].astype(np.int32),
                "bucket": (keys % buckets).astype(np.int32),
                "key": pa.array(keys, mask=np.arange(len(entry_idx)) >= len(non_empty)),
            }
        )

    def subsets(self, sets: pa.RecordBatch) -> pa.RecordBatch:
        """Return all segment signatures. A set may skip ``slack`` of its probes (2 per segment)."""
        parts = self.partition(sets["text"])
        slack = 2 * parts.segments - parts.distance - 1
        per_entry = {
            "id": sets["id"].to_numpy()[parts.text],
            "band": parts.band,
            "slack": slack,
        }
        columns = {
            name: np.repeat(values, parts.segments)
            for name, values in per_entry.items()
        }
        return pa.record_batch({**columns, "subset": parts.subsets})

    def deletions(self, sets: pa.RecordBatch) -> pa.RecordBatch:
        """Return each distinct (signature, single-token deletion) pair with its set count."""
        parts = self.partition(sets["text"])
        signatures = parts.subsets[parts.slots]
        variants = signatures - parts.tokens
        pair_ids, unique_pairs = pd.factorize(
            scrambled(signatures).view(np.int64) ^ variants
        )
        unique_idx = np.empty(len(unique_pairs), np.int64)
        unique_idx[pair_ids] = np.arange(len(pair_ids))
        columns = {
            "subset": signatures[unique_idx],
            "smaller": variants[unique_idx],
            "sets": np.bincount(pair_ids),
        }
        return pa.record_batch(columns)

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each set's size and an XOR bitmap sketch in which each token flips one bit.

        The Hamming distance between two bitmaps is a lower bound on that between their sets.
        """
        tokens, sizes = self._sets(texts)
        bitmaps = np.zeros((len(texts), _BITMAP_BYTES), np.uint8)
        byte, bit = np.divmod((tokens % (8 * _BITMAP_BYTES)).astype(np.int64), 8)
        np.bitwise_xor.at(
            bitmaps, (counts_to_group_ids(sizes), byte), (1 << bit).astype(np.uint8)
        )
        packed = pa.array([row.tobytes() for row in bitmaps], pa.binary())
        return pa.StructArray.from_arrays([pa.array(sizes), packed], ["size", "bitmap"])

    def proposals(self, tiles: pa.Table, max_rank: int) -> pa.Table:
        """Pair each probe with the nearest higher-priority tile members that may be similar."""
        probes = _Sketches(tiles.filter(tiles["probes"]))
        members = _Sketches(tiles.filter(pc.invert(tiles["probes"])))
        starts = np.searchsorted(members.tile, probes.tile)
        counts = np.searchsorted(members.tile, probes.tile, "right") - starts
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(counts) // _PAIR_BATCH_SIZE)) + 1
        )
        candidates = []
        for batch in np.split(np.arange(len(counts)), split_points):
            probe = np.repeat(batch, counts[batch])
            member = concat_ranges(starts[batch], counts[batch])
            tie_breaker = members.component[member] > probes.component[probe]
            has_priority = members.weight[member] + tie_breaker > probes.weight[probe]
            probe = probe[has_priority]
            member = member[has_priority]
            distance = np.bitwise_count(
                probes.bitmap[probe] ^ members.bitmap[member]
            ).sum(axis=1)
            in_range = distance <= self.max_distance(
                probes.size[probe] + members.size[member]
            )
            order = np.flatnonzero(in_range)[
                np.lexsort((distance[in_range], probe[in_range]))
            ]
            rank = concat_ranges(0, np.unique(probe[order], return_counts=True)[1])
            selected = order[rank <= max_rank]
            has_more = rank[rank <= max_rank] == max_rank
            columns = probes.id[probe[selected]], members.id[member[selected]], has_more
            candidates.append(
                pa.table(list(columns), names=["id", "other", "has_more"])
            )
        return pa.concat_tables(candidates)

    def exact_sizes(self, texts: pa.Array) -> pa.Array:
        text_idx, shingle_ids = self._exact_shingles(texts)
        return pa.array(_distinct_counts(text_idx, shingle_ids, len(texts)))

    def similar_pairs(self, pairs: pa.RecordBatch) -> pa.RecordBatch:
        """Return pairs with similar ``text`` and ``other_text``, verified on words, not hashes."""
        texts = pa.concat_arrays([pairs["text"], pairs["other_text"]])
        text_idx, shingle_ids = self._exact_shingles(texts)
        total_size = (
            _distinct_counts(text_idx, shingle_ids, 2 * len(pairs))
            .reshape(2, -1)
            .sum(axis=0)
        )
        union = _distinct_counts(text_idx % max(len(pairs), 1), shingle_ids, len(pairs))
        numerator, denominator = self.threshold.as_integer_ratio()
        intersection = total_size - union
        links = pairs.select(["id", "other"]).append_column(
            "similarity", pa.array(intersection / union)
        )
        return links.filter(denominator * intersection >= numerator * union)

    def _words(self, texts: pa.Array) -> TokenizedTexts:
        return TokenizedTexts.of(pc.ascii_lower(texts)).padded(self.shingle_words)

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated, and the count per text."""
        words = self._words(texts)
        text_idx, starts = words.windows(self.shingle_words)
        tokens = scrambled(ngram_hashes(words.hashes(), self.shingle_words)[starts])
        is_distinct = ~flag_duplicates(tokens, text_idx)
        return tokens[is_distinct], np.bincount(
            text_idx[is_distinct], minlength=len(texts)
        )

    def _exact_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = self._words(texts)
        text_idx, starts = words.windows(self.shingle_words)
        return text_idx, words.number_windows(starts, self.shingle_words)


def shared_items(items: pa.Table) -> pa.Table:
    """Return the items in a bucket whose key occurs in more than one document."""
    min_doc_id, max_doc_id = group_doc_id_bounds(
        factorize_keys(items), items["doc_id"].to_numpy()
    )
    return items.filter(min_doc_id < max_doc_id)


class _Sketches:
    """Sketch columns as NumPy arrays, sorted by tile and ID."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("tile", "ascending"), ("id", "ascending")])
        self.tile, self.id, self.size, self.weight, self.component = (
            rows[name].to_numpy()
            for name in ("tile", "id", "size", "weight", "component")
        )
        packed = b"".join(rows["bitmap"].to_numpy())
        self.bitmap = np.frombuffer(packed, np.uint64).reshape(
            len(rows), _BITMAP_BYTES // 8
        )


def _distinct_counts(
    group_ids: np.ndarray, value_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    base = len(value_ids) + 1
    return np.bincount(
        pd.unique(group_ids * base + value_ids) // base, minlength=n_groups
    )
