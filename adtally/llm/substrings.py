"""Exact substring deduplication across documents, using super-k-mer partitioning.

A window's minimiser is the smallest hash among its word n-grams. Identical windows have the same
minimiser, so it can serve as the partition key. Adjacent windows usually share a minimiser and are
shuffled as a single string, a super-k-mer, rather than individually. Each bucket splits its strings
back into windows and sorts them to group exact duplicates.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.buckets import bucket_count, group_doc_id_bounds, find_duplicates
from adtally.llm.frames import (
    ROW_COLUMN,
    pack_columns,
    select_evaluated_once,
    merge_spans,
    select_non_null_texts,
    stored,
    text_bytes,
    unpack_columns,
)
from adtally.llm.words import (
    TokenizedTexts,
    iter_chunk_slices,
    ngram_hashes,
    scrambled,
    shifted_views,
)

BUCKET_BYTES = 8 * 2**20
# The fraction of texts sampled to estimate bucket sizes. It never affects the result.
LOAD_SAMPLE_FRACTION = 0.05
_SPANS_SCHEMA = "doc_id long, start int, end int"


@dataclass(frozen=True)
class WindowPartitioner:
    """Partitions windows into buckets and finds the duplicates within each bucket.

    A common phrase can be the minimiser of many distinct windows, causing skew. Windows in skewed
    (``crowded``) buckets are partitioned by their full hash instead, which still co-locates duplicates.
    """

    window_words: int
    minimiser_words: int
    buckets: int
    crowded: Sequence[int] = ()

    def super_kmers(self, batch: pa.RecordBatch) -> pa.Table:
        words = TokenizedTexts.of(batch["text"])
        text_indices, window_starts = words.windows(self.window_words)
        partition_keys = self._routes(words.hashes())[window_starts]
        run_starts, run_lengths = _find_runs(text_indices, partition_keys)
        span_lengths = run_lengths + self.window_words - 1
        span_starts = (
            window_starts[run_starts] - words.offsets[text_indices[run_starts]]
        )
        spans = _build_span_table(
            batch["doc_id"].to_numpy()[text_indices[run_starts]],
            span_starts,
            span_lengths,
        )
        spans = spans.append_column(
            "bucket", pa.array(partition_keys[run_starts] % self.buckets, pa.int32())
        )
        return spans.append_column(
            "key", words.joined(window_starts[run_starts], span_lengths)
        )

    def repeated_windows(self, super_kmers: pa.Table) -> pa.Table:
        """Return the spans of windows in one bucket that also occur under a smaller ``doc_id``."""
        words = TokenizedTexts.of(super_kmers["key"].combine_chunks())
        row_indices, window_starts = words.windows(self.window_words)
        doc_ids = super_kmers["doc_id"].to_numpy()[row_indices]
        min_doc_ids, _ = group_doc_id_bounds(
            words.number_windows(window_starts, self.window_words), doc_ids
        )
        duplicate_indices = np.flatnonzero(doc_ids > min_doc_ids)
        run_starts, run_lengths = _find_runs(
            row_indices[duplicate_indices],
            duplicate_indices - np.arange(len(duplicate_indices)),
        )
        first_windows = duplicate_indices[run_starts]
        position_shifts = super_kmers["start"].to_numpy() - words.offsets[:-1]
        span_starts = (
            window_starts[first_windows] + position_shifts[row_indices[first_windows]]
        )
        return _build_span_table(
            doc_ids[first_windows], span_starts, run_lengths + self.window_words - 1
        )

    def _routes(self, word_hashes: np.ndarray) -> np.ndarray:
        phrase_hashes = scrambled(ngram_hashes(word_hashes, self.minimiser_words))
        candidates = shifted_views(
            phrase_hashes, self.window_words - self.minimiser_words + 1
        )
        minimisers = functools.reduce(np.minimum, candidates)
        if len(self.crowded) == 0:
            return minimisers
        is_skewed = np.isin((minimisers % self.buckets).astype(np.int64), self.crowded)
        return np.where(
            is_skewed,
            scrambled(ngram_hashes(word_hashes, self.window_words)),
            minimisers,
        )


def find_repeated_spans(
    docs_df: DataFrame, window_words: int = 13, minimiser_words: int = 4
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for documents that repeat a window from a smaller ``doc_id``.

    Spans are zero-based, end-exclusive word ranges. ``minimiser_words`` affects only performance.
    """
    if min(window_words, minimiser_words) < 1:
        raise ValueError("windows and minimisers need at least one word")
    minimiser_words = min(minimiser_words, window_words)
    texts_df = select_non_null_texts(docs_df)
    # On average a super-k-mer holds half as many windows as a window has candidate minimisers.
    expansion_factor = 1 + 2 * (window_words - 1) / (window_words - minimiser_words + 2)
    num_buckets = bucket_count(
        docs_df.sparkSession, text_bytes(texts_df) * expansion_factor, BUCKET_BYTES
    )
    base_partitioner = WindowPartitioner(window_words, minimiser_words, num_buckets)
    partitioner = replace(
        base_partitioner, crowded=_find_skewed_buckets(texts_df, base_partitioner)
    )
    spans_df = find_duplicates(
        texts_df,
        partitioner.super_kmers,
        partitioner.repeated_windows,
        num_buckets,
        _SPANS_SCHEMA,
    )
    return stored(merge_spans(spans_df, "doc_id"))


def remove_repeated_passages(
    docs_df: DataFrame, window_words: int = 13, minimiser_words: int = 4
) -> DataFrame:
    """Remove from ``text`` every word in a window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched on
    the original text, regardless of its length, and repeats within one document are kept. Retained
    words keep their trailing whitespace. Adds ``n_words``, ``n_removed`` and the removed ``spans``.

    Null texts, empty texts and texts shorter than a window are unchanged. Rows with a null id are
    also unchanged and cause no removals elsewhere. Rows that share an id count as one document:
    they are not deduplicated against each other, and the same word positions are removed from each.
    Other columns pass through, and empty input gives empty output.
    """
    spans_df = find_repeated_spans(docs_df, window_words, minimiser_words)
    joined_df = pack_columns(docs_df, doc_id=F.col("doc_id")).join(
        spans_df, "doc_id", "left"
    )
    text = F.col(ROW_COLUMN)["text"]
    removed_spans = F.coalesce("spans", F.array())
    words = F.regexp_extract_all(F.nvl(text, F.lit("")), F.lit(r"\S+\s*"), 0)
    retained_slices = F.zip_with(
        F.array_prepend(removed_spans["end"], 0),
        F.array_append(removed_spans["start"], F.size("words")),
        lambda start, end: F.slice(
            "words", start + 1, F.greatest(end - start, F.lit(0))
        ),
    )
    joined_df = select_evaluated_once(joined_df, ROW_COLUMN, "spans", words=words)
    joined_df = joined_df.withColumn(
        "kept", F.when(F.col("spans").isNotNull(), F.flatten(retained_slices))
    )
    return unpack_columns(
        joined_df,
        F.coalesce(F.array_join("kept", ""), text).alias("text"),
        F.size("words").cast("long").alias("n_words"),
        F.zeroifnull(F.size("words") - F.array_size("kept"))
        .cast("long")
        .alias("n_removed"),
        removed_spans.alias("spans"),
    )


def _find_skewed_buckets(
    texts_df: DataFrame, partitioner: WindowPartitioner
) -> np.ndarray:
    """Return the buckets estimated at over twice the target size. At most half can be that large."""

    def compute_bucket_sizes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"]):
                super_kmers = partitioner.super_kmers(batch[chunk_slice])
                sizes = pa.table(
                    {
                        "bucket": super_kmers["bucket"],
                        "n": pc.binary_length(super_kmers["key"]),
                    }
                )
                yield from sizes.group_by("bucket").aggregate(
                    [("n", "sum")]
                ).to_batches()

    sampled_sizes_df = texts_df.sample(LOAD_SAMPLE_FRACTION, seed=0).mapInArrow(
        compute_bucket_sizes, "bucket int, n_sum long"
    )
    bucket_sizes_df = sampled_sizes_df.groupBy("bucket").agg(
        F.sum("n_sum").alias("load")
    )
    skewed_df = bucket_sizes_df.filter(
        F.col("load") > 2 * BUCKET_BYTES * LOAD_SAMPLE_FRACTION
    ).select("bucket")
    return skewed_df.toArrow()["bucket"].to_numpy()


def _find_runs(
    group_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run with the same group id and value."""
    is_run_start = np.ones(len(group_ids), bool)
    is_run_start[1:] = (group_ids[1:] != group_ids[:-1]) | (values[1:] != values[:-1])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(group_ids))


def _build_span_table(
    doc_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    ends = (starts + lengths).astype(np.int32)
    return pa.table({"doc_id": doc_ids, "start": starts.astype(np.int32), "end": ends})
