"""Shuffle large numbers of small keys into buckets to find those shared by multiple documents.

The overhead of one shuffle row per key would exceed the size of the key itself, so each task
batches its items and sends one compressed payload to each bucket. An item is a row of an Arrow
table with the columns ``bucket``, ``key`` and ``doc_id``, plus any others.

An item whose key also occurs with both a smaller and a larger ``doc_id`` is a confirmed duplicate,
and those two items are enough to represent the key. It is resolved locally: its key is set to null
and it goes to an arbitrary bucket, which passes it through. This prevents bucket skew from hot keys
shared by millions of documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adtally.llm.words import iter_chunk_slices, release_memory
from adtally.session import get_shuffle_partitions

GATHERED_BYTES = 12 * 2**20
# Above this many buckets, payloads would be too small, so items are routed in multiple shuffles.
FAN_OUT = 4096
_PACKED_ITEMS_SCHEMA = "address int, payload binary"

Batches = Iterator[pa.RecordBatch]


def bucket_count(spark: SparkSession, total: float, per_bucket: int) -> int:
    """Return the bucket count for ``total``, rounded up to a multiple of the shuffle partitions."""
    num_partitions = get_shuffle_partitions(spark)
    return num_partitions * max(math.ceil(total / per_bucket / num_partitions), 1)


def find_duplicates(
    texts: DataFrame,
    extract_items: Callable[[pa.RecordBatch], pa.Table],
    find_bucket_duplicates: Callable[[pa.Table], pa.Table],
    buckets: int,
    schema: str,
) -> DataFrame:
    """Return confirmed duplicates, plus those ``find_bucket_duplicates`` finds in each bucket.

    ``extract_items`` converts a batch of ``doc_id`` and ``text`` rows into items. Items with a null
    key count as already confirmed and bypass ``find_bucket_duplicates``. ``schema`` defines the
    output columns.
    """
    columns = StructType.fromDDL(schema).names
    num_partitions = get_shuffle_partitions(texts.sparkSession)

    def generate_items(batches: Batches) -> Iterator[pa.Table]:
        tables = (
            extract_items(batch[chunk])
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"])
        )
        return map(
            lambda items: _assign_buckets(items, buckets), _coalesce_tables(tables)
        )

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for incoming in _unpack_items(batches):
            items = (
                _assign_buckets(pa.concat_tables([*pending, incoming]), buckets)
                if pending
                else incoming
            )
            yield from items.filter(items["key"].is_null()).select(columns).to_batches()
            pending = [items.filter(items["key"].is_valid())]
        yield from find_bucket_duplicates(*pending).select(columns).to_batches()
        release_memory()

    # Which items are resolved locally depends on row order, so sort to make retries deterministic.
    df = texts.sortWithinPartitions("doc_id", "text")
    source = generate_items
    stride = buckets
    while source is generate_items or stride > 1:
        stride = math.ceil(stride / FAN_OUT)
        packed_df = df.mapInArrow(_make_packer(source, stride), _PACKED_ITEMS_SCHEMA)
        df = packed_df.repartitionById(num_partitions, "address")
        source = _unpack_items
    return df.groupBy("address").applyInArrow(reduce_bucket, schema)


def group_doc_id_bounds(
    group_ids: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum ``doc_id`` in each item's group. Group ids are zero-based."""
    min_ids = np.empty(len(group_ids), np.int64)
    min_ids[group_ids] = doc_ids
    max_ids = min_ids.copy()
    np.minimum.at(min_ids, group_ids, doc_ids)
    np.maximum.at(max_ids, group_ids, doc_ids)
    return min_ids[group_ids], max_ids[group_ids]


def factorize_keys(items: pa.Table) -> np.ndarray:
    return items["key"].combine_chunks().dictionary_encode("encode").indices.to_numpy()


def _assign_buckets(items: pa.Table, buckets: int) -> pa.Table:
    doc_ids = items["doc_id"].to_numpy()
    min_ids, max_ids = group_doc_id_bounds(factorize_keys(items), doc_ids)
    is_confirmed = (min_ids < doc_ids) & (doc_ids < max_ids)
    bucket = np.where(
        is_confirmed, np.arange(len(items)) % buckets, items["bucket"].to_numpy()
    )
    key = pc.if_else(is_confirmed, pa.scalar(None, items["key"].type), items["key"])
    other_columns = items.drop_columns(["bucket", "key"])
    return other_columns.append_column(
        "bucket", pa.array(bucket, pa.int32())
    ).append_column("key", key)


def _coalesce_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0

    def flush() -> pa.Table:
        combined = pa.concat_tables(buffer).combine_chunks()
        buffer.clear()
        return combined

    for table in filter(len, tables):
        buffer.append(table)
        buffered_bytes += table.get_total_buffer_size()
        if buffered_bytes >= GATHERED_BYTES:
            buffered_bytes = 0
            yield flush()
    if buffer:
        yield flush()


def _make_packer(
    source: Callable[[Batches], Iterator[pa.Table]], stride: int
) -> Callable[[Batches], Batches]:
    """Return a function that packs each ``source`` table into one payload per ``stride`` buckets."""

    def pack_items(items: pa.Table) -> pa.RecordBatch:
        addresses = items["bucket"].to_numpy() // stride
        order = pc.sort_indices(pa.array(addresses)).to_numpy()
        starts = np.flatnonzero(np.diff(addresses[order], prepend=-1))
        compress = zstandard.ZstdCompressor().compress
        payloads = [
            compress(_serialize_items(items.take(indices)))
            for indices in np.split(order, starts[1:])
        ]
        return pa.record_batch(
            {"address": addresses[order[starts]], "payload": payloads}
        )

    def pack_partition(batches: Batches) -> Batches:
        yield from map(pack_items, source(batches))
        release_memory()

    return pack_partition


def _serialize_items(items: pa.Table) -> pa.Buffer:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, items.schema) as writer:
        writer.write_table(items)
    return sink.getvalue()


def _unpack_items(parcels: Batches) -> Iterator[pa.Table]:
    decompress = zstandard.ZstdDecompressor().decompress
    payloads = (
        payload.as_buffer() for batch in parcels for payload in batch["payload"]
    )
    return _coalesce_tables(
        pa.ipc.open_stream(decompress(payload)).read_all() for payload in payloads
    )
