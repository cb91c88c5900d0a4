from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from adtally.llm.ordering import file_order
from adtally.llm.sharding import assign_shards, jump_hash, find_moved_rows, write_shards
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    make_documents,
    collect_records,
    table,
    with_clashing_columns,
)
from tests.support import settings


def reference_jump_hash(key: int, num_shards: int) -> int:
    """Return the shard for a single key using the published jump consistent hash algorithm."""
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows: list[dict]) -> None:
    shard_sizes = Counter(row["shard"] for row in rows)
    expected = sorted(
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    )
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected


@pytest.mark.parametrize("shards", [1, 2, 24, 1000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(shards):
    keys = [0, 1, -1, 2**63 - 1, -(2**63), *range(1000, 1200)]
    assert jump_hash(np.array(keys), shards).tolist() == [
        reference_jump_hash(key, shards) for key in keys
    ]


def test_shards_are_balanced_and_adding_one_moves_minimal_keys():
    before, after = (
        jump_hash(np.arange(240_000), num_shards) for num_shards in (24, 25)
    )
    assert np.bincount(before) == pytest.approx(10_000, rel=0.04)
    assert set(after[before != after]) == {24}
    assert (before != after).mean() == pytest.approx(1 / 25, rel=0.04)


def test_assigns_slots_to_edge_case_rows(spark):
    rows = [
        (None, "a"),
        (None, None),
        (7, ""),
        (7, ""),
        (-3, "long " * 200_000),
        (0, "b"),
    ]
    docs = with_clashing_columns(table(spark, rows)).selectExpr("*", "'old' AS Shard")
    sharded_df = assign_shards(docs, 5)
    assert sharded_df.columns == ["doc_id", "text", *CLASHING_COLUMNS, "shard", "slot"]
    actual = collect_records(sharded_df)
    assert [row["shard"] for row in actual] == [
        reference_jump_hash(key, 5) for key in (-3, 0, 7, 7, 0, 0)
    ]
    assert_contiguous_slots(actual)
    assert assign_shards(docs.limit(0), 5).count() == 0


def test_slots_do_not_depend_on_partitioning(spark):
    docs = make_documents(spark, ["hot"] * 200 + [f"text {n}" for n in range(400)])
    baseline = collect_records(assign_shards(docs, 4, key="text"))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_records(assign_shards(docs.repartition(7), 4, key="text"))
            == baseline
        )
    assert len({row["shard"] for row in baseline if row["text"] == "hot"}) == 1
    assert_contiguous_slots(baseline)


def test_resharding_moves_only_rows_assigned_to_new_shards(spark):
    moved = collect_records(
        find_moved_rows(make_documents(spark, ["text"] * 600), 4, 6)
    )
    assert [row["doc_id"] for row in moved] == [
        n for n in range(600) if reference_jump_hash(n, 6) >= 4
    ]


def test_written_shards_preserve_input_file_order(spark, tmp_path):
    docs = make_documents(spark, ["text"] * 300)
    assert file_order(docs) is None
    descending = docs["doc_id"].desc()
    docs.repartitionByRange(4, descending).sortWithinPartitions(
        descending
    ).write.parquet(str(tmp_path / "in"))
    input_df = spark.read.parquet(str(tmp_path / "in"))
    write_shards(
        assign_shards(input_df, 3, order=file_order(input_df)),
        str(tmp_path / "out"),
        40,
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("part=*/*.parquet"))
        ids = [n for file in files for n in pq.read_table(file)["doc_id"].to_pylist()]
        assert ids == [
            n for n in reversed(range(300)) if reference_jump_hash(n, 3) == shard
        ]
