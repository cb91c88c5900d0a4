import random
from collections import Counter

import pytest

import corpus_pipeline
from adtally.llm.frames import stored
from tests.llm.corpus import (
    BLANK_TEXTS,
    prose,
    collect_records,
    table,
    with_clashing_columns,
)
from tests.llm.test_quality import TEXT_CORRUPTORS

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
JUNK = range(400, 440)
COPIES = range(440, 470)
LEAKS = range(470, 480)
ODD = range(480, 490)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus: clean documents (half from one source), then rows to be dropped."""
    rng = random.Random(0)
    benchmark_text = prose(rng, 30)
    texts = [prose(rng, rng.randint(80, 200)) for _ in range(JUNK.start)]
    texts += [TEXT_CORRUPTORS[n % 4](prose(rng, 100).split()) for n in JUNK]
    texts += [texts[n % 10] + " kalo" * (n % 2) for n in COPIES]
    texts += [f"{prose(rng, 100)} {benchmark_text}" for _ in LEAKS]
    rows = [
        (n, text, "aa", f"s{n % 10}" if n % 2 else "hot", 0)
        for n, text in enumerate(texts)
    ]
    rows += [(n, text, None, None, None) for n, text in zip(ODD, BLANK_TEXTS)]
    rows += [rows[1], (None, prose(rng, 50), None, None, None)]
    rows += [(ODD[-1], prose(rng, 20_000), "aa", "s1", 0)]
    input_dir = str(tmp_path_factory.mktemp("corpus"))
    with_clashing_columns(table(spark, rows, SCHEMA)).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    benchmark = table(spark, [(1, benchmark_text)], "item_id long, text string")
    benchmark.write.parquet(f"{input_dir}/benchmark.parquet")
    return input_dir


def test_stages_drop_expected_rows_and_shards_preserve_mixing_order(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    snapshots = [collect_records(docs)]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        result = stage(spark, docs, corpus_dir)
        if name == "mixing":
            mixed_ids = [row.doc_id for row in result.collect()]
        docs = stored(result)
        snapshots.append(collect_records(docs))
    id_counts = [Counter(row["doc_id"] for row in rows) for rows in snapshots]
    low_quality, duplicates, contaminated, downsampled, lost = (
        set(a - b) for a, b in zip(id_counts, id_counts[1:])
    )
    assert (low_quality, duplicates, contaminated, lost) == (
        {*JUNK, *ODD[:3]},
        {*COPIES, 1},
        set(LEAKS),
        set(),
    )
    assert len(downsampled) == 80 and all(n % 2 == 0 for n in downsampled)
    for shard in range(24):
        slots = sorted(
            (row["slot"], row["doc_id"])
            for row in snapshots[-1]
            if row["shard"] == shard
        )
        shard_doc_ids = {doc_id for _, doc_id in slots}
        assert slots == list(
            enumerate(doc_id for doc_id in mixed_ids if doc_id in shard_doc_ids)
        )


def test_handles_empty_inputs(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == 0 and result.columns[-2:] == ["shard", "slot"]
