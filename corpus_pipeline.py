"""Build training shards from raw documents: ``python corpus_pipeline.py CORPUS_DIR SHARDS_DIR``.

Each stage consumes the previous stage's output, and all but the last preserve the input columns,
regardless of their names. Every stage reads texts without truncation and returns empty output for
empty input. ``run`` writes each intermediate result to shared storage and reads it back, so a
lost executor never causes an earlier stage to be recomputed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from adtally.llm.decontamination import drop_contaminated
from adtally.llm.frames import stored
from adtally.llm.jaccard import drop_near_duplicates
from adtally.llm.mixing import capped_weights, apply_schedule, schedule_sources
from adtally.llm.ordering import file_order
from adtally.llm.quality import fit_quality, filter_by_quality
from adtally.llm.queries import BLOCK_DOCUMENTS, SHARDS, read_table
from adtally.llm.sharding import assign_shards, write_shards
from adtally.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the documents and drop those it rejects.

    Texts that are low quality, null or have no words are dropped. Equal texts get the same result.
    """
    return filter_by_quality(docs, fit_quality(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, Jaccard >= 0.8).

    Duplicate rows are kept once. Rows with a null id or no words never match and are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or all of a shorter item.

    Each row is checked independently, even if its id is null or duplicated. Null texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample sources larger than twice the mean size, and interleave all sources evenly.

    Rows are returned in mixture order. Null is treated as its own source, rows with the same id
    and source are kept or dropped together, and the text is ignored.
    """
    weights = capped_weights(docs, BLOCK_DOCUMENTS)
    return apply_schedule(docs, schedule_sources(docs, weights, BLOCK_DOCUMENTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``. Slots preserve the order in which the mixture was written.

    A null id is treated as 0. Duplicate rows share a shard but get distinct slots. Existing
    ``shard`` or ``slot`` columns are overwritten.
    """
    return assign_shards(docs, SHARDS, order=file_order(docs))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also hold ``benchmark``."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "corpus_dir", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shards_dir", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.corpus_dir), args.shards_dir)


if __name__ == "__main__":
    main()
