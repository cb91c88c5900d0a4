"""Queries that run each operator on a full table in a corpus directory with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.decontamination import find_contamination
from adtally.llm.jaccard import jaccard_groups
from adtally.llm.language import fit_languages, identify_languages
from adtally.llm.mixing import capped_weights, schedule_sources
from adtally.llm.quality import fit_quality, score_quality
from adtally.llm.sharding import assign_shards, compute_shard
from adtally.llm.substrings import remove_repeated_passages
from adtally.llm.top_k import quantize, top_inner_products
from adtally.llm.toxicity import fit_toxicity, score_toxicity
from adtally.llm.urls import ALLOW, BLOCK, Rule, classify_urls, extract_visible_text

SHARDS = 24
BLOCK_DOCUMENTS = 4
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
# Per-document overhead in bytes for storing the ID in a shard.
_ID_BYTES = 8


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on labels from a 75% split."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(4, 2)
    model = fit_toxicity(
        docs, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_shards(
    spark: SparkSession, corpus_dir: str, n_shards: int = SHARDS
) -> DataFrame:
    """Return each document's shard and slot, plus its shard after resharding to one more shard."""
    content = F.nvl("text", F.lit("")).cast("binary")
    digests = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + _ID_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(digests, n_shards).withColumn(
        "grown_shard", compute_shard(digests, n_shards + 1)
    )


def nearest_embeddings(
    spark: SparkSession,
    corpus_dir: str,
    k: int = 20,
    scale: int = 64,
    query_every: int = 20,
) -> DataFrame:
    """Find the top-k inner product neighbours of every ``query_every``-th quantized embedding."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), scale).alias("vector")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def source_schedule(
    spark: SparkSession, corpus_dir: str, block_size: int = BLOCK_DOCUMENTS
) -> DataFrame:
    """Build a mixing schedule with source weights capped at twice the mean."""
    docs = read_table(spark, corpus_dir, "documents")
    return schedule_sources(docs, capped_weights(docs, block_size), block_size)


def similar_documents(
    spark: SparkSession, corpus_dir: str, shingle_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Group near-duplicate documents into connected components by shingle Jaccard similarity."""
    groups = jaccard_groups(
        read_table(spark, corpus_dir, "documents"), shingle_words, threshold
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def repeated_passages(
    spark: SparkSession, corpus_dir: str, window_words: int = 13
) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    deduped = remove_repeated_passages(
        read_table(spark, corpus_dir, "documents"), window_words
    )
    normalized = F.trim(
        F.regexp_replace(F.nvl("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )


def benchmark_overlap(
    spark: SparkSession, corpus_dir: str, window_words: int = 10
) -> DataFrame:
    """Summarize each document's benchmark contamination: overlapping words and matched items."""
    docs = read_table(spark, corpus_dir, "documents")
    overlap = find_contamination(
        docs, read_table(spark, corpus_dir, "benchmark"), window_words
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality with a model trained only on heuristic labels."""
    docs = read_table(spark, corpus_dir, "documents")
    return score_quality(docs, fit_quality(docs)).select("doc_id", "score", "accepted")


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked, using the pages' text for the vocabulary."""
    pages = read_table(spark, corpus_dir, "pages")
    corpus = pages.select(extract_visible_text(F.col("html")).alias("text"))
    classified = classify_urls(pages.select("page_id", "url"), corpus, URL_RULES)
    reason_cols = "block_probability", F.array_join("host_words", " ").alias(
        "host_words"
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", *reason_cols)


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's primary language with a model trained on an 80% split."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(5, 0)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    n_spans = F.size("spans").alias("n_spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_spans
    )
