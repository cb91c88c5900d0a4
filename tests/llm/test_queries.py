import zlib

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

from adtally.llm import queries
from tests.support import data_dir, collect_sorted_rows, sql_path


def read(input_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{input_dir}/{table_name}.parquet")


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_embeddings,
        queries.similar_documents,
        queries.repeated_passages,
        queries.benchmark_overlap,
    ],
)
def test_query_matches_reference_sql(spark, typical_dir, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{typical_dir}/{table_name}.parquet'"
            )
        expected = pa.table(connection.sql(sql_path(query).read_text()))
    actual = query(spark, typical_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_shards_include_text_checksums(spark, typical_dir):
    actual = queries.document_shards(spark, typical_dir).toPandas()
    joined = actual.merge(read(typical_dir, "documents"), how="right")
    text_bytes = joined["text"].str.encode("utf-8")
    assert joined["size"].equals(text_bytes.map(len) + 8)
    assert joined["text_crc32"].equals(text_bytes.map(zlib.crc32))
    assert set(joined["shard"]) == set(range(24))
    assert set(joined.query("shard != grown_shard")["grown_shard"]) == {24}


def test_every_source_stays_within_one_block_of_its_target_share(spark, typical_dir):
    schedule = queries.source_schedule(spark, typical_dir).toPandas()
    assert sorted(schedule["doc_id"]) == sorted(
        read(typical_dir, "documents")["doc_id"]
    )
    blocks = schedule.dropna(subset="slot").drop_duplicates("slot").sort_values("slot")
    for source, weight in schedule.groupby("source")["weight"].first().items():
        deviation = (blocks["source"] == source).cumsum() - weight * (
            blocks["slot"] + 1
        )
        assert deviation.abs().max() < 1


def test_toxicity_predictions_match_held_out_labels(spark):
    input_dir = data_dir("sf0.1")
    joined = (
        queries.toxicity_scores(spark, input_dir)
        .toPandas()
        .merge(read(input_dir, "labels"))
    )
    assert joined["held_out"].equals(
        joined["doc_id"].map(lambda n: zlib.crc32(b"%d" % n) % 4 == 2)
    )
    positive_rates = joined[joined["held_out"]].groupby("toxic")["predicted"].mean()
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.02


def test_quality_predictions_match_unseen_labels(spark, typical_dir):
    joined = (
        queries.quality_scores(spark, typical_dir)
        .toPandas()
        .merge(read(typical_dir, "labels"))
    )
    acceptance_rates = joined.groupby("quality")["accepted"].mean()
    assert acceptance_rates[1] > 0.99 and acceptance_rates[0] < 0.05


def test_language_predictions_match_held_out_labels(spark, typical_dir):
    actual = queries.document_languages(spark, typical_dir).toPandas()
    joined = actual[actual["held_out"]].merge(read(typical_dir, "documents"))
    assert (joined["lang"] == joined["lang_pred"]).mean() > 0.98
    assert actual["score"].between(0, 1).all()


def test_blocks_only_unwanted_hosts_when_no_rule_matches(spark, typical_dir):
    actual = queries.url_verdicts(spark, typical_dir).toPandas()
    assert len(actual) == len(read(typical_dir, "pages"))
    unmatched = actual[actual["rule"].isna()]
    is_unwanted = unmatched["host"].str.contains(
        r"\b(?:ads|adult|bets|casino|pills|spam)\b"
    )
    assert is_unwanted.any() and is_unwanted.equals(unmatched["verdict"] == "block")
