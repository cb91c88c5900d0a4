"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row",
    "key",
    "cell",
    "within",
    "offset",
    "digest",
    "words",
    "id",
    "count",
    "a.b",
)
BLANK_TEXTS = (None, "", " \t\r\n\v\f")


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with multiple partitions from ``rows``."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).repartition(3)


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return table(spark, list(enumerate(texts)))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CLASHING_COLUMNS)
    )


def collect_records(df: DataFrame, sort_by: str = "doc_id") -> list[dict]:
    """Collect rows as sorted dicts (nulls last), asserting any clashing columns are unchanged."""
    records = df.toArrow().sort_by(sort_by).to_pylist()
    for name in set(CLASHING_COLUMNS) & set(df.columns):
        assert all(row[name] == f"own {name}" for row in records)
    return records


def random_words(
    chance: random.Random, words: int, vocab_size: int = 2000
) -> list[str]:
    return [f"w{chance.randrange(vocab_size)}" for _ in range(words)]


def apply_random_edits(
    chance: random.Random, words: list[str], num_edits: int, vocab_size: int = 2000
) -> list[str]:
    """Return a copy of ``words`` with up to ``num_edits`` substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = chance.randrange(len(words) + 1)
        words[index : index + chance.randrange(2)] = random_words(
            chance, chance.randrange(2), vocab_size
        )
    return words


def prose(
    chance: random.Random, words: int, syllables: str = "ka lo mi nu pe ra si to"
) -> str:
    """Generate sentences of random pseudo-words, weighted toward short words."""
    syllable_list = syllables.split()
    sentences = []
    while words > 0:
        sentence_length = min(chance.randint(5, 14), words)
        syllable_counts = chance.choices((1, 2, 3, 4), (3, 4, 3, 1), k=sentence_length)
        sentences.append(
            " ".join(
                "".join(chance.choices(syllable_list, k=count))
                for count in syllable_counts
            )
        )
        words -= sentence_length
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)
