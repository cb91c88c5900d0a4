"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.session import new_scratch_path

ROW_COLUMN = "row"
# Keeps the broadcast hash table under 100 MB for rows of up to three numeric columns.
BROADCAST_ROWS = 500_000
_INTERMEDIATE_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Paths written by ``stored`` within the innermost ``materialize_and_clean_up`` call.
_intermediate_paths: ContextVar[list[str]] = ContextVar("steps")


def pack_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a struct to avoid name collisions with working columns."""
    return rows.select(
        F.struct("*").alias(ROW_COLUMN), *(c.alias(name) for name, c in columns.items())
    )


def unpack_columns(rows: DataFrame, *result_cols: Column | str) -> DataFrame:
    """Restore the packed columns and append ``result_cols``, replacing columns of the same name."""
    replaced = {name.lower() for name in rows.select(*result_cols).columns}
    retained = [
        name
        for name in rows.schema[ROW_COLUMN].dataType.names
        if name.lower() not in replaced
    ]
    return rows.select(
        *(F.col(ROW_COLUMN)[name].alias(name) for name in retained), *result_cols
    )


def select_evaluated_once(
    rows: DataFrame, *passthrough_cols: str, **columns: Column
) -> DataFrame:
    """Select expensive columns so they are evaluated once per row, regardless of later operations.

    After a plain ``select``, Spark may recompute them in a filter or for every exploded element.
    """
    record = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*passthrough_cols, F.inline(F.array(record)))


def stored(rows: DataFrame) -> DataFrame:
    """Write rows to a new shared scratch directory and read them back to truncate their lineage.

    Regardless of session settings, the write runs with skew join optimization, even if that adds a
    shuffle. It also uses small Arrow batches, and Spark removes its shuffle files on completion.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    original_conf = {name: spark.conf.get(name) for name in _INTERMEDIATE_SPARK_CONF}
    try:
        for name, value in _INTERMEDIATE_SPARK_CONF.items():
            spark.conf.set(name, value)
        rows.write.parquet(path)
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
    _intermediate_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_clean_up(
    compute: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediate directories it wrote."""
    token = _intermediate_paths.set(paths := [])
    try:
        rows = compute(*args)
    finally:
        _intermediate_paths.reset(token)
    result, spark = stored(rows), rows.sparkSession
    for path in map(getattr(spark._jvm, "org.apache.hadoop.fs.Path"), paths):
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return result


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a narrow numeric DataFrame and add a broadcast hint if it is small enough.

    Broadcasting avoids shuffling the corpus on the other side of the join.
    """
    rows = stored(rows)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def select_non_null_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows where either is null."""
    return docs.select(F.col("doc_id").cast("long"), "text").dropna()


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def merge_spans(spans: DataFrame, key: str) -> DataFrame:
    """Collect each key's ``[start, end)`` intervals into a sorted ``spans`` array.

    Adjacent or overlapping spans are merged.
    """
    window_spec = Window.partitionBy(key).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy(key, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(key)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def covered(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
