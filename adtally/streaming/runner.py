"""Read streams and process their micro-batches with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adtally.schemas import TableSpec
from adtally.sources.tables import Warehouse


def read_stream(
    spark: SparkSession,
    landing_dir: str,
    spec: TableSpec,
    max_files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream Parquet files from the table's subdirectory of ``landing_dir``."""
    reader = spark.readStream.schema(spec.schema).option(
        "maxFilesPerTrigger", max_files_per_batch
    )
    return reader.parquet(f"{landing_dir}/{spec.name}")


def start(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    write_batch: Callable[[Warehouse, DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` per micro-batch, resuming from the job's checkpoint in the warehouse.

    ``every`` is the trigger interval, such as ``"5 minutes"``; without it, the query processes
    the available data and stops. After a failure Spark replays the last batch, and tables that
    already committed it skip the write. ``write_batch`` may therefore write each table only once
    per batch. If it reads a table's existing rows to write another, it must write that table last.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # This session is the query's own copy. The setting keeps small cached batches from being
        # written as one file per shuffle partition.
        spark = batch.sparkSession
        spark.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        write_batch(
            Warehouse(spark, warehouse.root).during(name, f"{query_id}/{batch_id}"),
            batch,
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{name}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
