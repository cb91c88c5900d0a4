"""Test that tables commit atomically, reject conflicting writes and preserve their file layout."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adtally.plans.compaction import compact
from adtally.schemas import (
    AD_CLICKS,
    CAMPAIGN_DIMENSION,
    FACT_CLICKS,
    SOURCE_TABLES,
    STAR_TABLES,
    SchemaMismatchError,
)
from adtally.sources.tables import ConcurrentWriteError, Table
from tests.support import (
    at,
    make_event,
    make_dataframe,
    collect_sorted_rows,
    stop_before_publishing,
)


def facts(spark, *timestamps):
    rows = [{"campaign_id": 1, "timestamp": at(ts)} for ts in timestamps]
    return make_dataframe(spark, FACT_CLICKS, rows)


def read_timestamps_per_file(table):
    paths = sorted(urlparse(uri).path for uri in table.read().inputFiles())
    return [pq.ParquetFile(path).read()["timestamp"].to_pylist() for path in paths]


@pytest.mark.parametrize(
    "spec", [*SOURCE_TABLES, *STAR_TABLES], ids=lambda spec: spec.name
)
def test_empty_table_has_declared_schema(warehouse, spec):
    warehouse.create(spec)
    assert warehouse.read(spec).schema == spec.schema
    assert warehouse.read(spec).count() == 0
    assert warehouse.specs() == [spec]


def test_read_does_not_create_missing_table(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read(FACT_CLICKS)
    assert warehouse.specs() == []


def test_schema_mismatch_is_rejected(spark, warehouse):
    table = warehouse.table(FACT_CLICKS)
    with pytest.raises(SchemaMismatchError):
        table.append(facts(spark, "2025-01-01").withColumn("campaign_id", F.lit("1")))
    with pytest.raises(SchemaMismatchError):
        warehouse.table(replace(CAMPAIGN_DIMENSION, name=FACT_CLICKS.name))


def test_files_are_partitioned_by_month_and_sorted_by_timestamp(spark, warehouse):
    table = warehouse.table(FACT_CLICKS)
    timestamps = [
        f"2025-{month:02}-{day:02}" for day in (9, 2, 28, 14, 2) for month in (2, 1)
    ]
    assert table.append(facts(spark, *timestamps)) == 10
    assert table.partitions == [202501, 202502]
    for file_timestamps in read_timestamps_per_file(table):
        assert file_timestamps == sorted(file_timestamps)
        assert len({ts.month for ts in file_timestamps}) == 1


def test_partition_overwrite_does_not_rewrite_other_partitions(spark, warehouse):
    table = warehouse.table(FACT_CLICKS)
    table.append(facts(spark, "2024-12-31", "2025-01-01", "2025-02-01"))
    snapshot_df = table.read()
    december_files = table.read([202412]).inputFiles()

    table.replace(facts(spark, "2025-01-20"), [202501, 202502])

    assert [row[2] for row in collect_sorted_rows(table.read())] == [
        at("2024-12-31"),
        at("2025-01-20"),
    ]
    assert table.read([202412]).inputFiles() == december_files
    assert snapshot_df.count() == 3
    assert [Path(path).name for path in table.unused_folders()] == [
        "month=202501",
        "month=202502",
    ]


def test_task_failure_during_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table(AD_CLICKS)
    table.append(make_dataframe(spark, AD_CLICKS, [make_event(1, 1, "2025-01-01")]))
    failing_df = spark.range(100, numPartitions=4).select(
        F.when(F.col("id") < 90, F.col("id"))
        .otherwise(F.raise_error("disk full"))
        .alias("id")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df.to(AD_CLICKS.schema))
    assert warehouse.read(AD_CLICKS).count() == 1


def test_stale_writer_raises_concurrent_write_error(spark, warehouse):
    first_writer = warehouse.table(FACT_CLICKS)
    second_writer = warehouse.table(FACT_CLICKS)
    first_writer.append(facts(spark, "2025-01-01"))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(facts(spark, "2025-01-01"))
    assert warehouse.read(FACT_CLICKS).count() == 1


def test_exactly_one_concurrent_writer_commits(warehouse):
    for version in range(1, 12):
        tables = [warehouse.table(FACT_CLICKS) for _ in range(6)]
        with ThreadPoolExecutor(len(tables)) as pool:
            futures = [pool.submit(Table.publish, table, []) for table in tables]
        errors = [type(future.exception()) for future in futures if future.exception()]
        assert errors == [ConcurrentWriteError] * 5
        assert warehouse.table(FACT_CLICKS).version == version


def test_append_is_idempotent_per_job_step(spark, warehouse):
    df = facts(spark, "2025-01-01")
    write_counts = [
        warehouse.during("job", step).table(FACT_CLICKS).append(df) for step in "aab"
    ]
    assert write_counts == [1, 0, 1]


def test_registered_views_expose_month_partition_column(spark, warehouse):
    warehouse.table(FACT_CLICKS).append(
        facts(spark, "2024-12-31", "2025-01-01", "2025-01-02")
    )
    warehouse.register_views()
    assert (
        spark.sql("SELECT count(*) FROM fact_clicks WHERE month = 202501").first()[0]
        == 2
    )


@pytest.fixture
def fragmented(spark, warehouse):
    table = warehouse.table(FACT_CLICKS)
    for day in range(1, 9):
        table.append(
            facts(spark, f"2025-01-{day:02}", f"2025-01-{20 - day}", "2024-12-24")
        )
    return table


def test_compaction_preserves_all_rows_in_fewer_sorted_files(warehouse, fragmented):
    result = compact(warehouse, FACT_CLICKS)
    compacted = warehouse.table(FACT_CLICKS)
    assert collect_sorted_rows(compacted.read()) == collect_sorted_rows(
        fragmented.read()
    )
    assert result.rows == 24
    assert result.files_before == len(fragmented.read().inputFiles()) >= 16
    assert result.files_after == len(compacted.read().inputFiles()) <= 5
    timestamps = [
        ts
        for file_timestamps in read_timestamps_per_file(compacted)
        for ts in file_timestamps
    ]
    assert timestamps == sorted(timestamps)


def test_compacting_one_partition_leaves_others_unchanged(warehouse, fragmented):
    compact(warehouse, FACT_CLICKS, [202501])
    compacted = warehouse.table(FACT_CLICKS)
    assert set(compacted.read([202412]).inputFiles()) == set(
        fragmented.read([202412]).inputFiles()
    )
    assert collect_sorted_rows(compacted.read()) == collect_sorted_rows(
        fragmented.read()
    )


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(warehouse, fragmented):
    with stop_before_publishing(FACT_CLICKS):
        compact(warehouse, FACT_CLICKS)
    assert collect_sorted_rows(warehouse.read(FACT_CLICKS)) == collect_sorted_rows(
        fragmented.read()
    )
