from pathlib import Path
from urllib.parse import urlparse

import pytest

from adtally.llm import frames
from adtally.llm.frames import broadcast_if_small, stored, materialize_and_clean_up
from tests.support import get_physical_plan, settings


def test_cleanup_removes_only_intermediate_files(spark):
    original_conf = spark.conf.getAll
    input_df = stored(spark.range(5))
    intermediate_files = []

    def duplicate_rows(df):
        intermediate_df = stored(df.union(df))
        intermediate_files.extend(
            Path(urlparse(file).path) for file in intermediate_df.inputFiles()
        )
        return intermediate_df

    assert (
        materialize_and_clean_up(duplicate_rows, input_df).count() == 10
        and input_df.count() == 5
    )
    assert intermediate_files and not any(file.exists() for file in intermediate_files)
    assert original_conf.items() <= spark.conf.getAll.items()


@pytest.mark.parametrize(("rows", "is_broadcast"), [(10, True), (11, False)])
def test_broadcasts_only_within_row_threshold(
    spark, as_if_large, monkeypatch, rows, is_broadcast
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 10)
    joined_df = spark.range(100).join(broadcast_if_small(spark.range(rows)), "id")
    assert ("Broadcast" in get_physical_plan(joined_df), joined_df.count()) == (
        is_broadcast,
        rows,
    )


def test_materialization_splits_skewed_join_when_session_disables_aqe(
    spark, as_if_large
):
    session_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    skewed_df = spark.range(30_000, numPartitions=6).selectExpr(
        "id", "greatest(id % 100, 90) AS key"
    )
    with settings(spark, session_conf):
        joined_df = stored(skewed_df.join(spark.range(100).toDF("key"), "key"))
        assert spark.conf.get("spark.sql.adaptive.enabled") == "false"
    assert joined_df.count() == 30_000
    assert (
        joined_df.filter("key = 90").select("_metadata.file_path").distinct().count()
        == 6
    )
