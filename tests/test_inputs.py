import pyarrow.parquet as pq
import pytest

from adtally import Sources
from adtally.schemas import AD_CLICKS, SchemaMismatchError
from tests.support import (
    make_arrow_table,
    make_event,
    collect_sorted_rows,
    write_sources,
)

CLICKS = [make_event(1, 7, "2025-01-01"), make_event(2, 8, "2025-01-02")]


def test_schema_validation_triggers_no_spark_job(spark, tmp_path):
    source_dir = write_sources(tmp_path / "100% of the clicks", ad_clicks=CLICKS)
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    initial_job_ids = set(get_job_ids())
    clicks_df = Sources.in_folder(spark, source_dir).clicks
    assert set(get_job_ids()) <= initial_job_ids
    assert collect_sorted_rows(clicks_df.select("id", "campaign_id")) == [
        (1, 7),
        (2, 8),
    ]


def test_reads_partition_column_from_directory_names(spark, tmp_path):
    clicks = make_arrow_table(AD_CLICKS, CLICKS)
    pq.write_to_dataset(
        clicks, tmp_path / "ad_clicks.parquet", partition_cols=["campaign_id"]
    )
    clicks_df = Sources.in_folder(spark, str(tmp_path)).clicks
    assert collect_sorted_rows(clicks_df.select("id", "campaign_id")) == [
        (1, 7),
        (2, 8),
    ]


def test_missing_column_raises_on_both_check_and_read(spark, tmp_path):
    clicks = make_arrow_table(AD_CLICKS, CLICKS).drop_columns("campaign_id")
    pq.write_table(clicks, tmp_path / "ad_clicks.parquet")
    sources = Sources.in_folder(spark, str(tmp_path))
    for method in (sources.check, sources.read):
        with pytest.raises(SchemaMismatchError, match="campaign_id"):
            method(AD_CLICKS)
