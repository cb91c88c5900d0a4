"""Check that the rows sorted per task stay bounded, regardless of input partition size.

Each output file corresponds to one task's sort.
"""

from __future__ import annotations

import re
from datetime import date
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from adtally import Sources, refresh
from adtally.plans import archive, daily, facts, repair
from adtally.plans.compaction import compact
from adtally.reports import star
from adtally.schemas import AD_IMPRESSIONS, EVENT_FEED, FACT_IMPRESSIONS, IMPRESSION
from adtally.streaming.facts import stream_facts
from adtally.streaming.following import load_then_follow, get_seen_ids_spec
from tests.support import (
    at,
    campaign,
    make_event,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    stop_before_publishing,
    write_sources,
)

NUM_EVENTS = 2_100_000
MAX_ROWS_PER_TASK = 2_000_000
NUM_DAYS = 30


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write one row group of skewed impressions, nearly all with the same timestamp."""
    source_dir = write_sources(
        tmp_path_factory.mktemp("crowded"), campaign=[campaign(1)]
    )
    ids = np.arange(NUM_EVENTS)
    offsets = np.where(ids % 100 == 0, NUM_EVENTS - ids, 0).astype("timedelta64[s]")
    timestamps = np.datetime64("2025-01-01", "us") + offsets
    columns = {
        "id": ids,
        "campaign_id": np.ones_like(ids),
        "created_at": timestamps,
        "arrived_at": timestamps,
    }
    pq.write_table(
        pa.table(columns),
        f"{source_dir}/ad_impressions.parquet",
        row_group_size=NUM_EVENTS,
    )
    return source_dir


@pytest.fixture
def crowded(spark, crowded_dir):
    return Sources.in_folder(spark, crowded_dir)


@pytest.fixture
def scattered(spark, tmp_path):
    """Yield sources with one impression per campaign per day, using a single shuffle partition."""
    campaigns = [campaign(id) for id in range(NUM_EVENTS // NUM_DAYS)]
    source_dir = write_sources(tmp_path / "scattered", campaign=campaigns)
    ids = np.arange(NUM_EVENTS)
    timestamps = np.datetime64("2025-01-01", "us") + (ids % NUM_DAYS).astype(
        "timedelta64[D]"
    )
    columns = {
        "id": ids,
        "campaign_id": ids // NUM_DAYS,
        "created_at": timestamps,
        "arrived_at": timestamps,
    }
    pq.write_table(pa.table(columns), f"{source_dir}/ad_impressions.parquet")
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield Sources.in_folder(spark, source_dir)


def assert_complete_with_bounded_sorts(warehouse, spec):
    paths = [urlparse(uri).path for uri in warehouse.read(spec).inputFiles()]
    sort_keys_per_file = [
        pq.ParquetFile(path).read(spec.sort_by)[0].to_numpy() for path in paths
    ]
    assert sum(map(len, sort_keys_per_file)) == NUM_EVENTS
    assert max(map(len, sort_keys_per_file)) <= MAX_ROWS_PER_TASK
    assert all((keys[:-1] <= keys[1:]).all() for keys in sort_keys_per_file)


def test_compaction_limits_sort_size(warehouse, crowded):
    facts_df = facts.build_facts(
        crowded.impressions, crowded.campaign, FACT_IMPRESSIONS
    )
    warehouse.table(FACT_IMPRESSIONS).append(facts_df)
    assert compact(warehouse, FACT_IMPRESSIONS).rows == NUM_EVENTS
    assert_complete_with_bounded_sorts(warehouse, FACT_IMPRESSIONS)


@pytest.mark.parametrize("load", [facts.load_facts, repair.repair])
def test_fact_load_limits_sort_size(warehouse, crowded, load):
    load(warehouse, crowded, IMPRESSION)
    assert_complete_with_bounded_sorts(warehouse, FACT_IMPRESSIONS)


def test_backfill_limits_sort_size(warehouse, crowded):
    repair.backfill_facts(warehouse, crowded, IMPRESSION, [202501])
    assert_complete_with_bounded_sorts(warehouse, FACT_IMPRESSIONS)


def test_tracked_load_limits_sort_size(warehouse, crowded):
    facts.load_tracked_impressions(warehouse, crowded)
    assert_complete_with_bounded_sorts(warehouse, facts.TRACKED_IMPRESSIONS)


def test_micro_batch_limits_sort_size(spark, warehouse, crowded, crowded_dir):
    reader = spark.readStream.schema(AD_IMPRESSIONS.schema)
    events_df = reader.parquet(crowded_dir, pathGlobFilter="ad_impressions.parquet")
    stream_facts(warehouse, events_df, crowded.campaign, IMPRESSION).awaitTermination()
    assert_complete_with_bounded_sorts(warehouse, FACT_IMPRESSIONS)


def test_archiving_limits_sort_size(warehouse, crowded):
    facts_df = facts.build_facts(
        crowded.impressions, crowded.campaign, FACT_IMPRESSIONS
    )
    warehouse.table(FACT_IMPRESSIONS).append(facts_df)
    archive.archive_facts(warehouse, IMPRESSION, at("2025-02-01"))
    assert_complete_with_bounded_sorts(warehouse, IMPRESSION.archive)
    assert warehouse.read(FACT_IMPRESSIONS).count() == 0


def test_initial_load_before_streaming_limits_sort_size(
    spark, warehouse, crowded, crowded_dir
):
    reader = spark.readStream.schema(EVENT_FEED.schema)
    feed_df = reader.parquet(crowded_dir, pathGlobFilter="event_feed.parquet")
    source_dfs = crowded.campaign, crowded.impressions, crowded.clicks
    load_then_follow(warehouse, feed_df, *source_dfs).awaitTermination()
    assert_complete_with_bounded_sorts(warehouse, get_seen_ids_spec(IMPRESSION))
    assert_complete_with_bounded_sorts(warehouse, FACT_IMPRESSIONS)


def test_restarted_refresh_sorts_facts_once_per_write(
    warehouse, make_sources, monkeypatch
):
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        if f"/{FACT_IMPRESSIONS.name}/" in path:
            written_dfs.append(writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    days = ["2025-02-02", "2025-01-31", "2025-02-01", "2025-01-01"]
    impressions = [make_event(id, 1, day) for id, day in enumerate(days)]
    sources = make_sources(campaign=[campaign(1)], ad_impressions=impressions)
    with stop_before_publishing(FACT_IMPRESSIONS):
        refresh(warehouse, sources)
    refresh(warehouse, sources)

    assert [
        len(re.findall(r"\(\d+\) Sort\b", get_physical_plan(df))) for df in written_dfs
    ] == [1, 1]
    paths = sorted(
        urlparse(uri).path for uri in warehouse.read(FACT_IMPRESSIONS).inputFiles()
    )
    stored_facts = pa.concat_tables(pq.ParquetFile(path).read() for path in paths)
    assert stored_facts["timestamp"].to_pylist() == sorted(map(at, days))


def test_stored_kpis_include_facts_from_all_write_tasks(warehouse, crowded):
    refresh(warehouse, crowded)
    (kpis,) = star.campaign_kpis(warehouse).collect()
    assert kpis.cost == NUM_EVENTS
    assert_complete_with_bounded_sorts(warehouse, FACT_IMPRESSIONS)


def test_kpi_refresh_limits_daily_sort_size(warehouse, scattered):
    refresh(warehouse, scattered)
    cost_counts_df = star.campaign_kpis(warehouse).groupBy("cost").count()
    assert collect_sorted_rows(cost_counts_df) == [(NUM_DAYS, NUM_EVENTS // NUM_DAYS)]
    assert_complete_with_bounded_sorts(warehouse, IMPRESSION.daily)


def test_daily_restatement_limits_sort_size(warehouse, scattered):
    daily.load_daily(warehouse, scattered, IMPRESSION)
    daily.restate_daily(warehouse, scattered, IMPRESSION, date(2025, 1, 2))
    assert_complete_with_bounded_sorts(warehouse, IMPRESSION.daily)


def test_daily_count_repair_limits_sort_size_of_month_rewrite(
    warehouse, scattered, make_sources
):
    daily_df = daily.build_daily_rows(
        scattered.impressions, scattered.campaign, IMPRESSION
    )
    warehouse.table(IMPRESSION.daily).append(daily_df)
    impressions = [make_event(id, 1, "2025-01-01") for id in range(3)]
    repair.repair(
        warehouse,
        make_sources(campaign=[campaign(1)], ad_impressions=impressions),
        IMPRESSION,
    )
    counts_df = (
        warehouse.read(IMPRESSION.daily).groupBy(IMPRESSION.count_column).count()
    )
    assert collect_sorted_rows(counts_df) == [(1, NUM_EVENTS - 1), (3, 1)]
    assert_complete_with_bounded_sorts(warehouse, IMPRESSION.daily)


def test_merging_daily_count_deltas_limits_sort_size(warehouse, scattered):
    ledger = daily.daily_ledger(IMPRESSION)
    ledger.add(
        warehouse,
        daily.build_daily_rows(scattered.impressions, scattered.campaign, IMPRESSION),
    )
    ledger.fold(warehouse)
    assert_complete_with_bounded_sorts(warehouse, IMPRESSION.daily)
