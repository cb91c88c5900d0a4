"""Tests for JDBC reads and writes, run against an embedded database."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from adtally import Database, Sources, Warehouse, refresh
from adtally.plans.archive import archive_facts
from adtally.plans.daily import restate_daily
from adtally.plans.facts import extract_clicks_after, load_tracked_impressions
from adtally.plans.repair import backfill_facts, repair
from adtally.schemas import (
    AD_CLICKS,
    AD_IMPRESSIONS,
    CAMPAIGN,
    DAILY_CLICKS,
    IMPRESSION,
    STAR_TABLES,
    SchemaMismatchError,
)
from adtally.sources.bounds import Bounds
from adtally.sources.tables import Table
from tests.support import (
    at,
    campaign,
    make_event,
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
)

OLD_DAY = date(2024, 12, 31)
DAY = date(2025, 1, 1)
JANUARY = Bounds.of_month(202501)


@pytest.fixture
def database(spark) -> Database:
    return Database.embedded(spark, batch_size=7)


def counts(spark, *pairs, day=DAY):
    rows = [
        {"campaign_id": id, "created_at": day, "count_of_clicks": n} for id, n in pairs
    ]
    return make_dataframe(spark, DAILY_CLICKS, rows)


@pytest.mark.parametrize("connections", [1, 3, 16])
def test_partitioned_read_returns_each_row_once(
    spark, database, awkward_dir, connections
):
    file_sources = Sources.in_folder(spark, awkward_dir)
    cutoff = at("2025-01-15 12:00:00")
    database.insert(AD_CLICKS, file_sources.clicks)
    extracted_df = replace(database, connections=connections).read(
        AD_CLICKS, Bounds(after=cutoff)
    )

    assert collect_sorted_rows(extracted_df) == collect_sorted_rows(
        file_sources.read(AD_CLICKS, Bounds(after=cutoff))
    )
    assert extracted_df.rdd.getNumPartitions() == connections
    assert """WHERE "created_at" > '2025-01-15 12:00:00'""" in get_physical_plan(
        extracted_df
    )


def test_jvm_time_zone_does_not_shift_timestamps_or_cutoff(spark, database):
    clicks = [
        make_event(1, 1, "2025-01-15 12:00:00"),
        make_event(2, 1, "2025-01-15 12:00:00.000001"),
    ]
    time_zone_cls = spark._jvm.java.util.TimeZone
    original_time_zone = time_zone_cls.getDefault()
    time_zone_cls.setDefault(time_zone_cls.getTimeZone("Asia/Kolkata"))
    try:
        database.insert(AD_CLICKS, make_dataframe(spark, AD_CLICKS, clicks))
        extracted = collect_sorted_rows(
            database.read(AD_CLICKS, Bounds(after=at("2025-01-15 12:00:00")))
        )
    finally:
        time_zone_cls.setDefault(original_time_zone)
    assert extracted == [tuple(clicks[1].values())]


def test_source_supports_custom_table_names_and_narrower_schema(
    spark, database, daylight_saving
):
    database.execute(
        'CREATE TABLE clicks ("id" INT PRIMARY KEY, "campaign_id" INT, "created_at" TIMESTAMP)',
        "INSERT INTO clicks VALUES (1, 1, '2025-03-09 02:30:00'), (2, 1, NULL),"
        " (3, 1, '2025-03-09 02:30:00.000001'), (4, 2, '2025-04-01 00:00:00')",
    )
    database.insert(
        CAMPAIGN, make_dataframe(spark, CAMPAIGN, [campaign(1, advertiser_id=None)])
    )
    sources = Sources.in_database(
        replace(database, table_names={"ad_clicks": "clicks"})
    )
    assert collect_sorted_rows(
        extract_clicks_after(sources, at("2025-03-09 02:30:00"))
    ) == [(3, None, 1, at("2025-03-09 02:30:00.000001"))]


def test_database_refresh_matches_file_refresh(spark, database, warehouse, awkward_dir):
    file_sources = Sources.in_folder(spark, awkward_dir)
    file_warehouse = Warehouse.at(spark)
    snapshot = file_sources.as_of(at("2025-01-15"))
    database.insert(CAMPAIGN, file_sources.campaign)
    for current, previous in (
        (snapshot, file_sources.as_of(at("1900-01-01"))),
        (file_sources, snapshot),
    ):
        for spec in (AD_IMPRESSIONS, AD_CLICKS):
            database.insert(spec, current.read(spec).exceptAll(previous.read(spec)))
        assert refresh(warehouse, Sources.in_database(database)) == refresh(
            file_warehouse, current
        )
    for spec in STAR_TABLES:
        assert collect_sorted_rows(warehouse.read(spec)) == collect_sorted_rows(
            file_warehouse.read(spec)
        )


def test_read_handles_empty_result(spark, database):
    database.insert(
        AD_CLICKS, make_dataframe(spark, AD_CLICKS, [make_event(1, 1, "2025-01-01")])
    )
    assert database.read(AD_CLICKS, Bounds(after=at("2026-01-01"))).isEmpty()


def test_missing_column_raises_before_any_write(database, warehouse):
    database.create(CAMPAIGN, AD_IMPRESSIONS)
    database.execute('CREATE TABLE ad_clicks ("id" INT, "created_at" TIMESTAMP)')
    with pytest.raises(SchemaMismatchError, match="campaign_id"):
        database.read(AD_CLICKS)
    with pytest.raises(SchemaMismatchError, match="campaign_id"):
        refresh(warehouse, Sources.in_database(database))
    assert not warehouse.specs()


def test_each_job_extracts_only_its_range_in_one_read(
    spark, database, warehouse, monkeypatch
):
    timestamps = [
        "2024-11-30 10:00",
        "2024-12-01",
        "2024-12-31 10:00",
        "2024-12-31 11:00",
        "2025-01-02",
    ]
    impressions = [
        make_event(id, 1, timestamp) for id, timestamp in enumerate(timestamps)
    ]
    database.create(AD_CLICKS)
    database.insert(CAMPAIGN, make_dataframe(spark, CAMPAIGN, [campaign(1)]))
    database.insert(AD_IMPRESSIONS, make_dataframe(spark, AD_IMPRESSIONS, impressions))
    refresh(warehouse, Sources.in_database(database).as_of(at("2024-12-31 10:30")))
    original_read, ids_per_read = Database.read, []

    def spy_read(self, spec, bounds):
        df = original_read(self, spec, bounds)
        if spec == AD_IMPRESSIONS:
            ids_per_read.append([row[0] for row in collect_sorted_rows(df)])
        return df

    def capture_reads(job, *args) -> list[list[int]]:
        ids_per_read.clear()
        job(warehouse, Sources.in_database(database), *args)
        return ids_per_read

    monkeypatch.setattr(Database, "read", spy_read)
    assert capture_reads(refresh) == [[3, 4]]
    assert capture_reads(refresh) == [[]]
    assert capture_reads(repair, IMPRESSION, OLD_DAY) == [[2, 3, 4]]
    assert capture_reads(restate_daily, IMPRESSION, DAY) == [[4]]
    assert capture_reads(backfill_facts, IMPRESSION, [202411]) == [[0]]
    assert capture_reads(load_tracked_impressions, at("2024-12-31 11:00")) == [[3, 4]]


def test_replace_deduplicates_rows_from_task_retries(spark, database):
    database.create(DAILY_CLICKS)
    assert database.replace(DAILY_CLICKS, JANUARY, counts(spark, (1, 5), (1, 5))) == 1


def test_failed_replace_rolls_back_and_drops_staging_table(spark, database):
    database.insert(DAILY_CLICKS, counts(spark, (1, 5)))
    database.execute('ALTER TABLE daily_clicks ADD CHECK ("count_of_clicks" > 0)')
    with pytest.raises(Exception, match="check constraint"):
        database.replace(DAILY_CLICKS, JANUARY, counts(spark, (1, -1)))

    assert collect_sorted_rows(database.read(DAILY_CLICKS)) == [(1, DAY, 5)]
    tables_query = "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') names"
    assert collect_sorted_rows(spark.read.jdbc(database.url, tables_query)) == [
        ("DAILY_CLICKS",)
    ]
