"""Tests for the side effects and input validation of the intake jobs."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adtally import Sources
from adtally.intake import constraints, feed, queries, setup, uploads
from adtally.schemas import (
    AD_CLICKS,
    AD_IMPRESSIONS,
    ADVERTISER,
    CAMPAIGN,
    SOURCE_TABLES,
    SchemaMismatchError,
)
from tests.support import (
    campaign,
    make_event,
    collect_sorted_rows,
    stop_before_publishing,
    write_sources,
)


@pytest.mark.parametrize(
    "change",
    [
        lambda table: table.drop_columns("arrived_at"),
        lambda table: table.append_column("extra", pa.array([1])),
        lambda table: table.set_column(0, "id", pa.array([1], pa.int32())),
    ],
    ids=["missing column", "extra column", "other type"],
)
def test_export_schema_mismatch_aborts_entire_ingest(warehouse, tmp_path, change):
    export_dir = write_sources(
        tmp_path / "in", campaign=[campaign(1)], ad_clicks=[make_event(1, 1, None)]
    )
    path = f"{export_dir}/ad_clicks.parquet"
    pq.write_table(change(pq.read_table(path)), path)
    with pytest.raises(SchemaMismatchError, match="ad_clicks"):
        setup.ingest(warehouse, export_dir)
    assert setup.list_tables(warehouse).isEmpty()


def test_reset_requires_confirmation_and_leaves_usable_tables(warehouse, awkward_dir):
    row_counts = {
        report.table: report.rows_written
        for report in setup.ingest(warehouse, awkward_dir)
    }
    with pytest.raises(ValueError, match="confirm"):
        setup.reset_sources(warehouse)
    assert dict(collect_sorted_rows(setup.list_tables(warehouse))) == row_counts

    reset_order = ["ad_clicks", "ad_impressions", "campaign", "advertiser"]
    expected = [
        (name, step, row_counts[name], 0)
        for step, name in enumerate(reset_order, start=1)
    ]
    assert collect_sorted_rows(setup.reset_sources(warehouse, confirm=True)) == sorted(
        expected
    )

    setup.ingest(warehouse, awkward_dir)
    assert dict(collect_sorted_rows(setup.list_tables(warehouse))) == row_counts


def test_reset_of_uninitialized_warehouse_creates_no_tables(warehouse):
    with pytest.raises(FileNotFoundError):
        setup.reset_sources(warehouse, confirm=True)
    assert warehouse.specs() == []


def test_interrupted_reset_preserves_referential_integrity(warehouse, awkward_dir):
    setup.ingest(warehouse, awkward_dir)
    with stop_before_publishing(CAMPAIGN):
        setup.reset_sources(warehouse, confirm=True)
    non_empty_tables = [spec for spec in SOURCE_TABLES if warehouse.read(spec).count()]
    assert non_empty_tables == [ADVERTISER, CAMPAIGN]


def test_all_constraint_violations_are_counted_and_stored(
    warehouse, make_sources, as_if_large
):
    sources = make_sources(
        advertiser=[{"id": 1, "name": "🛒" * 255}, {"id": 1, "name": "n" * 256}, {}],
        campaign=[
            campaign(1, name=""),
            campaign(2, advertiser_id=None),
            {"id": 3, "advertiser_id": 8},
        ],
        ad_impressions=[make_event(5, 1, None)] * 25_001
        + [make_event(6, None, None), make_event(None, 9, None)],
        ad_clicks=[make_event(None, 1, None)] * 2,
    )
    violation_counts = collect_sorted_rows(
        constraints.check_constraints(warehouse, sources)
    )
    violations_df = (
        warehouse.read(constraints.VIOLATIONS)
        .groupBy("table_name", "rule", "id")
        .count()
    )

    assert collect_sorted_rows(violations_df) == [
        ("ad_clicks", "null_id", None, 2),
        ("ad_impressions", "duplicate_id", 5, 25_000),
        ("ad_impressions", "null_id", None, 1),
        ("ad_impressions", "unknown_campaign", None, 1),
        ("advertiser", "duplicate_id", 1, 1),
        ("advertiser", "long_name", 1, 1),
        ("advertiser", "null_id", None, 1),
        ("advertiser", "null_name", None, 1),
        ("campaign", "null_bid", 3, 1),
        ("campaign", "null_budget", 3, 1),
        ("campaign", "null_name", 3, 1),
        ("campaign", "unknown_advertiser", 3, 1),
    ]
    assert len(violation_counts) == 17
    assert [row for row in violation_counts if row[2]] == collect_sorted_rows(
        violations_df.drop("id")
    )


def test_each_upload_is_either_stored_or_quarantined_unchanged(
    spark, warehouse, awkward_dir
):
    sources = Sources.in_folder(spark, awkward_dir)
    statuses_df = queries.import_campaign_uploads(spark, awkward_dir, warehouse.root)
    uploads_df = sources.uploads.join(
        statuses_df.select("line_id", "status", "campaign_id"), "line_id"
    )
    is_accepted = F.col("status") == "accepted"

    inserted_df = (
        warehouse.read(CAMPAIGN).exceptAll(sources.campaign).select("id", "name")
    )
    assert collect_sorted_rows(inserted_df) == collect_sorted_rows(
        uploads_df.filter(is_accepted).select("campaign_id", "name")
    )
    quarantined_df = warehouse.read(uploads.QUARANTINED_UPLOADS)
    assert collect_sorted_rows(quarantined_df) == collect_sorted_rows(
        uploads_df.filter(~is_accepted).drop("campaign_id")
    )
    assert statuses_df.select("status").distinct().count() == 7

    rerun_df = queries.import_campaign_uploads(spark, awkward_dir, warehouse.root)
    assert rerun_df.filter(is_accepted).isEmpty()
    assert (
        warehouse.read(CAMPAIGN).count()
        == sources.campaign.count() + inserted_df.count()
    )


def test_parsing_stores_valid_events_and_quarantines_bad_messages(
    spark, warehouse, awkward_dir
):
    statuses_df = queries.parse_event_feed(spark, awkward_dir, warehouse.root)
    messages_df = Sources.in_folder(spark, awkward_dir).feed.join(
        statuses_df, "message_id"
    )

    invalid_df = messages_df.filter(F.col("status").startswith("bad_"))
    quarantined_df = warehouse.read(feed.QUARANTINED_MESSAGES)
    assert collect_sorted_rows(quarantined_df) == collect_sorted_rows(
        invalid_df.select(quarantined_df.columns)
    )
    for kind, spec in (("impression", AD_IMPRESSIONS), ("click", AD_CLICKS)):
        valid_df = messages_df.filter(
            (F.col("status") == "ok") & (F.col("kind") == kind)
        )
        expected_df = valid_df.select(
            "event_id", "campaign_id", "created_at", "received_at"
        )
        assert collect_sorted_rows(warehouse.read(spec)) == collect_sorted_rows(
            expected_df
        )


def test_feed_merge_is_idempotent(spark, warehouse, awkward_dir):
    inserted_df = queries.merge_event_feed(spark, awkward_dir, warehouse.root)
    row_counts = collect_sorted_rows(setup.list_tables(warehouse))

    assert queries.merge_event_feed(spark, awkward_dir, warehouse.root).isEmpty()
    assert collect_sorted_rows(setup.list_tables(warehouse)) == row_counts
    new_clicks_df = inserted_df.filter("kind = 'click'").drop("kind")
    expected_df = Sources.in_folder(spark, awkward_dir).clicks.unionByName(
        new_clicks_df
    )
    assert collect_sorted_rows(warehouse.read(AD_CLICKS)) == collect_sorted_rows(
        expected_df
    )
