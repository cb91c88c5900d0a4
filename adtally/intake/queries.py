"""Entry points for running ingestion jobs on a directory of source tables.

Jobs write to the tables in ``warehouse_dir`` or, if it is omitted, to new tables in the session's
scratch directory. The source directory is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.intake import constraints, feed, setup, uploads
from adtally.operators.staging import materialize
from adtally.schemas import (
    AD_CLICKS,
    AD_IMPRESSIONS,
    CAMPAIGN,
    SOURCE_TABLES,
    TableSpec,
)
from adtally.sources.inputs import Sources
from adtally.sources.tables import Warehouse


def create_and_list_tables(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create the ten tables, ingest the source data, and list the tables with their row counts."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    setup.create_tables(warehouse)
    _ingest_if_empty(warehouse, source_dir, *SOURCE_TABLES)
    # Table creation is idempotent: rerunning it preserves data and validates the stored schemas.
    setup.create_tables(warehouse)
    return setup.list_tables(warehouse)


def constraint_violations(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count violations of each primary key, foreign key, not-null and length constraint."""
    sources = Sources.in_folder(spark, source_dir)
    return constraints.check_constraints(Warehouse.at(spark, warehouse_dir), sources)


def import_campaign_uploads(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append valid uploads to a stored copy of the campaign table and return each line's status."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    sources = Sources.in_folder(spark, source_dir)
    _ingest_if_empty(warehouse, source_dir, CAMPAIGN)
    return uploads.import_uploads(warehouse, sources.uploads, sources.advertiser)


def parse_event_feed(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the feed into typed event tables and return each message's status and parsed values."""
    messages = materialize(
        feed.parse_messages(Sources.in_folder(spark, source_dir).feed)
    )
    feed.merge_messages(Warehouse.at(spark, warehouse_dir), messages)
    return feed.with_message_status(messages)


def merge_event_feed(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the feed into stored copies of both event tables and return the inserted events."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    _ingest_if_empty(warehouse, source_dir, AD_IMPRESSIONS, AD_CLICKS)
    messages = materialize(
        feed.parse_messages(Sources.in_folder(spark, source_dir).feed)
    )
    return feed.merge_messages(warehouse, messages)


def _ingest_if_empty(warehouse: Warehouse, source_dir: str, *specs: TableSpec) -> None:
    if empty_tables := [spec for spec in specs if not warehouse.table(spec).folders]:
        setup.ingest(warehouse, source_dir, *empty_tables)
