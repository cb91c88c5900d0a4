"""Validate and import campaigns uploaded as raw text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.text import parse_amount, parse_date, parse_id, trim_to_null
from adtally.operators.joins import join_lookup
from adtally.operators.staging import materialize
from adtally.plans.progress import report_load
from adtally.schemas import (
    CAMPAIGN,
    CAMPAIGN_UPLOADS,
    MAX_NAME_LENGTH,
    TEXT,
    TableSpec,
    build_schema,
)
from adtally.sources.tables import Warehouse

QUARANTINED_UPLOADS = TableSpec(
    "quarantined_uploads", build_schema(CAMPAIGN_UPLOADS.schema, status=TEXT)
)

_TYPED_COLUMNS = (
    "campaign_id",
    "bid",
    "budget",
    "start_date",
    "end_date",
    "advertiser_id",
)


def validate_uploads(
    uploads: DataFrame, campaign: DataFrame, advertiser: DataFrame
) -> DataFrame:
    """Return each line's typed values and ``status``, keeping the raw record in ``line``.

    The status is the first of ``bad_id``, ``bad_name``, ``bad_amount``, ``bad_date``,
    ``bad_advertiser`` and ``duplicate_id`` that applies, otherwise ``accepted``. If several valid
    lines share a new campaign id, only the one with the lowest ``line_id`` is accepted.
    """

    def is_present(field: str) -> Column:
        return trim_to_null(f"line.{field}").isNotNull()

    def is_malformed(field: str) -> Column:
        return is_present(field) & F.col(field).isNull()

    parsed = uploads.select(
        "line_id",
        F.struct(*CAMPAIGN_UPLOADS.columns).alias("line"),
        parse_id(trim_to_null("id")).alias("campaign_id"),
        parse_amount(trim_to_null("bid")).alias("bid"),
        parse_amount(trim_to_null("budget")).alias("budget"),
        parse_date(trim_to_null("start_date")).alias("start_date"),
        parse_date(trim_to_null("end_date")).alias("end_date"),
        parse_id(trim_to_null("advertiser_id")).alias("advertiser_id"),
    )
    advertiser_ids = advertiser.select(
        F.col("id").alias("advertiser_id"), F.lit(True).alias("has_owner")
    )
    error_code = (
        F.when(F.col("campaign_id").isNull(), "bad_id")
        .when(
            F.col("line.name").isNull() | (F.length("line.name") > MAX_NAME_LENGTH),
            "bad_name",
        )
        .when(F.col("bid").isNull() | F.col("budget").isNull(), "bad_amount")
        .when(is_malformed("start_date") | is_malformed("end_date"), "bad_date")
        .when(
            is_present("advertiser_id") & F.col("has_owner").isNull(), "bad_advertiser"
        )
    )
    validated = join_lookup(
        parsed, advertiser_ids, ["advertiser_id"], "line_id", "left"
    )
    validated = materialize(validated.withColumn("fault", error_code))
    accepted = (
        validated.filter(F.col("fault").isNull())
        .groupBy(F.col("campaign_id").alias("id"))
        .agg(F.min("line_id").alias("line_id"))
        .join(campaign.select("id"), "id", "left_anti")
        .select("line_id", F.lit("accepted").alias("verdict"))
    )
    status = F.coalesce("fault", "verdict", F.lit("duplicate_id")).alias("status")
    joined = validated.join(accepted, "line_id", "left")
    return joined.select("line_id", status, *_TYPED_COLUMNS, "line")


def import_uploads(
    warehouse: Warehouse, uploads: DataFrame, advertiser: DataFrame
) -> DataFrame:
    """Append accepted lines to the campaign table and quarantine rejected lines.

    Returns the status of every line, with the typed values of the accepted ones.
    """
    campaign = warehouse.table(CAMPAIGN)
    quarantine = warehouse.table(QUARANTINED_UPLOADS)
    validated = materialize(validate_uploads(uploads, campaign.read(), advertiser))
    is_accepted = F.col("status") == "accepted"

    rejected = validated.filter(~is_accepted).select("line.*", "status")
    report_load(
        quarantine.spec.name, quarantine.append(rejected.subtract(quarantine.read()))
    )
    audit_timestamps = dict.fromkeys(["updated_at", "created_at"], F.localtimestamp())
    new_campaigns = validated.filter(is_accepted).withColumns(
        {"id": F.col("campaign_id"), "name": F.col("line.name"), **audit_timestamps}
    )
    report_load(campaign.spec.name, campaign.append(new_campaigns))

    values = [
        F.when(is_accepted, F.col(column)).alias(column) for column in _TYPED_COLUMNS
    ]
    return validated.select("line_id", "status", *values)
