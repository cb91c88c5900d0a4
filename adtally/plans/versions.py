"""Resolve campaign versions from the base campaign table and its change records.

The latest version has the greatest ``updated_at``, with nulls treated as oldest. Ties go to the
greatest ``change_id``, so a change record takes precedence over the base row, whose ``change_id``
is null. Duplicate and out-of-order deliveries therefore do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.frames import union_all
from adtally.operators.ordered import (
    RunningAggregate,
    add_running_aggregates,
    assign_slices,
)
from adtally.schemas import CAMPAIGN, INT


def union_campaign_versions(campaign: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the campaigns and their updates using the ``campaign_updates`` schema."""
    return union_all([updates, campaign.withColumnRenamed("id", "campaign_id")])


def select_price_columns(versions: DataFrame) -> DataFrame:
    return versions.select("campaign_id", "updated_at", "change_id", "bid", "budget")


def latest(versions: DataFrame) -> DataFrame:
    """Return the latest version of each campaign."""
    return _select_latest_versions(versions, ["campaign_id"])


def deduplicate_versions(versions: DataFrame) -> DataFrame:
    """Keep the version with the greatest ``change_id`` for each campaign and ``updated_at``."""
    return _select_latest_versions(versions, ["campaign_id", "updated_at"])


def to_campaign_schema(versions: DataFrame) -> DataFrame:
    """Project versions, one per campaign, onto the ``campaign`` schema, omitting absent columns."""
    renamed_df = versions.withColumnRenamed("campaign_id", "id")
    return renamed_df.select(
        [column for column in CAMPAIGN.columns if column in renamed_df.columns]
    )


def current_campaigns(campaign: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the campaign table with all updates applied."""
    return to_campaign_schema(latest(union_campaign_versions(campaign, updates)))


def get_current_prices(campaign: DataFrame, updates: DataFrame) -> DataFrame:
    """Like ``current_campaigns``, but prune attributes to bid and budget before the shuffle."""
    return to_campaign_schema(
        latest(select_price_columns(union_campaign_versions(campaign, updates)))
    )


def with_new_campaigns(campaign: DataFrame, updates: DataFrame) -> DataFrame:
    """Add the campaigns that appear only in the updates, leaving existing campaigns unchanged."""
    new_campaigns = to_campaign_schema(latest(updates)).join(
        campaign, "id", "left_anti"
    )
    return campaign.unionByName(new_campaigns)


def build_price_history(campaign: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per campaign and period of unchanged bid and budget."""
    keys, order_by = ["campaign_id"], ["updated_at"]
    versions = assign_slices(
        deduplicate_versions(
            select_price_columns(union_campaign_versions(campaign, updates))
        ),
        keys,
        order_by,
    )
    prices = F.struct("bid", "budget")
    previous_version = RunningAggregate(
        F.max, F.struct("updated_at", prices.alias("prices"))
    )
    changes = add_running_aggregates(
        versions, keys, order_by, previous=previous_version
    )
    changes = changes.filter(~prices.eqNullSafe(F.col("previous.prices")))
    periods = add_running_aggregates(
        changes,
        keys,
        order_by,
        earlier=RunningAggregate(F.sum, F.lit(1)),
        valid_to=RunningAggregate(F.min, F.col("updated_at"), after=True),
    )
    return periods.select(
        "campaign_id",
        (F.coalesce("earlier", F.lit(0)) + 1).cast(INT).alias("version"),
        "bid",
        "budget",
        F.col("updated_at").alias("valid_from"),
        "valid_to",
    )


def _select_latest_versions(versions: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest version per key.

    Uses an aggregate instead of a window so partial aggregation reduces rows before the shuffle.
    """
    payload = F.struct(*(column for column in versions.columns if column not in keys))
    latest_payload = F.max_by(payload, F.struct("updated_at", "change_id"))
    return (
        versions.groupBy(keys)
        .agg(latest_payload.alias("winner"))
        .select(*keys, "winner.*")
    )
