"""Generate advertisers, campaigns, impressions and clicks.

Every value is a function of the seed and the row id, so the output is independent of partitioning.
Child ids are contiguous per parent, so the parent id can be computed without a join.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.amounts import integer_divide
from adtally.functions.draws import random_amount, random_int_between
from adtally.functions.times import timestamp_literal, seconds
from adtally.operators.counts import (
    campaign_lookup,
    attach_campaign_counts,
    lifetime_counts,
    filter_complete_events,
)
from adtally.operators.joins import join_lookup
from adtally.operators.ordered import add_running_totals
from adtally.operators.sampling import exact_sample
from adtally.operators.staging import materialize
from adtally.plans.progress import report_load
from adtally.schemas import AD_CLICKS, AD_IMPRESSIONS, ADVERTISER, CAMPAIGN, INT
from adtally.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)

# Inclusive ranges for the generated values.
BID_CENTS = (50, 500)
BUDGET_CENTS = (5_000, 50_000)
FLIGHT_DAYS = (7, 30)
IMPRESSION_AGE_MINUTES = (0, 8 * 24 * 60 - 1)
CLICK_DELAY_SECONDS = (1, 120)

_ROWS_PER_TASK = 5_000_000


def sample_clicks(impressions: DataFrame, ratio: float, seed: int) -> DataFrame:
    """Generate exactly ``floor(n * ratio)`` clicks per campaign with ``n`` timestamped impressions.

    Impressions are sampled without replacement. ``click_no`` is a per-campaign sequence number.
    Each click reuses its impression's ``id``, which makes it unique without global numbering.
    """
    delay = seconds(random_int_between("id", "delay", seed, CLICK_DELAY_SECONDS))
    complete_impressions = filter_complete_events(impressions).select(
        "id", "campaign_id", "created_at"
    )
    return exact_sample(complete_impressions, "campaign_id", ratio, seed).select(
        "campaign_id",
        F.col("pick").alias("click_no"),
        "id",
        F.col("id").alias("impression_id"),
        (F.col("created_at") + delay).alias("created_at"),
    )


def add_requested_clicks(
    clicks_table: Table,
    requested_campaigns: DataFrame,
    impressions: DataFrame,
    campaign: DataFrame,
    ratio: float,
    seed: int = 0,
) -> DataFrame:
    """Append ``sample_clicks`` for each requested ``campaign_id``, with ids after the current max.

    Returns each campaign's count of timestamped ``impressions`` and its ``status``, in order of
    precedence: ``no_impressions``, ``unknown_campaign`` or ``ok``. Only ``ok`` campaigns get
    clicks; a rejected campaign does not block the others.
    """
    counts = attach_campaign_counts(
        requested_campaigns.select("campaign_id").distinct(),
        lifetime_counts(impressions=impressions),
    )
    known_campaigns = campaign_lookup(campaign, F.lit("ok").alias("status"))
    rejection_reason = F.when(F.col("impressions") == 0, "no_impressions")
    status = F.coalesce(rejection_reason, "status", F.lit("unknown_campaign")).alias(
        "status"
    )
    joined = counts.join(known_campaigns, "campaign_id", "left")
    statuses = materialize(joined.select("campaign_id", status, "impressions"))
    rejected = statuses.filter(F.col("status") != "ok").groupBy("status")
    for reason, count, example_id in rejected.agg(
        F.count("*"), F.min("campaign_id")
    ).collect():
        log.warning(
            "%s: no clicks for %d campaigns, such as %s", reason, count, example_id
        )

    accepted = statuses.filter(F.col("status") == "ok").select("campaign_id")
    eligible_impressions = join_lookup(
        impressions, accepted, ["campaign_id"], "id", "left_semi"
    )
    sampled_clicks = materialize(sample_clicks(eligible_impressions, ratio, seed))
    numbered_clicks, _ = add_running_totals(sampled_clicks, ["id"], number=F.lit(1))
    columns = {
        "id": F.col("number") + _get_max_id(clicks_table),
        "arrived_at": F.col("created_at"),
    }
    report_load(
        clicks_table.spec.name,
        clicks_table.append(numbered_clicks.withColumns(columns)),
    )
    return statuses


@dataclass(frozen=True)
class Generator:
    """Appends synthetic rows to a warehouse's source tables, with ids after the current max."""

    warehouse: Warehouse
    now: datetime
    seed: int = 0

    def add_dataset(
        self,
        advertisers: int = 2,
        campaigns_each: int = 3,
        impressions_each: int = 100,
        click_ratio: float = 0.1,
    ) -> None:
        """Add advertisers with their campaigns, and those campaigns' impressions and clicks."""
        campaign_ids = self.add_campaigns(
            self.add_advertisers(advertisers), campaigns_each
        )
        is_new = _in_id_range(
            "id", self.add_impressions(campaign_ids, impressions_each)
        )
        impressions = self.warehouse.read(AD_IMPRESSIONS).filter(is_new)
        clicks = sample_clicks(impressions, click_ratio, self.seed)
        table = self.warehouse.table(AD_CLICKS)
        columns = {
            "id": F.col("id") + _get_max_id(table),
            "arrived_at": F.col("created_at"),
        }
        self._append(table, clicks.withColumns(columns))

    def add_advertisers(self, count: int) -> range:
        """Add advertisers named A to Z, then A2 to Z2 and so on; return their ids."""
        table = self.warehouse.table(ADVERTISER)
        ids, df = self._new_rows(table, count)
        index = F.col("id") - ids.start
        suffix = integer_divide(index, 26) + 1
        letter = F.char(index % 26 + ord("A"))
        name = F.concat_ws("", F.lit("Advertiser "), letter, F.when(suffix > 1, suffix))
        self._append(table, df.withColumns({"name": name, **self._audit_columns()}))
        return ids

    def add_campaigns(self, advertiser_ids: range, each: int) -> range:
        """Add ``each`` campaigns per advertiser, all starting today."""
        self._require(self.warehouse.table(ADVERTISER), advertiser_ids)
        table = self.warehouse.table(CAMPAIGN)
        ids, df = self._new_rows(table, len(advertiser_ids) * each)
        advertiser_id = _compute_parent_id(ids, advertiser_ids, each)
        today = F.lit(self.now.date())
        campaign_number = (F.col("id") - ids.start) % each + 1
        flight_days = random_int_between("id", "flight", self.seed, FLIGHT_DAYS).cast(
            INT
        )
        columns = {
            "name": F.concat_ws("_", F.lit("Campaign"), advertiser_id, campaign_number),
            "bid": random_amount("id", "bid", self.seed, BID_CENTS),
            "budget": random_amount("id", "budget", self.seed, BUDGET_CENTS),
            "start_date": today,
            "end_date": F.date_add(today, flight_days),
            "advertiser_id": advertiser_id,
        }
        self._append(table, df.withColumns({**columns, **self._audit_columns()}))
        return ids

    def add_impressions(self, campaign_ids: range, each: int) -> range:
        """Add ``each`` impressions per campaign, timestamped within the past eight days."""
        self._require(self.warehouse.table(CAMPAIGN), campaign_ids)
        table = self.warehouse.table(AD_IMPRESSIONS)
        ids, df = self._new_rows(table, len(campaign_ids) * each)
        age = seconds(
            random_int_between("id", "age", self.seed, IMPRESSION_AGE_MINUTES) * 60
        )
        event_time = timestamp_literal(self.now) - age
        campaign_id = _compute_parent_id(ids, campaign_ids, each)
        columns = {
            "campaign_id": campaign_id,
            "created_at": event_time,
            "arrived_at": event_time,
        }
        self._append(table, df.withColumns(columns))
        return ids

    def add_clicks(self, campaign_ids: range, ratio: float) -> DataFrame:
        """Add clicks for a fraction of the campaigns' impressions; see ``add_requested_clicks``."""
        warehouse = self.warehouse
        requested_campaigns = warehouse.spark.range(
            campaign_ids.start, campaign_ids.stop
        ).toDF("campaign_id")
        impressions = (
            warehouse.table(AD_IMPRESSIONS)
            .read()
            .filter(_in_id_range("campaign_id", campaign_ids))
        )
        clicks_table = warehouse.table(AD_CLICKS)
        campaign = warehouse.table(CAMPAIGN).read()
        return add_requested_clicks(
            clicks_table, requested_campaigns, impressions, campaign, ratio, self.seed
        )

    def _new_rows(self, table: Table, count: int) -> tuple[range, DataFrame]:
        if count < 0:
            raise ValueError(f"cannot add {count} rows to {table.spec.name}")
        spark = self.warehouse.spark
        first_id = _get_max_id(table) + 1
        parallelism = min(spark.sparkContext.defaultParallelism, count // 10_000)
        num_partitions = max(count // _ROWS_PER_TASK + 1, parallelism)
        return range(first_id, first_id + count), spark.range(
            first_id, first_id + count, numPartitions=num_partitions
        )

    def _audit_columns(self) -> dict[str, Column]:
        return {
            "updated_at": timestamp_literal(self.now),
            "created_at": timestamp_literal(self.now),
        }

    @staticmethod
    def _require(parent_table: Table, ids: range) -> None:
        if parent_table.read().filter(_in_id_range("id", ids)).count() != len(ids):
            raise LookupError(
                f"{parent_table.spec.name} lacks some of the ids in {ids}"
            )

    @staticmethod
    def _append(table: Table, df: DataFrame) -> int:
        return report_load(table.spec.name, table.append(df)).rows_written


def _get_max_id(table: Table) -> int:
    return table.read().agg(F.max("id")).first()[0] if table.folders else 0


def _in_id_range(column: str, ids: range) -> Column:
    return F.col(column).between(ids.start, ids.stop - 1)


def _compute_parent_id(ids: range, parent_ids: range, each: int) -> Column:
    return integer_divide(F.col("id") - ids.start, each) + parent_ids.start
