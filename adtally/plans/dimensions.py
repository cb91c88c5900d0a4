"""Build and load the calendar and campaign dimensions."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.times import timestamp_literal
from adtally.operators.counts import campaign_lookup
from adtally.plans.progress import LoadReport, report_load
from adtally.plans.versions import build_price_history
from adtally.schemas import (
    CAMPAIGN_DIMENSION,
    INT,
    LONG,
    MONEY,
    TIME,
    TIME_DIMENSION,
    TableSpec,
    build_schema,
)
from adtally.sources.tables import Warehouse

CALENDAR_START = datetime(2020, 1, 1)
CALENDAR_END = datetime(2027, 1, 1)

CAMPAIGN_HISTORY = TableSpec(
    "campaign_history",
    build_schema(
        campaign_id=LONG,
        version=INT,
        bid=MONEY,
        budget=MONEY,
        valid_from=TIME,
        valid_to=TIME,
    ),
    sort_by=("campaign_id", "version"),
)

# Named calendar steps as (months, days) intervals.
CALENDAR_STEPS = {"day": (0, 1), "month": (1, 0), "quarter": (3, 0), "year": (12, 0)}
_CALENDAR_ROWS_PER_TASK = 1_000_000


def build_calendar(
    spark: SparkSession,
    start: datetime = CALENDAR_START,
    end: datetime = CALENDAR_END,
    step: timedelta | str = timedelta(days=1),
    period_end: bool = False,
) -> DataFrame:
    """Generate one row per ``step`` from ``start`` to ``end``, inclusive. Monday is weekday 0.

    A ``timedelta`` step is anchored at ``start``. A named step (day, month, quarter or year) yields
    midnight at the start of each period's first day, or of its last day if ``period_end`` is set.
    """
    if step in CALENDAR_STEPS:
        months, days = CALENDAR_STEPS[step]
        num_rows = (end.year - start.year + 1) * (366 if days else 12 // months)
        step_index = (F.col("id") + int(period_end)).cast(INT)
        month_start = F.add_months(F.lit(date(start.year, 1, 1)), step_index * months)
        timestamp = F.date_add(month_start, step_index * days - int(period_end)).cast(
            TIME
        )
    elif isinstance(step, timedelta) and step > timedelta(0):
        num_rows = (end - start) // step + 1
        timestamp = timestamp_literal(start) + F.col("id") * F.lit(step)
    else:
        raise ValueError(
            f"the step must be positive or one of {list(CALENDAR_STEPS)}, got {step}"
        )
    indices = spark.range(
        max(num_rows, 0), numPartitions=max(num_rows, 0) // _CALENDAR_ROWS_PER_TASK + 1
    )
    timestamps = indices.select(timestamp.alias("timestamp"))
    return timestamps.filter(
        F.col("timestamp").between(timestamp_literal(start), timestamp_literal(end))
    ).select(
        "timestamp",
        F.year("timestamp").alias("year"),
        F.month("timestamp").alias("month"),
        F.dayofmonth("timestamp").alias("day"),
        F.weekday("timestamp").alias("weekday"),
    )


def campaign_dimension(campaign: DataFrame) -> DataFrame:
    return campaign_lookup(campaign, "bid", "budget")


def get_calendar_spec(step: str) -> TableSpec:
    """Return the time dimension's spec for ``day``, or a separate table's for any other step."""
    name = f"{TIME_DIMENSION.name}_by_{step}"
    return TIME_DIMENSION if step == "day" else replace(TIME_DIMENSION, name=name)


def load_calendar(
    warehouse: Warehouse,
    start: datetime = CALENDAR_START,
    end: datetime = CALENDAR_END,
    step: str = "day",
) -> LoadReport:
    """Append missing rows to the calendar table for a named step."""
    calendar = build_calendar(warehouse.spark, start, end, step)
    table = warehouse.table(get_calendar_spec(step))
    missing = calendar.join(table.read(), "timestamp", "left_anti")
    return report_load(table.spec.name, table.append(missing))


def load_new_campaigns(warehouse: Warehouse, campaign: DataFrame) -> LoadReport:
    """Insert new campaigns into the dimension without updating existing bids and budgets."""
    table = warehouse.table(CAMPAIGN_DIMENSION)
    missing = campaign_dimension(campaign).join(
        table.read(), "campaign_id", "left_anti"
    )
    return report_load(table.spec.name, table.append(missing))


def merge_campaigns(warehouse: Warehouse, campaign: DataFrame) -> DataFrame:
    """Upsert the bids and budgets in ``campaign`` into the dimension. No rows are deleted.

    Returns the new dimension with the ``action`` taken on each row: ``inserted``, ``updated`` or
    ``unchanged``.
    """
    table = warehouse.table(CAMPAIGN_DIMENSION)
    existing = table.read()
    incoming = campaign_dimension(campaign)
    merged = existing.join(incoming, "campaign_id", "left_anti").unionByName(incoming)
    report_load(table.spec.name, table.replace(merged))

    prices = F.struct("bid", "budget")
    old_prices = F.col("old")
    action = (
        F.when(old_prices.isNull(), "inserted")
        .when(old_prices != prices, "updated")
        .otherwise("unchanged")
    )
    return (
        table.read()
        .join(
            existing.select("campaign_id", prices.alias("old")), "campaign_id", "left"
        )
        .select(*table.spec.columns, action.alias("action"))
    )


def load_campaign_history(
    warehouse: Warehouse, campaign: DataFrame, updates: DataFrame
) -> LoadReport:
    """Fully rebuild the SCD Type 2 history, since a late update can split any validity period."""
    table = warehouse.table(CAMPAIGN_HISTORY)
    return report_load(
        table.spec.name, table.replace(build_price_history(campaign, updates))
    )
