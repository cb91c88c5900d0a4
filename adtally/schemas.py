"""Declared schemas and file layouts of the source tables and the star schema."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(10, 2)
TEXT = StringType()
TIME = TimestampNTZType()

MAX_NAME_LENGTH = 255


class SchemaMismatchError(ValueError):
    """Raised when columns or types do not match a table's declared schema."""


@dataclass(frozen=True)
class Partitioning:
    """An integer partition ``column``, derived from the ``source`` column by a SQL expression."""

    column: str
    source: str
    expression: str


@dataclass(frozen=True)
class TableSpec:
    """Name, schema and file layout of a table.

    Writes sort each file by ``sort_by`` without a shuffle; compaction also sorts across files.
    """

    name: str
    schema: StructType
    sort_by: tuple[str, ...] = ()
    partitioning: Partitioning | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def to_dict(self) -> dict:
        return {**asdict(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_dict(cls, data: dict) -> TableSpec:
        return cls(
            data["name"],
            StructType.fromJson(data["schema"]),
            tuple(data["sort_by"]),
            data["partitioning"] and Partitioning(**data["partitioning"]),
        )

    def require(self, actual_schema: StructType) -> None:
        """Raise unless ``actual_schema`` matches the declared columns and types, in any order."""
        expected, actual = (
            {f.simpleString() for f in schema}
            for schema in (self.schema, actual_schema)
        )
        if expected != actual:
            raise SchemaMismatchError(
                f"{self.name}: missing {sorted(expected - actual)}, "
                f"unexpected {sorted(actual - expected)}"
            )

    def require_columns(self, actual_columns: Iterable[str]) -> None:
        """Raise if a source is missing a declared column. ``arrived_at`` is optional."""
        if missing := set(self.columns) - {"arrived_at", *actual_columns}:
            raise SchemaMismatchError(f"{self.name}: missing {sorted(missing)}")


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base`` followed by the given columns."""
    return StructType(
        [*(base or []), *(StructField(*column) for column in columns.items())]
    )


def partition_by_month(time_column: str) -> Partitioning:
    return Partitioning(
        "month", time_column, f"year({time_column}) * 100 + month({time_column})"
    )


_CAMPAIGN_FIELDS = {
    "name": TEXT,
    "bid": MONEY,
    "budget": MONEY,
    "start_date": DATE,
    "end_date": DATE,
}
_AUDIT_FIELDS = {"updated_at": TIME, "created_at": TIME}
_EVENT_SCHEMA = build_schema(
    id=LONG, campaign_id=LONG, created_at=TIME, arrived_at=TIME
)

ADVERTISER = TableSpec("advertiser", build_schema(id=LONG, name=TEXT, **_AUDIT_FIELDS))
CAMPAIGN = TableSpec(
    "campaign",
    build_schema(id=LONG, **_CAMPAIGN_FIELDS, advertiser_id=LONG, **_AUDIT_FIELDS),
)
AD_IMPRESSIONS = TableSpec("ad_impressions", _EVENT_SCHEMA)
AD_CLICKS = TableSpec("ad_clicks", _EVENT_SCHEMA)
# Additional events with device timestamps, which may be off by years due to clock drift.
DRIFT_IMPRESSIONS = TableSpec("drift_impressions", _EVENT_SCHEMA)
DRIFT_CLICKS = TableSpec("drift_clicks", _EVENT_SCHEMA)

CAMPAIGN_UPDATES = TableSpec(
    "campaign_updates",
    build_schema(
        change_id=LONG,
        campaign_id=LONG,
        **_CAMPAIGN_FIELDS,
        advertiser_id=LONG,
        **_AUDIT_FIELDS,
    ),
)
CAMPAIGN_UPLOADS = TableSpec(
    "campaign_uploads",
    build_schema(
        line_id=LONG,
        id=TEXT,
        **dict.fromkeys(_CAMPAIGN_FIELDS, TEXT),
        advertiser_id=TEXT,
    ),
)
EVENT_FEED = TableSpec(
    "event_feed",
    build_schema(message_id=LONG, kind=TEXT, received_at=TIME, payload=TEXT),
)

TIME_DIMENSION = TableSpec(
    "time_dimension",
    build_schema(timestamp=TIME, year=INT, month=INT, day=INT, weekday=INT),
    sort_by=("timestamp",),
)
CAMPAIGN_DIMENSION = TableSpec(
    "campaign_dimension",
    build_schema(campaign_id=LONG, bid=MONEY, budget=MONEY),
    sort_by=("campaign_id",),
)
FACT_IMPRESSIONS = TableSpec(
    "fact_impressions",
    build_schema(
        advertiser_id=LONG, campaign_id=LONG, timestamp=TIME, bid=MONEY, budget=MONEY
    ),
    sort_by=("timestamp",),
    partitioning=partition_by_month("timestamp"),
)
FACT_CLICKS = TableSpec(
    "fact_clicks",
    build_schema(advertiser_id=LONG, campaign_id=LONG, timestamp=TIME),
    sort_by=("timestamp",),
    partitioning=partition_by_month("timestamp"),
)
DAILY_IMPRESSIONS = TableSpec(
    "daily_impressions",
    build_schema(campaign_id=LONG, created_at=DATE, count_of_impressions=LONG),
    sort_by=("campaign_id", "created_at"),
    partitioning=partition_by_month("created_at"),
)
DAILY_CLICKS = TableSpec(
    "daily_clicks",
    build_schema(campaign_id=LONG, created_at=DATE, count_of_clicks=LONG),
    sort_by=("campaign_id", "created_at"),
    partitioning=partition_by_month("created_at"),
)

# Parent tables come before the tables that reference them.
SOURCE_TABLES = (ADVERTISER, CAMPAIGN, AD_IMPRESSIONS, AD_CLICKS)
STAR_TABLES = (
    TIME_DIMENSION,
    CAMPAIGN_DIMENSION,
    DAILY_IMPRESSIONS,
    DAILY_CLICKS,
    FACT_CLICKS,
    FACT_IMPRESSIONS,
)


@dataclass(frozen=True)
class EventKind:
    """The source, fact and aggregate tables for one event type."""

    name: str
    source: TableSpec
    facts: TableSpec
    daily: TableSpec
    count_column: str
    drifting: TableSpec

    @property
    def archive(self) -> TableSpec:
        return replace(self.facts, name=f"{self.facts.name}_archive")


IMPRESSION = EventKind(
    "impression",
    AD_IMPRESSIONS,
    FACT_IMPRESSIONS,
    DAILY_IMPRESSIONS,
    "count_of_impressions",
    DRIFT_IMPRESSIONS,
)
CLICK = EventKind(
    "click", AD_CLICKS, FACT_CLICKS, DAILY_CLICKS, "count_of_clicks", DRIFT_CLICKS
)
EVENT_KINDS = (IMPRESSION, CLICK)
