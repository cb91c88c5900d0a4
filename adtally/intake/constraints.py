"""Check primary key, foreign key, not-null and length constraints, which files do not enforce."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.operators.frames import (
    union_with_label,
    literal_rows,
    repeat_rows,
    union_all,
)
from adtally.operators.joins import join_lookup, find_orphans
from adtally.operators.staging import materialize
from adtally.plans.progress import report_load
from adtally.schemas import (
    AD_CLICKS,
    AD_IMPRESSIONS,
    ADVERTISER,
    CAMPAIGN,
    LONG,
    MAX_NAME_LENGTH,
    SOURCE_TABLES,
    TEXT,
    TableSpec,
    build_schema,
)
from adtally.session import run_concurrently
from adtally.sources.inputs import Sources
from adtally.sources.tables import Warehouse

VIOLATIONS = TableSpec(
    "constraint_violations", build_schema(table_name=TEXT, id=LONG, rule=TEXT)
)

_REQUIRED_COLUMNS = ("id", "name", "bid", "budget")
_PARENT_TABLES = {
    CAMPAIGN.name: ADVERTISER,
    AD_IMPRESSIONS.name: CAMPAIGN,
    AD_CLICKS.name: CAMPAIGN,
}


def check_constraints(warehouse: Warehouse, sources: Sources) -> DataFrame:
    """Store each violation's table, id and rule, and return the ``violations`` count per rule."""
    results = run_concurrently(
        warehouse.spark, [partial(_find_violations, sources, s) for s in SOURCE_TABLES]
    )
    violations = union_with_label(
        "table_name", {s.name: df for s, df in zip(SOURCE_TABLES, results)}
    )
    table = warehouse.table(VIOLATIONS)
    report_load(VIOLATIONS.name, table.replace(violations))

    rules = [(spec.name, rule) for spec in SOURCE_TABLES for rule in _rule_names(spec)]
    return (
        literal_rows(warehouse.spark, rules, "table_name string, rule string")
        .join(
            table.read().groupBy("table_name", "rule").count(),
            ["table_name", "rule"],
            "left",
        )
        .select("table_name", "rule", F.coalesce("count", F.lit(0)).alias("violations"))
    )


def _row_rules(spec: TableSpec) -> dict[str, Column]:
    """Map each row-level rule to a predicate that is true when the rule is violated."""
    rules = {
        f"null_{c}": F.col(c).isNull() for c in _REQUIRED_COLUMNS if c in spec.columns
    }
    if "name" in spec.columns:
        rules["long_name"] = F.length("name") > MAX_NAME_LENGTH
    return rules


def _rule_names(spec: TableSpec) -> list[str]:
    parent = _PARENT_TABLES.get(spec.name)
    return [
        *_row_rules(spec),
        "duplicate_id",
        *([f"unknown_{parent.name}"] if parent else []),
    ]


def _find_violations(sources: Sources, spec: TableSpec) -> DataFrame:
    df = sources.read(spec)
    failed_rules = F.array(
        *(F.when(condition, rule) for rule, condition in _row_rules(spec).items())
    )
    violations = [
        df.select("id", F.explode(failed_rules).alias("rule")).filter(
            F.col("rule").isNotNull()
        ),
        _find_duplicate_ids(df).select("id", F.lit("duplicate_id").alias("rule")),
    ]
    if parent := _PARENT_TABLES.get(spec.name):
        foreign_key = f"{parent.name}_id"
        parent_ids = sources.read(parent).select(F.col("id").alias(foreign_key))
        orphans = find_orphans(
            df.select("id", foreign_key), parent_ids, foreign_key, spread_by="id"
        )
        violations.append(
            orphans.select("id", F.lit(f"unknown_{parent.name}").alias("rule"))
        )
    return union_all(violations)


def _find_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return one row for each occurrence of an id after the first.

    Each block of 64 consecutive ids is aggregated into a bitmask, which reduces shuffle size for
    sequential ids. Only blocks with more rows than set bits are then counted per id.
    """
    ids = df.select("id", F.shiftright("id", 6).alias("block")).dropna()
    distinct_count = F.bit_count(F.bit_or(F.expr("shiftleft(1L, int(id & 63))")))
    blocks = ids.groupBy("block").agg((F.count("*") > distinct_count).alias("crowded"))
    candidates = join_lookup(
        ids, materialize(blocks.filter("crowded")), ["block"], spread_by="id"
    )
    count = F.col("count")
    return repeat_rows(candidates.groupBy("id").count().filter(count > 1), count - 1)
