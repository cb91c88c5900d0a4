"""Create, load, list and truncate warehouse tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.frames import union_with_label, literal_rows
from adtally.plans.progress import LoadReport, report_load
from adtally.schemas import SOURCE_TABLES, STAR_TABLES, TableSpec
from adtally.session import run_concurrently
from adtally.sources.tables import Warehouse


def create_tables(warehouse: Warehouse) -> None:
    """Create the four source tables and six star schema tables if they do not exist."""
    warehouse.create(*SOURCE_TABLES, *STAR_TABLES)


def ingest(
    warehouse: Warehouse, export_dir: str, *specs: TableSpec
) -> list[LoadReport]:
    """Append ``<name>.parquet`` exports to their tables (default: all four source tables).

    Reading with an explicit schema silently fills missing columns with nulls, so the file schemas
    are validated first. Nothing is written unless all of them match.
    """
    spark, specs = warehouse.spark, specs or SOURCE_TABLES

    def validate_schema(spec: TableSpec) -> None:
        path = f"{export_dir}/{spec.name}.parquet"
        spec.require(spark.read.parquet(path, mergeSchema=True).schema)

    def load_table(spec: TableSpec) -> LoadReport:
        df = spark.read.schema(spec.schema).parquet(f"{export_dir}/{spec.name}.parquet")
        return report_load(spec.name, warehouse.table(spec).append(df))

    run_concurrently(spark, [partial(validate_schema, spec) for spec in specs])
    return run_concurrently(spark, [partial(load_table, spec) for spec in specs])


def list_tables(warehouse: Warehouse) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for every table in the warehouse."""
    tables = {spec.name: warehouse.read(spec) for spec in warehouse.specs()}
    if not tables:
        return warehouse.spark.createDataFrame(
            [], "table_name string, row_count bigint"
        )
    return _row_counts(tables, "row_count")


def reset_sources(warehouse: Warehouse, *, confirm: bool = False) -> DataFrame:
    """Truncate the four source tables and return each one's ``step`` and before/after row counts.

    Child tables are truncated first, so an interrupted run leaves no orphaned rows.
    """
    if confirm is not True:
        raise ValueError("emptying the source tables needs confirm=True")
    truncate_order = SOURCE_TABLES[::-1]
    before = {spec.name: warehouse.read(spec) for spec in truncate_order}
    for spec in truncate_order:
        warehouse.table(spec).publish([])
    after = {spec.name: warehouse.read(spec) for spec in truncate_order}
    steps = [(name, step) for step, name in enumerate(before, start=1)]
    return (
        literal_rows(warehouse.spark, steps, "table_name string, step int")
        .join(_row_counts(before, "rows_before"), "table_name")
        .join(_row_counts(after, "rows_after"), "table_name")
    )


def _row_counts(tables: dict[str, DataFrame], count_col: str) -> DataFrame:
    counts = {
        name: df.agg(F.count("*").alias(count_col)) for name, df in tables.items()
    }
    return union_with_label("table_name", counts)
