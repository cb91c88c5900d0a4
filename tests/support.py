"""Helpers for writing small source tables and comparing results."""

from __future__ import annotations

import contextlib
import inspect
import io
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from adtally import schemas
from adtally.schemas import TableSpec
from adtally.sources.tables import Table

INPUT_TABLES = (
    *schemas.SOURCE_TABLES,
    schemas.CAMPAIGN_UPDATES,
    schemas.CAMPAIGN_UPLOADS,
    schemas.EVENT_FEED,
    schemas.DRIFT_IMPRESSIONS,
    schemas.DRIFT_CLICKS,
)


def data_dir(scale: str) -> str:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(root) / scale)


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextlib.contextmanager
def stop_before_publishing(spec: TableSpec) -> Iterator[None]:
    """Inject a failure between writing and publishing a table, and assert the block raises it."""
    original_publish = Table.publish

    def failing_publish(table: Table, folders: list[str]) -> None:
        if table.spec.name == spec.name and table.version >= 0:
            raise RuntimeError("stopped for the test")
        original_publish(table, folders)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "publish", failing_publish)
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def at(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def make_event(
    id: int | None,
    campaign_id: int | None,
    created: str | None,
    arrived: str | None = None,
) -> dict:
    """Build an impression or click row. The arrival time defaults to the creation time."""
    timestamps = {"created_at": at(created), "arrived_at": at(arrived or created)}
    return {"id": id, "campaign_id": campaign_id, **timestamps}


def campaign(id: int, bid: str = "1.00", budget: str = "100.00", **fields) -> dict:
    amounts = {"bid": Decimal(bid), "budget": Decimal(budget)}
    return {"id": id, "name": f"Campaign {id}", "advertiser_id": 1, **amounts, **fields}


def update(
    change_id: int, campaign_id: int, updated: str | None, bid: str, **fields
) -> dict:
    row = campaign(campaign_id, bid, updated_at=at(updated), **fields)
    return {**row, "change_id": change_id, "campaign_id": campaign_id}


def make_arrow_table(spec: TableSpec, rows: Sequence[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(spec.schema))


def make_dataframe(
    spark: SparkSession, spec: TableSpec, rows: Sequence[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator incremented on every row read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def write_sources(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for spec in INPUT_TABLES:
        arrow_table = make_arrow_table(spec, tables.pop(spec.name, []))
        pq.write_table(arrow_table, folder / f"{spec.name}.parquet")
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def sql_path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"


def run_sql(source_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for spec in INPUT_TABLES:
            path = f"{source_dir}/{spec.name}.parquet"
            connection.execute(
                f"CREATE VIEW {spec.name} AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows are equal, comparing floats with a small tolerance."""

    def values_match(a, b) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-12) if both_floats else a == b
        )

    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(spark: SparkSession, query: Callable, source_dir: str) -> None:
    actual = query(spark, source_dir).toArrow()
    expected = run_sql(source_dir, sql_path(query).read_text())
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
