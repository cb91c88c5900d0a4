"""Check that each query with a reference SQL file matches DuckDB's result for that SQL."""

from __future__ import annotations

from pathlib import Path

import pytest

from adtally.intake import queries as intake
from adtally.plans import queries as loads
from adtally.reports import queries as reports
from tests.support import assert_matches_sql

QUERIES = [
    getattr(module, path.stem)
    for module in (loads, intake, reports)
    for path in sorted(Path(module.__file__).with_name("sql").glob("*.sql"))
]

pytestmark = pytest.mark.parametrize("query", QUERIES)


def test_matches_sql_on_typical_data(spark, query, typical_dir):
    assert_matches_sql(spark, query, typical_dir)


def test_matches_sql_on_edge_cases(
    spark, query, awkward_dir, as_if_large, daylight_saving
):
    assert_matches_sql(spark, query, awkward_dir)


def test_matches_sql_on_empty_tables(spark, query, empty_dir):
    assert_matches_sql(spark, query, empty_dir)
