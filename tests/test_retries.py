"""Test that task retries after a partial failure do not change stored tables or reports."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from adtally import Sources, Warehouse, refresh
from adtally.operators.sampling import exact_sample
from adtally.reports.clicks import click_matching
from adtally.schemas import STAR_TABLES
from tests.support import collect_sorted_rows


@pytest.fixture
def steady(spark, awkward_dir) -> Sources:
    return Sources.in_folder(spark, awkward_dir)


@pytest.fixture
def flaky(steady, tmp_path):
    """Yield sources whose scan tasks emit their rows and then fail on the first attempt."""
    failure_marker = tmp_path / "a task failed"

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("failed for the test")

    yield Sources(
        lambda spec, bounds: steady.read(spec, bounds).mapInArrow(
            fail_first_attempt, spec.schema
        )
    )
    assert failure_marker.exists()


def test_refresh_is_unaffected_by_task_retries(spark, steady, flaky):
    retried = Warehouse.at(spark)
    baseline = Warehouse.at(spark)
    assert refresh(retried, flaky) == refresh(baseline, steady)
    for spec in STAR_TABLES:
        assert collect_sorted_rows(retried.read(spec)) == collect_sorted_rows(
            baseline.read(spec)
        )


def test_click_matching_is_unaffected_by_task_retries(steady, flaky, as_if_large):
    retried_df, baseline_df = (
        click_matching(s.clicks, s.impressions) for s in (flaky, steady)
    )
    assert collect_sorted_rows(retried_df) == collect_sorted_rows(baseline_df)


def test_sampling_is_unaffected_by_task_retries(steady, flaky):
    retried_df, baseline_df = (
        exact_sample(s.impressions, "campaign_id", 0.1, 1) for s in (flaky, steady)
    )
    assert collect_sorted_rows(retried_df) == collect_sorted_rows(baseline_df)
