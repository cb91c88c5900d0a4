"""Test that intermediate results are written to storage shared by all executors."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from adtally import Database
from adtally.session import CHECKPOINT_SETTING, run_concurrently, new_scratch_path


def make_session_without_checkpoint_dir(master: str) -> SimpleNamespace:
    state = {}
    context = SimpleNamespace(
        master=master,
        applicationId="app",
        getCheckpointDir=lambda: state.get("folder"),
        setCheckpointDir=lambda path: state.update(folder=path),
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_scratch_paths_are_unique_and_under_shared_checkpoint_dir(spark):
    first, second = (Path(new_scratch_path(spark, "rows")) for _ in range(2))
    assert first != second and first.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))


def test_local_mode_falls_back_to_single_temp_dir():
    session = make_session_without_checkpoint_dir("local[2]")
    first, second = (Path(new_scratch_path(session, "rows")) for _ in range(2))
    assert first.parent == second.parent


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir_and_rejects_embedded_database(master):
    session = make_session_without_checkpoint_dir(master)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(session, "rows")
    with pytest.raises(RuntimeError, match="one process only"):
        Database.embedded(session)


def test_concurrent_jobs_all_finish_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
