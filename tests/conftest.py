from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from adtally import Sources, Warehouse, build_session
from tests.awkward import make_edge_case_tables
from tests.support import data_dir, settings, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[4,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-input code paths: no auto broadcast or AQE coalescing, small Arrow batches."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        },
    ):
        yield


@pytest.fixture
def daylight_saving(spark: SparkSession) -> Iterator[None]:
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def typical_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(params=["typical", "awkward", "empty"])
def any_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def make_sources(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory):
    """Return a factory that builds ``Sources`` from rows keyed by table name."""

    def make(**tables) -> Sources:
        return Sources.in_folder(
            spark, write_sources(tmp_path_factory.mktemp("sources"), **tables)
        )

    return make
