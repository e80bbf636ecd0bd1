from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dnsferry.session import get_or_create_session
from dnsferry.storage.workspace import Workspace
from tests import awkward
from tests.support import LocalDeployment, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # This zone has a half-hour offset and a DST change in the week the logs cover. Results must not depend on it.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_or_create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """The folder that holds the sample tables in the sizes sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(sample_root: Path) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    with Workspace(spark) as temp_workspace:
        yield temp_workspace


@pytest.fixture
def site(spark: SparkSession, tmp_path: Path) -> LocalDeployment:
    return LocalDeployment(spark, tmp_path)
