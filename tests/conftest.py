"""Shared fixtures: a local Spark session and the test datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tellerline.scale.limits import BROADCAST_ROWS_SETTING, TASK_ROWS_SETTING
from tellerline.session import build_local_session, overridden
from tests.awkward_bank import write_edge_case_bank

# Thresholds low enough that a few hundred rows exercise the large-table code paths.
LOW_LIMIT_SETTINGS = {TASK_ROWS_SETTING: "40", BROADCAST_ROWS_SETTING: "0"}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_local_session("tellerline tests", memory="6g", partitions=8)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_bank() -> str:
    """Return the path to realistic exports and feeds of a few thousand rows each."""
    return os.path.join(get_env_folder_or_skip("TEST_DATA_DIR"), "sf0.01")


@pytest.fixture(scope="session")
def awkward_bank(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generate a small bank dataset with frequent conflicts, ties and invalid values."""
    return write_edge_case_bank(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(params=["sample_bank", "awkward_bank"])
def bank(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def cramped(spark: SparkSession) -> Iterator[None]:
    with overridden(spark, LOW_LIMIT_SETTINGS):
        yield


def selected_parameters(request: pytest.FixtureRequest) -> list[dict]:
    """Return the parameters of each selected test in the requesting module."""
    tests = (item for item in request.session.items if item.module is request.module)
    return [item.callspec.params for item in tests if hasattr(item, "callspec")]


def get_env_folder_or_skip(env_var: str) -> str:
    """Return the folder named by an environment variable, or skip the test if it is unset."""
    return os.environ.get(env_var) or pytest.skip(f"{env_var} is not set")
