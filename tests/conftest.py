"""Shared pytest fixtures."""

import os

import pytest

from ladderlog.operators.skew import LARGE_GROUP_SETTING
from ladderlog.session import build_session
from ladderlog.sources.store import Store
from tests.awkward import write_awkward_dataset
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(autouse=True)
def unusual_time_zone(spark):
    """Use a session time zone with a half-hour offset and DST. Results must not depend on it."""
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        yield


@pytest.fixture
def tiny_tasks(spark):
    """Lower the skew threshold so groups of more than ten rows are too large for one task."""
    with settings(spark, {LARGE_GROUP_SETTING: "10"}):
        yield


@pytest.fixture
def cluster_like(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic plans for large data."""
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_data_conf):
        yield


def _dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _dataset_path("sf0.001")


@pytest.fixture(scope="session")
def season_dir() -> str:
    return _dataset_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_awkward_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
