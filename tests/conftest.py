"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tellerlake.session import build_session
from tellerlake.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_feeds
from tests.support import FORCE_SKEW_AND_SHUFFLE_CONF, session_settings, write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tellerlake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample feeds at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample feeds")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_feeds(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_feeds(seed=1)
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "bank"))


@pytest.fixture
def as_on_a_cluster(spark):
    with session_settings(spark, FORCE_SKEW_AND_SHUFFLE_CONF):
        yield
