import os
from pathlib import Path

import pytest

from flowsieve.plans.training import train_detector
from flowsieve.session import build_session
from tests import awkward_tables
from tests.support import NO_BROADCAST_SMALL_TASKS_CONF, settings, write_tables

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    """Return the path to the dataset with 1,000 flows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path to the dataset with 10,000 flows, enough to check model quality targets."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build_edge_case_tables()
    )


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def nothing_fits(spark):
    with settings(spark, NO_BROADCAST_SMALL_TASKS_CONF):
        yield


@pytest.fixture(scope="session")
def trained(spark, medium_dir, tmp_path_factory):
    """Train and publish a two-stage detector, and return its directory and training report."""
    output_dir = str(tmp_path_factory.mktemp("model"))
    return output_dir, train_detector(spark, medium_dir, output_dir).toPandas()


@pytest.fixture(scope="session")
def model_dir(trained):
    return trained[0]
