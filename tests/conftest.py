"""Shared fixtures. ``TEST_DATA_DIR`` must point to the directory containing the sample datasets."""

import os
import uuid

import pytest
from hypothesis import HealthCheck, settings

from bidloom.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_empty_tables

# Each Hypothesis example triggers Spark jobs, so use few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "bidloom-tests",
        {
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(base_dir / "tables"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(spark, folder)
    return folder


@pytest.fixture(scope="session")
def empty_dir(spark, awkward_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    write_empty_tables(spark, like=awkward_dir, folder=folder)
    return folder


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)
