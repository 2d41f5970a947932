"""Shared fixtures: a local Spark session, the sample tables, and an empty workspace per test."""

import os

import pytest

from barloom.session import build_session
from barloom.sources.tables import read_table
from barloom.workspace import Workspace


@pytest.fixture(scope="session")
def spark():
    spark_conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def bundles(spark, data_dir):
    return read_table(spark, data_dir, "model_bundles")


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))
