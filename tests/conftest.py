"""Shared fixtures: one local Spark session and the test data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd`` (a small copy of the tables with nulls, repeated rows and keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="corpusgraph-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("corpusgraph-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return data_root()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="corpusgraph-out-")
