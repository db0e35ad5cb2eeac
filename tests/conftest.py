"""Shared fixtures: one local Spark session per test run, and the folders of test tables.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) comes from the environment
variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="civicflow-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("civicflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    """The small tables with NULLs, repeated rows and repeated keys, when present."""
    path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    alt = os.path.join(data_root(), "odd")
    for p in (alt, path):
        if os.path.isdir(p):
            return p
    pytest.skip("no odd tables beside the scale folders")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
