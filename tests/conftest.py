"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets (and
the small ``odd`` set with nulls and repeated keys) comes from the
environment variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding the test table sets", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pedalflow-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("pedalflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}/derby")
        .getOrCreate()
    )
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


@pytest.fixture(scope="session")
def small(root) -> str:
    """Smallest regular table set."""
    return os.path.join(root, "sf0.001")


@pytest.fixture(scope="session")
def odd(root) -> str:
    """Tiny table set with nulls, repeated rows and repeated keys."""
    return os.path.join(root, "odd")


@pytest.fixture()
def scratch_dir(tmp_path) -> str:
    return str(tmp_path)
