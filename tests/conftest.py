"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from cadence.session import JOB_CONF


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str = "sf0.001") -> str:
    return os.path.join(data_dir(), scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("cadence-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cadence-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return scale_dir("sf0.001")


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)


def sql_roots() -> list[str]:
    """Table folders the reference-SQL comparisons run on: small tables and odd rows."""
    out = [scale_dir("sf0.001")]
    odd = os.path.join(data_dir(), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(params=sql_roots(), ids=lambda p: os.path.basename(p))
def sql_root(request) -> str:
    return request.param
