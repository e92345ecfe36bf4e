"""Shared fixtures: one local Spark session, the test-data folder, scratch folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from velotrail import schemas
from velotrail.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; it must be given, there is no default."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        app_name="velotrail-tests",
        master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture
def scratch() -> str:
    """A fresh folder for one test's warehouse."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def folder() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_folder() -> str:
    return os.path.join(data_root(), "odd")


def raw_frame(spark: SparkSession, rows: list[dict]):
    """Landing rows from dicts; absent columns are the empty string, ``None`` stays NULL."""
    full = [tuple(r.get(c, "") for c in schemas.RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(full, schemas.TRIPS_RAW)
