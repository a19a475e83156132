"""Shared fixtures: one local Spark session and the data folders under TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from geopulse.config import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="geopulse-tests-")
    session = build_session("local[8]", app_name="geopulse-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": scratch,
                                   "spark.sql.streaming.forceDeleteTempCheckpointLocation": "true"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
