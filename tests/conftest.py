"""Shared fixtures: one local session for the whole run.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tidewater.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="tidewater-warehouse-")}
    session = build_session("local[4]", "tidewater-tests", conf)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_dir()}/odd"


@pytest.fixture(scope="session")
def data_root() -> str:
    return data_dir()
