from __future__ import annotations

import os
import tempfile

import pytest

from shelfcast.session import build_session

TABLES = (
    "daily_sales",
    "forecast_requests",
    "store_master",
    "oil_prices",
    "holiday_events",
    "run_log",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("shelfcast-tests", master="local[4]", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="shelfcast-scratch-")
