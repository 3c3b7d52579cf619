"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets is given by the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os

import pytest

from silverline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="silverline-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(data_root) -> str:
    """Small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")
