"""Shared fixtures: one local Spark session and the folder of stored test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets is named by the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os

import pytest

from emporium.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")
