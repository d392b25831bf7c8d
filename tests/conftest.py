"""Shared fixtures: one local session for the whole run and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from gristmill.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR (no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # Without spark.checkpoint.dir the local session gets a private checkpoint folder.
    session = build_session("gristmill-tests", master="local[4]", shuffle_partitions=4,
                            extra={"spark.driver.memory": "8g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="gristmill-scratch-")
