"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from orrery.session import build_session
    session = build_session("local[4]", app="orrery-tests", shuffle_partitions=8, driver_memory="8g")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orrery-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def out_dir() -> str:
    return tempfile.mkdtemp(prefix="orrery-test-out-")
