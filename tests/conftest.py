"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def spark():
    from riverbed import build_session

    scratch = tempfile.mkdtemp(prefix="riverbed-tests-")
    session = build_session("riverbed-tests", master="local[8]", shuffle_partitions=8,
                            checkpoint_dir=scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
