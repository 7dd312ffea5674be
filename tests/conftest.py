"""Shared fixtures: one local Spark session in UTC, and the test data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
environment variable TEST_DATA_DIR; there is no default.
"""

from __future__ import annotations

import os
import sys
import tempfile
import time
from pathlib import Path

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir(name: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return str(Path(base) / name)


@pytest.fixture(scope="session")
def spark():
    from driftsync.session import local_session

    session = local_session(cores=8, shuffle_partitions=8, app="driftsync-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="driftsync-tests-"))
    yield session


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
