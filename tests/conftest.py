"""Shared Spark session for the tests (local, UTC, small shuffle width)."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from caseflow.session import build_session

    scratch = tempfile.mkdtemp(prefix="caseflow-tests-")
    session = build_session("local[4]", "caseflow-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    """A fresh folder per test; nothing is removed afterwards."""
    return tempfile.mkdtemp(prefix="caseflow-test-")
