"""Shared fixtures: one local SparkSession and the test table folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parent.parent
sys.path.insert(0, str(ROOT))
sys.path.insert(0, str(Path(__file__).resolve().parent))
# Python workers of local Spark import the package from here too.
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in [str(ROOT), str(Path(__file__).resolve().parent), os.environ.get("PYTHONPATH", "")] if p)


def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 (and the odd-rows copy)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from curvewise.session import build_session

    scratch = tempfile.mkdtemp(prefix="run-")
    session = build_session(
        app_name="curvewise-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": scratch,
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="run-")
