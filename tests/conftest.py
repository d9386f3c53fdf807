"""Shared fixtures: one local Spark session and the folders of stored test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from changefeed.config import CHECKPOINT_DIR_KEY

# Spark's Python workers import the library from the repository too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [os.path.dirname(os.path.dirname(os.path.abspath(__file__))), os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("changefeed-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None) and not session.sparkContext.getCheckpointDir():
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.conf.set(CHECKPOINT_DIR_KEY, root)
        session.sparkContext.setCheckpointDir(root)
    yield session


@pytest.fixture
def scratch(tmp_path):
    """A fresh folder for one test's files."""
    return str(tmp_path)
