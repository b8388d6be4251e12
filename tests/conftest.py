"""Shared fixtures: one local Spark session and the test tables folder."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    """Tables folder of one scale, such as 'sf0.01', or 'odd'."""
    return os.path.join(data_dir(), scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session in UTC; its checkpoint folder is a fresh temporary folder."""
    session = (SparkSession.builder.master("local[8]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "8g")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
