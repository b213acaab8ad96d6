"""Shared fixtures: one local Spark session and helpers that write small tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from quire.session import local_session
from quire.sources.tables import SPECS


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="quire-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 exports."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def make_root(spark):
    """Write given rows as exported tables into a new folder and return the folder.

    Tables not given are written empty, so every job can read all tables.
    """

    def build(**tables) -> str:
        root = tempfile.mkdtemp(prefix="quire-test-")
        for name, spec in SPECS.items():
            rows = tables.get(name, [])
            spark.createDataFrame(rows, spec.schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
        return root

    return build
