"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from settlebook.session import build_session, session_settings
from settlebook.storage.store import Store
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "settlebook-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.ui.retainedExecutions": "10",
            # The tests run thousands of tiny jobs, so optimizing their generated code with the C2 JIT is not worthwhile.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "3g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_sample_dir(scale):
    root = os.environ.get("TEST_DATA_DIR")
    if not root or not Path(root, scale).is_dir():
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {scale}",
            pytrace=False,
        )
    return str(Path(root, scale))


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of sample tables at the scale factor used by most tests."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Return the directory of sample tables at a scale factor large enough to evaluate estimates and models."""
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory of tables that are empty except for the cost sheets, which every import requires."""
    tables = {
        name: rows if name.endswith("_costs") else []
        for name, rows in awkward.generate_tables(seed=1).items()
    }
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that joins are planned as they would be on large data."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing, which would merge such small shuffles into a single partition."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def folders_read(monkeypatch):
    """Return a set that records every folder subsequently scanned by any `Store`."""
    original_scan = Store._scan
    scanned_folders = set()

    def record_scan(store, table, schema, folders):
        scanned_folders.update(folders)
        return original_scan(store, table, schema, folders)

    monkeypatch.setattr(Store, "_scan", record_scan)
    return scanned_folders
