"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample snapshots."""

import os

import pytest

from fleetkeeper.session import build_session
from fleetkeeper.sources.snapshot import Snapshot
from tests.odd_fleet import generate_edge_case_tables
from tests.support import write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def fleet(spark, tmp_path_factory):
    """Snapshot factory taking a list of dicts per table. Omitted tables and columns are empty."""
    return lambda **tables: Snapshot(
        spark, write_snapshot(tmp_path_factory.mktemp("fleet"), tables)
    )
