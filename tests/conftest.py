"""Shared fixtures for the Spark session and test data directories."""

import pytest

from squadbook import Store, build_session
from tests.awkward_league import generate_edge_case_league
from tests.support import get_sample_dir, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A fractional UTC offset (+05:30) exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
            # Keep small inputs spread over several tasks, as large ones would be.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
            # Fail on implicit cross joins.
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.ui.retainedExecutions": "10",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path):
    """Return an empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Treat every table as too large to broadcast."""
    monkeypatch.setattr("squadbook.operators.joins.BROADCAST_LIMIT_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def small_dir():
    """Return a sample data directory with about 100 managers."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    """Return a sample data directory with about 1,000 managers."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Return a small edge-case data directory with ties, gaps, nulls and malformed documents."""
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_league(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Return a data directory in which every feed and table is empty."""
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})
