"""Shared fixtures for the Spark session and input data folders."""

import os
from pathlib import Path

import pytest

from skillpanel.runtime import clear_scratch
from skillpanel.session import build_session
from tests.builders import write_messy_copy


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="folder below TEST_DATA_DIR for the data-driven tests",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", spark_conf)
    yield session
    clear_scratch(session)
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    """Return the path to a dataset large enough to evaluate estimates and models."""
    return str(Path(os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Return the path to a copy of the smallest dataset with edge cases and a hot posting key."""
    folder = tmp_path_factory.mktemp("messy")
    write_messy_copy(Path(os.environ["TEST_DATA_DIR"], "sf0.001"), folder)
    return str(folder)


@pytest.fixture
def as_on_a_cluster(spark, monkeypatch):
    """Force large-input plans by disabling partition coalescing, broadcasts and fast paths."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    monkeypatch.setattr("skillpanel.runtime.SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr("skillpanel.operators.linear.MAX_BROADCAST_UNKNOWNS", 0)
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)
