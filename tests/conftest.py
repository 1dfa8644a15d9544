"""Shared SparkSession and data directory fixtures."""

import os
from pathlib import Path

import pytest

from offblock.session import build_session
from tests.data_folders import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Reuse generated code across tests, which run the same small queries many times.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Retry failed tasks once to mimic cluster behaviour.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    """Realistic dataset with enough flights to train a model."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    """Dataset with ten times as many flights as `data_dir`, for evaluating accuracy."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Small dataset of mostly invalid or edge-case rows."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Dataset with a deployed model and empty flight tables."""
    return write_empty_tables(tmp_path_factory.mktemp("empty"))
