import os
from pathlib import Path

import pytest

from tests.helpers import create_duckdb_connection
from threatloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use an unusual UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # Keep small inputs in multiple partitions so that tests cover partition boundaries.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def database(data_dir):
    return create_duckdb_connection(data_dir)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
