"""Fixtures shared by all tests."""

import os
import shutil
import sys

import pytest

from cricflow.cli import main
from cricflow.plans.daily import daily_refresh
from cricflow.session import CHECKPOINT_DIR, build_session

_QUICK_START_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-Djdk.lang.Process.launchMechanism=vfork" * (sys.platform == "linux"),
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession shared by the whole test run."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs, so favour startup time over peak throughput.
        "spark.driver.extraJavaOptions": " ".join(_QUICK_START_OPTIONS),
        "spark.buffer.pageSize": "1m",
        "spark.broadcast.blockSize": "512k",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return a data directory with about 30 matches."""
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return a data directory with about 300 matches."""
    return _sample_folder("sf0.01")


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"
