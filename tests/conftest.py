from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from ridegap.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """A local SparkSession in a time zone with daylight saving. Results must not depend on the time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def city_dir() -> str:
    """Path to the sample dataset at scale factor 0.01, with about 40,000 taxi trips and 60 bus routes."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def village_dir() -> str:
    """Path to the sample dataset at scale factor 0.001, a tenth the size of ``city_dir``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
