import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from vitrine.session import WORK_DIR_CONF


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("vitrine-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vitrine-test-ckpt-"))
    session.conf.set(WORK_DIR_CONF, tempfile.mkdtemp(prefix="vitrine-test-work-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="vitrine-test-")


def pytest_configure(config):
    assert "TEST_DATA_DIR" in os.environ, "set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1"
