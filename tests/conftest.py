import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = os.path.join(data_root, "odd")
    return path if os.path.isdir(path) else os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tillroll-tests-")
    session = (SparkSession.builder.master("local[4]").appName("tillroll-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "America/New_York")
               .config("spark.checkpoint.dir", checkpoints)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
