import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("ratelens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ratelens.page.partitions", "4")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # the shared folder for committed tables; set only when the session has none
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ratelens-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; taken from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def store_root():
    return tempfile.mkdtemp(prefix="ratelens-store-", dir="/tmp")
