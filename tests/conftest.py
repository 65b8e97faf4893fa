import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("marquee-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="marquee-test-ckpt-")
        try:
            session.conf.set("spark.checkpoint.dir", folder)
        except Exception:
            pass
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="marquee-test-")


FEED_SCHEMA = "row_id bigint, title string, type string, country string, release_year string, date_added string"


@pytest.fixture()
def feed(spark):
    def make(rows, schema=FEED_SCHEMA):
        return spark.createDataFrame(rows, schema)

    return make
