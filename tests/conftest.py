import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillbook-tests-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tillbook-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    )
    s = builder.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    s.conf.set("tillbook.test.scratch", scratch)
    yield s
    s.stop()


@pytest.fixture
def scratch_dir(spark):
    return tempfile.mkdtemp(prefix="run-", dir=spark.conf.get("tillbook.test.scratch"))


def data_dir(sf: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, sf)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables at {path}")
    return path
