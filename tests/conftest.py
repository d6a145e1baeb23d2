import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("starlayer-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not sc.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starlayer-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="starlayer-test-")


@pytest.fixture(scope="module")
def shared_builds():
    """Build the layers once per (feed folder, as-of date) for tests of query logic."""
    from starlayer.plans import queries

    original = queries._build
    cache = {}

    def cached(spark, feeds_dir, as_of=None):
        key = (feeds_dir, as_of)
        if key not in cache:
            cache[key] = original(spark, feeds_dir, as_of)
        return cache[key]

    queries._build = cached
    yield
    queries._build = original
