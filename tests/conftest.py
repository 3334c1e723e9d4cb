import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from tests.support import FakeTopic, write_tables


@pytest.fixture(scope="session", autouse=True)
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("accesswatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Short jobs spend most of their time compiling code and recording Python call sites.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Some tests assert on the size of the streaming state.
        .config("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true")
        # Results must not depend on the time zone. This one has a half-hour offset and a DST change in the sample data.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the sample tables. ``TEST_DATA_SET`` selects another subfolder of ``TEST_DATA_DIR``."""
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_DATA_SET", "sf0.01")
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(
        tmp_path_factory.mktemp("odd"), int(os.environ.get("TEST_SEED", "1"))
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def inbox(tmp_path):
    return FakeTopic(tmp_path / "topic")


@pytest.fixture
def job_dir(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def small_tiers(monkeypatch):
    """Lower the compaction threshold to two writes, so that short tests trigger compaction."""
    monkeypatch.setattr("accesswatch.storage.table.WRITES_PER_TIER", 2)
