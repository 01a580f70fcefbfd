"""Shared fixtures: a local Spark session and test data directories."""

import os
import time
import uuid

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tests.support import settings, write_tables
from tests.tangled import generate_edge_case_tables
from wardpulse.schemas import TABLE_SCHEMAS
from wardpulse.session import ROWS_PER_TASK, get_shared_dir

# Query planning and code generation dominate runtime on tables this small.
FAST_PLANNING_CONFIG = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    """Yield a session whose time zone has a half-hour offset and DST, to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.enabled", "false")
        .config(map=FAST_PLANNING_CONFIG)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark):
    """Force large-table code paths on small data: no broadcasts, split keys and many chunks."""
    large_table_config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        ROWS_PER_TASK: "20",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_table_config):
        yield


@pytest.fixture(params=["small", "as_if_huge"])
def either_scale(request):
    """Run a test on both the small-table and large-table code paths."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def cluster_mount(spark, tmp_path, monkeypatch):
    """Act as on a cluster whose ``spark.checkpoint.dir`` is a mount named without a scheme."""
    # The SparkContext keeps its first checkpoint directory, so set it before this test's override.
    get_shared_dir(spark)
    monkeypatch.setattr("wardpulse.session._is_local", lambda spark: False)
    mount = str(tmp_path / "mount")
    with (
        settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}),
        settings(spark, {"spark.checkpoint.dir": mount}),
    ):
        yield mount


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount the test directory on ``viewfs:``, where file listings fail if interrupted."""
    mount_name = f"mount-{uuid.uuid4().hex}"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    link_key = f"fs.viewfs.mounttable.{mount_name}.link./test"
    hadoop_conf.set(link_key, tmp_path.as_uri())
    yield f"viewfs://{mount_name}/test"
    hadoop_conf.unset(link_key)


@pytest.fixture
def late_stops(monkeypatch):
    """Simulate a busy machine by delaying ``stop`` until the query is listing its source again."""
    original_stop = StreamingQuery.stop

    def delayed_stop(query):
        while query.isActive and not query.status["message"].startswith(
            "Getting offsets"
        ):
            time.sleep(0.001)
        time.sleep(0.02)
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", delayed_stop)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tangled"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, [])
    )


@pytest.fixture
def tables(tmp_path):
    """Return a function that appends rows to per-test tables and returns their directory."""
    return lambda **rows: write_tables(tmp_path / "data", **rows)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
