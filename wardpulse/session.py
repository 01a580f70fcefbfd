"""Spark session setup, tuning settings and shared storage helpers."""

import tempfile
import uuid
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from wardpulse import files

BATCHES_PER_PACK = "spark.wardpulse.batchesPerPack"
BROADCAST_BYTES = "spark.wardpulse.broadcastBytes"
CALLS_PER_TASK = "spark.wardpulse.callsPerTask"
ROWS_PER_TASK = "spark.wardpulse.rowsPerTask"
SENDING_TASKS = "spark.wardpulse.sendingTasks"
CLEAN_CHECKPOINTS = "spark.cleaner.referenceTracking.cleanCheckpoints"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session() -> SparkSession:
    """Build a session with ``SESSION_DEFAULTS``, which the cluster or ``spark-submit`` can override."""
    spark = (
        SparkSession.builder.appName("wardpulse")
        .config(CLEAN_CHECKPOINTS, "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    submitted_conf = spark.sparkContext.getConf()
    defaults = dict(SESSION_DEFAULTS)
    if _is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if not submitted_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the measured size in bytes below which a table is broadcast, or 0 if disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "100000"))


def get_batches_per_compaction(spark: SparkSession) -> int:
    """Return the number of micro-batches between compactions of a stream's small files."""
    return int(spark.conf.get(BATCHES_PER_PACK, "30"))


def get_sender_task_count(spark: SparkSession) -> int:
    """Return the number of tasks that call the API concurrently."""
    return int(spark.conf.get(SENDING_TASKS, "8"))


def get_max_concurrent_calls_per_task(spark: SparkSession) -> int:
    """Return the maximum number of in-flight API calls per sender task."""
    return int(spark.conf.get(CALLS_PER_TASK, "8"))


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def require_shared_storage(spark: SparkSession, folder: str) -> None:
    """On a cluster, refuse a folder that would lie on each machine's own disk.

    A mount that all machines share is accepted if it is named with ``file:``, or if the folder lies
    in ``spark.checkpoint.dir``, which the session already names as shared.
    """
    path = files.qualify_path(spark, folder)
    shared_dir = _get_checkpoint_dir(spark)
    if shared_dir and PurePosixPath(path).is_relative_to(
        files.qualify_path(spark, shared_dir)
    ):
        return
    is_implicitly_local = path.startswith("file:") and "file:" not in folder
    if is_implicitly_local and not _is_local(spark):
        raise ValueError(
            f"{folder} is on each machine's own disk; name a folder that all share"
        )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = _get_checkpoint_dir(spark)
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="wardpulse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``output_dir`` if set, otherwise a unique path for this run in shared storage."""
    return output_dir or f"{get_shared_dir(spark)}/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()
