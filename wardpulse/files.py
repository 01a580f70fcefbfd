"""Hadoop file system operations that Spark's readers and writers don't provide.

Neither this module nor the rest of the library deletes or overwrites files.
"""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path`` using the session's default scheme and working directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the values of the ``column=value`` partitions directly under ``folder``."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as a single string to avoid a JVM round trip per path.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return re.findall(rf"/{re.escape(column)}=([^/,]*)[,}}]", listing)


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Return the values of an integer partition column in ascending order."""
    return sorted(map(int, partition_values(spark, folder, column)))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, creating parent directories as needed. Fail if ``target`` exists."""
    fs, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not commit {target}; is another job writing there?")


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it doesn't exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_if_absent(
    spark: SparkSession, target: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` on a hidden staging directory, then rename it to ``target``.

    The write is atomic and idempotent: readers never see partial output, and an existing ``target``
    is left unchanged. Like streaming checkpoints, this relies on atomic file system renames.
    """
    fs, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        return
    staging_dir = f"{target_path.getParent().toString()}/_pending-{uuid.uuid4().hex}"
    write(staging_dir)
    rename(spark, staging_dir, target)
