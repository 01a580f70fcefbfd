"""Read Parquet tables from a data directory. Each is a file or directory named ``<table>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession

from wardpulse import files
from wardpulse.schemas import TABLE_SCHEMAS

# Typical Parquet row group size. A row group cannot be split across tasks.
ROW_GROUP_BYTES = 128 * 1024 * 1024


def resolve_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return a table's path. Raises ``FileNotFoundError`` if it doesn't exist."""
    path = f"{str(data_dir).rstrip('/')}/{table}.parquet"
    if not files.exists(spark, path):
        raise FileNotFoundError(f"Table '{table}' is missing: nothing at {path}")
    return path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        resolve_table_path(spark, data_dir, table)
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a table's existing files, followed by new files as they are added."""
    return stream_files(spark, resolve_table_path(spark, data_dir, table), table)


def stream_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Stream the Parquet file, directory or glob at ``path`` with the schema of ``table``."""
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so wrap the file name in a glob.
        path = re.sub(r"[^/]+\Z", r"{\g<0>}", path)
    return spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(path)


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a table for expensive per-row work, such as decoding.

    See ``repartition_if_few_row_groups``.
    """
    return repartition_if_few_row_groups(
        read_table(spark, data_dir, table), resolve_table_path(spark, data_dir, table)
    )


def repartition_if_few_row_groups(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` if its source ``path`` has too few row groups to keep most cores busy.

    Large tables are already read in parallel and are not shuffled.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    is_small = files.exists(spark, path) and (
        files.size_in_bytes(spark, path) < num_cores / 4 * ROW_GROUP_BYTES
    )
    return df.repartition(num_cores) if is_small else df
