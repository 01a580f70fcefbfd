"""Parquet sinks for batch jobs that tolerate reruns and interrupted writes.

Each run writes a complete directory next to the one it replaces, then hides the old one with an
underscore prefix. Any Parquet reader therefore sees a single copy, and no data is ever deleted.
"""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardpulse import files


def write_parquet_once(
    df: DataFrame, path: str, partition_by: str | None = None
) -> None:
    """Write ``df`` as Parquet to ``path``, unless it has already been written."""
    writer = df.write
    if partition_by:
        # Rebalance so small partitions get one file each and large ones are split across tasks.
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    files.write_if_absent(df.sparkSession, path, writer.parquet)


def read_folders(
    spark: SparkSession, base_path: str, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet directories under ``base_path``. ``schema`` may include partition columns."""
    if not paths:
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(0).select(*null_columns).limit(0)
    reader = spark.read.schema(schema).option("basePath", base_path)
    return reader.parquet(*paths).select(*schema.names)


def list_version_dirs(spark: SparkSession, table_dir: str) -> list[str]:
    """List a table's version directories, oldest first."""
    return [
        f"{table_dir}/version={n}"
        for n in files.list_partition_values(spark, table_dir, "version")
    ]


def get_latest_version_dir(spark: SparkSession, table_dir: str) -> str:
    """Return the latest version directory. Raises ``FileNotFoundError`` if there is none."""
    version_dirs = list_version_dirs(spark, table_dir)
    if not version_dirs:
        raise FileNotFoundError(f"Nothing has been published at {table_dir}")
    return version_dirs[-1]


def get_next_version_dir(spark: SparkSession, table_dir: str) -> str:
    """Return the directory for a table's next version."""
    return f"{table_dir}/version={max(files.list_partition_values(spark, table_dir, 'version'), default=0) + 1}"


def publish(df: DataFrame, table_dir: str) -> DataFrame:
    """Replace the table with ``df`` as a new ``version=N`` directory and read it back."""
    spark = df.sparkSession
    old_dirs = list_version_dirs(spark, table_dir)
    new_dir = get_next_version_dir(spark, table_dir)
    write_parquet_once(df, new_dir)
    for old_dir in old_dirs:
        files.rename(
            spark, old_dir, f"{table_dir}/_replaced-{old_dir.rpartition('=')[2]}"
        )
    return spark.read.schema(df.schema).parquet(new_dir)


def read_published(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the latest version without the ``version`` column. Consistent even during a publish."""
    return spark.read.parquet(get_latest_version_dir(spark, table_dir))


def overwrite_partitions(
    df: DataFrame, table_dir: str, column: str, partitions_df: DataFrame
) -> None:
    """Overwrite the partitions listed in ``partitions_df[column]`` with ``df``.

    A listed partition with no new rows is left empty. After an interruption, each partition holds
    either its old or its new data, except that at most one may be missing until the rerun.
    """
    spark, run_id = df.sparkSession, uuid.uuid4().hex
    staging_dir = f"{table_dir}/_staged-{run_id}"
    write_parquet_once(df, staging_dir, column)
    staged, existing = (
        set(files.partition_values(spark, path, column))
        for path in (staging_dir, table_dir)
    )
    for value in sorted(
        staged.union(_collect_matching_values(partitions_df, column, existing - staged))
    ):
        partition = f"{column}={value}"
        if value in existing:
            files.rename(
                spark,
                f"{table_dir}/{partition}",
                f"{table_dir}/_replaced-{run_id}/{partition}",
            )
        if value in staged:
            files.rename(
                spark, f"{staging_dir}/{partition}", f"{table_dir}/{partition}"
            )


def _collect_matching_values(
    df: DataFrame, column: str, values: set[str]
) -> Iterable[str]:
    if not values:
        return []
    matching_df = df.select(F.col(column).cast("string")).filter(
        F.col(column).isin(list(values))
    )
    return [value for (value,) in matching_df.distinct().collect()]
