"""Read a stream's topic offsets from its checkpoint logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse import files


def _read_log_entries(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read each log file as one row with ``batch_no`` and ``lines`` columns."""
    return (
        spark.read.text(log_dir, wholetext=True)
        .select(
            F.col("_metadata.file_name").try_cast("long").alias("batch_no"),
            F.split("value", r"\r?\n").alias("lines"),
        )
        .dropna()
    )


def read_offset_log(spark: SparkSession, checkpoint_dir: str, topic: str) -> DataFrame:
    """Build the ``offset_log`` table for a stream whose first source is the Kafka ``topic``.

    Each offset log entry has a version line, a batch metadata line and one line per source.
    """
    if not files.exists(spark, f"{checkpoint_dir}/offsets"):
        raise FileNotFoundError(f"No checkpoint at {checkpoint_dir}")
    batch_metadata = F.from_json(F.get("lines", 1), "batchTimestampMs long")
    end_offsets = F.from_json(F.get("lines", 2), "map<string, map<string, long>>")[
        topic
    ]
    commits_df = _read_log_entries(spark, f"{checkpoint_dir}/commits").select(
        "batch_no", F.lit(True).alias("is_committed")
    )
    return (
        _read_log_entries(spark, f"{checkpoint_dir}/offsets")
        .join(commits_df, "batch_no", "left")
        .select(
            "batch_no",
            F.explode(end_offsets).alias("partition_id", "end_offset"),
            F.timestamp_millis(batch_metadata.batchTimestampMs).alias("batch_ts"),
            F.col("is_committed").isNotNull().alias("is_committed"),
        )
        .withColumn("partition_id", F.col("partition_id").cast("long"))
    )
