"""Corpus table readers and column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse import files
from wardpulse.sources.tables import repartition_if_few_row_groups, resolve_table_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ROW_KEY = ["key", "check"]


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(resolve_table_path(spark, data_dir, table))


def read_repartitioned_corpus_table(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a table for costly per-row work, repartitioning a single small file across all cores."""
    df = read_corpus_table(spark, data_dir, table)
    path = resolve_table_path(spark, data_dir, table)
    return repartition_if_few_row_groups(df, path) if files.is_file(spark, path) else df


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MiB, unless the session sets a limit."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(4 << 20))


def compact_partitions(df: DataFrame) -> DataFrame:
    """Repartition the output of a selective filter to avoid writing empty files."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def row_key() -> list[Column]:
    """Build the ``ROW_KEY`` columns, which distinguish texts even with null or duplicate ids."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return [
        F.coalesce(doc_id(), F.xxhash64(text)).alias("key"),
        F.hash(text).alias("check"),
    ]


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``num_folds`` is ``fold``; false for null ids."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)
