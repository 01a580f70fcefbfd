"""Read zone CSV files from a file system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse import files
from wardpulse.operators.joins import Lookup
from wardpulse.operators.ordered import with_running_aggregates
from wardpulse.operators.zone_files import (
    BAD_NUMBER,
    FIELDS,
    validate_files,
    load_lines,
)
from wardpulse.session import materialize


def read_zone_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory into the ``zone_lines`` schema, plus a ``file_path`` column.

    Files are numbered from 1 by modification time, then path. Large files are read in splits, and
    line numbers are derived from the line count of each split.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No zone file at {path}")
    split_keys = ("file_path", "split_start")
    lines_df = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("_metadata.file_modification_time").alias("modified_ts"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").alias("line_text"),
        )
    )
    splits_df = lines_df.groupBy("modified_ts", *split_keys).agg(
        F.min("row_id").alias("first_row_id"), F.count("*").alias("lines")
    )
    splits_df = with_running_aggregates(
        splits_df, ["split_start"], ["file_path"], sums={"lines_before": "lines"}
    )
    is_first_split = (F.col("lines_before") == 0).cast("long")
    splits_df = with_running_aggregates(
        splits_df, ["modified_ts", *split_keys], sums={"files_before": is_first_split}
    )
    line_offsets_df = splits_df.select(
        *split_keys,
        (F.col("files_before") + is_first_split).alias("file_id"),
        (F.col("lines_before") + 1 - F.col("first_row_id")).alias("shift"),
    )
    line_no = (F.col("row_id") + F.col("shift")).alias("line_no")
    return (
        Lookup(line_offsets_df, split_keys)
        .join(lines_df)
        .select("file_id", line_no, "line_text", "file_path")
    )


def load_zones(spark: SparkSession, path: str) -> DataFrame:
    """Load a zone catalog from CSV files, all of which must be valid.

    Raises ``FileNotFoundError`` if ``path`` doesn't exist, and ``ValueError`` if a bound isn't
    numeric or no zones are loaded.
    """
    lines_df = read_zone_lines(spark, path)
    validation_df = materialize(validate_files(lines_df))
    if (
        invalid_file := validation_df.filter(F.col("verdict") == BAD_NUMBER)
        .orderBy("file_id")
        .first()
    ):
        file_path = (
            lines_df.filter(F.col("file_id") == invalid_file.file_id).first().file_path
        )
        raise ValueError(
            f"{file_path}, line {invalid_file.first_bad_line}: a bound is not a number"
        )
    zones_df = load_lines(lines_df, validation_df).select(*FIELDS)
    if zones_df.isEmpty():
        raise ValueError(f"No zones in {path}")
    return zones_df
