"""Lenient parsing and validation of zone CSV files from a DataFrame of raw lines.

Lines and fields are trimmed, and quoting is not supported. Blank lines and a header on line 1 are
skipped, lines with fewer than six fields are dropped, and extra fields are ignored. A file is
rejected entirely if any bound is not a decimal number.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.aggregates import min_if
from wardpulse.functions.evaluation import prevent_inlining
from wardpulse.functions.text import trim_whitespace
from wardpulse.operators.joins import Lookup
from wardpulse.schemas import BOUNDS, ZONE

# The case-insensitive header prefix, and the fields of a zone line.
HEADER_START = "distrito,"
FIELDS = (*ZONE, *BOUNDS)

OK = "ok"
NO_ZONES = "no_zones"
BAD_NUMBER = "bad_number"

_DECIMAL_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's six fields as strings, and its ``line_kind``: skipped, short, bad or zone."""
    text = trim_whitespace("line_text")
    split_fields = F.split(F.rtrim(text, F.lit(",")), ",", len(FIELDS) + 1)
    fields = F.col("_fields")
    is_header = (F.col("line_no") == 1) & text.rlike(rf"(?i)\A{HEADER_START}")
    has_numeric_bounds = reduce(
        and_, [F.col(bound).rlike(_DECIMAL_PATTERN) for bound in BOUNDS]
    )
    kind = (
        F.when((text == "") | is_header, "skipped")
        .when(F.size(fields) < len(FIELDS), "short")
        .when(has_numeric_bounds, "zone")
        .otherwise("bad")
    )
    return (
        lines.withColumn("_fields", prevent_inlining(split_fields))
        .withColumns(
            {name: trim_whitespace(F.get(fields, i)) for i, name in enumerate(FIELDS)}
        )
        .withColumn("line_kind", kind)
        .drop("_fields")
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Return each file's line counts, first invalid line and validation status (``verdict``)."""
    kind = F.col("line_kind")
    status = (
        F.when(F.col("first_bad_line").isNotNull(), BAD_NUMBER)
        .when(F.col("zone_line_count") == 0, NO_ZONES)
        .otherwise(OK)
    )
    return (
        classify_lines(lines)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(kind.isin("zone", "bad")).alias("zone_line_count"),
            F.count_if(kind == "short").alias("short_line_count"),
            min_if(kind == "bad", "line_no").alias("first_bad_line"),
        )
        .withColumn("verdict", status)
    )


def load_lines(lines: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Parse zone lines into bounding boxes, excluding files rejected in ``validation_results``."""
    rejected_files = validation_results.filter(F.col("verdict") == BAD_NUMBER).select(
        "file_id"
    )
    boxes = (
        classify_lines(lines)
        .filter(F.col("line_kind") == "zone")
        .select(
            "file_id",
            "line_no",
            *ZONE,
            *[F.col(name).try_cast("double") for name in BOUNDS],
        )
    )
    return Lookup(rejected_files, ["file_id"]).join(boxes, "anti")
