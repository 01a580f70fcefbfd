"""CSV exports for analysts: UTF-8, a header in each file, RFC 4180 quoting and local timestamps.

Nulls are written as empty fields and empty strings as ``""``, so all values round-trip, except
that timestamps are truncated to milliseconds.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardpulse import files
from wardpulse.functions.time import LOCAL_OFFSET
from wardpulse.schemas import DECISION_SCHEMA, LONG, schema_of

CSV_SCHEMA = schema_of(schema_of(batch_id=LONG), DECISION_SCHEMA)

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "timeZone": LOCAL_OFFSET,
}


def append_csv(df: DataFrame, path: str, file_count: int | None = None) -> None:
    """Append ``df`` to a CSV directory as ``file_count`` files (default: one per task)."""
    if file_count:
        df = df.repartition(file_count)
    df.write.mode("append").options(**_CSV_OPTIONS).csv(path)


def append_csv_batch(
    decisions_df: DataFrame, path: str, batch_id: int, file_count: int | None = None
) -> None:
    """Write a micro-batch's decisions to ``batch_id=N``. Replaying a batch is a no-op."""
    files.write_if_absent(
        decisions_df.sparkSession,
        f"{path}/batch_id={batch_id}",
        lambda target_dir: append_csv(decisions_df, target_dir, file_count),
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType = CSV_SCHEMA
) -> DataFrame:
    """Read a CSV directory with an explicit schema, failing on malformed rows."""
    # The reader parses unquoted empty fields and fields equal to nullValue as null. Using a
    # nullValue that never occurs in the data preserves quoted empty strings.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine="true", mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    return reader.schema(schema).csv(path).select(*schema.names)
