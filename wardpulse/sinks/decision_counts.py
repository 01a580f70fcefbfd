"""An incrementally updated table of window counts and decisions that accepts arbitrarily late reports.

Undecided groups are stored too, since a later report may trigger a decision. A merge reads only
the day partitions its reports fall in and writes only the affected groups.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.functions.aggregates import sum_columns
from wardpulse.functions.rules import is_decided, kind_counts
from wardpulse.functions.time import DAY, time_bucket_index
from wardpulse.operators.decisions import (
    aggregate_windows,
    timestamped_reports,
    with_decision,
)
from wardpulse.operators.joins import Lookup
from wardpulse.schemas import BOOLEAN, GROUP, GROUP_SCHEMA, LONG, STRING, schema_of
from wardpulse.sinks.batches import UpsertTable

COUNTS_SCHEMA = schema_of(
    GROUP_SCHEMA,
    day_no=LONG,
    new_count=LONG,
    end_count=LONG,
    decision_reason=STRING,
    old_reason=STRING,
    ever_decided=BOOLEAN,
)


def get_counts_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table at ``path``. ``old_reason`` is a group's decision before its last update."""
    return UpsertTable(spark, path, COUNTS_SCHEMA, [*GROUP, "day_no"], pack_by="day_no")


def count_reports(reports_df: DataFrame) -> DataFrame:
    """Compute ``new_count`` and ``end_count`` for each group of archived reports."""
    return aggregate_windows(timestamped_reports(reports_df), *kind_counts())


def merge_counts(table: UpsertTable, increments_df: DataFrame, batch_id: int) -> None:
    """Add ``increments_df`` to the stored counts, unless ``batch_id`` was already applied."""
    if table.has_batch(batch_id):
        return
    counts_df = increments_df.withColumns(
        {
            "day_no": time_bucket_index("window_start", DAY),
            "old_reason": F.lit(None).cast(STRING),
            "ever_decided": F.lit(False),
        }
    )
    if batch_id:
        incoming_lookup = Lookup(counts_df, table.keys)
        existing_df = table.search(incoming_lookup, batch_id - 1)
        counts_df = (
            existing_df.withColumn("old_reason", F.col("decision_reason"))
            .select(*counts_df.columns)
            .union(incoming_lookup.rows)
            .groupBy(*table.keys)
            .agg(
                *sum_columns("new_count", "end_count"),
                F.max("old_reason").alias("old_reason"),
                F.bool_or("ever_decided").alias("ever_decided"),
            )
        )
    changes_df = with_decision(counts_df).withColumn(
        "ever_decided", F.col("ever_decided") | is_decided()
    )
    table.upsert(changes_df, batch_id)
