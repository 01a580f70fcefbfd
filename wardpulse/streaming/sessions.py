"""Sessionize reports by zone and type, ending each session after an inactivity gap.

Spark's built-in session windows emit only closed sessions and drop late reports. This module also
stores open sessions and accepts arbitrarily late reports. Reports are pre-aggregated into time
slots the length of the gap, since reports in one slot always share a session. Stored sessions are
split at midnight, so each micro-batch reads and merges only the affected days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardpulse.functions.aggregates import sum_columns
from wardpulse.functions.rules import kind_counts
from wardpulse.functions.time import DAY, MINUTE, elapsed_micros, time_bucket_index
from wardpulse.operators.decisions import timestamped_reports
from wardpulse.operators.joins import Lookup
from wardpulse.operators.ordered import preceding
from wardpulse.operators.spans import group_runs
from wardpulse.schemas import (
    LONG,
    TIMESTAMP,
    ZONE_AND_TYPE,
    ZONE_AND_TYPE_SCHEMA,
    schema_of,
)
from wardpulse.session import materialize, resolve_output_dir
from wardpulse.sinks.batches import UpsertTable
from wardpulse.sources.tables import stream_table
from wardpulse.streaming.runner import await_queries, start

SESSION_GAP = 15 * MINUTE

SESSION_SCHEMA = schema_of(
    ZONE_AND_TYPE_SCHEMA,
    first_event_ts=TIMESTAMP,
    last_event_ts=TIMESTAMP,
    report_count=LONG,
    new_count=LONG,
    end_count=LONG,
)
_DAILY_KEY_COLUMNS = (*ZONE_AND_TYPE, "day_no")


def _get_daily_sessions_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    schema = schema_of(SESSION_SCHEMA, day_no=LONG)
    keys = [*_DAILY_KEY_COLUMNS, "first_event_ts"]
    return UpsertTable(spark, f"{output_dir}/sessions", schema, keys, pack_by="day_no")


def _aggregate_sessions_by_slot(reports: DataFrame) -> DataFrame:
    return (
        reports.withColumn("day_no", time_bucket_index("event_ts", DAY))
        .groupBy(
            *_DAILY_KEY_COLUMNS,
            time_bucket_index("event_ts", SESSION_GAP).alias("slot"),
        )
        .agg(
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
            F.count("*").alias("report_count"),
            *kind_counts(),
        )
        .drop("slot")
    )


def merge_sessions(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sessions with the same ``keys`` that overlap or are at most ``SESSION_GAP`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_event_ts")
    previous_end_ts = F.max("last_event_ts").over(preceding(window))
    is_within_gap = elapsed_micros(previous_end_ts, "first_event_ts") <= SESSION_GAP
    merged = group_runs(sessions, keys, window, is_within_gap).agg(
        F.min("first_event_ts").alias("first_event_ts"),
        F.max("last_event_ts").alias("last_event_ts"),
        *sum_columns("report_count", "new_count", "end_count"),
    )
    return merged.drop("run_no")


def start_sessions(
    reports: DataFrame, output_dir: str, trigger: str | None = None
) -> StreamingQuery:
    """Start a query that creates, extends and merges sessions from typed reports, however late."""

    def update_sessions(batch: DataFrame, batch_id: int) -> None:
        table = _get_daily_sessions_table(batch.sparkSession, output_dir)
        if batch_id == 0:
            table.upsert(
                merge_sessions(_aggregate_sessions_by_slot(batch), _DAILY_KEY_COLUMNS),
                batch_id,
            )
        elif not table.has_batch(batch_id):
            incoming = Lookup(_aggregate_sessions_by_slot(batch), _DAILY_KEY_COLUMNS)
            existing = materialize(table.search(incoming, batch_id - 1))
            merged = merge_sessions(
                existing.unionByName(incoming.rows), _DAILY_KEY_COLUMNS
            )
            table.replace(existing, materialize(merged), batch_id)

    events = timestamped_reports(reports).select(
        *ZONE_AND_TYPE, "event_ts", "report_kind"
    )
    return start(
        events.writeStream.foreachBatch(update_sessions),
        f"{output_dir}/checkpoint",
        trigger,
    )


def read_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return all sessions, including open ones, merged across day boundaries."""
    return merge_sessions(
        _get_daily_sessions_table(spark, output_dir).read(), ZONE_AND_TYPE
    )


def report_sessions_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize the report stream by zone and type with a 15-minute inactivity gap."""
    job_dir = resolve_output_dir(spark, output_dir, "report_sessions_stream")
    await_queries(start_sessions(stream_table(spark, data_dir, "reports"), job_dir))
    return read_sessions(spark, job_dir)
