"""Batch builds and incremental refreshes of the decision table."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardpulse.functions.aggregates import sum_columns
from wardpulse.functions.payload import DEFAULT_CITY, payload_columns
from wardpulse.functions.rules import is_decided
from wardpulse.functions.time import instant, utc_date
from wardpulse.operators.decisions import timestamped_reports, decide
from wardpulse.operators.messages import parse_timestamped_reports
from wardpulse.schemas import (
    BOOLEAN,
    DECISION_SCHEMA,
    GROUP,
    LONG,
    POSITION,
    ZONE_AND_TYPE,
    schema_of,
)
from wardpulse.session import resolve_output_dir
from wardpulse.sinks.batches import BatchLog, UpsertTable
from wardpulse.sinks.decision_counts import (
    count_reports,
    get_counts_table,
    merge_counts,
)
from wardpulse.sinks.tables import overwrite_partitions
from wardpulse.sources.tables import read_table, read_table_repartitioned

DEFAULT_INCREMENT_START = "2025-03-28T19:05:00Z"

# Checkpoint for each refresh: the arrival-time high-water mark in microseconds, the cumulative
# report count, and whether the archive has changed at or before the previous high-water mark.
_PROGRESS_SCHEMA = schema_of(through=LONG, report_count=LONG, needs_recount=BOOLEAN)
_INITIAL_PROGRESS = Row(through=-(2**63), report_count=0)


def topic_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the streaming job's decisions in one stateless batch over the topic's JSON reports."""
    records = read_table_repartitioned(spark, data_dir, "report_topic")
    return decide(
        parse_timestamped_reports(records, ["report_kind", *ZONE_AND_TYPE, *POSITION])
    )


def decision_payloads(
    spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY
) -> DataFrame:
    """Build API payloads for all decisions from the archive, to seed or rebuild the API store."""
    reports = timestamped_reports(read_table(spark, data_dir, "reports"))
    return decide(reports).select(*payload_columns(city))


def overwrite_daily_decisions(reports: DataFrame, table: str) -> None:
    """Compute decisions from archived ``reports`` and overwrite the UTC date partitions they cover.

    A partition is left empty if none of its groups produces a decision.
    """
    timestamped = timestamped_reports(reports)
    decisions = decide(timestamped).withColumn("window_date", utc_date("window_start"))
    partition_dates = timestamped.select(utc_date("event_ts").alias("window_date"))
    overwrite_partitions(decisions, table, "window_date", partition_dates)


def read_daily_decisions(spark: SparkSession, table: str) -> DataFrame:
    """Read the decisions written by ``overwrite_daily_decisions``."""
    return (
        spark.read.schema(DECISION_SCHEMA).parquet(table).select(*DECISION_SCHEMA.names)
    )


def decisions_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill all decisions from the archive, including late reports, partitioned by day."""
    table_path = (
        f"{resolve_output_dir(spark, output_dir, 'decisions_backfill')}/decisions"
    )
    overwrite_daily_decisions(read_table(spark, data_dir, "reports"), table_path)
    return read_daily_decisions(spark, table_path)


def _changed_decisions(table: UpsertTable, batch_id: int) -> DataFrame:
    was_decided = F.col("old_reason").isNotNull()
    action = (
        F.when(~was_decided, "insert").when(is_decided(), "update").otherwise("delete")
    )
    return (
        table.changes(batch_id)
        .filter(was_decided | is_decided())
        .withColumn("action", action)
        .select(
            *GROUP, "action", "old_reason", "new_count", "end_count", "decision_reason"
        )
    )


def apply_increment(table: UpsertTable, reports: DataFrame, batch_id: int) -> DataFrame:
    """Merge ``reports`` into a counts table and return decision inserts, updates and deletes."""
    last_batch_id = max(table.batches(), default=batch_id)
    if batch_id < last_batch_id and not table.has_batch(batch_id):
        raise ValueError(
            f"Batch {batch_id} comes too late: {table.path} is at {last_batch_id}"
        )
    merge_counts(table, count_reports(reports), batch_id)
    return _changed_decisions(table, batch_id)


def _refresh(
    table: UpsertTable, progress: BatchLog, reports: DataFrame, batch_id: int
) -> None:
    """Refresh the table up to the batch's checkpoint in ``progress``, unless already applied."""
    if table.has_batch(batch_id):
        return
    previous = progress.read_batch(batch_id - 1).first() or _INITIAL_PROGRESS
    target = progress.read_batch(batch_id).first()
    arrival_micros = F.unix_micros("kafka_ts")
    reports = reports.filter(arrival_micros <= target.through)
    if target.needs_recount:
        negated_counts = table.read().select(
            *GROUP, -F.col("new_count"), -F.col("end_count")
        )
        count_deltas = (
            count_reports(reports)
            .union(negated_counts)
            .groupBy(*GROUP)
            .agg(*sum_columns("new_count", "end_count"))
            .filter((F.col("new_count") != 0) | (F.col("end_count") != 0))
        )
    elif previous.report_count:
        high_water_mark = F.timestamp_micros(F.lit(previous.through))
        count_deltas = count_reports(
            reports.filter(F.col("kafka_ts") > high_water_mark)
        )
    else:
        count_deltas = count_reports(reports)
    merge_counts(table, count_deltas, batch_id)


def _plan_refresh(
    progress: BatchLog, reports: DataFrame, batch_id: int, always: bool
) -> bool:
    """Record a new batch's target checkpoint if ``reports`` has changed or ``always`` is set."""
    previous = progress.read_batch(batch_id - 1).first() or _INITIAL_PROGRESS
    arrival_micros = F.unix_micros("kafka_ts")
    target = reports.agg(
        F.greatest(F.max(arrival_micros), F.lit(previous.through)).alias("through"),
        F.count("*").alias("report_count"),
        (F.count_if(arrival_micros <= previous.through) != previous.report_count).alias(
            "needs_recount"
        ),
    ).first()
    if (
        needs_refresh := always
        or target.needs_recount
        or target.report_count != previous.report_count
    ):
        values = {
            field.name: F.lit(target[field.name]).cast(field.dataType)
            for field in progress.schema
        }
        progress.append(
            progress.spark.range(0, 1, numPartitions=1).withColumns(values), batch_id
        )
    return needs_refresh


def decisions_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increment_start: str = DEFAULT_INCREMENT_START,
) -> DataFrame:
    """Merge new reports into the stored decisions and return the changes from the last merge.

    The first run loads the decisions as of ``increment_start``, then merges the remaining reports.
    Later runs process reports past the previous high-water mark and write nothing if there are
    none. If reports were added or removed at or before that mark, the archive is recounted and the
    delta is merged.
    """
    base_dir = resolve_output_dir(spark, output_dir, "decisions_incremental_refresh")
    table = get_counts_table(spark, f"{base_dir}/decisions")
    progress = BatchLog(spark, f"{base_dir}/progress", _PROGRESS_SCHEMA)
    reports = read_table(spark, data_dir, "reports")
    if not progress.has_batch(0):
        initial_reports = reports.filter(F.col("kafka_ts") < instant(increment_start))
        _plan_refresh(progress, initial_reports, 0, always=True)
    last_batch_id = progress.batches()[-1]
    _refresh(table, progress, reports, last_batch_id)
    if _plan_refresh(progress, reports, last_batch_id + 1, always=last_batch_id == 0):
        last_batch_id += 1
        _refresh(table, progress, reports, last_batch_id)
    return _changed_decisions(table, last_batch_id)
