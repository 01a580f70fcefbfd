"""Main job: read JSON reports and write decisions to a table, CSV files and the incident API.

Each micro-batch emits the groups it updated. Decisions are never retracted: if later reports make
a group undecided, no update is sent to the CSV files or the API. Only the groups table reflects
the change.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardpulse import files
from wardpulse.config import EARLIEST, LATEST, JobConfig
from wardpulse.functions.payload import DEFAULT_CITY, payload_columns
from wardpulse.functions.rules import is_future_dated, is_decided
from wardpulse.operators.decisions import evaluate_windows
from wardpulse.operators.delivery import OUTCOME_SCHEMA, Sender, deliver
from wardpulse.operators.messages import parse_timestamped_reports
from wardpulse.schemas import DECISION_SCHEMA, GROUP
from wardpulse.session import resolve_output_dir, require_shared_storage
from wardpulse.sinks.api import HttpSender, dry_run
from wardpulse.sinks.batches import BatchLog, UpsertTable
from wardpulse.sinks.decision_csv import append_csv_batch
from wardpulse.sources.tables import repartition_if_few_row_groups, resolve_table_path
from wardpulse.sources.topic import read_topic
from wardpulse.streaming.runner import (
    await_queries,
    replay_in_two_phases,
    run_until,
    run_until_caught_up,
    start,
)

DEFAULT_RESTART_AT = "2025-04-04T19:05:00Z"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchReport:
    """Output metrics for one micro-batch."""

    batch_id: int
    decisions: int
    failed_calls: int


def log_batch(report: BatchReport) -> None:
    """Log a micro-batch's metrics, at WARNING level if any API calls failed."""
    level = logging.WARNING if report.failed_calls else logging.INFO
    metrics = report.batch_id, report.decisions, report.failed_calls
    log.log(level, "Micro-batch %d: %d decisions, %d failed calls", *metrics)


def get_groups_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table holding the latest state of every group, decided or not."""
    return UpsertTable(spark, f"{output_dir}/groups", DECISION_SCHEMA, GROUP)


def get_delivery_log(spark: SparkSession, output_dir: str) -> BatchLog:
    """Return the log of the job's API call outcomes."""
    return BatchLog(spark, f"{output_dir}/deliveries", OUTCOME_SCHEMA)


def emit_batch(
    batch: DataFrame, batch_id: int, config: JobConfig, send: Sender
) -> BatchReport:
    """Upsert a micro-batch's updated groups and write the decided ones to CSV and the API.

    When a batch is replayed, writes that already completed are skipped.
    """
    groups_table = get_groups_table(batch.sparkSession, config.output_dir)
    if groups_table.has_batch(batch_id):
        # The state store only advances if the batch is computed.
        batch.count()
    decision_count = groups_table.upsert_counting(batch, batch_id, is_decided())
    if not decision_count:
        return BatchReport(batch_id, 0, 0)
    decisions = groups_table.changes(batch_id).filter(is_decided())
    append_csv_batch(
        decisions, f"{config.output_dir}/csv", batch_id, config.files_per_batch
    )
    outcomes = deliver(decisions.select(*payload_columns(config.city)), send)
    delivery_log = get_delivery_log(batch.sparkSession, config.output_dir)
    return BatchReport(
        batch_id,
        decision_count,
        delivery_log.append_counting(outcomes, batch_id, ~F.col("ok")),
    )


def start_decisions(
    records: DataFrame,
    config: JobConfig,
    send: Sender | None = None,
    on_batch: Callable[[BatchReport], None] = log_batch,
) -> StreamingQuery:
    """Start the job on a stream of topic records. Without ``send`` it posts to ``api_url``."""
    spark = records.sparkSession
    send = send or HttpSender(config.api_url)
    has_checkpoint = files.exists(spark, f"{config.checkpoint_dir}/offsets")
    if not has_checkpoint and get_groups_table(spark, config.output_dir).batches():
        raise ValueError(
            f"{config.output_dir} was written under another checkpoint, whose batch ids a new one "
            "would repeat. Use that checkpoint, or a new output folder."
        )
    reports = parse_timestamped_reports(records)
    if config.ignore_clocks_ahead:
        reports = reports.filter(~is_future_dated())
    writer = (
        evaluate_windows(reports)
        .writeStream.outputMode("update")
        .foreachBatch(
            lambda batch, batch_id: on_batch(emit_batch(batch, batch_id, config, send))
        )
    )
    return start(writer, config.checkpoint_dir, config.trigger)


def run_service(
    spark: SparkSession,
    config: JobConfig,
    send: Sender | None = None,
    should_stop: Callable[[], bool] | None = None,
) -> None:
    """Run the job on the configured topic and trigger until ``should_stop``, then stop gracefully.

    Without ``should_stop``, ignore the trigger interval and stop once the backlog is consumed.
    """
    for directory in (config.output_dir, config.checkpoint_dir):
        require_shared_storage(spark, directory)
    if should_stop is None:
        catch_up_config = replace(config, trigger=None)
        run_until_caught_up(
            lambda: start_decisions(
                read_topic(spark, catch_up_config), catch_up_config, send
            )
        )
    else:
        run_until(start_decisions(read_topic(spark, config), config, send), should_stop)


def _build_table_source_config(
    spark: SparkSession, data_dir: str, output_dir: str | None, job_name: str
) -> JobConfig:
    job_dir = resolve_output_dir(spark, output_dir, job_name)
    return JobConfig(
        source_dir=resolve_table_path(spark, data_dir, "report_topic"),
        starting_offsets=EARLIEST,
        output_dir=job_dir,
        checkpoint_dir=f"{job_dir}/checkpoint",
        trigger=None,
    )


def _run_and_read_decisions(
    spark: SparkSession, config: JobConfig, send: Sender
) -> DataFrame:
    await_queries(start_decisions(read_topic(spark, config), config, send))
    return get_groups_table(spark, config.output_dir).read().filter(is_decided())


def decisions_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    send: Sender = dry_run,
) -> DataFrame:
    """Run the main job over the topic table and return the groups whose final state is decided."""
    return _run_and_read_decisions(
        spark,
        _build_table_source_config(spark, data_dir, output_dir, "decisions_stream"),
        send,
    )


def api_events_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    send: Sender = dry_run,
    city: str = DEFAULT_CITY,
) -> DataFrame:
    """Run the main job over the topic table and return the API payload for each final decision."""
    config = replace(
        _build_table_source_config(spark, data_dir, output_dir, "api_events_stream"),
        city=city,
    )
    return _run_and_read_decisions(spark, config, send).select(*payload_columns(city))


def decisions_stream_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    send: Sender = dry_run,
    restart_at: str = DEFAULT_RESTART_AT,
) -> DataFrame:
    """Replay the topic with a restart at ``restart_at`` and return the decisions from each run.

    Open windows keep their counts across the restart. Late reports for closed windows are dropped.
    """
    config = _build_table_source_config(
        spark, data_dir, output_dir, "decisions_stream_restart"
    )
    for records in replay_in_two_phases(
        spark, config.source_dir, "report_topic", restart_at
    ):
        await_queries(
            start_decisions(
                repartition_if_few_row_groups(records, config.source_dir), config, send
            )
        )
    run_no = F.when(F.col("batch_id") == 0, 1).otherwise(2)
    return (
        get_groups_table(spark, config.output_dir)
        .history()
        .filter(is_decided())
        .select(
            run_no.alias("run_no"), *GROUP, "new_count", "end_count", "decision_reason"
        )
    )


def decisions_live_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    send: Sender = dry_run,
    starting_offsets: str = LATEST,
) -> DataFrame:
    """Run the service on the topic table until it has caught up and return all API call outcomes.

    By default, the first run skips existing records. Use ``python -m wardpulse serve`` to run the
    service continuously.
    """
    config = _build_table_source_config(
        spark, data_dir, output_dir, "decisions_live_service"
    )
    run_service(spark, replace(config, starting_offsets=starting_offsets), send)
    return get_delivery_log(spark, config.output_dir).read()
