"""End-to-end pipeline: publish signals as reports, compute decisions and send API events."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wardpulse.config import EARLIEST, JobConfig
from wardpulse.functions.payload import payload_columns
from wardpulse.functions.rules import is_decided
from wardpulse.operators.delivery import Sender
from wardpulse.schemas import GROUP
from wardpulse.session import resolve_output_dir, require_shared_storage
from wardpulse.sinks.api import dry_run
from wardpulse.sources.tables import stream_table
from wardpulse.streaming.decisions import get_groups_table, run_service
from wardpulse.streaming.producer import start_producer
from wardpulse.streaming.runner import await_queries, run_until


def run_system(
    signals: DataFrame,
    config: JobConfig,
    send: Sender | None = None,
    should_stop: Callable[[], bool] | None = None,
) -> None:
    """Run the producer and the main job until ``should_stop`` or, if unset, until both catch up.

    The producer writes to ``producer/topic`` under the output directory, and the main job reads
    from it. Pending signals are published first so that a backlog is not treated as late data.
    """
    spark = signals.sparkSession
    producer_dir = f"{config.output_dir}/producer"
    require_shared_storage(spark, config.output_dir)
    topic_path = f"{producer_dir}/topic/batch_id=*"
    config = replace(config, source_dir=topic_path, starting_offsets=EARLIEST)
    await_queries(start_producer(signals, producer_dir))
    if should_stop is None or config.trigger is None:
        return run_service(spark, config, send)
    producer = start_producer(signals, producer_dir, config.trigger)
    try:
        run_service(spark, config, send, lambda: should_stop() or not producer.isActive)
    finally:
        run_until(producer, should_stop=lambda: True)


def signals_to_api_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    send: Sender = dry_run,
) -> DataFrame:
    """Run the pipeline from citizen signals to API calls and return the final decisions."""
    job_dir = resolve_output_dir(spark, output_dir, "signals_to_api_stream")
    config = JobConfig(output_dir=job_dir, checkpoint_dir=f"{job_dir}/checkpoint")
    run_system(stream_table(spark, data_dir, "citizen_signals"), config, send)
    decisions = get_groups_table(spark, job_dir).read().filter(is_decided())
    return decisions.select("*", *payload_columns()).select(
        *GROUP,
        "new_count",
        "end_count",
        "decision_reason",
        "status",
        "lat",
        "lon",
        "event_id",
    )
