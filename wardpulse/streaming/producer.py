"""Streaming producer that converts citizen signals to keyed JSON reports.

Published reports can't be retracted, so each signal is correlated with the incident that is active
when its micro-batch is processed. Within a micro-batch, signals are ordered by event time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardpulse.config import JobConfig
from wardpulse.functions.rules import is_new
from wardpulse.functions.time import DAY, time_bucket_index
from wardpulse.operators.correlate import correlate, filter_valid_signals
from wardpulse.operators.joins import Lookup
from wardpulse.operators.messages import encode_reports, render_reports
from wardpulse.schemas import (
    BOOLEAN,
    LONG,
    STRING,
    TABLE_SCHEMAS,
    ZONE_AND_TYPE,
    ZONE_AND_TYPE_SCHEMA,
    schema_of,
)
from wardpulse.session import materialize, resolve_output_dir
from wardpulse.sinks.batches import BatchLog, UpsertTable, CompactedLog
from wardpulse.sinks.topic import produce
from wardpulse.sources.tables import stream_table
from wardpulse.streaming.runner import await_queries, start

OFFSETS_PER_BATCH = 1 << 33

RECORD_SCHEMA = schema_of(signal_id=LONG, msg_key=STRING, msg_value=STRING)
_LATEST_SCHEMA = schema_of(ZONE_AND_TYPE_SCHEMA, incident_id=LONG, report_kind=STRING)
_CORRELATED_SCHEMA = schema_of(
    TABLE_SCHEMAS["citizen_signals"], _LATEST_SCHEMA, is_latest=BOOLEAN, day_no=LONG
)


def get_published_records_log(spark: SparkSession, output_dir: str) -> BatchLog:
    """Return the log of published records, a file-based stand-in for the topic."""
    schema = schema_of(TABLE_SCHEMAS["report_topic"], RECORD_SCHEMA)
    return BatchLog(spark, f"{output_dir}/topic", schema)


def _assign_partitions_and_offsets(records: DataFrame, batch_id: int) -> DataFrame:
    """Add simulated broker metadata, with one partition per task and one offset range per batch."""
    relative_offset = F.monotonically_increasing_id() % OFFSETS_PER_BATCH
    return records.withColumns(
        {
            "partition_id": F.spark_partition_id().cast("long"),
            "msg_offset": relative_offset + batch_id * OFFSETS_PER_BATCH,
            "kafka_ts": F.current_timestamp(),
        }
    )


def _correlate_new_signals(
    signals: DataFrame, batch_id: int, output_dir: str
) -> DataFrame:
    """Drop signals seen in earlier micro-batches and correlate the rest with their incidents."""
    spark = signals.sparkSession
    correlated_log = CompactedLog(
        spark, f"{output_dir}/signals", _CORRELATED_SCHEMA, pack_by="day_no"
    )
    latest_table = UpsertTable(
        spark, f"{output_dir}/latest", _LATEST_SCHEMA, ZONE_AND_TYPE, is_live=True
    )
    active = None
    if batch_id:
        signal_lookup = Lookup(signals.distinct(), ["signal_id", "day_no"])
        existing = correlated_log.search(signal_lookup, batch_id - 1)
        signals = materialize(signal_lookup.rows.join(existing, "signal_id", "anti"))
        affected_keys = Lookup(signals.select(*ZONE_AND_TYPE).distinct(), ZONE_AND_TYPE)
        active = materialize(
            latest_table.search(affected_keys, batch_id - 1).filter(is_new())
        )
    correlated_log.append(correlate(signals, active), batch_id)
    correlated = correlated_log.read_batch(batch_id)
    latest_table.upsert(correlated.filter("is_latest"), batch_id)
    return correlated


def start_producer(
    signals: DataFrame,
    output_dir: str,
    trigger: str | None = None,
    broker: JobConfig | None = None,
) -> StreamingQuery:
    """Start a query that writes each valid signal to the published records log exactly once.

    If ``broker`` is set, the records are also produced to its topic with at-least-once delivery.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        record_log = get_published_records_log(batch.sparkSession, output_dir)
        encoded = encode_reports(
            render_reports(_correlate_new_signals(batch, batch_id, output_dir))
        )
        record_log.append(_assign_partitions_and_offsets(encoded, batch_id), batch_id)
        if broker:
            produce(record_log.read_batch(batch_id), broker)

    valid_signals = filter_valid_signals(signals).withColumn(
        "day_no", time_bucket_index("signal_ts", DAY)
    )
    return start(
        valid_signals.writeStream.foreachBatch(publish_batch),
        f"{output_dir}/checkpoint",
        trigger,
    )


def report_publish_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    broker: JobConfig | None = None,
) -> DataFrame:
    """Publish citizen signals as keyed JSON reports as they arrive, tracking active incidents
    across micro-batches."""
    job_dir = resolve_output_dir(spark, output_dir, "report_publish_stream")
    await_queries(
        start_producer(
            stream_table(spark, data_dir, "citizen_signals"), job_dir, broker=broker
        )
    )
    return get_published_records_log(spark, job_dir).read().select(*RECORD_SCHEMA.names)
