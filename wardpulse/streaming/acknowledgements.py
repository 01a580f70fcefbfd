"""Match the stream of emitted decisions with the stream of API calls.

A stream-stream outer join would emit an unacknowledged decision only after the watermark passed
it, and would shuffle all calls for an event to a single task. Instead, each decision is upserted
immediately and updated whenever a matching call arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardpulse.functions.payload import call_succeeded, event_id
from wardpulse.functions.rules import TRIGGER
from wardpulse.functions.time import HOUR, MINUTE, elapsed_micros, floor_div
from wardpulse.operators.joins import Lookup
from wardpulse.schemas import LONG, STRING, TIMESTAMP, schema_of
from wardpulse.session import resolve_output_dir
from wardpulse.sinks.batches import UpsertTable, CompactedLog
from wardpulse.sources.tables import stream_table
from wardpulse.streaming.runner import await_queries, start

ACK_HORIZON = 10 * MINUTE

# ``emitted_in`` is the upstream decision job's batch ID, unrelated to this job's batch IDs. Each
# ``period`` partition covers an hour of those IDs, and a micro-batch reads only affected periods.
_JOIN_KEY_SCHEMA = schema_of(event_id=STRING, emitted_in=LONG, period=LONG)
_DECISION_COLUMNS = (*_JOIN_KEY_SCHEMA.names, "batch_ts")
_CALL_SCHEMA = schema_of(_JOIN_KEY_SCHEMA, sent_ts=TIMESTAMP)
ACK_SCHEMA = schema_of(_JOIN_KEY_SCHEMA, batch_ts=TIMESTAMP, first_ack_ts=TIMESTAMP)


def get_acks_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table of all decisions, each with its first on-time acknowledgement or null."""
    path = f"{output_dir}/acknowledgements"
    return UpsertTable(spark, path, ACK_SCHEMA, _DECISION_COLUMNS, pack_by="period")


def _upsert_acks(batch_df: DataFrame, batch_id: int, output_dir: str) -> None:
    spark = batch_df.sparkSession
    table = get_acks_table(spark, output_dir)
    if table.has_batch(batch_id):
        return
    call_log = CompactedLog(
        spark, f"{output_dir}/accepted_calls", _CALL_SCHEMA, pack_by="period"
    )
    call_log.append(batch_df.filter(F.col("sent_ts").isNotNull()), batch_id)

    calls_df = call_log.read_batch(batch_id)
    decisions_df = batch_df.filter(F.col("batch_ts").isNotNull()).select(
        *_DECISION_COLUMNS
    )
    if batch_id:
        affected_keys = Lookup(
            batch_df.select(*_JOIN_KEY_SCHEMA.names).distinct(), _JOIN_KEY_SCHEMA.names
        )
        calls_df = call_log.search(affected_keys, batch_id)
        decisions_df = decisions_df.union(
            table.search(affected_keys, batch_id - 1).select(*_DECISION_COLUMNS)
        )
    decision_lookup = Lookup(decisions_df.distinct(), _JOIN_KEY_SCHEMA.names)
    is_within_horizon = elapsed_micros("batch_ts", "sent_ts").between(0, ACK_HORIZON)
    acks_df = (
        decision_lookup.join(calls_df, condition=is_within_horizon)
        .unionByName(decision_lookup.rows, allowMissingColumns=True)
        .groupBy(*_DECISION_COLUMNS)
        .agg(F.min("sent_ts").alias("first_ack_ts"))
    )
    table.upsert(acks_df, batch_id)


def start_acknowledgements(
    decisions_df: DataFrame,
    calls_df: DataFrame,
    output_dir: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Start the query that maintains the table returned by ``get_acks_table``.

    Records from the decision log and delivery log streams may arrive in any order.
    """
    emitted_in = F.col("batch_id").alias("emitted_in")
    accepted_df = calls_df.filter(call_succeeded()).select(
        "event_id", emitted_in, "sent_ts"
    )
    combined_df = (
        decisions_df.select(event_id().alias("event_id"), emitted_in, "batch_ts")
        .unionByName(accepted_df, allowMissingColumns=True)
        .withColumn("period", floor_div(F.col("emitted_in"), HOUR // TRIGGER))
    )
    writer = combined_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: _upsert_acks(batch_df, batch_id, output_dir)
    )
    return start(writer, f"{output_dir}/checkpoint", trigger)


def delivery_ack_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether the API accepted each emitted decision within ten minutes."""
    job_dir = resolve_output_dir(spark, output_dir, "delivery_ack_stream")
    log_streams = [
        stream_table(spark, data_dir, table)
        for table in ("decision_log", "delivery_log")
    ]
    await_queries(start_acknowledgements(*log_streams, job_dir))
    return (
        get_acks_table(spark, job_dir)
        .read()
        .select(
            "event_id",
            F.col("emitted_in").alias("batch_id"),
            "batch_ts",
            F.col("first_ack_ts").isNotNull().alias("acknowledged"),
            "first_ack_ts",
        )
    )
