"""Synchronize the incident API store with the decision log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.functions.aggregates import sum_columns
from wardpulse.functions.payload import (
    DEFAULT_CITY,
    call_succeeded,
    event_description,
    event_id,
    event_status,
    payload_columns,
)
from wardpulse.functions.time import MINUTE, add_duration, slot_start
from wardpulse.operators.decision_log import latest_per_event
from wardpulse.operators.delivery import OUTCOME_SCHEMA, Sender, deliver
from wardpulse.operators.joins import Lookup
from wardpulse.operators.ordered import with_running_aggregates
from wardpulse.schemas import GROUP, LONG, PAYLOAD_SCHEMA, schema_of
from wardpulse.session import resolve_output_dir
from wardpulse.sinks.api import dry_run
from wardpulse.sinks.batches import BatchLog
from wardpulse.sinks.tables import publish
from wardpulse.sources.tables import read_table

OUTAGE_BUCKET = 5 * MINUTE
MIN_OUTAGE_FAILURES = 3


def payload_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    send: Sender = dry_run,
) -> DataFrame:
    """Send each stored event as a separate JSON request and write the delivery outcomes.

    The output table also includes the receiver's rejection reason in the ``refusal`` column.
    """
    table_path = f"{resolve_output_dir(spark, output_dir, 'payload_delivery')}/outcomes"
    outcomes = deliver(read_table(spark, data_dir, "api_incidents"), send)
    return publish(outcomes, table_path).drop("refusal")


def merge_into_store(
    store: DataFrame, log: DataFrame, city: str = DEFAULT_CITY
) -> DataFrame:
    """Return the store with each event's latest decision upserted and an ``action`` column.

    An existing event is updated only if the decision is strictly newer.
    """
    source = latest_per_event(log.drop("first_event_ts", "last_event_ts")).select(
        "event_id",
        F.struct(*payload_columns(city), F.col("batch_ts").alias("stored_ts")).alias(
            "offered"
        ),
    )
    target = store.select(
        "event_id", F.struct(*PAYLOAD_SCHEMA.names, "stored_ts").alias("stored")
    )
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("offered.stored_ts") > F.col("stored.stored_ts"), "updated")
        .otherwise("kept")
    )
    event = F.when(action == "kept", F.col("stored")).otherwise(F.col("offered"))
    return (
        target.join(source, "event_id", "full")
        .select(event.alias("event"), action.alias("action"))
        .select("event.*", "action")
    )


def api_store_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    city: str = DEFAULT_CITY,
) -> DataFrame:
    """Upsert the latest logged decisions into the API store without overwriting newer records."""
    merged = merge_into_store(
        read_table(spark, data_dir, "api_incidents"),
        read_table(spark, data_dir, "decision_log"),
        city,
    )
    stored = publish(
        merged, f"{resolve_output_dir(spark, output_dir, 'api_store_upsert')}/incidents"
    )
    return stored.select(
        "event_id",
        "action",
        "category",
        "status",
        "street",
        "lat",
        "lon",
        "description",
        "stored_ts",
    )


def api_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the API store and the decision log as of the store's last write."""
    store = read_table(spark, data_dir, "api_incidents")
    log = (
        read_table(spark, data_dir, "decision_log")
        .filter(F.col("batch_ts") <= store.select(F.max("stored_ts")).scalar())
        .select("batch_id", *GROUP, "new_count", "end_count", "decision_reason")
    )
    expected = latest_per_event(log).select(
        "event_id",
        event_status().alias("expected_status"),
        event_description().alias("expected_description"),
    )
    stored = store.select(
        "event_id", F.col("status").alias("stored_status"), "description"
    )
    mismatch_type = (
        F.when(F.col("stored_status").isNull(), "missing")
        .when(F.col("expected_status").isNull(), "unlogged")
        .when(F.col("stored_status") != F.col("expected_status"), "status_differs")
        .when(
            F.col("description") != F.col("expected_description"), "description_differs"
        )
    )
    return (
        expected.join(stored, "event_id", "full")
        .select(
            "event_id",
            mismatch_type.alias("finding"),
            "expected_status",
            "stored_status",
        )
        .filter(F.col("finding").isNotNull())
    )


def undelivered_events(log: DataFrame, calls: DataFrame) -> DataFrame:
    """Return events with no successful call for their latest batch, with attempt statistics."""
    latest = log.groupBy(event_id().alias("event_id")).agg(
        F.max("batch_id").alias("batch_id")
    )
    attempt_stats = calls.groupBy("event_id", "batch_id").agg(
        F.count("*").alias("attempts"),
        F.bool_or(call_succeeded()).alias("delivered"),
        F.max(F.struct("sent_ts", "attempt_id", "status_code")).alias("last"),
    )
    cause = (
        F.when(F.col("last").isNull(), "never_sent")
        .when(F.col("last.status_code").isNull(), "raised")
        .otherwise("refused")
    )
    return (
        latest.join(attempt_stats, ["event_id", "batch_id"], "left")
        .filter(~F.coalesce("delivered", F.lit(False)))
        .select(
            "event_id",
            "batch_id",
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            F.col("last.sent_ts").alias("last_sent_ts"),
            F.col("last.status_code").alias("last_status_code"),
            cause.alias("cause"),
        )
    )


def delivery_retry_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Queue events whose latest decision is undelivered, since the streaming job does not retry."""
    queue = undelivered_events(
        read_table(spark, data_dir, "decision_log"),
        read_table(spark, data_dir, "delivery_log"),
    )
    return publish(
        queue, f"{resolve_output_dir(spark, output_dir, 'delivery_retry_queue')}/queue"
    )


def delivery_retry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    send: Sender = dry_run,
    city: str = DEFAULT_CITY,
) -> DataFrame:
    """Retry delivery of each event's latest decision if undelivered, and return the outcomes.

    Each run appends its outcomes to a log so that later runs skip decisions already accepted.
    """
    table_path = f"{resolve_output_dir(spark, output_dir, 'delivery_retry')}/outcomes"
    outcomes = BatchLog(spark, table_path, schema_of(OUTCOME_SCHEMA, emitted_in=LONG))
    accepted = (
        outcomes.read()
        .filter("ok")
        .select("event_id", F.col("emitted_in").alias("batch_id"))
    )
    log = read_table(spark, data_dir, "decision_log").drop(
        "first_event_ts", "last_event_ts"
    )
    undelivered = undelivered_events(log, read_table(spark, data_dir, "delivery_log"))
    queue = undelivered.join(accepted, ["event_id", "batch_id"], "anti")
    payloads = (
        latest_per_event(log)
        .join(queue, "event_id", "semi")
        .select(*payload_columns(city), F.col("batch_id").alias("emitted_in"))
    )
    run_id = max(outcomes.batches(), default=-1) + 1
    outcomes.append(deliver(payloads, send, "emitted_in"), run_id)
    return outcomes.read_batch(run_id).select("event_id", "status_code", "ok")


def api_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which most API calls failed, and count the affected events.

    Uses gaps and islands over five-minute buckets: failing buckets with the same running count of
    healthy buckets belong to the same outage.
    """
    calls = read_table(spark, data_dir, "delivery_log").withColumn(
        "bucket", slot_start("sent_ts", OUTAGE_BUCKET)
    )
    buckets = calls.groupBy("bucket").agg(
        F.count("*").alias("call_count"),
        F.count_if(~call_succeeded()).alias("failed_count"),
        F.count_if(F.col("status_code").isNull()).alias("raised_count"),
    )
    is_failing = F.col("failed_count") * 2 > F.col("call_count")
    labeled_buckets = with_running_aggregates(
        buckets, ["bucket"], sums={"outage": (~is_failing).cast("int")}
    )
    failing_buckets = Lookup(labeled_buckets.filter(is_failing), ["bucket"])
    affected_counts = (
        failing_buckets.join(
            calls.filter(~call_succeeded()).select("bucket", "event_id")
        )
        .groupBy("outage")
        .agg(F.count_distinct("event_id").alias("affected_events"))
    )
    return (
        failing_buckets.rows.groupBy("outage")
        .agg(
            F.min("bucket").alias("outage_start"),
            add_duration(F.max("bucket"), OUTAGE_BUCKET).alias("outage_end"),
            *sum_columns("call_count", "failed_count", "raised_count"),
        )
        .filter(F.col("failed_count") >= MIN_OUTAGE_FAILURES)
        .join(affected_counts, "outage")
        .drop("outage")
    )
