"""Streaming job health metrics: consumer lag, interruptions and latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.functions.payload import call_succeeded, event_id
from wardpulse.functions.rules import TRIGGER
from wardpulse.functions.time import (
    MINUTE,
    SECOND,
    elapsed_micros,
    time_bucket_index,
    utc_date,
)
from wardpulse.operators.ordered import with_running_aggregates
from wardpulse.schemas import GROUP
from wardpulse.sources.tables import read_table

MIN_INTERRUPTION = 2 * MINUTE
LATENCY_TARGET = 2 * MINUTE


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag, in offsets, for each logged micro-batch and topic partition.

    A partition's head offset is taken as of the trigger time truncated to the second, so the topic
    is pre-aggregated to one row per partition and second.
    """
    head_offsets = (
        read_table(spark, data_dir, "report_topic")
        .groupBy(
            "partition_id", (time_bucket_index("kafka_ts", SECOND) + 1).alias("second")
        )
        .agg((F.max("msg_offset") + 1).alias("head"))
    )
    triggers = read_table(spark, data_dir, "offset_log").withColumn(
        "second", time_bucket_index("batch_ts", SECOND)
    )
    # Head offset rows have a null batch_no, so they sort before triggers in the same second.
    timeline = with_running_aggregates(
        triggers.unionByName(head_offsets, allowMissingColumns=True),
        order=["second", "batch_no"],
        keys=["partition_id"],
        maxima={"head_offset": "head"},
    )
    lag = F.greatest(F.col("head_offset") - F.col("end_offset"), F.lit(0))
    return timeline.filter(F.col("batch_no").isNotNull()).select(
        "batch_no",
        "partition_id",
        "batch_ts",
        "end_offset",
        "head_offset",
        lag.alias("lag"),
    )


def job_interruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect streaming job interruptions and count the decisions in each catch-up batch.

    Batches without decisions aren't logged, so the expected gap is one trigger interval per batch
    id. A period with no reports is also detected as an interruption.
    """
    batches = (
        read_table(spark, data_dir, "decision_log")
        .groupBy("batch_id")
        .agg(
            F.min("batch_ts").alias("batch_ts"),
            F.count_distinct(F.struct(*GROUP)).alias("caught_up_decisions"),
        )
    )
    prev_batch = F.col("before")
    expected_gap = (F.col("batch_id") - prev_batch.batch_id) * float(TRIGGER)
    downtime = elapsed_micros(prev_batch.batch_ts, "batch_ts") - expected_gap
    return (
        with_running_aggregates(
            batches, ["batch_id"], maxima={"before": F.struct("batch_id", "batch_ts")}
        )
        .filter(downtime >= MIN_INTERRUPTION)
        .select(
            F.col("batch_id").alias("resumed_batch_id"),
            prev_batch.batch_ts.alias("last_seen_ts"),
            F.col("batch_ts").alias("resumed_ts"),
            (downtime / SECOND).alias("lost_seconds"),
            "caught_up_decisions",
        )
    )


def decision_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily event latency from first report to decision and from decision to API delivery.

    An event is timely if the API accepted it within two minutes of its first report.
    """
    decisions = (
        read_table(spark, data_dir, "decision_log")
        .groupBy(event_id().alias("event_id"))
        .agg(
            F.min("first_event_ts").alias("reported_ts"),
            F.min("batch_ts").alias("decided_ts"),
        )
    )
    deliveries = (
        read_table(spark, data_dir, "delivery_log")
        .filter(call_succeeded())
        .groupBy("event_id")
        .agg(F.min("sent_ts").alias("accepted_ts"))
    )
    decision_micros = elapsed_micros("reported_ts", "decided_ts")
    delivery_micros = elapsed_micros("decided_ts", "accepted_ts")
    return (
        decisions.join(deliveries, "event_id", "left")
        .groupBy(utc_date("decided_ts").alias("decision_date"))
        .agg(
            F.count("*").alias("event_count"),
            F.count("accepted_ts").alias("delivered_count"),
            F.count_if(decision_micros + delivery_micros <= LATENCY_TARGET).alias(
                "timely_count"
            ),
            F.avg(decision_micros / SECOND).alias("mean_decide_seconds"),
            F.avg(delivery_micros / SECOND).alias("mean_deliver_seconds"),
            F.max((decision_micros + delivery_micros) / SECOND).alias(
                "max_total_seconds"
            ),
        )
    )
