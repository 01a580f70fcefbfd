"""Alerts for incidents that are not confirmed or closed within 30 minutes of their first report.

Deadlines use arrival time because client clocks are unreliable. An incident is *settled* once the
global watermark passes its deadline, so an alert can fire without another report for that incident.
Pending state is carried forward between micro-batches. Once an incident is settled, only its id is
tracked, in a hash bucket, and each micro-batch reads only the buckets for its own incidents.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from wardpulse.functions.aggregates import min_if
from wardpulse.functions.rules import END, NEW, WATERMARK_DELAY, is_end, is_new
from wardpulse.functions.time import MINUTE, add_duration
from wardpulse.operators.joins import Lookup
from wardpulse.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, schema_of
from wardpulse.session import resolve_output_dir
from wardpulse.sinks.batches import BatchLog, CompactedLog
from wardpulse.sources.tables import stream_table
from wardpulse.streaming.runner import await_queries, start

ATTENDANCE_TIMEOUT = 30 * MINUTE

# Rows retained per incident: first closing, first anonymous opening, first two named reporters.
EVIDENCE_ROWS = 4
SETTLED_BUCKETS = 256

ALERT_SCHEMA = schema_of(incident_id=STRING, opened_ts=TIMESTAMP, deadline_ts=TIMESTAMP)
_EVIDENCE_SCHEMA = schema_of(report_kind=STRING, reporter_id=STRING, kafka_ts=TIMESTAMP)
_SETTLED_SCHEMA = schema_of(incident_id=STRING, bucket=LONG)
_INCIDENT_STATE_SCHEMA = schema_of(
    ALERT_SCHEMA,
    is_attended=BOOLEAN,
    is_settled=BOOLEAN,
    evidence=ArrayType(_EVIDENCE_SCHEMA),
)


def get_alert_log(spark: SparkSession, output_dir: str) -> BatchLog:
    """Return the log of alerts, stored by the micro-batch that raised them."""
    return BatchLog(spark, f"{output_dir}/alerts", ALERT_SCHEMA)


def _compute_incident_state(reports: DataFrame, watermark: Column) -> DataFrame:
    """Compute each incident's deadline, whether it was attended in time, and supporting reports.

    An incident with a closing report but no opening report counts as attended, whatever the timing.
    """
    anonymous_first_window = Window.partitionBy("incident_id").orderBy(
        F.col("reporter_id").isNotNull(), "kafka_ts", "reporter_id"
    )
    named_report_ts = F.when(F.col("reporter_id").isNotNull(), F.col("kafka_ts"))
    confirmed_ts = F.get(F.sort_array(F.collect_list(named_report_ts)), 1)
    attended_ts = F.least(confirmed_ts, min_if(is_end(), "kafka_ts"))
    opened_ts = min_if(is_new(), "kafka_ts")
    deadline_ts = add_duration(F.coalesce(opened_ts, attended_ts), ATTENDANCE_TIMEOUT)
    return (
        reports.groupBy("incident_id", "report_kind", "reporter_id")
        .agg(F.min("kafka_ts").alias("kafka_ts"))
        .withColumn("place", F.row_number().over(anonymous_first_window))
        .filter(F.col("place") <= EVIDENCE_ROWS)
        .groupBy("incident_id")
        .agg(
            opened_ts.alias("opened_ts"),
            deadline_ts.alias("deadline_ts"),
            F.coalesce(attended_ts <= deadline_ts, F.lit(False)).alias("is_attended"),
            (deadline_ts < watermark).alias("is_settled"),
            F.collect_list(F.struct(*_EVIDENCE_SCHEMA.names)).alias("evidence"),
        )
    )


def _advance_watermark(batch: DataFrame, batch_id: int, output_dir: str) -> Column:
    """Store the maximum arrival time through this batch and return the resulting watermark."""
    max_ts_log = BatchLog(
        batch.sparkSession, f"{output_dir}/clock", schema_of(kafka_ts=TIMESTAMP)
    )
    arrival_times = batch.select("kafka_ts").union(max_ts_log.read_batch(batch_id - 1))
    max_ts_log.append(arrival_times.agg(F.max("kafka_ts").alias("kafka_ts")), batch_id)
    return add_duration(max_ts_log.read_batch(batch_id).scalar(), -WATERMARK_DELAY)


def _raise_alerts(batch: DataFrame, batch_id: int, output_dir: str) -> None:
    spark = batch.sparkSession
    state_log = BatchLog(spark, f"{output_dir}/watched", _INCIDENT_STATE_SCHEMA)
    settled_log = CompactedLog(
        spark, f"{output_dir}/settled", _SETTLED_SCHEMA, pack_by="bucket"
    )
    bucket = F.pmod(F.xxhash64("incident_id"), F.lit(SETTLED_BUCKETS))

    pending = state_log.read_batch(batch_id - 1).filter(~F.col("is_settled"))
    reports = batch.filter(
        F.col("incident_id").isNotNull() & F.col("report_kind").isin(NEW, END)
    )
    incidents = _compute_incident_state(
        reports.unionByName(pending.select("incident_id", F.inline("evidence"))),
        _advance_watermark(batch, batch_id, output_dir),
    )
    if batch_id:
        incident_lookup = Lookup(
            incidents.withColumn("bucket", bucket), _SETTLED_SCHEMA.names
        )
        already_settled = settled_log.search(incident_lookup, batch_id - 1)
        incidents = incident_lookup.rows.join(already_settled, "incident_id", "anti")
    state_log.append(incidents, batch_id)

    settled = state_log.read_batch(batch_id).filter("is_settled")
    settled_log.append(settled.withColumn("bucket", bucket), batch_id)
    get_alert_log(spark, output_dir).append(
        settled.filter(~F.col("is_attended")), batch_id
    )


def start_alerts(
    reports: DataFrame, output_dir: str, trigger: str | None = None
) -> StreamingQuery:
    """Start a query that monitors typed reports and appends each alert to the alert log once."""
    reporter_id = F.when(is_new(), F.col("reporter.id")).alias("reporter_id")
    writer = reports.select(
        "incident_id", "report_kind", reporter_id, "kafka_ts"
    ).writeStream.foreachBatch(
        lambda batch, batch_id: _raise_alerts(batch, batch_id, output_dir)
    )
    return start(writer, f"{output_dir}/checkpoint", trigger)


def unattended_timeout_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert for each incident that is not confirmed or closed within 30 minutes."""
    job_dir = resolve_output_dir(spark, output_dir, "unattended_timeout_stream")
    await_queries(start_alerts(stream_table(spark, data_dir, "reports"), job_dir))
    return get_alert_log(spark, job_dir).read().drop("batch_id")
