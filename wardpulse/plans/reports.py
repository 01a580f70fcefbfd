"""Report publishing, decoding, archive upserts and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.config import JobConfig
from wardpulse.functions.evaluation import prevent_inlining
from wardpulse.functions.geo import has_known_location
from wardpulse.functions.rules import is_future_dated, is_end, is_new
from wardpulse.functions.text import is_non_empty
from wardpulse.functions.time import utc_date
from wardpulse.operators.correlate import correlate
from wardpulse.operators.messages import (
    encode_reports,
    parse_reports,
    with_flags,
    render_reports,
)
from wardpulse.schemas import ARCHIVE_SCHEMA, RECORD_ID, REPORT_SCHEMA
from wardpulse.session import materialize, resolve_output_dir
from wardpulse.sinks.tables import publish
from wardpulse.sinks.topic import publish_records
from wardpulse.sources.tables import read_table, read_table_repartitioned

# A merge keeps the report version that sorts highest by these columns, with nulls lowest.
VERSION_ORDER = (
    "kafka_ts",
    "is_archived",
    "reported_at",
    "description",
    "incident_lat",
)


def report_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    broker_config: JobConfig | None = None,
) -> DataFrame:
    """Correlate citizen signals with incidents, render reports and publish them as keyed JSON."""
    reports = render_reports(correlate(read_table(spark, data_dir, "citizen_signals")))
    records = encode_reports(reports).select(
        "signal_id",
        "msg_key",
        "report_kind",
        "title",
        "description",
        "status",
        F.col("reporter.id").alias("reporter_id"),
        "msg_value",
    )
    target_dir = resolve_output_dir(spark, output_dir, "report_publish")
    return publish_records(records, f"{target_dir}/topic", broker_config)


def report_republish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    broker_config: JobConfig | None = None,
) -> DataFrame:
    """Encode the archived reports as keyed JSON records, to replay history through the topic."""
    records = encode_reports(read_table_repartitioned(spark, data_dir, "reports"))
    return publish_records(
        records.select("report_id", "kafka_ts", "msg_key", "msg_value"),
        f"{resolve_output_dir(spark, output_dir, 'report_republish')}/topic",
        broker_config,
    )


def report_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every topic record into typed report columns, with event time and kind flags."""
    reports = with_flags(
        parse_reports(read_table_repartitioned(spark, data_dir, "report_topic"))
    )
    return reports.select(
        *RECORD_ID, *REPORT_SCHEMA.names, "kafka_ts", "event_ts", "is_new", "is_end"
    )


def merge_into_archive(
    archive: DataFrame, records: DataFrame, target_dir: str
) -> DataFrame:
    """Upsert topic ``records`` into ``archive`` by report ID, then publish and return the result.

    The merged table is ``target_dir/reports``, with an ``action`` per report. Malformed records and
    those without an ID are quarantined in ``target_dir/set_aside`` with a reason.
    """
    is_missing_id = F.col("report_id").isNull()
    incoming = materialize(
        parse_reports(records)
        .withColumn("reported_at", F.col("event_ts"))
        .withColumn("msg_value", F.when(is_missing_id, F.col("msg_value")))
        .select(*ARCHIVE_SCHEMA.names, *RECORD_ID, "msg_value", "is_well_formed")
    )
    versions = (
        archive.select(*ARCHIVE_SCHEMA.names)
        .unionByName(incoming, allowMissingColumns=True)
        .withColumn("is_archived", F.col("msg_offset").isNull())
    )
    reason = F.when(~F.col("is_well_formed"), "malformed").otherwise("no_report_id")
    publish(
        versions.filter(is_missing_id).withColumn("reason", reason),
        f"{target_dir}/set_aside",
    )

    other_columns = [
        name
        for name in ARCHIVE_SCHEMA.names
        if name not in ("report_id", *VERSION_ORDER)
    ]
    action = (
        F.when(F.col("is_archived"), "kept")
        .when(F.col("was_archived"), "updated")
        .otherwise("inserted")
    )
    merged = (
        versions.filter(~is_missing_id)
        .groupBy("report_id")
        .agg(
            F.max(F.struct(*VERSION_ORDER, *other_columns)).alias("winner"),
            F.bool_or("is_archived").alias("was_archived"),
        )
        .select("report_id", "winner.*", "was_archived")
        .select(*ARCHIVE_SCHEMA.names, action.alias("action"))
    )
    return publish(merged, f"{target_dir}/reports")


def report_archive_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert topic reports into the archive by report ID, keeping the latest version of each."""
    merged = merge_into_archive(
        read_table(spark, data_dir, "reports"),
        read_table_repartitioned(spark, data_dir, "report_topic"),
        resolve_output_dir(spark, output_dir, "report_archive_merge"),
    )
    return merged.select(
        "report_id", "action", "kafka_ts", "reported_at", "description", "incident_lat"
    )


def report_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the producer's data contract per arrival date and source."""
    status = F.col("status")
    violations = {
        "bad_kind": ~is_new() & ~is_end(),
        "status_conflict": (is_new() & ~status.eqNullSafe("open"))
        | (is_end() & ~status.eqNullSafe("ended")),
        "missing_key": ~(
            is_non_empty("district")
            & is_non_empty("neighborhood")
            & is_non_empty("type")
        ),
        "missing_reporter": F.col("reporter.id").isNull(),
        "missing_time": F.col("reported_at").isNull(),
        "future_time": is_future_dated("reported_at"),
        "bad_position": ~F.coalesce(has_known_location(), F.lit(False)),
    }
    return (
        read_table(spark, data_dir, "reports")
        .groupBy(utc_date("kafka_ts").alias("arrival_date"), "source")
        .agg(
            F.count("*").alias("report_count"),
            (F.count("report_id") - F.count_distinct("report_id")).alias(
                "repeated_ids"
            ),
            *[
                F.count_if(condition).alias(name)
                for name, condition in violations.items()
            ],
        )
    )


def message_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by counting messages with missing or undeclared keys per arrival date.

    Decoding silently accepts both, so a producer renaming a JSON key would otherwise go unnoticed.
    """
    keys = F.col("keys")
    declared_keys = F.lit(REPORT_SCHEMA.names)
    deviations = F.create_map(
        *(F.lit("missing"), F.array_except(declared_keys, keys)),
        *(F.lit("undeclared"), F.array_except(keys, declared_keys)),
    )
    return (
        parse_reports(
            read_table_repartitioned(spark, data_dir, "report_topic"), fields=[]
        )
        .filter("is_well_formed")
        .withColumn(
            "keys",
            prevent_inlining(F.json_object_keys(F.col("msg_value").cast("string"))),
        )
        .filter(keys != declared_keys)
        .select("kafka_ts", F.explode(deviations).alias("deviation", "keys"))
        .select("kafka_ts", "deviation", F.explode(keys).alias("key"))
        .groupBy(utc_date("kafka_ts").alias("arrival_date"), "deviation", "key")
        .agg(
            F.count("*").alias("message_count"),
            F.min("kafka_ts").alias("first_seen_ts"),
        )
    )
