"""Topic ingestion: land reports, deduplicate retries and resume from committed offsets."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardpulse.functions.aggregates import max_if, sum_columns
from wardpulse.functions.rules import is_end, is_new
from wardpulse.functions.time import DAY, time_bucket_index, utc_date
from wardpulse.operators.joins import Lookup, null_safe_join
from wardpulse.operators.messages import parse_reports
from wardpulse.schemas import (
    DATE,
    LONG,
    RECORD_ID,
    REPORT_SCHEMA,
    STRING,
    TABLE_SCHEMAS,
    TIMESTAMP,
    schema_of,
)
from wardpulse.session import materialize, resolve_output_dir
from wardpulse.sinks.batches import BatchLog, UpsertTable, CompactedLog
from wardpulse.sources.tables import read_table, stream_table
from wardpulse.sources.topic import stream_topic_table
from wardpulse.streaming.runner import await_queries, start

ACCEPTED = "accepted"

# Deduplicated reports are bucketed by arrival period and report id hash (the ``shelf`` column).
RETRY_PERIOD = 7 * DAY
BUCKETS_PER_PERIOD = 32
_ARRIVAL_ORDER = ("kafka_ts", *RECORD_ID)

_RECORD_ID_SCHEMA = schema_of(partition_id=LONG, msg_offset=LONG)
_MESSAGE_SCHEMA = schema_of(
    _RECORD_ID_SCHEMA, REPORT_SCHEMA, kafka_ts=TIMESTAMP, event_ts=TIMESTAMP
)
LANDED_SCHEMA = schema_of(_MESSAGE_SCHEMA, event_date=DATE)
QUARANTINE_SCHEMA = schema_of(
    TABLE_SCHEMAS["report_topic"], outcome=STRING, report_id=STRING
)
UNIQUE_SCHEMA = schema_of(_MESSAGE_SCHEMA, unnamed_record=_RECORD_ID_SCHEMA, shelf=LONG)
POSITION_SCHEMA = schema_of(
    partition_id=LONG,
    resume_offset=LONG,
    records_read=LONG,
    next_offset=LONG,
    lost_offsets=LONG,
)

log = logging.getLogger(__name__)


def get_landed_reports_log(spark: SparkSession, output_dir: str) -> BatchLog:
    """Return the log of valid reports with all their fields, partitioned by event date."""
    return BatchLog(
        spark, f"{output_dir}/reports", LANDED_SCHEMA, partition_by="event_date"
    )


def quarantine(spark: SparkSession, output_dir: str) -> BatchLog:
    """Return the log of invalid records, with their raw bytes and rejection reason."""
    return BatchLog(spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA)


def _parse_and_classify(
    records: DataFrame, fields: Sequence[str] = REPORT_SCHEMA.names
) -> DataFrame:
    outcome = (
        F.when(F.coalesce(F.length("msg_value"), F.lit(0)) == 0, "empty")
        .when(~F.col("is_well_formed"), "malformed")
        .when(F.col("event_ts").isNull(), "bad_time")
        .when(~is_new() & ~is_end(), "bad_kind")
        .otherwise(ACCEPTED)
    )
    return parse_reports(records, fields).withColumn("outcome", outcome)


def start_ingest(
    records: DataFrame, output_dir: str, trigger: str | None = None
) -> StreamingQuery:
    """Start a query that routes each topic record to the landed reports log or to quarantine.

    Each sink parses only the fields it needs. This is faster than caching fully parsed reports and
    uses no executor storage when a micro-batch contains a large backlog.
    """
    is_accepted = F.col("outcome") == ACCEPTED

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        accepted = (
            _parse_and_classify(batch)
            .filter(is_accepted)
            .withColumn("event_date", utc_date("event_ts"))
        )
        get_landed_reports_log(batch.sparkSession, output_dir).append(
            accepted, batch_id
        )
        rejected = _parse_and_classify(batch, ["report_id", "report_kind"]).filter(
            ~is_accepted
        )
        quarantine(batch.sparkSession, output_dir).append(rejected, batch_id)

    return start(
        records.writeStream.foreachBatch(ingest_batch),
        f"{output_dir}/checkpoint",
        trigger,
    )


def report_ingest_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the report stream into a typed table and quarantine invalid records."""
    job_dir = resolve_output_dir(spark, output_dir, "report_ingest_stream")
    await_queries(start_ingest(stream_topic_table(spark, data_dir), job_dir))
    return (
        get_landed_reports_log(spark, job_dir)
        .read()
        .withColumn("outcome", F.lit(ACCEPTED))
        .unionByName(quarantine(spark, job_dir).read(), allowMissingColumns=True)
        .select(*RECORD_ID, "outcome", "report_id", "event_date")
    )


def _get_dedup_log(spark: SparkSession, output_dir: str) -> CompactedLog:
    return CompactedLog(spark, f"{output_dir}/reports", UNIQUE_SCHEMA, pack_by="shelf")


def _deduplicate_by_first_arrival(reports: DataFrame) -> DataFrame:
    first_record = F.min_by(
        F.struct(*UNIQUE_SCHEMA.names), F.struct(*_ARRIVAL_ORDER)
    ).alias("first")
    return (
        reports.groupBy("report_id", "unnamed_record")
        .agg(first_record)
        .select("first.*")
    )


def read_unique_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each report's earliest record, keyed by partition and offset if it has no id."""
    dedup_log = _get_dedup_log(spark, output_dir)
    return (
        _deduplicate_by_first_arrival(dedup_log.read())
        if dedup_log.has_batch(1)
        else dedup_log.read_batch(0)
    )


def start_dedup(
    records: DataFrame, output_dir: str, trigger: str | None = None
) -> StreamingQuery:
    """Start a query that deduplicates reports by id, keeping the earliest arrival.

    Each micro-batch looks up its ids only in their buckets for the same and the two adjacent
    periods, so its cost doesn't grow with older history. A retry that falls outside this range, or
    is read before its original, is also stored and is removed on read by ``read_unique_reports``.
    """
    hash_bucket = F.pmod(F.xxhash64("report_id"), F.lit(BUCKETS_PER_PERIOD))
    storage_bucket = (
        time_bucket_index("kafka_ts", RETRY_PERIOD) * BUCKETS_PER_PERIOD + hash_bucket
    )
    search_buckets = F.array(
        *[storage_bucket + shift * BUCKETS_PER_PERIOD for shift in (-1, 0, 1)]
    )
    has_id = F.col("report_id").isNotNull()
    arrival_key = F.struct(*_ARRIVAL_ORDER)
    dedup_columns = {
        "unnamed_record": F.when(~has_id, F.struct(*RECORD_ID)),
        "shelf": storage_bucket,
    }

    def deduplicate_batch(batch: DataFrame, batch_id: int) -> None:
        dedup_log = _get_dedup_log(batch.sparkSession, output_dir)
        deduped = _deduplicate_by_first_arrival(batch)
        if batch_id:
            deduped = materialize(deduped)
            lookup_keys = deduped.filter(has_id).select(
                "report_id", F.explode(search_buckets).alias("shelf")
            )
            existing = dedup_log.search(
                Lookup(lookup_keys, lookup_keys.columns), batch_id - 1
            )
            existing = existing.select("report_id", arrival_key.alias("known"))
            deduped = null_safe_join(
                deduped, existing, ["report_id"], "anti", F.col("known") <= arrival_key
            )
        dedup_log.append(deduped, batch_id)

    reports = parse_reports(records).filter("is_well_formed").withColumns(dedup_columns)
    writer = reports.select(*UNIQUE_SCHEMA.names).writeStream.foreachBatch(
        deduplicate_batch
    )
    return start(writer, f"{output_dir}/checkpoint", trigger)


def report_dedup_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate producer retries in the stream so a single report can't count as a consensus."""
    job_dir = resolve_output_dir(spark, output_dir, "report_dedup_stream")
    await_queries(start_dedup(stream_topic_table(spark, data_dir), job_dir))
    return read_unique_reports(spark, job_dir).select(
        *RECORD_ID, "kafka_ts", "report_id", "report_kind", "incident_id", "description"
    )


def get_positions_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table of resume and next offsets, records read and offsets lost per partition."""
    path = f"{output_dir}/positions"
    return UpsertTable(spark, path, POSITION_SCHEMA, ["partition_id"], is_live=True)


def start_resumed_reader(
    records: DataFrame,
    offset_log: DataFrame,
    output_dir: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Append all records at or after the committed offsets to ``output_dir/records``.

    A partition without a committed offset is read from its first record. Lost offsets are logged
    and counted in the positions table, and don't fail the query.
    """
    committed_offsets = Lookup(
        offset_log.filter("is_committed")
        .groupBy("partition_id")
        .agg(F.max_by("end_offset", "batch_no").alias("committed")),
        ["partition_id"],
    )
    is_unconsumed = F.coalesce(F.col("msg_offset") >= F.col("committed"), F.lit(True))

    def consume_batch(batch: DataFrame, batch_id: int) -> None:
        table = get_positions_table(batch.sparkSession, output_dir)
        incoming = committed_offsets.join(batch, "left")
        record_log = BatchLog(batch.sparkSession, f"{output_dir}/records", batch.schema)
        record_log.append(incoming.filter(is_unconsumed), batch_id)
        progress = incoming.groupBy("partition_id").agg(
            F.coalesce(F.max("committed"), F.min("msg_offset")).alias("resume_offset"),
            F.count_if(is_unconsumed).alias("records_read"),
            F.coalesce(
                max_if(is_unconsumed, "msg_offset") + 1, F.max("committed")
            ).alias("next_offset"),
        )
        lost_offsets = (
            F.col("next_offset") - F.col("resume_offset") - F.col("records_read")
        )
        positions = (
            progress.union(table.read_through(batch_id - 1).select(*progress.columns))
            .groupBy("partition_id")
            .agg(
                F.min("resume_offset").alias("resume_offset"),
                *sum_columns("records_read"),
                F.max("next_offset").alias("next_offset"),
            )
        )
        table.upsert(positions.withColumn("lost_offsets", lost_offsets), batch_id)
        if total_lost := table.changes(batch_id).agg(F.sum("lost_offsets")).first()[0]:
            log.warning(
                "Micro-batch %d: %d offsets have been lost so far", batch_id, total_lost
            )

    return start(
        records.writeStream.foreachBatch(consume_batch),
        f"{output_dir}/checkpoint",
        trigger,
    )


def topic_resume_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume a stopped reader from its committed offsets without failing on data loss."""
    job_dir = resolve_output_dir(spark, output_dir, "topic_resume_stream")
    records = stream_table(spark, data_dir, "report_topic")
    await_queries(
        start_resumed_reader(
            records, read_table(spark, data_dir, "offset_log"), job_dir
        )
    )
    return get_positions_table(spark, job_dir).read()
