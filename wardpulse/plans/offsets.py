"""Kafka offset analysis: offset gaps and input metrics for each logged micro-batch."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardpulse.functions.rules import WATERMARK_DELAY, is_end, is_new
from wardpulse.functions.time import MILLISECOND, floor_div, add_duration, slot_start
from wardpulse.operators.joins import Lookup
from wardpulse.operators.messages import parse_reports
from wardpulse.operators.ordered import with_running_aggregates
from wardpulse.operators.spans import group_runs
from wardpulse.schemas import RECORD_ID
from wardpulse.session import get_max_rows_per_task
from wardpulse.sources.tables import read_table, read_table_repartitioned

# Offset ranges are bucketed into blocks of 1, 256, 65,536... offsets, depending on range length.
BLOCK_BITS_STEP = 8


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing offsets that the streaming job silently skips.

    Offsets are unique, so the row count per block is bounded. Each block is reduced to contiguous
    runs, and only those runs are compared across a whole topic partition.
    """
    keys = ("partition_id", "block")
    records = read_table(spark, data_dir, "report_topic").select(
        *RECORD_ID,
        "kafka_ts",
        floor_div(F.col("msg_offset"), get_max_rows_per_task(spark)).alias("block")
    )
    offset_window = Window.partitionBy(*keys).orderBy("msg_offset")
    is_contiguous = F.lag("msg_offset").over(offset_window) + 1 == F.col("msg_offset")
    runs = group_runs(records, keys, offset_window, is_contiguous).agg(
        F.min("msg_offset").alias("first_offset"),
        F.min_by("kafka_ts", "msg_offset").alias("first_ts"),
        F.max("msg_offset").alias("last_offset"),
        F.max_by("kafka_ts", "msg_offset").alias("last_ts"),
    )
    prev_run_end = {"below": F.struct("last_offset", "last_ts")}
    missing_count = F.col("first_offset") - F.col("below.last_offset") - 1
    return (
        with_running_aggregates(
            runs, ["first_offset"], ["partition_id"], maxima=prev_run_end
        )
        .filter(missing_count > 0)
        .select(
            "partition_id",
            (F.col("below.last_offset") + 1).alias("first_missing"),
            (F.col("first_offset") - 1).alias("last_missing"),
            missing_count.alias("missing_count"),
            F.col("below.last_ts").alias("before_ts"),
            F.col("first_ts").alias("after_ts"),
        )
    )


def _block(offset: Column) -> Column:
    return F.call_function("shiftright", offset, F.col("block_bits"))


def with_batch_no(records: DataFrame, offset_log: DataFrame) -> DataFrame:
    """Return the records read by a logged micro-batch, each tagged with its ``batch_no``.

    The range join is implemented as an equi-join on offset blocks. A range spans at most 17 blocks
    and is at least 1/16 of a block long, whether it covers a few records or a backlog of billions.
    """
    start = F.col("start_offset")
    end = F.col("end_offset")
    batch_window = Window.partitionBy("partition_id").orderBy("batch_no")
    block_level = F.round(F.log2(end - start) / BLOCK_BITS_STEP).cast("int")
    range_lookup = Lookup(
        offset_log.withColumn("start_offset", F.lag(end).over(batch_window))
        .filter(start < end)
        .select("partition_id", "batch_no", start, end)
        .withColumn("block_bits", F.least(block_level, F.lit(7)) * BLOCK_BITS_STEP)
        .withColumn("block", F.explode(F.sequence(_block(start), _block(end - 1)))),
        ["partition_id", "block_bits", "block"],
    )
    distinct_block_bits = range_lookup.rows.agg(F.collect_set("block_bits")).first()[
        0
    ] or [0]
    offset = F.col("msg_offset")
    probes = records.withColumn(
        "block_bits", F.explode(F.lit(distinct_block_bits))
    ).withColumn("block", _block(offset))
    matched_records = range_lookup.join(
        probes, condition=(start <= offset) & (offset < end)
    )
    return matched_records.select("batch_no", *records.columns)


def micro_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the input counts and resulting watermark of each logged micro-batch."""
    offset_log = read_table(spark, data_dir, "offset_log")
    reports = parse_reports(
        read_table_repartitioned(spark, data_dir, "report_topic"), ["report_kind"]
    )
    has_event_ts = F.col("event_ts").isNotNull()
    counts = {
        "input_records": F.count("msg_offset"),
        "usable_reports": F.count_if(has_event_ts),
        "new_reports": F.count_if(has_event_ts & is_new()),
        "end_reports": F.count_if(has_event_ts & is_end()),
    }
    batches = (
        with_batch_no(reports.select(*RECORD_ID, "report_kind", "event_ts"), offset_log)
        .unionByName(offset_log.select("batch_no"), allowMissingColumns=True)
        .groupBy("batch_no")
        .agg(
            *[c.alias(name) for name, c in counts.items()],
            F.max("event_ts").alias("latest_ts")
        )
    )
    watermark = add_duration(F.greatest("latest_ts", "earlier_ts"), -WATERMARK_DELAY)
    return with_running_aggregates(
        batches, ["batch_no"], maxima={"earlier_ts": "latest_ts"}
    ).select(
        "batch_no", *counts, slot_start(watermark, MILLISECOND).alias("next_watermark")
    )
