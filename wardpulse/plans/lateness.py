"""Late data analysis: replay the topic in arrival order to simulate the streaming watermark."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardpulse.functions.aggregates import max_if, sum_if, sum_columns
from wardpulse.functions.rules import (
    WATERMARK_DELAY,
    WINDOW,
    is_future_dated,
    is_decided,
    kind_counts,
)
from wardpulse.functions.time import MINUTE, add_duration, utc_date
from wardpulse.operators.decisions import with_decision
from wardpulse.operators.ordered import so_far
from wardpulse.operators.watermarks import (
    is_late,
    slotted_reports,
    with_max_event_times,
)
from wardpulse.schemas import GROUP, RECORD_ID, ZONE_AND_TYPE
from wardpulse.sources.tables import read_table_repartitioned

COMPARED_DELAY_MINUTES = (5, 10, 15, 30, 60)


def late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reports that the streaming job would drop because their window had closed."""
    reports = slotted_reports(
        read_table_repartitioned(spark, data_dir, "report_topic")
    ).select(*RECORD_ID, "slot_start", "window_start", "event_ts")
    return (
        with_max_event_times(reports, clock="event_ts")
        .filter(is_late("clock"))
        .select(
            *RECORD_ID,
            "slot_start",
            "event_ts",
            add_duration("window_start", WINDOW).alias("window_end"),
            add_duration("clock", -WATERMARK_DELAY).alias("watermark"),
        )
    )


def update_log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every decision version that the streaming job would have emitted at each trigger."""
    records = read_table_repartitioned(spark, data_dir, "report_topic")
    slot_counts = (
        slotted_reports(records, ["report_kind", *ZONE_AND_TYPE])
        .groupBy("slot_start", *GROUP)
        .agg(*kind_counts(), F.max("event_ts").alias("latest_ts"))
    )
    running_window = so_far(Window.partitionBy(*GROUP).orderBy("slot_start"))
    totals = [
        F.sum(name).over(running_window).alias(name)
        for name in ("new_count", "end_count")
    ]
    on_time_counts = with_max_event_times(slot_counts, clock="latest_ts").filter(
        ~is_late("clock")
    )
    return with_decision(on_time_counts.select("slot_start", *GROUP, *totals)).filter(
        is_decided()
    )


def _aggregate_arrivals(
    records: DataFrame, order_key: Column, fields: Sequence[str] = ()
) -> DataFrame:
    """Aggregate report counts, max ``order_key`` and max plausible event time per slot and window."""
    return (
        slotted_reports(records, fields)
        .groupBy("slot_start", "window_start")
        .agg(
            F.count("*").alias("report_count"),
            F.count_if(~is_future_dated()).alias("honest_count"),
            F.max(order_key).alias("latest"),
            max_if(~is_future_dated(), "event_ts").alias("latest_credible_ts"),
        )
    )


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports that each watermark delay would drop per day, with and without a guard.

    The guard prevents future-dated reports from advancing the watermark.
    """
    arrivals = _aggregate_arrivals(
        read_table_repartitioned(spark, data_dir, "report_topic"), F.col("event_ts")
    )
    max_event_ts = F.when(F.col("guarded"), F.col("guarded_clock")).otherwise(
        F.col("clock")
    )
    is_dropped = is_late(max_event_ts, F.col("delay_minutes").cast("long") * MINUTE)
    return (
        with_max_event_times(
            arrivals, clock="latest", guarded_clock="latest_credible_ts"
        )
        .withColumn("delay_minutes", F.explode(F.lit(list(COMPARED_DELAY_MINUTES))))
        .withColumn("guarded", F.explode(F.lit([False, True])))
        .groupBy(
            utc_date("slot_start").alias("arrival_date"), "delay_minutes", "guarded"
        )
        .agg(
            *sum_columns("report_count"),
            sum_if(is_dropped, "report_count").alias("late_count"),
        )
    )


def watermark_culprits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify future-dated records that caused the streaming job to drop valid reports.

    A dropped report is attributed to the record that set the watermark in effect when it arrived,
    unless it would also have been late under the guarded watermark or is itself future-dated.
    """
    order_key = F.struct(
        "event_ts", *RECORD_ID, "kafka_ts", F.col("reporter.id").alias("reporter_id")
    )
    arrivals = _aggregate_arrivals(
        read_table_repartitioned(spark, data_dir, "report_topic"),
        order_key,
        ["reporter"],
    )
    return (
        with_max_event_times(
            arrivals, holder="latest", guarded_clock="latest_credible_ts"
        )
        .filter(
            is_late("holder.event_ts")
            & ~is_late("guarded_clock")
            & (F.col("honest_count") > 0)
        )
        .groupBy("holder")
        .agg(
            F.sum("honest_count").alias("dropped_reports"),
            F.max("slot_start").alias("last_drop_slot"),
        )
        .select(
            *[
                f"holder.{name}"
                for name in (*RECORD_ID, "reporter_id", "kafka_ts", "event_ts")
            ],
            "dropped_reports",
            "last_drop_slot",
        )
    )
