"""Exports, histories and summaries of the decision log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardpulse import files
from wardpulse.functions.aggregates import min_if, sum_if, sum_columns
from wardpulse.functions.rules import (
    CONSENSUS_NEW,
    RESOLVED_ONLY,
    UNATTENDED,
    WINDOW,
    is_active_decision,
)
from wardpulse.functions.time import (
    HOUR,
    MILLISECOND,
    elapsed_micros,
    floor_div,
    slot_start,
    utc_date,
)
from wardpulse.operators.decision_log import final_decisions, latest_per_event
from wardpulse.operators.joins import null_safe_join
from wardpulse.operators.spans import group_runs
from wardpulse.schemas import GROUP, ZONE, ZONE_AND_TYPE
from wardpulse.session import materialize, resolve_output_dir, get_max_rows_per_task
from wardpulse.sinks.decision_csv import CSV_SCHEMA, append_csv, read_csv
from wardpulse.sinks.tables import publish
from wardpulse.sources.tables import read_table

FOLLOWUP_HORIZON = HOUR


def export_csv(log: DataFrame, csv_dir: str, file_count: int | None = None) -> None:
    """Deduplicate the log and append the rows not yet exported to the CSV directory."""
    spark = log.sparkSession
    rows = log.select(*CSV_SCHEMA.names).distinct()
    if files.exists(spark, csv_dir):
        truncated = rows.withColumn(
            "window_start", slot_start("window_start", MILLISECOND)
        )
        exported = read_csv(spark, csv_dir)
        rows = materialize(
            null_safe_join(truncated, exported, ["batch_id", *GROUP], "anti")
        )
        if rows.isEmpty():
            return
    append_csv(rows, csv_dir, file_count)


def decision_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_count: int | None = None,
) -> DataFrame:
    """Export the decision log to CSV for analysts, deduplicating replays, and read it back."""
    csv_dir = f"{resolve_output_dir(spark, output_dir, 'decision_csv_export')}/csv"
    export_csv(read_table(spark, data_dir, "decision_log"), csv_dir, file_count)
    return read_csv(spark, csv_dir)


def latest_decisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the log to the latest decision per event, dropping older versions and replays."""
    log = read_table(spark, data_dir, "decision_log").drop("batch_ts")
    latest = latest_per_event(log, F.count_distinct("batch_id").alias("version_count"))
    return publish(
        latest, f"{resolve_output_dir(spark, output_dir, 'latest_decisions')}/decisions"
    )


def _merge_phases(phases: DataFrame, keys: Sequence[str]) -> DataFrame:
    window_spec = Window.partitionBy(*keys).orderBy("batch_id")
    same_reason = F.col("decision_reason") == F.lag("decision_reason").over(window_spec)
    return group_runs(phases, [*keys, "decision_reason"], window_spec, same_reason).agg(
        F.min("batch_id").alias("batch_id"),
        F.min_by("batch_ts", "batch_id").alias("batch_ts"),
        *sum_columns("version_count"),
        F.max_by("new_count", "batch_id").alias("new_count"),
        F.max_by("end_count", "batch_id").alias("end_count"),
    )


def decision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each group's published decisions for point-in-time lookups.

    Versions are first merged into phases within blocks of batch ids, to avoid sorting all rows of
    a frequently updated group in a single task.
    """
    versions = (
        read_table(spark, data_dir, "decision_log")
        .select(
            *GROUP, "batch_id", "batch_ts", "decision_reason", "new_count", "end_count"
        )
        .distinct()
        .withColumn("version_count", F.lit(1))
        .withColumn("block", floor_div(F.col("batch_id"), get_max_rows_per_task(spark)))
    )
    phases = _merge_phases(_merge_phases(versions, [*GROUP, "block"]), GROUP)
    history = phases.select(
        *GROUP,
        F.col("run_no").cast("int").alias("phase_no"),
        "decision_reason",
        F.col("batch_ts").alias("valid_from"),
        F.lead("batch_ts")
        .over(Window.partitionBy(*GROUP).orderBy("run_no"))
        .alias("valid_to"),
        "version_count",
        "new_count",
        "end_count",
    )
    return publish(
        history, f"{resolve_output_dir(spark, output_dir, 'decision_history')}/history"
    )


def decision_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the final decisions by day, district and type, with subtotals and a grand total."""
    log = read_table(spark, data_dir, "decision_log")
    dimensions = ("decision_date", "district", "type")
    reasons = (UNATTENDED, CONSENSUS_NEW, RESOLVED_ONLY)
    base_counts = (
        final_decisions(log, "decision_reason", "new_count", "end_count")
        .withColumn("decision_date", utc_date("window_start"))
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("decision_count"),
            *[
                F.count_if(F.col("decision_reason") == name).alias(name)
                for name in reasons
            ],
            F.sum("new_count").alias("new_reports"),
            F.sum("end_count").alias("end_reports"),
        )
    )
    count_cols = base_counts.drop(*dimensions).columns
    level = (len(dimensions) - F.bit_count(F.grouping_id())).alias("rollup_level")
    return (
        base_counts.rollup(*dimensions)
        .agg(level, *sum_columns(*count_cols))
        .select("rollup_level", *base_counts.columns)
    )


def decision_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive active windows per zone and type into episodes, one row per fault.

    Each zone and type has one final decision per window, regardless of report volume.
    """
    log = read_table(spark, data_dir, "decision_log")
    decisions = final_decisions(log, "window_end", "decision_reason", "new_count")
    window_spec = Window.partitionBy(*ZONE_AND_TYPE).orderBy("window_start")
    is_consecutive = (
        elapsed_micros(F.lag("window_start").over(window_spec), "window_start")
        == WINDOW
    )
    is_consensus = F.col("decision_reason") == CONSENSUS_NEW
    return (
        group_runs(
            decisions.filter(is_active_decision()),
            ZONE_AND_TYPE,
            window_spec,
            is_consecutive,
        )
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max_by("window_end", "window_start").alias("episode_end"),
            F.count("*").alias("window_count"),
            F.sum("new_count").alias("new_reports"),
            F.max("new_count").alias("peak_new_count"),
            min_if(is_consensus, "window_start").alias("first_consensus_start"),
        )
        .drop("run_no")
    )


def zone_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the types whose latest decision is active per catalog zone, including inactive zones."""
    recency = F.struct("window_start", "batch_id", "decision_reason", "new_count")
    latest = (
        read_table(spark, data_dir, "decision_log")
        .dropna(subset=ZONE_AND_TYPE)
        .groupBy(*ZONE_AND_TYPE)
        .agg(F.max(recency).alias("current"))
        .select(*ZONE_AND_TYPE, "current.*")
    )
    active_type = F.when(is_active_decision(), F.col("type"))
    return (
        read_table(spark, data_dir, "zones")
        .select(*ZONE)
        .distinct()
        .join(latest, list(ZONE), "left")
        .groupBy(*ZONE)
        .agg(
            F.sort_array(F.collect_list(active_type)).alias("active_types"),
            F.count_if(F.col("decision_reason") == RESOLVED_ONLY).alias(
                "closed_type_count"
            ),
            sum_if(is_active_decision(), "new_count").alias("open_reports"),
            F.max("window_start").alias("last_window_start"),
        )
    )


def unattended_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unattended decision, return the next decision within an hour, or ``silent``."""
    window_spec = Window.partitionBy(*ZONE_AND_TYPE).orderBy("window_start")
    next_decision = F.lead(F.struct("window_start", "decision_reason")).over(
        window_spec
    )
    within_horizon = (
        elapsed_micros("window_start", "next.window_start") <= FOLLOWUP_HORIZON
    )
    return (
        final_decisions(read_table(spark, data_dir, "decision_log"), "decision_reason")
        .withColumn("next", next_decision)
        .filter(F.col("decision_reason") == UNATTENDED)
        .select(
            *GROUP,
            F.when(within_horizon, F.col("next.window_start")).alias(
                "next_window_start"
            ),
            F.when(within_horizon, F.col("next.decision_reason"))
            .otherwise("silent")
            .alias("outcome"),
        )
    )
