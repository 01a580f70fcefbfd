"""Audit the decision rule on the report archive for missing, overstated or colliding decisions."""

from collections.abc import Callable
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardpulse.functions.aggregates import max_if, min_if, sum_columns
from wardpulse.functions.payload import event_id
from wardpulse.functions.rules import (
    CONSENSUS_NEW,
    END,
    NEW,
    RESOLVED_ONLY,
    TRIGGER,
    UNATTENDED,
    decision_reason,
    is_end,
    is_new,
    kind_counts,
    undecided_cause,
)
from wardpulse.functions.time import MINUTE, SECOND, elapsed_micros, slot_start
from wardpulse.operators.decisions import (
    aggregate_windows,
    timestamped_reports,
    with_window,
)
from wardpulse.operators.hot_keys import HotKeys
from wardpulse.operators.ordered import preceding
from wardpulse.schemas import GROUP, ZONE_AND_TYPE
from wardpulse.sources.tables import read_table

COMPARED_WINDOW_MINUTES = (5, 10, 30, 60)


def _read_timestamped_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return timestamped_reports(read_table(spark, data_dir, "reports"))


def undecided_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undecided groups: those with both ``new`` and ``end`` reports, or with neither."""
    groups = aggregate_windows(
        _read_timestamped_archive(spark, data_dir),
        *kind_counts(),
        F.count_if(~is_new() & ~is_end()).alias("other_count"),
        max_if(is_new(), "event_ts").alias("last_new_ts"),
        max_if(is_end(), "event_ts").alias("last_end_ts"),
    )
    return groups.filter(decision_reason().isNull()).select(
        *GROUP, undecided_cause().alias("cause"), *groups.drop(*GROUP).columns
    )


def stale_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find decisions that stay published although later reports left their group undecided.

    Reports are pre-aggregated by arrival slot, so each window partition has one row per slot.
    """
    reports = _read_timestamped_archive(spark, data_dir).filter(
        F.col("report_kind").isin(NEW, END)
    )
    preceding_slots = preceding(Window.partitionBy(*GROUP).orderBy("slot_start"))
    slots = (
        with_window(reports)
        .groupBy(*GROUP, slot_start("kafka_ts", TRIGGER).alias("slot_start"))
        .agg(*kind_counts())
        .withColumns(
            {
                f"{k}_before": F.sum(f"{k}_count").over(preceding_slots)
                for k in (NEW, END)
            }
        )
    )
    # Counts never decrease, so a group became mixed in the last slot that began with a decision.
    was_decided = decision_reason("new_before", "end_before").isNotNull()
    return (
        slots.groupBy(*GROUP)
        .agg(
            *[
                max_if(was_decided, name).alias(name)
                for name in ("new_before", "end_before")
            ],
            max_if(was_decided, "slot_start").alias("stale_since"),
            *sum_columns("new_count", "end_count"),
        )
        .filter(was_decided & decision_reason().isNull())
        .select(
            *GROUP,
            decision_reason("new_before", "end_before").alias("stale_reason"),
            "stale_since",
            "new_count",
            "end_count",
        )
    )


def window_size_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare decision outcomes per type for 5-, 10-, 30- and 60-minute windows.

    The archive is aggregated once at the smallest window size, then rolled up to the larger sizes.
    """
    base_counts = aggregate_windows(
        _read_timestamped_archive(spark, data_dir),
        *kind_counts(),
        F.count("*").alias("report_count"),
        size=gcd(*COMPARED_WINDOW_MINUTES) * MINUTE,
    )
    window_size = F.col("window_minutes").cast("long") * MINUTE
    outcome = F.coalesce(decision_reason(), undecided_cause())
    outcomes = (RESOLVED_ONLY, CONSENSUS_NEW, UNATTENDED, "mixed", "no_kind")
    return (
        base_counts.withColumn(
            "window_minutes", F.explode(F.lit(list(COMPARED_WINDOW_MINUTES)))
        )
        .groupBy(
            "window_minutes", slot_start("window_start", window_size), *ZONE_AND_TYPE
        )
        .agg(*sum_columns("new_count", "end_count", "report_count"))
        .groupBy("window_minutes", "type")
        .agg(
            *[F.count_if(outcome == name).alias(name) for name in outcomes],
            *sum_columns("report_count"),
        )
    )


def _count_distinct_ids(ids: Column) -> Column:
    return F.size(F.collect_set(ids)).cast("long")


def _count_reports_and_reporters(
    reports: DataFrame, count_distinct: Callable[[Column], Column]
) -> DataFrame:
    """Count each group's reports by kind, plus its distinct ``new`` reports and their reporters."""
    report_id = F.when(is_new(), F.col("report_id"))
    reporter_id = F.when(is_new(), F.col("reporter.id"))
    missing_id_count = F.count_if(is_new() & report_id.isNull())
    return aggregate_windows(
        reports,
        *kind_counts(),
        (count_distinct(report_id) + missing_id_count).alias("distinct_reports"),
        count_distinct(reporter_id).alias("distinct_reporters"),
        F.count_if(is_new() & reporter_id.isNull()).alias("anonymous_count"),
    )


def consensus_reporter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each consensus comes from multiple reporters, one reporter or only retries.

    Spark's two distinct counts distribute a group across all tasks, but triple its rows and shuffle
    them twice. They are used only for hot keys; other groups use ``collect_set`` in one shuffle.
    """
    reports = _read_timestamped_archive(spark, data_dir).filter(
        F.col("report_kind").isin(NEW, END)
    )
    # Counting by hash is cheaper than by group key. At worst, a collision marks a small group hot.
    reports = with_window(reports).withColumn("group_hash", F.hash(*GROUP))
    groups = HotKeys(reports, ["group_hash"]).apply(
        reports,
        gathering=lambda df: _count_reports_and_reporters(df, _count_distinct_ids),
        spreading=lambda df: _count_reports_and_reporters(df, F.count_distinct),
    )
    verdict = (
        F.when(F.col("distinct_reports") == 1, "retry_only")
        .when(F.col("distinct_reporters") > 1, "confirmed")
        .when(F.col("anonymous_count") > 0, "unknown")
        .otherwise("single_reporter")
    )
    consensus = groups.filter(decision_reason() == CONSENSUS_NEW)
    return consensus.drop("end_count").withColumn("verdict", verdict)


def time_to_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay between a group's first two ``new`` reports, per district and type.

    With ``end`` reports ranked first, only the top two rows per group are needed. Spark pushes this
    rank limit below the shuffle, so even a hot group shuffles at most two rows per task.
    """
    reports = _read_timestamped_archive(spark, data_dir).filter(
        F.col("report_kind").isin(NEW, END)
    )
    end_first_window = Window.partitionBy(*GROUP).orderBy(is_new(), "kafka_ts")
    active_groups = (
        with_window(reports)
        .withColumn("place", F.row_number().over(end_first_window))
        .filter(F.col("place") <= 2)
        .groupBy(*GROUP)
        .agg(
            F.bool_and(is_new()).alias("is_active"),
            F.min("kafka_ts").alias("first_ts"),
            min_if(F.col("place") == 2, "kafka_ts").alias("second_ts"),
        )
        .filter("is_active")
    )
    wait_seconds = elapsed_micros("first_ts", "second_ts") / SECOND
    same_trigger = slot_start("first_ts", TRIGGER) == slot_start("second_ts", TRIGGER)
    return active_groups.groupBy("district", "type").agg(
        F.count("*").alias("active_groups"),
        F.count(wait_seconds).alias("consensus_groups"),
        F.count_if(same_trigger).alias("same_trigger_groups"),
        F.avg(wait_seconds).alias("mean_wait_seconds"),
        F.max(wait_seconds).alias("max_wait_seconds"),
    )


def event_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct decisions that share an event ID and therefore overwrite each other in the API.

    The number of groups per ID is bounded by the number of ways to split it on underscores.
    """
    return (
        aggregate_windows(_read_timestamped_archive(spark, data_dir), *kind_counts())
        .filter(decision_reason().isNotNull())
        .select(event_id().alias("event_id"), "*")
        .withColumn("group_count", F.count("*").over(Window.partitionBy("event_id")))
        .filter(F.col("group_count") > 1)
    )
