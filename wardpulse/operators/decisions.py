"""Aggregate reports into decisions per window, zone and type. Supports batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.rules import (
    WATERMARK_DELAY,
    WINDOW,
    decision_reason,
    is_decided,
    kind_counts,
)
from wardpulse.functions.time import format_interval, add_duration, slot_start
from wardpulse.schemas import DECISION_SCHEMA, GROUP


def timestamped_reports(archive: DataFrame) -> DataFrame:
    """Return archived reports with a non-null ``reported_at``, copied to ``event_ts``."""
    return archive.filter(F.col("reported_at").isNotNull()).withColumn(
        "event_ts", F.col("reported_at")
    )


def with_window(reports: DataFrame, size: int = WINDOW) -> DataFrame:
    """Add the ``window_start`` of each report's ``event_ts``."""
    return reports.withColumn("window_start", slot_start("event_ts", size))


def aggregate_windows(
    reports: DataFrame,
    *measures: Column,
    size: int = WINDOW,
    slide: int | None = None,
    delay: int = WATERMARK_DELAY,
) -> DataFrame:
    """Compute ``measures`` per epoch-aligned event-time window (``window_start``), zone and type.

    ``slide`` enables sliding windows and must divide ``size``. In streaming, a window is closed and
    evicted from state once event time passes its end by ``delay``. Partial aggregation runs before
    the only shuffle, so a hot key shuffles just one row per task.
    """
    durations = format_interval(size), format_interval(slide or size)
    if not reports.isStreaming:
        windowed = reports.withColumn(
            "window_start", F.window("event_ts", *durations).start
        )
        return windowed.groupBy(*GROUP).agg(*measures)

    # The initial watermark is the epoch, which would drop pre-1970 reports even though nothing is
    # late yet. Clamp their event time to the epoch, so each of their windows stays open as long as
    # the window containing the epoch that starts a multiple of ``size`` later.
    micros = F.unix_micros("event_ts")
    clamped_ts = F.timestamp_micros(F.when(micros < 0, 0).otherwise(micros))
    start_micros = micros - F.pmod(micros - F.unix_micros("window.start"), F.lit(size))
    return (
        reports.withColumn("clock", clamped_ts)
        .withWatermark("clock", format_interval(delay))
        .withColumn("window", F.window("clock", *durations))
        .withColumn("window_start", F.timestamp_micros(start_micros))
        .groupBy("window", *GROUP)
        .agg(*measures)
        .drop("window")
    )


def with_decision(groups: DataFrame) -> DataFrame:
    """Add ``decision_reason`` based on each group's counts, or null if no rule matches."""
    return groups.withColumn("decision_reason", decision_reason())


def evaluate_windows(
    reports: DataFrame, size: int = WINDOW, delay: int = WATERMARK_DELAY
) -> DataFrame:
    """Aggregate timestamped reports into ``DECISION_SCHEMA`` rows, including undecided groups."""
    groups = aggregate_windows(
        reports,
        *kind_counts(),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.avg("incident_lat").alias("lat_avg"),
        F.avg("incident_lon").alias("lon_avg"),
        size=size,
        delay=delay,
    )
    groups = groups.withColumn("window_end", add_duration("window_start", size))
    return with_decision(groups).select(*DECISION_SCHEMA.names)


def decide(
    reports: DataFrame, size: int = WINDOW, delay: int = WATERMARK_DELAY
) -> DataFrame:
    """Aggregate timestamped reports into ``DECISION_SCHEMA`` rows, keeping only decided groups."""
    return evaluate_windows(reports, size, delay).filter(is_decided())
