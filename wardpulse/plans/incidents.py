"""Incident analytics: signal correlation, lifecycle, backlog and knock-on incidents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.functions.aggregates import min_if, sum_columns
from wardpulse.functions.rules import is_new
from wardpulse.functions.time import (
    HOUR,
    MINUTE,
    SECOND,
    elapsed_micros,
    time_bucket_index,
    slot_start,
    utc_date,
)
from wardpulse.operators.correlate import (
    ACTIVE,
    SIGNAL_COLUMNS,
    correlate,
    incident_registry,
)
from wardpulse.operators.incidents import (
    first_opening,
    incident_reports,
    incident_spans,
)
from wardpulse.operators.joins import Lookup
from wardpulse.operators.ordered import with_running_aggregates
from wardpulse.schemas import ZONE_AND_TYPE
from wardpulse.session import materialize, resolve_output_dir
from wardpulse.sinks.tables import publish
from wardpulse.sources.tables import read_table

RESOLUTION_PERCENTILES = (50, 90, 99)
KNOCK_ON_HORIZON = 30 * MINUTE


def incident_correlate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign citizen signals to incidents, with at most one active incident per zone and type."""
    signals = read_table(spark, data_dir, "citizen_signals").select(*SIGNAL_COLUMNS)
    return correlate(signals).select(
        "signal_id",
        *ZONE_AND_TYPE,
        "signal_ts",
        "incident_id",
        "report_kind",
        "opens_incident",
    )


def active_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents that are still active after all signals are processed."""
    signals = read_table(spark, data_dir, "citizen_signals").select(
        *SIGNAL_COLUMNS, "citizen_id"
    )
    citizen_count = F.count_distinct("citizen_id").alias("citizen_count")
    return (
        incident_registry(correlate(signals), citizen_count)
        .filter(F.col("incident_state") == ACTIVE)
        .select(
            *ZONE_AND_TYPE,
            "incident_id",
            "opened_ts",
            "last_signal_ts",
            "signal_count",
            "citizen_count",
        )
    )


def incident_lifecycle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a table of incidents with their zone, open and close times, and reporter counts."""
    incidents = incident_spans(
        read_table(spark, data_dir, "reports"),
        first_opening(*ZONE_AND_TYPE).alias("first"),
        F.max(F.when(is_new(), F.col("reported_at"))).alias("last_new_ts"),
        F.count("*").alias("report_count"),
        F.count_distinct("reporter.id").alias("reporter_count"),
    )
    lifecycles = incidents.select(
        "incident_id",
        *[f"first.{name}" for name in ZONE_AND_TYPE],
        "opened_ts",
        "closed_ts",
        (elapsed_micros("opened_ts", "closed_ts") / SECOND).alias("open_seconds"),
        "report_count",
        "reporter_count",
        F.coalesce(F.col("last_new_ts") > F.col("closed_ts"), F.lit(False)).alias(
            "reopened"
        ),
    )
    return publish(
        lifecycles,
        f"{resolve_output_dir(spark, output_dir, 'incident_lifecycle')}/incidents",
    )


def resolution_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact resolution time percentiles per incident type and opening week.

    Durations are ranked with a distributed running count to avoid a per-group sort.
    """
    keys = ["type", "week_start"]
    incidents = incident_spans(
        read_table(spark, data_dir, "reports"),
        first_opening("type")["type"].alias("type"),
    )
    durations = materialize(
        incidents.groupBy(
            "type",
            F.trunc(utc_date("opened_ts"), "week").alias("week_start"),
            (elapsed_micros("opened_ts", "closed_ts") / SECOND).alias("seconds"),
        ).agg(F.count("*").alias("incidents"), F.count("closed_ts").alias("closed"))
    )
    totals = durations.groupBy(*keys).agg(
        F.sum("incidents").alias("incident_count"),
        F.sum("closed").alias("closed_count"),
    )

    def percentile(percent: int) -> Column:
        reaches_rank = (F.col("quicker") + F.col("closed")) * 100 >= F.col(
            "closed_count"
        ) * percent
        return min_if(reaches_rank, "seconds").alias(f"p{percent}_seconds")

    return (
        Lookup(totals, keys)
        .join(
            with_running_aggregates(
                durations, ["seconds"], keys, sums={"quicker": "closed"}
            )
        )
        .groupBy(*totals.columns)
        .agg(*map(percentile, RESOLUTION_PERCENTILES))
    )


def open_incident_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-hour and hourly peak counts of open incidents across all zones."""
    changes = (
        incident_spans(read_table(spark, data_dir, "reports"))
        .unpivot([], ["opened_ts", "closed_ts"], "change", "ts")
        .dropna()
        .groupBy("ts")
        .agg(
            F.count_if(F.col("change") == "opened_ts").alias("opened_count"),
            F.count_if(F.col("change") == "closed_ts").alias("closed_count"),
        )
    )
    net_change = F.col("opened_count") - F.col("closed_count")
    open_after = F.col("open_before") + net_change
    # The backlog before a change counts toward that hour's peak, unless the change is on the hour.
    open_before_in_hour = F.when(
        F.col("ts") > slot_start("ts", HOUR), F.col("open_before")
    )
    return (
        with_running_aggregates(changes, ["ts"], sums={"open_before": net_change})
        .groupBy(slot_start("ts", HOUR).alias("hour_start"))
        .agg(
            *sum_columns("opened_count", "closed_count"),
            F.max_by(open_after, "ts").alias("open_at_end"),
            F.max(F.greatest(open_after, open_before_in_hour)).alias("peak_open"),
        )
    )


def incident_knock_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often an incident is followed in its district by another type within 30 minutes.

    Incidents are grouped into 30-minute buckets to avoid a pairwise self-join. A type follows an
    incident if its last opening in the same bucket, or its first in the next bucket, falls within
    the 30 minutes after the incident.
    """
    opening_reports = incident_reports(read_table(spark, data_dir, "reports")).filter(
        is_new()
    )
    incidents = materialize(
        opening_reports.dropna(subset=["district", "type"])
        .groupBy("incident_id")
        .agg(F.min(F.struct("reported_at", "district", "type")).alias("first"))
        .select(
            "first.*",
            time_bucket_index("first.reported_at", KNOCK_ON_HORIZON).alias("slot"),
        )
    )
    slots_ahead = F.col("slots_ahead")
    candidates = (
        incidents.withColumn("slots_ahead", F.explode(F.lit([0, 1])))
        .withColumn("slot", F.col("slot") - slots_ahead)
        .groupBy("district", "slot", F.col("type").alias("next_type"))
        .agg(
            F.max(F.when(slots_ahead == 0, F.col("reported_at"))).alias("last_in_slot"),
            min_if(slots_ahead == 1, "reported_at").alias("first_in_next"),
        )
    )
    within_horizon = (F.col("last_in_slot") > F.col("reported_at")) | (
        elapsed_micros("reported_at", "first_in_next") <= KNOCK_ON_HORIZON
    )
    followed_counts = (
        Lookup(candidates, ["district", "slot"])
        .join(
            incidents, condition=within_horizon & (F.col("type") != F.col("next_type"))
        )
        .groupBy("type", "next_type")
        .agg(F.count("*").alias("followed_count"))
    )
    totals = incidents.groupBy("type").agg(F.count("*").alias("first_count"))
    return (
        followed_counts.join(totals, "type")
        .withColumnRenamed("type", "first_type")
        .withColumn("followed_share", F.col("followed_count") / F.col("first_count"))
    )
