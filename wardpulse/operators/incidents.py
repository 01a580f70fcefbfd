"""Derive incidents from the report archive.

An incident is an ``incident_id`` with a timestamped opening report. It opens at the earliest such
report and closes at the earliest closing report at or after that time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.aggregates import max_if, min_if
from wardpulse.functions.rules import is_end, is_new
from wardpulse.functions.text import nulls_last
from wardpulse.operators.joins import Lookup
from wardpulse.session import materialize


def incident_reports(reports: DataFrame) -> DataFrame:
    """Return reports with a non-null ``incident_id`` and ``reported_at``."""
    return reports.filter(
        F.col("incident_id").isNotNull() & F.col("reported_at").isNotNull()
    )


def first_opening(*columns: str) -> Column:
    """Return an aggregate that selects ``columns`` of the earliest opening report as a struct.

    Ties are broken by the lowest values, nulls last.
    """
    return F.min(F.when(is_new(), F.struct("reported_at", *nulls_last(*columns))))


def incident_spans(reports: DataFrame, *measures: Column) -> DataFrame:
    """Compute ``opened_ts``, ``closed_ts`` and ``measures`` per incident from timestamped reports.

    One aggregation resolves nearly all incidents. Only those with closing reports both before and
    after their opening need a second pass over those reports.
    """
    timestamped = incident_reports(reports)
    opened_ts = F.col("opened_ts")
    first_end = F.col("_first_end")
    incidents = materialize(
        timestamped.groupBy("incident_id")
        .agg(
            min_if(is_new(), "reported_at").alias("opened_ts"),
            min_if(is_end(), "reported_at").alias("_first_end"),
            max_if(is_end(), "reported_at").alias("_last_end"),
            *measures,
        )
        .filter(opened_ts.isNotNull())
    )
    unresolved = incidents.filter(
        (first_end < opened_ts) & (F.col("_last_end") >= opened_ts)
    )
    later_ends = (
        Lookup(unresolved.select("incident_id", "opened_ts"), ["incident_id"])
        .join(timestamped.filter(is_end()).select("incident_id", "reported_at"))
        .groupBy("incident_id")
        .agg(
            min_if(F.col("reported_at") >= opened_ts, "reported_at").alias("_later_end")
        )
    )
    closed_ts = F.when(first_end >= opened_ts, first_end).otherwise(F.col("_later_end"))
    return (
        incidents.join(later_ends, "incident_id", "left")
        .withColumn("closed_ts", closed_ts)
        .drop("_first_end", "_last_end", "_later_end")
    )
