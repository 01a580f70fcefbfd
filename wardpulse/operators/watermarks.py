"""Reconstruct the streaming job's watermark in batch from record arrival times.

Each micro-batch is modelled as a *slot*: the records that arrived within one trigger interval.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.rules import TRIGGER, WATERMARK_DELAY, WINDOW
from wardpulse.functions.time import add_duration, slot_start
from wardpulse.operators.decisions import with_window
from wardpulse.operators.joins import Lookup
from wardpulse.operators.messages import parse_timestamped_reports
from wardpulse.operators.ordered import with_running_aggregates
from wardpulse.session import materialize


def slotted_reports(records: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Parse timestamped reports from topic records and add ``slot_start`` and ``window_start``."""
    reports = with_window(parse_timestamped_reports(records, fields))
    return reports.withColumn("slot_start", slot_start("kafka_ts", TRIGGER))


def with_max_event_times(df: DataFrame, **ts_cols: str) -> DataFrame:
    """Add maximum event times over all earlier slots; ``ts_cols`` maps output to input columns."""
    df = materialize(df)
    slots = df.groupBy("slot_start").agg(
        *[F.max(ts).alias(ts) for ts in ts_cols.values()]
    )
    running_max = with_running_aggregates(slots, ["slot_start"], maxima=ts_cols).select(
        "slot_start", *ts_cols
    )
    return Lookup(running_max, ["slot_start"]).join(df)


def is_late(
    max_event_ts: Column | str, delay: Column | int = WATERMARK_DELAY
) -> Column:
    """Check whether the watermark (``max_event_ts - delay``) has closed the row's window; never null."""
    return F.coalesce(
        add_duration("window_start", WINDOW) <= add_duration(max_event_ts, -delay),
        F.lit(False),
    )
