"""Business rules for classifying reports and deriving decisions from per-group counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardpulse.functions.evaluation import built_once
from wardpulse.functions.time import MINUTE, SECOND, elapsed_micros

# Report kinds and decision reasons as they appear in messages and outputs.
NEW = "new"
END = "end"
RESOLVED_ONLY = "resolved_only"
CONSENSUS_NEW = "consensus_new"
UNATTENDED = "unattended"

# Window duration, watermark delay and trigger interval of the streaming job.
WINDOW = 10 * MINUTE
WATERMARK_DELAY = 15 * MINUTE
TRIGGER = 30 * SECOND

# Maximum allowed clock skew for a client running ahead of the broker.
CLOCK_TOLERANCE = 5 * MINUTE


@built_once
def is_new() -> Column:
    """Return whether the report opens or confirms an incident; never null."""
    return F.col("report_kind").eqNullSafe(NEW)


@built_once
def is_end() -> Column:
    """Return whether the report marks an incident as ended; never null."""
    return F.col("report_kind").eqNullSafe(END)


def kind_counts() -> list[Column]:
    """Return the ``new_count`` and ``end_count`` aggregate expressions."""
    return [
        F.count_if(is_new()).alias("new_count"),
        F.count_if(is_end()).alias("end_count"),
    ]


@built_once
def decision_reason(
    new_count: str = "new_count", end_count: str = "end_count"
) -> Column:
    """Derive a group's decision from its counts; null if it has both report kinds or neither.

    A group with only ``end`` reports is ``resolved_only``. A group with only ``new`` reports is
    ``consensus_new`` if it has at least two, otherwise ``unattended``.
    """
    has_new = F.col(new_count) > 0
    has_end = F.col(end_count) > 0
    active_reason = F.when(F.col(new_count) > 1, CONSENSUS_NEW).otherwise(UNATTENDED)
    return F.when(
        has_new != has_end, F.when(has_end, RESOLVED_ONLY).otherwise(active_reason)
    )


def undecided_cause() -> Column:
    """Return the reason a group is undecided: ``mixed`` report kinds or ``no_kind``."""
    return F.when(F.col("new_count") > 0, "mixed").otherwise("no_kind")


def is_decided() -> Column:
    """Return whether the row has a decision."""
    return F.col("decision_reason").isNotNull()


def is_active_decision() -> Column:
    """Return whether the row's decision indicates an active incident."""
    return F.col("decision_reason").isin(UNATTENDED, CONSENSUS_NEW)


def is_future_dated(event_ts: str = "event_ts") -> Column:
    """Return whether event time is more than ``CLOCK_TOLERANCE`` after arrival; never null."""
    return F.coalesce(
        elapsed_micros("kafka_ts", event_ts) > CLOCK_TOLERANCE, F.lit(False)
    )
