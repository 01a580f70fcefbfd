"""Views of the append-only decision log, which holds all decision versions and some duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.payload import event_id
from wardpulse.schemas import GROUP, ZONE_AND_TYPE


def final_decisions(log: DataFrame, *columns: str) -> DataFrame:
    """Return each group with the ``columns`` from its latest batch."""
    final = F.max_by(F.struct(*columns), "batch_id").alias("final")
    return log.groupBy(*GROUP).agg(final).select(*GROUP, "final.*")


def latest_per_event(log: DataFrame, *measures: Column) -> DataFrame:
    """Return each ``event_id``'s row from its latest batch, with ``measures`` over all its rows.

    If several groups share an event ID and batch, the lowest zone and type breaks the tie.
    """
    precedence = F.struct(F.bitwise_not("batch_id"), *ZONE_AND_TYPE)
    latest = F.min_by(F.struct(*log.columns), precedence).alias("latest")
    events = log.groupBy(event_id().alias("event_id")).agg(latest, *measures)
    return events.select("event_id", "latest.*", *events.columns[2:])
