"""Correlate citizen signals into incidents, with at most one active incident per zone and type.

While an incident is active, ``end`` closes it and ``reuse`` joins it; any other signal opens one.
This needs no sequential scan: an incident is always active after ``fresh`` or ``reuse``, and every
``end`` toggles the active state. The state before a signal therefore follows from the number of
consecutive ``end`` signals preceding it, which window functions can count.

A *segment* is a run of signals sorted by one task, normally all signals for a zone and type. Hot
keys are split into many segments. Each segment is summarized for both possible initial states, and
the small set of summaries determines its actual initial state.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardpulse.functions.aggregates import max_if
from wardpulse.functions.rules import END, NEW, is_end
from wardpulse.operators.hot_keys import HotKeys
from wardpulse.operators.joins import null_safe_join
from wardpulse.operators.ordered import CHUNK, RangeChunks, preceding, so_far
from wardpulse.schemas import ZONE_AND_TYPE

# Signal intents (in addition to END) and incident states.
FRESH = "fresh"
REUSE = "reuse"
ACTIVE = "active"
CLOSED = "closed"
REPLACED = "replaced"

SIGNAL_ORDER = ("signal_ts", "signal_id")
SIGNAL_COLUMNS = (*ZONE_AND_TYPE, *SIGNAL_ORDER, "intent")

_SEGMENT_KEYS = (*ZONE_AND_TYPE, CHUNK)


def filter_valid_signals(signals: DataFrame) -> DataFrame:
    """Return the signals with a known intent."""
    return signals.filter(F.col("intent").isin(FRESH, REUSE, END))


def _flipped(active: Column, end_count: Column) -> Column:
    return active != (end_count % 2 == 1)


def _opens_incident(starts_active: Column) -> Column:
    """Return whether a signal opens an incident, given its segment's initial state."""
    end_count = F.col("_place") - 1 - F.coalesce("_activated_at", F.lit(0))
    active = _flipped(F.col("_activated_at").isNotNull() | starts_active, end_count)
    return (F.col("intent") == FRESH) | ~active


def _with_segment_positions(
    signals: DataFrame, segment_keys: Sequence[str]
) -> DataFrame:
    """Deduplicate signals and add their position in the segment (``_place``) and that of the last
    preceding signal guaranteed to leave an incident active (``_activated_at``)."""
    window = Window.partitionBy(*segment_keys).orderBy(*SIGNAL_ORDER)
    is_duplicate = F.lag("signal_id").over(window).eqNullSafe(F.col("signal_id"))
    activated_at = max_if(F.col("intent") != END, "_place").over(preceding(window))
    return (
        signals.withColumns(
            {"_place": F.dense_rank().over(window), "_is_copy": is_duplicate}
        )
        .filter(~F.col("_is_copy"))
        .withColumn("_activated_at", activated_at)
    )


def _assign_incidents(
    ranked: DataFrame, segment_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Assign ranked signals to incidents, using the columns from ``_chunk_boundary_states``."""
    window = Window.partitionBy(*segment_keys).orderBy(*SIGNAL_ORDER)
    opens = F.col("opens_incident")
    opener_id = F.last(F.when(opens, F.col("signal_id")), ignorenulls=True).over(
        so_far(window)
    )
    is_last_in_segment = F.lead("signal_id").over(window).isNull()
    starts_active = F.coalesce("_starts_active", F.lit(False))
    return ranked.withColumn("opens_incident", _opens_incident(starts_active)).select(
        *columns,
        F.coalesce(opener_id, "_inherited_id").alias("incident_id"),
        F.when((F.col("intent") == END) & ~opens, END)
        .otherwise(NEW)
        .alias("report_kind"),
        opens,
        (is_last_in_segment & F.col("_next_chunk").isNull()).alias("is_latest"),
    )


def _chunk_boundary_states(ranked: DataFrame) -> DataFrame:
    """Return each boundary segment's initial state and the next chunk, if any, with the same key.

    Each chunk has at most two boundary segments, so the result is small enough to broadcast.
    """

    def last_opener_id(starts_active: bool) -> Column:
        return F.max_by(
            "signal_id", F.when(_opens_incident(F.lit(starts_active)), F.col("_place"))
        )

    activated_at = max_if(F.col("intent") != END, "_place")
    segments = ranked.groupBy(*_SEGMENT_KEYS).agg(
        activated_at.isNotNull().alias("activates"),
        (F.count("*") - F.coalesce(activated_at, F.lit(0))).alias("final_ends"),
        last_opener_id(True).alias("opener_if_active"),
        last_opener_id(False).alias("opener_if_idle"),
    )

    window = Window.partitionBy(*ZONE_AND_TYPE).orderBy(CHUNK)
    prior_chunks = preceding(window)
    ends_at_activation = max_if(F.col("activates"), "ends_before").over(prior_chunks)
    end_count = F.col("ends_before") - F.coalesce(ends_at_activation, F.lit(0))
    opener_id = F.when(F.col("_starts_active"), F.col("opener_if_active")).otherwise(
        F.col("opener_if_idle")
    )
    return (
        segments.withColumn(
            "ends_before", F.coalesce(F.sum("final_ends").over(prior_chunks), F.lit(0))
        )
        .withColumn(
            "_starts_active", _flipped(ends_at_activation.isNotNull(), end_count)
        )
        .select(
            *_SEGMENT_KEYS,
            "_starts_active",
            F.last(opener_id, ignorenulls=True)
            .over(prior_chunks)
            .alias("_inherited_id"),
            F.lead(CHUNK).over(window).alias("_next_chunk"),
        )
        .filter(F.col("_inherited_id").isNotNull() | F.col("_next_chunk").isNotNull())
    )


def _correlate_unchunked(signals: DataFrame) -> DataFrame:
    null_boundary = dict.fromkeys(
        ("_starts_active", "_inherited_id", "_next_chunk"), F.lit(None)
    )
    ranked = _with_segment_positions(signals, ZONE_AND_TYPE).withColumns(null_boundary)
    return _assign_incidents(ranked, ZONE_AND_TYPE, signals.columns)


def _correlate_in_chunks(signals: DataFrame) -> DataFrame:
    chunks = RangeChunks(signals.distinct(), [*ZONE_AND_TYPE, *SIGNAL_ORDER])
    ranked = _with_segment_positions(chunks.one_per_task(), _SEGMENT_KEYS)
    joined = null_safe_join(
        ranked, F.broadcast(_chunk_boundary_states(ranked)), _SEGMENT_KEYS, "left"
    )
    return _assign_incidents(joined, _SEGMENT_KEYS, signals.columns)


def correlate(signals: DataFrame, active: DataFrame | None = None) -> DataFrame:
    """Deduplicate valid signals and assign each to the incident it opens, joins or closes.

    Adds ``incident_id`` (the ID of the opening signal), ``report_kind``, ``opens_incident`` and
    ``is_latest``, which marks the last signal of each zone and type. ``active`` holds the zone,
    type and ``incident_id`` of the incidents that are active before the first signal.
    """
    valid = filter_valid_signals(signals)
    if active is not None:
        # Null timestamps sort first, so these synthetic signals reopen the active incidents.
        opener = F.col("incident_id").alias("signal_id"), F.lit(FRESH).alias("intent")
        valid = valid.unionByName(
            active.select(*ZONE_AND_TYPE, *opener), allowMissingColumns=True
        )
    correlated = HotKeys(valid, ZONE_AND_TYPE).apply(
        valid, _correlate_unchunked, _correlate_in_chunks
    )
    return correlated.filter(F.col("signal_ts").isNotNull())


def incident_registry(correlated: DataFrame, *measures: Column) -> DataFrame:
    """Return one row per incident with its time span, signal count, state and ``measures``."""
    state = (
        F.when(F.bool_or(is_end()), CLOSED)
        .when(F.bool_or("is_latest"), ACTIVE)
        .otherwise(REPLACED)
    )
    return correlated.groupBy("incident_id", *ZONE_AND_TYPE).agg(
        F.min("signal_ts").alias("opened_ts"),
        F.max("signal_ts").alias("last_signal_ts"),
        F.count("*").alias("signal_count"),
        state.alias("incident_state"),
        *measures,
    )
