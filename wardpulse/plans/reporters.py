"""Reporter activity profiles and agreement-based trust scores."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardpulse.functions.aggregates import max_if, min_if, sum_if
from wardpulse.functions.rules import END, NEW, is_end, is_new
from wardpulse.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    elapsed_micros,
    floor_div,
    add_duration,
    time_bucket_index,
    utc_date,
)
from wardpulse.operators.decisions import timestamped_reports, with_window
from wardpulse.operators.hot_keys import HotKeys
from wardpulse.operators.joins import Lookup
from wardpulse.operators.ordered import so_far, with_running_aggregates
from wardpulse.schemas import GROUP
from wardpulse.session import materialize
from wardpulse.sources.tables import read_table

MIN_REPORT_GAP = 2 * MINUTE
SLOTS_PER_HOUR = HOUR // MIN_REPORT_GAP
SLOTS_PER_DAY = DAY // MIN_REPORT_GAP

NEUTRAL_TRUST = 0.5
TRUST_ITERATIONS = 10

_SLOT_KEYS = ("reporter_id", "slot")
# On timestamp ties, exits sort before entries so the running total never overcounts.
_BOUNDARY_ORDER = ("hour_start", "enters")


def identified_reports(archive: DataFrame) -> DataFrame:
    """Return timestamped reports with a non-null reporter ID, added as ``reporter_id``."""
    identified = timestamped_reports(archive).filter(F.col("reporter.id").isNotNull())
    return identified.withColumn("reporter_id", F.col("reporter.id"))


def _sliding_hour_boundaries(reports: DataFrame) -> DataFrame:
    """Explode each row of ``weight`` simultaneous reports into entry and exit events for a sliding
    one-hour window. Each event has the ``hour_start`` at which it occurs and its ``slot``.
    """
    is_entry = F.col("enters")
    hour_start = add_duration("event_ts", -is_entry.cast("long") * HOUR)
    return reports.withColumn("enters", F.explode(F.lit([False, True]))).select(
        "reporter_id",
        time_bucket_index(hour_start, MIN_REPORT_GAP).alias("slot"),
        hour_start.alias("hour_start"),
        is_entry,
        F.when(is_entry, F.col("weight")).otherwise(-F.col("weight")).alias("change"),
    )


def _aggregate_profiles(boundaries: DataFrame) -> DataFrame:
    """Build reporter profiles from boundary events with a running net ``gain`` within each slot.

    As the window start slides through a slot, that slot's reports exit the window and those of the
    slot an hour later enter it. Within a slot, every report after the first violates the minimum
    gap. Slots are partitioned by day; those near midnight are also replicated to the adjacent day.
    """
    is_exit = ~F.col("enters")
    by_slot = Window.partitionBy("reporter_id", "day_no").orderBy("slot")
    days = [
        floor_div(F.col("slot") + offset, SLOTS_PER_DAY)
        for offset in (0, 1, 1 - SLOTS_PER_HOUR)
    ]
    slots = (
        boundaries.groupBy(*_SLOT_KEYS)
        .agg(
            (-sum_if(is_exit, "change")).alias("reports"),
            min_if(is_exit, "hour_start").alias("first_ts"),
            max_if(is_exit, "hour_start").alias("last_ts"),
            F.greatest(F.max("gain"), F.lit(0)).alias("hour_gain"),
        )
        .filter(F.col("reports") > 0)
        .withColumn("day_no", F.explode(F.array_distinct(F.array(*days))))
        .withColumn("previous_ts", F.lag("last_ts").over(by_slot))
        .withColumn(
            "in_hour",
            F.sum("reports").over(by_slot.rangeBetween(0, SLOTS_PER_HOUR - 1)),
        )
        .filter(F.col("day_no") == days[0])
    )
    is_new_day = ~utc_date("first_ts").eqNullSafe(utc_date("previous_ts"))
    violates_min_gap = elapsed_micros("previous_ts", "first_ts") < MIN_REPORT_GAP
    return slots.groupBy("reporter_id").agg(
        F.sum("reports").alias("report_count"),
        F.min("first_ts").alias("first_report_ts"),
        F.max("last_ts").alias("last_report_ts"),
        F.count_if(is_new_day).alias("active_days"),
        (F.sum(F.col("reports") - 1) + F.count_if(violates_min_gap)).alias(
            "too_soon_count"
        ),
        F.max(F.col("in_hour") + F.col("hour_gain")).alias("peak_hour_count"),
    )


def _profile_unchunked(reports: DataFrame) -> DataFrame:
    deduped = (
        reports.repartition("reporter_id").distinct().withColumn("weight", F.lit(1))
    )
    running_window = so_far(Window.partitionBy(*_SLOT_KEYS).orderBy(*_BOUNDARY_ORDER))
    return _aggregate_profiles(
        _sliding_hour_boundaries(deduped).withColumn(
            "gain", F.sum("change").over(running_window)
        )
    )


def _profile_in_chunks(reports: DataFrame) -> DataFrame:
    weight = F.count("*").alias("weight")
    counts_by_ts = reports.distinct().groupBy("reporter_id", "event_ts").agg(weight)
    boundaries = with_running_aggregates(
        _sliding_hour_boundaries(counts_by_ts),
        _BOUNDARY_ORDER,
        _SLOT_KEYS,
        sums={"before": "change"},
    )
    return _aggregate_profiles(
        boundaries.withColumn("gain", F.col("before") + F.col("change"))
    )


def activity_profiles(archive: DataFrame) -> DataFrame:
    """Return each reporter's report count, time span, active days, gap violations and hourly peak.

    Retries are deduplicated. To limit skew, a high-volume reporter's reports are pre-aggregated
    into two-minute slots, which are then partitioned by day.
    """
    reports = identified_reports(archive).select("reporter_id", "report_id", "event_ts")
    return HotKeys(reports, ["reporter_id"]).apply(
        reports, _profile_unchunked, _profile_in_chunks
    )


def reporter_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each reporter's activity and count violations of the two-minute minimum gap."""
    return activity_profiles(read_table(spark, data_dir, "reports"))


def _excess_support() -> Column:
    """Return support minus the single-voter baseline, summed over a ballot's one or two votes."""
    peer_weights = {
        kind: F.col(f"{kind}_weight") - F.when(F.col(kind), F.col("trust")).otherwise(0)
        for kind in (NEW, END)
    }
    support = {
        k: (NEUTRAL_TRUST + peer_weights[k])
        / (1 + peer_weights[NEW] + peer_weights[END])
        for k in peer_weights
    }
    return sum(
        F.when(F.col(k), support[k] - NEUTRAL_TRUST).otherwise(0) for k in peer_weights
    )


def _multi_voter_ballots(ballots: DataFrame) -> DataFrame:
    """Return ballots from multi-voter groups, replacing group keys with surrogate ``group_no``."""
    groups = (
        ballots.groupBy(*GROUP)
        .count()
        .filter(F.col("count") > 1)
        .select(*GROUP, F.monotonically_increasing_id().alias("group_no"))
    )
    return Lookup(groups, GROUP).join(ballots).drop(*GROUP)


def trust_scores(archive: DataFrame, iterations: int = TRUST_ITERATIONS) -> DataFrame:
    """Return each reporter's ``vote_count`` and ``trust``, the mean support for their votes.

    A ballot holds one reporter's votes in one group. To avoid a self-join, peer weight is computed
    as the group total minus the voter's own weight. Support is constant in single-voter groups, so
    only multi-voter groups are iterated over, using numeric surrogate keys. Join strategies and
    hot keys are determined once, before the loop.
    """
    ballots = materialize(
        with_window(
            identified_reports(archive).filter(F.col("report_kind").isin(NEW, END))
        )
        .groupBy("reporter_id", *GROUP)
        .agg(F.bool_or(is_new()).alias(NEW), F.bool_or(is_end()).alias(END))
    )
    vote_counts = ballots.groupBy("reporter_id").agg(
        (F.count_if(NEW) + F.count_if(END)).alias("vote_count")
    )
    reporters = Lookup(
        vote_counts.withColumn("voter", F.monotonically_increasing_id()),
        ["reporter_id"],
    )
    multi_voter_ballots = materialize(
        reporters.join(_multi_voter_ballots(ballots)).drop("reporter_id")
    )
    scores = reporters.rows.select("voter", F.lit(NEUTRAL_TRUST).alias("trust"))
    join_scores = Lookup(scores, ["voter"]).rejoin(multi_voter_ballots)
    hot_groups = HotKeys(multi_voter_ballots, ["group_no"])
    weights = {f"{kind}_weight": sum_if(F.col(kind), "trust") for kind in (NEW, END)}
    trust = NEUTRAL_TRUST + F.sum(_excess_support()) / F.max("vote_count")
    for _ in range(iterations):
        weighted_ballots = hot_groups.with_totals(join_scores(scores), **weights)
        scores = weighted_ballots.groupBy("voter").agg(trust.alias("trust"))
        # The hot-key path reads the scores three times. Otherwise, iterations chain into one job.
        scores = materialize(scores) if hot_groups.exist else scores
    scored = reporters.rows.join(scores, "voter", "left")
    return scored.drop("voter").fillna({"trust": NEUTRAL_TRUST})


def reporter_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score reporters by trust-weighted peer agreement on whether an incident is new or ended."""
    return trust_scores(read_table(spark, data_dir, "reports"))
