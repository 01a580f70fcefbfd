"""Score reporters whose timing, locations and wording suggest faked consensus or false closings.

An *anomaly indicator* is a pattern that is occasional in honest reports but frequent in abusive
ones. The model is each indicator's baseline rate. A reporter's score for an indicator is the
log-likelihood ratio of their own rate against the baseline, so it grows with both the excess rate
and the number of reports.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.functions.aggregates import sum_if, sum_columns
from wardpulse.functions.geo import great_circle_metres, has_known_location
from wardpulse.functions.rules import kind_counts
from wardpulse.functions.text import is_non_empty
from wardpulse.functions.time import time_bucket_index
from wardpulse.operators.decisions import with_window
from wardpulse.operators.joins import Lookup
from wardpulse.plans.reporters import MIN_REPORT_GAP, identified_reports
from wardpulse.schemas import GROUP
from wardpulse.session import materialize, resolve_output_dir
from wardpulse.sinks.tables import publish
from wardpulse.sources.tables import read_table

REMOTE_METRES = 2_000
MIN_CONTRADICTING_REPORTERS = 2

ANOMALY_INDICATORS = {
    "rapid": "a further report within one two-minute slot",
    "roaming": "a further district within one two-minute slot",
    "remote": "a report sent from far away from its incident",
    "copied": "a description that the reporter has used before",
    "self_confirmed": "a further opening report in one window, zone and type",
    "contradicted": "a closing while several others report the incident as going on",
}


def _distinct_reports(archive: DataFrame) -> DataFrame:
    incident_location = F.struct(
        F.col("incident_lat").alias("lat"), F.col("incident_lon").alias("lon")
    )
    is_remote = (
        has_known_location()
        & has_known_location("lat", "lon")
        & (
            great_circle_metres(F.struct("lat", "lon"), incident_location)
            > REMOTE_METRES
        )
    )
    description_hash = F.when(
        is_non_empty("description"), F.xxhash64(F.lower("description"))
    )
    return (
        with_window(identified_reports(archive))
        .groupBy("reporter_id", "report_id", "event_ts", "report_kind", *GROUP)
        .agg(
            F.bool_or(is_remote).alias("is_remote"),
            F.min(description_hash).alias("wording"),
        )
    )


def count_indicators(archive: DataFrame) -> DataFrame:
    """Return each reporter's ``report_count`` and ``ANOMALY_INDICATORS`` counts, deduplicating retries."""
    reports = materialize(_distinct_reports(archive))
    repeat_count = F.count("*") - 1
    by_time_bucket = reports.groupBy(
        "reporter_id", time_bucket_index("event_ts", MIN_REPORT_GAP)
    ).agg(
        F.count("*").alias("report_count"),
        repeat_count.alias("rapid"),
        F.greatest(F.count_distinct("district") - 1, F.lit(0)).alias("roaming"),
        F.count_if("is_remote").alias("remote"),
    )
    with_description = reports.dropna(subset="wording")
    by_description = with_description.groupBy("reporter_id", "wording").agg(
        repeat_count.alias("copied")
    )

    reporter_counts = reports.groupBy("reporter_id", *GROUP).agg(*kind_counts())
    has_opening = F.col("new_count") > 0
    opener_counts = reporter_counts.groupBy(*GROUP).agg(
        F.count_if(has_opening).alias("openers")
    )
    consensus_groups = Lookup(
        opener_counts.filter(F.col("openers") >= MIN_CONTRADICTING_REPORTERS), GROUP
    )
    is_contradicted = (
        F.col("openers") - has_opening.cast("int") >= MIN_CONTRADICTING_REPORTERS
    )
    by_group = (
        consensus_groups.join(reporter_counts, "left")
        .groupBy("reporter_id")
        .agg(
            (F.sum("new_count") - F.count_if(has_opening)).alias("self_confirmed"),
            sum_if(is_contradicted, "end_count").alias("contradicted"),
        )
    )
    return (
        by_time_bucket.select(
            "reporter_id", "report_count", "rapid", "roaming", "remote"
        )
        .unionByName(by_description, allowMissingColumns=True)
        .unionByName(by_group, allowMissingColumns=True)
        .groupBy("reporter_id")
        .agg(*sum_columns("report_count", *ANOMALY_INDICATORS))
        .fillna(0)
    )


def usual_rates(indicator_counts: DataFrame) -> DataFrame:
    """Return one row of baseline indicator rates, smoothed to lie strictly between 0 and 1.

    Reporters are weighted equally so that a high-volume reporter cannot skew the baseline.
    """
    rate_sums = {
        name: F.sum(F.col(name) / F.col("report_count")) for name in ANOMALY_INDICATORS
    }
    return indicator_counts.agg(
        *[
            ((F.coalesce(total, F.lit(0)) + 1) / (F.count("*") + 2)).alias(name)
            for name, total in rate_sums.items()
        ]
    )


def _indicator_score(indicator: str, baseline_rate: float) -> Column:
    flagged_count = F.col(indicator)
    report_count = F.col("report_count")

    def log_ratio_term(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / report_count / expected_rate)
        ).otherwise(0.0)

    log_ratio = log_ratio_term(flagged_count, baseline_rate) + log_ratio_term(
        report_count - flagged_count, 1 - baseline_rate
    )
    return F.when(flagged_count > report_count * baseline_rate, log_ratio).otherwise(
        0.0
    )


def score(indicator_counts: DataFrame, baseline_rates: DataFrame) -> DataFrame:
    """Add each reporter's total ``score`` and their highest-scoring indicator, ``main_sign``."""
    scores = {
        name: _indicator_score(name, rate)
        for name, rate in baseline_rates.first().asDict().items()
    }
    top_indicator = F.greatest(
        *[
            F.struct(value.alias("evidence"), F.lit(name).alias("sign"))
            for name, value in scores.items()
        ]
    )
    return indicator_counts.withColumn("score", sum(scores.values())).withColumn(
        "main_sign", F.when(F.col("score") > 0, top_indicator["sign"])
    )


def suspicious_reporter_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate baseline indicator rates and score each reporter by how far they exceed them."""
    job_dir = resolve_output_dir(spark, output_dir, "suspicious_reporter_scores")
    indicator_counts = materialize(
        count_indicators(read_table(spark, data_dir, "reports"))
    )
    return score(
        indicator_counts,
        publish(usual_rates(indicator_counts), f"{job_dir}/usual_rates"),
    )
