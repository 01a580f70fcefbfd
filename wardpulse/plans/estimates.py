"""Single-pass estimates using mergeable sketches, with bounded memory per group and task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.functions.aggregates import max_if
from wardpulse.functions.time import SECOND, elapsed_micros, utc_date
from wardpulse.session import resolve_output_dir
from wardpulse.sinks.tables import publish
from wardpulse.sources.tables import read_table

# A theta sketch of 2^12 hashes takes at most 32 KiB, is exact below 4,096 reporters and has a
# standard error of 1.6% above. Unlike HyperLogLog, its estimate doesn't depend on row order.
REPORTER_SKETCH_BITS = 12

DELAY_PERCENTILES = (50, 90, 95, 99)
# The relative rank error of a quantile is about 1 / DELAY_RANK_ACCURACY.
DELAY_RANK_ACCURACY = 10_000

# Heavy hitters have at least this estimated share of their partition, so there are fewer than
# REPORTED_KEYS of them. Using TRACKED_KEYS counters bounds the error to 0.2% of the partition.
HEAVY_HITTER_SHARE = 0.015
REPORTED_KEYS = 100
TRACKED_KEYS = 1_500


def reporter_sketches(reports: DataFrame) -> DataFrame:
    """Count non-anonymous reports and build a reporter id sketch per district and arrival date."""
    return (
        reports.filter(F.col("reporter.id").isNotNull())
        .groupBy("district", utc_date("kafka_ts").alias("arrival_date"))
        .agg(
            F.count("*").alias("report_count"),
            F.theta_sketch_agg(F.xxhash64("reporter.id"), REPORTER_SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )


def trailing_reporters(sketches: DataFrame, days: int) -> DataFrame:
    """Estimate distinct reporters for each sketch date and its trailing window of ``days`` days."""
    is_current_day = F.col("age") == 0
    merged_sketch = F.theta_union_agg("sketch", REPORTER_SKETCH_BITS)
    return (
        sketches.withColumn("day_reporters", F.theta_sketch_estimate("sketch"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy("district", F.date_add("arrival_date", "age").alias("arrival_date"))
        .agg(
            *[
                max_if(is_current_day, name).alias(name)
                for name in ("report_count", "day_reporters")
            ],
            F.theta_sketch_estimate(merged_sketch).alias("period_reporters"),
        )
        .filter(F.col("report_count").isNotNull())
    )


def distinct_reporters_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and trailing seven-day distinct reporter counts per district."""
    table_path = (
        f"{resolve_output_dir(spark, output_dir, 'distinct_reporters_approx')}/sketches"
    )
    sketches = publish(
        reporter_sketches(read_table(spark, data_dir, "reports")), table_path
    )
    return trailing_reporters(sketches, 7).withColumnRenamed(
        "period_reporters", "week_reporters"
    )


def arrival_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the event-to-arrival delay per source, to size a watermark."""
    delay = elapsed_micros("reported_at", "kafka_ts") / SECOND
    probabilities = [percent / 100 for percent in DELAY_PERCENTILES]
    quantiles = {
        f"p{p}_seconds": F.col("quantiles")[i] for i, p in enumerate(DELAY_PERCENTILES)
    }
    return (
        read_table(spark, data_dir, "reports")
        .filter(F.col("reported_at").isNotNull())
        .groupBy("source")
        .agg(
            F.count("*").alias("report_count"),
            F.min(delay).alias("min_seconds"),
            F.max(delay).alias("max_seconds"),
            F.percentile_approx(delay, probabilities, DELAY_RANK_ACCURACY).alias(
                "quantiles"
            ),
        )
        .withColumns(quantiles)
        .drop("quantiles")
    )


def heavy_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter keys in each topic partition without tracking a count for every key."""
    top_keys = F.call_function(
        "approx_top_k", F.hex("msg_key"), F.lit(REPORTED_KEYS), F.lit(TRACKED_KEYS)
    )
    return (
        read_table(spark, data_dir, "report_topic")
        .filter(F.col("msg_key").isNotNull())
        .groupBy("partition_id")
        .agg(top_keys.alias("frequent"), F.count("*").alias("keyed_records"))
        .select(
            "partition_id",
            F.inline("frequent").alias("key_hex", "estimated_count"),
            "keyed_records",
        )
        .filter(F.col("estimated_count") >= F.col("keyed_records") * HEAVY_HITTER_SHARE)
    )
