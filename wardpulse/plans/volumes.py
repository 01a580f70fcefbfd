"""Report volume metrics: daily top zones and hourly surges."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardpulse.functions.rules import is_new
from wardpulse.functions.time import HOUR, time_bucket_index, utc_date
from wardpulse.schemas import ZONE, ZONE_AND_TYPE
from wardpulse.sources.tables import read_table

TOP_ZONES = 10
BASELINE_HOURS = 168
MIN_SURGE_REPORTS = 10
MIN_SURGE_RATIO = 10


def top_zones_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten zones by distinct reporter count for each day and type."""
    rank_window = Window.partitionBy("report_date", "type").orderBy(
        F.desc("reporter_count"), F.desc("report_count"), *ZONE
    )
    return (
        read_table(spark, data_dir, "reports")
        .filter(is_new())
        .dropna(subset=["reported_at", *ZONE_AND_TYPE])
        .groupBy(utc_date("reported_at").alias("report_date"), *ZONE_AND_TYPE)
        .agg(
            F.count_distinct("reporter.id").alias("reporter_count"),
            F.count("*").alias("report_count"),
        )
        .withColumn("zone_rank", F.row_number().over(rank_window))
        .filter(F.col("zone_rank") <= TOP_ZONES)
        .select(
            "report_date", "type", "zone_rank", *ZONE, "reporter_count", "report_count"
        )
    )


def report_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly report surges per district and type against a trailing one-week baseline.

    Reports are bucketed by arrival time because client clocks are unreliable. The archive's first
    week is used only as a baseline.
    """
    reports = read_table(spark, data_dir, "reports")
    first_hour = reports.select(time_bucket_index(F.min("kafka_ts"), HOUR)).scalar()
    baseline_window = (
        Window.partitionBy("district", "type")
        .orderBy("hour")
        .rangeBetween(-BASELINE_HOURS, -1)
    )
    count = F.col("report_count")
    baseline = F.col("baseline_count")
    return (
        reports.filter(is_new())
        .groupBy("district", "type", time_bucket_index("kafka_ts", HOUR).alias("hour"))
        .agg(F.count("*").alias("report_count"))
        .withColumn(
            "baseline_count", F.coalesce(F.sum(count).over(baseline_window), F.lit(0))
        )
        .filter(F.col("hour") >= first_hour + BASELINE_HOURS)
        .filter(count >= MIN_SURGE_REPORTS)
        .filter(count * BASELINE_HOURS >= baseline * MIN_SURGE_RATIO)
        .select(
            "district",
            "type",
            F.timestamp_micros(F.col("hour") * HOUR).alias("hour_start"),
            count,
            baseline,
            F.try_divide(count * BASELINE_HOURS, baseline).alias("surge_ratio"),
        )
    )
