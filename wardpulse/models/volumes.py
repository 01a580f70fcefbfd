"""Forecast each district's daily opening reports from its mean and area-wide weekly seasonality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.functions.rules import is_new
from wardpulse.functions.time import instant, utc_date
from wardpulse.models.common import (
    DEFAULT_TEST_START,
    mean_absolute_error,
    report_metrics,
)
from wardpulse.session import materialize, resolve_output_dir
from wardpulse.sources.tables import read_table

WEEK_DAYS = 7
HISTORY_DAYS = 3 * WEEK_DAYS


def report_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_start: str = DEFAULT_TEST_START,
) -> DataFrame:
    """Forecast each district's opening reports for the seven days from ``test_start``'s UTC date.

    A district's mean over the previous three weeks is scaled by the weekday's share of all reports
    in that period, as one district has too few to estimate seasonality. The baseline is the mean.
    """
    start_date = utc_date(instant(test_start))
    day_offset = F.datediff(utc_date("kafka_ts"), start_date)
    in_history = day_offset.between(-HISTORY_DAYS, -1)
    weekday = F.pmod(day_offset, WEEK_DAYS)
    weekdays = range(WEEK_DAYS)
    districts = materialize(
        read_table(spark, data_dir, "reports")
        .filter(is_new() & F.col("district").isNotNull())
        .groupBy("district")
        .agg(
            F.bool_or(day_offset < 0).alias("is_known"),
            (F.count_if(in_history) / HISTORY_DAYS).alias("mean_count"),
            F.array([F.count_if(in_history & (weekday == d)) for d in weekdays]).alias(
                "history"
            ),
            F.array([F.count_if(day_offset == d) for d in weekdays]).alias("actual"),
        )
        .filter("is_known")
    )
    # Apply add-one smoothing so that an empty history gives uniform seasonal factors.
    totals = districts.agg(*[F.sum(F.col("history")[d]) for d in weekdays]).first()
    totals = [(total or 0) + 1 for total in totals]
    seasonal_factors = F.lit([WEEK_DAYS * total / sum(totals) for total in totals])

    forecast = districts.select(
        "district", "mean_count", F.posexplode("actual").alias("day", "actual_count")
    ).withColumn(
        "predicted_count", F.col("mean_count") * F.get(seasonal_factors, "day")
    )
    errors = forecast.agg(
        mean_absolute_error("actual_count", F.col("predicted_count")).alias(
            "model_error"
        ),
        mean_absolute_error("actual_count", F.col("mean_count")).alias(
            "baseline_error"
        ),
    )
    report_metrics(
        errors, resolve_output_dir(spark, output_dir, "report_volume_forecast")
    )
    forecast_date = F.date_add(start_date, "day").alias("forecast_date")
    return forecast.select("district", forecast_date, "actual_count", "predicted_count")
