"""Predict an incident's confirmation and resolution time from its first report.

Both models are linear in the report's words, type, source and time of day. Feature hashing keeps
every term, with separate hash spaces for words and categorical features.
"""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardpulse.functions.rules import is_new
from wardpulse.functions.text import trim_whitespace
from wardpulse.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    elapsed_micros,
    instant,
    add_duration,
    time_bucket_index,
)
from wardpulse.models.common import (
    DEFAULT_TEST_START,
    mean_absolute_error,
    report_metrics,
    save_model,
    words,
)
from wardpulse.operators.incidents import (
    first_opening,
    incident_reports,
    incident_spans,
)
from wardpulse.operators.ordered import with_running_aggregates
from wardpulse.session import materialize, resolve_output_dir
from wardpulse.sources.tables import read_table

CONFIRMATION_HORIZON = 30 * MINUTE
TIME_OF_DAY_BUCKET = 3 * HOUR
NUM_HASH_FEATURES = {"traits": 1 << 12, "words": 1 << 15}

_OPENING_FEATURE_COLUMNS = ("type", "description", "source", "reporter")


def _with_terms(incidents: DataFrame) -> DataFrame:
    first_report = F.col("first")
    incident_type = F.lower(trim_whitespace(first_report.type))
    time_bucket = F.pmod(
        time_bucket_index(first_report.reported_at, TIME_OF_DAY_BUCKET),
        DAY // TIME_OF_DAY_BUCKET,
    )
    categorical_features = {
        "type": [incident_type],
        "time": [time_bucket],
        "type_at_time": [incident_type, time_bucket],
        "source": [first_report.source],
        "anonymous": [first_report.reporter.id.isNull()],
    }
    terms = [
        F.concat_ws("=", F.lit(name), *values)
        for name, values in categorical_features.items()
    ]
    return incidents.withColumns(
        {"traits": F.array(*terms), "words": words(first_report.description)}
    )


def _train(
    train_df: DataFrame, estimator: Estimator, output_dir: str
) -> PipelineModel | None:
    if train_df.isEmpty():
        return None
    hashers = [
        HashingTF(
            inputCol=name,
            outputCol=f"hashed_{name}",
            numFeatures=num_features,
            binary=True,
        )
        for name, num_features in NUM_HASH_FEATURES.items()
    ]
    assembler = VectorAssembler(
        inputCols=[f"hashed_{name}" for name in NUM_HASH_FEATURES], outputCol="features"
    )
    model = Pipeline(stages=[*hashers, assembler, estimator]).fit(_with_terms(train_df))
    save_model(train_df.sparkSession, model, output_dir)
    return model


def _predict(
    model: PipelineModel, incidents: DataFrame, prediction: Column
) -> DataFrame:
    return model.transform(_with_terms(incidents)).select(
        *incidents.columns, prediction
    )


def first_reports(reports: DataFrame) -> DataFrame:
    """Return each incident's earliest opening report as ``first``, the only allowed model input."""
    openings = incident_reports(reports).filter(is_new())
    return openings.groupBy("incident_id").agg(
        first_opening(*_OPENING_FEATURE_COLUMNS).alias("first")
    )


def predict_confirmation(
    model: PipelineModel | None, incidents: DataFrame
) -> DataFrame:
    """Add the confirmation ``probability`` to ``first_reports`` output; 0.5 without a model."""
    if model is None:
        return incidents.withColumn("probability", F.lit(0.5))
    return _predict(
        model, incidents, vector_to_array("probability")[1].alias("probability")
    )


def predict_minutes(model: PipelineModel | None, incidents: DataFrame) -> DataFrame:
    """Add ``predicted_minutes`` until closing to ``first_reports`` output; 0 without a model."""
    if model is None:
        return incidents.withColumn("predicted_minutes", F.lit(0.0))
    minutes = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return _predict(model, incidents, minutes.alias("predicted_minutes"))


def _label_confirmations(reports: DataFrame) -> DataFrame:
    """Return each incident's ``first`` report, ``opened_ts`` and whether it was ``confirmed`` in time."""
    reporter_window = Window.partitionBy("incident_id").orderBy("joined_ts")
    second_reporters = (
        incident_reports(reports)
        .filter(is_new() & F.col("reporter.id").isNotNull())
        .groupBy("incident_id", "reporter.id")
        .agg(F.min("reported_at").alias("joined_ts"))
        .select(
            "incident_id",
            "joined_ts",
            F.row_number().over(reporter_window).alias("place"),
        )
        .filter(F.col("place") == 2)
    )
    within_horizon = (
        elapsed_micros("first.reported_at", "joined_ts") <= CONFIRMATION_HORIZON
    )
    return (
        first_reports(reports)
        .join(second_reporters, "incident_id", "left")
        .select(
            "incident_id",
            "first",
            F.col("first.reported_at").alias("opened_ts"),
            F.coalesce(within_horizon, F.lit(False)).alias("confirmed"),
        )
    )


def area_under_roc(predictions: DataFrame) -> DataFrame:
    """Return the ROC AUC of confirmation predictions as a single row, counting ties as half."""
    counts_by_score = predictions.groupBy("probability").agg(
        F.count_if("confirmed").cast("double").alias("hits"),
        F.count_if(~F.col("confirmed")).cast("double").alias("misses"),
    )
    concordant_pairs = F.sum(
        F.col("hits") * (F.col("misses_below") + F.col("misses") / 2)
    )
    return with_running_aggregates(
        counts_by_score, ["probability"], sums={"misses_below": "misses"}
    ).agg(
        F.try_divide(concordant_pairs, F.sum("hits") * F.sum("misses")).alias(
            "area_under_roc"
        )
    )


def confirmation_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_start: str = DEFAULT_TEST_START,
) -> DataFrame:
    """Predict whether a second citizen will confirm an incident within 30 minutes, to rank
    unattended incidents. Training excludes incidents whose label window overlaps the test period.
    """
    job_dir = resolve_output_dir(spark, output_dir, "confirmation_model")
    incidents = materialize(
        _label_confirmations(read_table(spark, data_dir, "reports"))
    )
    train_df = incidents.filter(
        add_duration("opened_ts", CONFIRMATION_HORIZON) < instant(test_start)
    )
    model = _train(
        train_df.withColumn("label", F.col("confirmed").cast("double")),
        LogisticRegression(family="binomial", regParam=0.1, tol=1e-3),
        job_dir,
    )
    predictions = predict_confirmation(
        model, incidents.filter(F.col("opened_ts") >= instant(test_start))
    )
    report_metrics(area_under_roc(predictions), job_dir)
    return predictions.drop("first")


def resolution_time_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_start: str = DEFAULT_TEST_START,
) -> DataFrame:
    """Predict how long an incident will stay open.

    The metric is the mean absolute error of ln(1 + minutes). The baseline is the training median.
    """
    job_dir = resolve_output_dir(spark, output_dir, "resolution_time_model")
    first_report = first_opening(*_OPENING_FEATURE_COLUMNS).alias("first")
    incidents = materialize(
        incident_spans(read_table(spark, data_dir, "reports"), first_report)
        .withColumn("actual_minutes", elapsed_micros("opened_ts", "closed_ts") / MINUTE)
        .withColumn("label", F.log1p("actual_minutes"))
    )
    train_df = incidents.filter(F.col("closed_ts") < instant(test_start))
    estimator = LinearRegression(solver="l-bfgs", regParam=0.05, tol=1e-3)
    model = _train(train_df, estimator, job_dir)
    predictions = predict_minutes(
        model, incidents.filter(F.col("opened_ts") >= instant(test_start))
    )

    median = train_df.agg(F.percentile_approx("label", 0.5)).first()[0]
    estimates = {
        "model": F.log1p("predicted_minutes"),
        "baseline": F.lit(median).cast("double"),
    }
    errors = [
        mean_absolute_error("label", estimate).alias(f"{name}_error")
        for name, estimate in estimates.items()
    ]
    report_metrics(predictions.agg(*errors), job_dir)
    return predictions.select("incident_id", "actual_minutes", "predicted_minutes")
