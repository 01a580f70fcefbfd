"""Classify a report's incident type from its description, to impute missing types.

The model is naive Bayes, stored as a table of counts and applied with joins, so there is no limit
on the number of types or the vocabulary size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.functions.aggregates import sum_if, sum_columns
from wardpulse.functions.text import is_non_empty
from wardpulse.functions.time import instant
from wardpulse.models.common import DEFAULT_TEST_START, report_metrics, words
from wardpulse.operators.joins import Lookup
from wardpulse.session import materialize, resolve_output_dir
from wardpulse.sinks.tables import publish
from wardpulse.sources.tables import read_table

# Sentinel term added to every description, so its count is the number of reports of each type.
PRIOR_TERM = ""


def _terms() -> Column:
    return F.array_append(F.array_distinct(words("description")), PRIOR_TERM)


def _log(value: Column) -> Column:
    """Return a fixed-point logarithm, scaled by 1e9, so that sums are order-independent."""
    return (F.log(value) * 1e9).cast("long")


def train(reports: DataFrame) -> DataFrame:
    """Build the model: the ``count`` of reports for each ``type`` and ``term``."""
    train_df = reports.filter(is_non_empty("description") & is_non_empty("type"))
    return (
        train_df.withColumn("term", F.explode(_terms())).groupBy("type", "term").count()
    )


def predict(model: DataFrame, reports: DataFrame) -> DataFrame:
    """Add the ``predicted_type`` of each row's ``description``; null if the model is empty.

    A type's score is its log prior, minus a cost per in-vocabulary term, plus a gain per term seen
    with that type in training. Each text is therefore scored only against the types it shares a
    word with, plus the type that would score best without any gain.
    """
    vocabulary_size = model.select("term").distinct().count()
    is_prior = F.col("term") == PRIOR_TERM
    prior = _log(sum_if(is_prior, "count"))
    cost = _log(sum_if(~is_prior, "count") + vocabulary_size)
    types = Lookup(
        model.groupBy("type").agg(prior.alias("prior"), cost.alias("cost")), ["type"]
    )
    gains = Lookup(
        model.filter(~is_prior).withColumn("gain", _log(F.col("count") + 1)), ["term"]
    )

    text_hash = F.unhex(F.md5(F.coalesce("description", F.lit("")))).alias("_text")
    text_terms = reports.select(text_hash, F.explode(_terms()).alias("term")).distinct()
    text_terms = materialize(
        Lookup(model.select("term").distinct(), ["term"]).join(text_terms, "semi")
    )
    lengths = text_terms.groupBy("_text").agg(F.count_if(~is_prior).alias("known"))

    def select_best_type(gain: Column | int) -> Column:
        loss = F.col("known") * F.col("cost") - F.col("prior") - gain
        return F.min(F.struct(loss.alias("loss"), "type")).alias("best")

    distinct_lengths = F.explode(lengths.agg(F.collect_set("known")).scalar())
    best_by_length = (
        types.rows.withColumn("known", distinct_lengths)
        .groupBy("known")
        .agg(select_best_type(0))
    )
    candidates = (
        gains.join(text_terms)
        .groupBy("_text", "type")
        .agg(*sum_columns("gain"))
        .join(lengths, "_text")
    )
    predictions = (
        types.join(candidates)
        .groupBy("_text")
        .agg(select_best_type(F.col("gain")))
        .union(Lookup(best_by_length, ["known"]).join(lengths).select("_text", "best"))
        .groupBy("_text")
        .agg(F.min("best")["type"].alias("predicted_type"))
    )
    return (
        Lookup(predictions, ["_text"])
        .join(reports.select("*", text_hash), "left")
        .drop("_text")
    )


def report_type_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_start: str = DEFAULT_TEST_START,
) -> DataFrame:
    """Train on report descriptions before ``test_start`` and predict types for the rest."""
    job_dir = resolve_output_dir(spark, output_dir, "report_type_classifier")
    reports = read_table(spark, data_dir, "reports").filter(is_non_empty("description"))
    is_test = F.col("kafka_ts") >= instant(test_start)
    model = publish(train(reports.filter(~is_test)), f"{job_dir}/model")

    test_groups = reports.filter(is_test).groupBy("description", "type")
    predictions = materialize(
        predict(model, test_groups.agg(F.count("*").alias("report_count")))
    )
    labelled_count = sum_if(is_non_empty("type"), "report_count")
    correct_count = sum_if(F.col("type") == F.col("predicted_type"), "report_count")
    accuracy = F.try_divide(correct_count, labelled_count)
    report_metrics(
        predictions.agg(labelled_count.alias("test_rows"), accuracy.alias("accuracy")),
        job_dir,
    )
    return predictions.groupBy("description").agg(
        *sum_columns("report_count"), F.min("predicted_type").alias("predicted_type")
    )
