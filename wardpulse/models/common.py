"""Shared model utilities: time-based train/test split, tokenization, and model and metric storage."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse import files
from wardpulse.functions.text import or_empty
from wardpulse.sinks.tables import get_latest_version_dir, get_next_version_dir, publish

# Models are trained on data before this timestamp and tested on the rest.
DEFAULT_TEST_START = "2025-03-24T00:00:00Z"

log = logging.getLogger(__name__)


def words(text: Column | str) -> Column:
    """Split the full text into case-folded words."""
    return F.regexp_extract_all(
        F.lower(F.upper(or_empty(text))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def mean_absolute_error(label_column: str, prediction: Column) -> Column:
    """Return an aggregate for the mean absolute error of ``prediction`` against ``label_column``."""
    return F.avg(F.abs(F.col(label_column) - prediction))


def save_model(spark: SparkSession, model: PipelineModel, output_dir: str) -> None:
    """Save ``model`` as the next version of ``output_dir/model``."""
    files.write_if_absent(
        spark, get_next_version_dir(spark, f"{output_dir}/model"), model.save
    )


def load_model(spark: SparkSession, output_dir: str) -> PipelineModel:
    """Load the latest model version saved in ``output_dir``."""
    return PipelineModel.load(get_latest_version_dir(spark, f"{output_dir}/model"))


def report_metrics(metrics: DataFrame, output_dir: str) -> None:
    """Publish the single-row ``metrics`` to ``output_dir/metrics`` and log it."""
    published = publish(metrics, f"{output_dir}/metrics")
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", output_dir, published.first().asDict())
