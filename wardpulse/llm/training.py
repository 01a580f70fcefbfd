"""Shared classifier training utilities: size-bounded sampling of labelled texts and an optimiser."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.llm.corpus import doc_id, sanitize_text


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, sample_rows: int, sample_bytes: int
) -> DataFrame:
    """Sample full texts joined to their ``labels`` columns, independently of input partitioning.

    Each ``label`` class, 0 and 1, gets at most half of ``sample_rows`` and ``sample_bytes``, filled
    in id hash order. Rows with a null id or any other label are dropped, as are texts that exceed
    the remaining byte budget. Duplicate ids are resolved by taking the maximum label and text.
    """
    extra_columns = [name for name in labels.columns if name not in ("doc_id", "label")]
    unique_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.max(F.struct("label", *extra_columns)).alias("verdict"))
        .select("doc_id", "verdict.*")
    )
    texts = docs.select(doc_id(), sanitize_text())
    sizes = texts.groupBy("doc_id").agg(F.max(F.octet_length("text")).alias("size"))
    candidates = unique_labels.join(sizes, "doc_id").withColumn(
        "draw", F.xxhash64("doc_id")
    )
    negatives, positives = (
        candidates.filter(F.col("label") == label)
        .orderBy("draw")
        .limit(sample_rows // 2)
        for label in (0, 1)
    )
    sampled = negatives.union(positives).toArrow().sort_by("draw")
    remaining_bytes = [sample_bytes // 2] * 2
    fits_budget = []
    for label, size in zip(sampled["label"].to_pylist(), sampled["size"].to_pylist()):
        fits_budget.append(size <= remaining_bytes[label])
        remaining_bytes[label] -= size * fits_budget[-1]
    selected = docs.sparkSession.createDataFrame(
        sampled.filter(pa.array(fits_budget, pa.bool_()))
    )
    aggregates = [
        F.max(name).alias(name) for name in ("text", "draw", "label", *extra_columns)
    ]
    return (
        texts.join(F.broadcast(selected), "doc_id").groupBy("doc_id").agg(*aggregates)
    )


def fit_on_executor(
    sample: DataFrame, fit: Callable[[pa.Table], list[np.ndarray]]
) -> list[np.ndarray]:
    """Fit weights to ``sample_labelled_documents`` output without collecting texts to the driver."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            weights = fit(pa.Table.from_batches(batches).sort_by("draw"))
            yield pa.record_batch({"weights": [pickle.dumps(weights)]})

    results = (
        sample.repartition(1).mapInArrow(fit_partition, "weights binary").collect()
    )
    return (
        pickle.loads(results[0].weights) if results else fit(sample.limit(0).toArrow())
    )


def sample_balanced_batches(
    labels: np.ndarray, batch_size: int, steps: int
) -> Iterator[np.ndarray]:
    """Yield ``steps`` class-balanced batches of row indices, or nothing if ``labels`` is empty."""
    rng = np.random.default_rng(0)
    class_indices = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    for _ in range(steps if class_indices else 0):
        yield np.concatenate(
            [
                rng.choice(rows, batch_size // len(class_indices))
                for rows in class_indices
            ]
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with linear learning rate decay to 0 over ``steps``."""

    def __init__(self, weights: list[np.ndarray], learning_rate: float, steps: int):
        self.weights = weights
        self.rate = learning_rate
        self.steps = steps
        self.taken = 0
        self.moments = [
            (np.zeros_like(weight), np.zeros_like(weight)) for weight in weights
        ]

    def descend(self, gradients: list[np.ndarray]) -> None:
        """Apply one optimisation step, updating the weights in place."""
        step_size = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        step_size *= (1 - 0.99**self.taken) ** 0.5 / (1 - 0.9**self.taken)
        for weight, gradient, (first_moment, second_moment) in zip(
            self.weights, gradients, self.moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
