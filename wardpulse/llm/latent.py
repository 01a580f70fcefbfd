"""Latent semantic analysis of passages: hashed TF-IDF, reduced by a distributed randomised SVD.

The SVD follows Halko, Martinsson and Tropp (2011). Tasks multiply their passages by thin matrices
and the products are summed by tree aggregation, so tasks emit only fixed-size matrices.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.llm.arrays import (
    mix64,
    lengths_to_offsets,
    iter_batch_slices,
    explode_indices,
)
from wardpulse.llm.words import tokenize_multilingual

NUM_FEATURES = 1 << 15
STRIDE = 16
OVERSAMPLING = 8
FAN_IN = 64
ELEMENTS_PER_SLICE = 1 << 16
STRIDES_PER_BATCH = 512
DTYPES = {"float": np.float32, "double": np.float64}


class Passages:
    """Sliding windows of words over a batch of texts, two strides long and one stride apart.

    ``grid`` has one row of terms per stride, padded with the zero-weight term ``NUM_FEATURES``.
    Passage ``p`` spans grid rows ``rows[p]`` and ``rows[p] + 1``.
    """

    def __init__(self, texts: pa.Array):
        self.words, self.sizes = tokenize_multilingual(texts)
        self.hashes = self.words.hashes()
        self.terms = (self.hashes & NUM_FEATURES - 1).astype(np.int32)
        word_counts = self.words.counts
        stride_counts = np.where(
            word_counts > 0, np.maximum(-(-word_counts // STRIDE), 2), 0
        )
        row_offsets = lengths_to_offsets(stride_counts)
        self.grid = np.full((row_offsets[-1], STRIDE), NUM_FEATURES, np.int32)
        shifts = np.repeat(
            row_offsets[:-1] * STRIDE - self.words.offsets[:-1], word_counts
        )
        self.grid.ravel()[np.arange(len(shifts)) + shifts] = self.terms
        self.owners, self.numbers = explode_indices(np.maximum(stride_counts - 1, 0))
        self.rows = row_offsets[self.owners] + self.numbers

    def term_rows(self) -> np.ndarray:
        """Return the terms of each passage in ascending order."""
        return np.sort(
            np.hstack([self.grid[self.rows], self.grid[self.rows + 1]]), axis=1
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the passages' term counts by a matrix with one row per term."""
        sums = np.zeros((len(self.grid), matrix.shape[1]), np.float32)
        for start in range(0, len(sums), STRIDES_PER_BATCH):
            span = slice(start, start + STRIDES_PER_BATCH)
            for terms in self.grid[span].T:
                sums[span] += matrix.take(terms, axis=0)
        return (sums[:-1] + sums[1:]).take(self.rows, axis=0)


def _build_slice_row(task_id: int, start: int, values: np.ndarray) -> pa.RecordBatch:
    list_array = pa.ListArray.from_arrays([0, len(values)], values)
    return pa.record_batch({"task": [task_id], "start": [start], "numbers": list_array})


def _sum_slices(key: tuple, slices: pa.Table) -> pa.Table:
    values = slices["numbers"].combine_chunks()
    total = values.flatten().to_numpy().reshape(len(slices), -1).sum(axis=0)
    return pa.table(_build_slice_row(key[0].as_py(), key[1].as_py(), total))


def _aggregate_passages(
    df: DataFrame, shape: tuple, update_fn: Callable, element_type: str = "double"
) -> np.ndarray:
    """Tree-aggregate ``text`` into an array that ``update_fn(acc, passages, batch)`` mutates."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(shape, DTYPES[element_type])
        for chunk in (
            batch[span]
            for batch in batches
            for span in iter_batch_slices(batch["text"])
        ):
            update_fn(acc, Passages(chunk["text"]), chunk)
        for start in range(0, acc.size, ELEMENTS_PER_SLICE):
            if (values := acc.ravel()[start : start + ELEMENTS_PER_SLICE]).any():
                yield _build_slice_row(chunk["task"][0].as_py(), start, values)

    schema = f"task long, start long, numbers array<{element_type}>"
    num_tasks = df.rdd.getNumPartitions()
    slices = df.withColumn("task", F.spark_partition_id().cast("long")).mapInArrow(
        aggregate_partition, schema
    )
    while num_tasks > 1:
        regrouped = slices.withColumn("task", F.floor(F.col("task") / FAN_IN))
        slices = regrouped.groupBy("task", "start").applyInArrow(_sum_slices, schema)
        num_tasks = -(-num_tasks // FAN_IN)
    acc = np.zeros(shape, DTYPES[element_type])
    collected = slices.toArrow()
    for start, values in zip(collected["start"].to_pylist(), collected["numbers"]):
        acc.ravel()[start : start + ELEMENTS_PER_SLICE] += values.values.to_numpy()
    return acc


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's IDF over all passages of ``text``, and the number of passages."""

    def update_counts(acc: np.ndarray, passages: Passages, _) -> None:
        terms = passages.term_rows()
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = NUM_FEATURES
        acc[:NUM_FEATURES] += np.bincount(terms.ravel(), minlength=NUM_FEATURES)[
            :NUM_FEATURES
        ]
        acc[NUM_FEATURES] += len(terms)

    counts = _aggregate_passages(
        texts.select("text"), (NUM_FEATURES + 1,), update_counts
    )
    idf = np.log1p((counts[NUM_FEATURES] + 1) / (counts + 1))
    idf[NUM_FEATURES] = 0
    return idf, int(counts[NUM_FEATURES])


def _compute_row_scales(
    terms: np.ndarray, idf: np.ndarray, target_norms: np.ndarray
) -> np.ndarray:
    """Return the factors that scale each passage's TF-IDF vector to its target L2 norm."""
    columns = np.arange(terms.shape[1], dtype=np.int8)
    is_first = np.ones(terms.shape, bool)
    is_first[:, 1:] = terms[:, 1:] != terms[:, :-1]
    prior_occurrences = columns - np.maximum.accumulate(columns * is_first, axis=1)
    return target_norms / np.sqrt(
        ((idf**2).take(terms) * (2 * prior_occurrences + 1)).sum(axis=1)
    )


def _compute_principal_axes(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    significant = np.flatnonzero(eigenvalues > 1e-10 * eigenvalues.max(initial=0))[::-1]
    return np.sqrt(eigenvalues[significant]), eigenvectors[:, significant]


def randomised_svd(
    df: DataFrame, idf: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the leading singular values and right singular vectors of the passages of ``text``.

    Each passage's TF-IDF vector is scaled to L2 norm ``weight``. The first pass estimates the range
    by adding each passage, with random signs, to ``draws`` columns of a sketch; with many passages,
    one draw is enough (Clarkson and Woodruff, 2013). The row's ``seed`` selects them, so task
    retries are deterministic. The second pass decomposes the matrix projected onto that range.
    """
    width = rank + OVERSAMPLING

    def update_sketch(
        acc: np.ndarray, passages: Passages, batch: pa.RecordBatch
    ) -> None:
        weights, draws, seeds = (
            batch[name].to_numpy()[passages.owners]
            for name in ("weight", "draws", "seed")
        )
        terms = passages.term_rows()
        draws = np.minimum(draws, width)
        seeds = mix64(
            mix64(seeds.astype(np.uint64)) + passages.numbers.astype(np.uint64)
        )
        scales = _compute_row_scales(terms, idf, weights / np.sqrt(draws))
        for draw in range(draws.max(initial=0)):
            active = draws > draw
            signs = 1.0 - 2.0 * (mix64(seeds[active] + draw) >> 63)
            starts = ((seeds[active] % width + draw) % width).astype(np.intp) * (
                NUM_FEATURES + 1
            )
            values = (
                (scales[active] * signs)[:, None] * idf.take(terms[active])
            ).astype(acc.dtype)
            np.add.at(
                acc.ravel(), (starts[:, None] + terms[active]).ravel(), values.ravel()
            )

    sketch = _aggregate_passages(df, (width, NUM_FEATURES + 1), update_sketch, "float")
    chunks = (chunk.astype(float) for chunk in np.array_split(sketch, 16, axis=1))
    norms, axes = _compute_principal_axes(sum(chunk @ chunk.T for chunk in chunks))
    basis = sketch.T @ (axes / norms).astype(np.float32)
    broadcast_basis = df.sparkSession.sparkContext.broadcast(
        basis * idf[:, None].astype(np.float32)
    )

    def update_gram(acc: np.ndarray, passages: Passages, batch: pa.RecordBatch) -> None:
        scales = _compute_row_scales(
            passages.term_rows(), idf, batch["weight"].to_numpy()[passages.owners]
        )
        projected = passages.times(broadcast_basis.value) * scales[:, None].astype(
            np.float32
        )
        acc += projected.T @ projected

    singular_values, rotation = _compute_principal_axes(
        _aggregate_passages(df, (len(norms), len(norms)), update_gram)
    )
    broadcast_basis.destroy()
    return singular_values[:rank], basis @ rotation[:, :rank].astype(np.float32)


def directions(passages: Passages, embedding: np.ndarray) -> np.ndarray:
    """Project passages to unit vectors in the latent space; zero projections remain zero."""
    vectors = passages.times(embedding)
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(1e-20)[:, None]
    return vectors
