"""Document quality classification with a small byte-level convolutional network.

Each text is split into overlapping chunks. A convolution, max pooling and a hidden layer produce
one embedding per chunk. The embeddings are then mean- and max-pooled across all chunks to predict
a single probability.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    make_text_udf,
    explode_indices,
)
from wardpulse.llm.corpus import doc_id, configure_arrow_batch_size, sanitize_text
from wardpulse.llm.training import (
    Adam,
    sample_balanced_batches,
    fit_on_executor,
    sample_labelled_documents,
    sigmoid,
)

CHUNK = 96
STRIDE = 88
WIDTH = 4
FILTERS = 32
HIDDEN = 16
PADDING = 256
CHUNKS_PER_BATCH = 32
RATE, FILTER_DECAY, BATCH_TEXTS = 0.02, 0.003, 16


def chunk_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row per chunk and each text's chunk count. Last chunks align to the text end."""
    data, offsets = get_bytes_and_offsets(texts)
    max_starts = np.maximum(np.diff(offsets) - CHUNK, 0)
    chunk_counts = -(-max_starts // STRIDE) + 1
    text_idx, chunk_idx = explode_indices(chunk_counts)
    starts = offsets[text_idx] + np.minimum(chunk_idx * STRIDE, max_starts[text_idx])
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, CHUNK)), CHUNK)
    chunks = windows[starts].astype(np.int16)
    chunks[np.arange(CHUNK) >= (offsets[text_idx + 1] - starts)[:, None]] = PADDING
    return chunks, chunk_counts


class QualityNetwork:
    """A byte-level CNN with 135 kB of weights. Predicts 0.5 for every text until trained."""

    def __init__(self):
        rng = np.random.default_rng(0)
        self.filters = rng.normal(0, 0.1, (WIDTH, PADDING + 1, FILTERS)).astype(
            np.float32
        )
        self.hidden = rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN))
        self.filter_bias = np.full(FILTERS, -0.4)
        self.hidden_bias = np.zeros(HIDDEN)
        self.output = np.zeros(2 * HIDDEN)
        self.output_bias = np.zeros(1)

    def weights(self) -> list[np.ndarray]:
        """Return the trainable parameters, in the same order as ``gradients``."""
        biases = [self.filter_bias, self.hidden_bias, self.output_bias]
        return [self.filters, self.hidden, self.output, *biases]

    def _responses(self, chunks: np.ndarray):
        """Yield convolution outputs of shape (position, chunk, filter) in cache-sized batches."""
        for start in range(0, len(chunks), CHUNKS_PER_BATCH):
            columns = chunks[start : start + CHUNKS_PER_BATCH].T.astype(
                np.intp, order="C"
            )
            response = self.filters[0].take(columns[: CHUNK - WIDTH + 1], axis=0)
            for tap in range(1, WIDTH):
                response += self.filters[tap].take(
                    columns[tap : CHUNK - WIDTH + 1 + tap], axis=0
                )
            yield response

    def _combine(
        self, pooled: np.ndarray, chunk_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        embeddings = np.tanh(
            (pooled + self.filter_bias) @ self.hidden + self.hidden_bias
        )
        text_starts = lengths_to_offsets(chunk_counts)[:-1]
        means = np.add.reduceat(embeddings, text_starts) / chunk_counts[:, None]
        text_features = np.hstack([means, np.maximum.reduceat(embeddings, text_starts)])
        return (
            embeddings,
            text_features,
            sigmoid(text_features @ self.output + self.output_bias),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        chunks, chunk_counts = chunk_bytes(texts)
        pooled = np.concatenate(
            [response.max(axis=0) for response in self._responses(chunks)]
        )
        return self._combine(pooled, chunk_counts)[2]

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss."""
        chunks, chunk_counts = chunk_bytes(texts)
        maxima = [
            (response.max(axis=0), response.argmax(axis=0))
            for response in self._responses(chunks)
        ]
        pooled, max_positions = map(np.concatenate, zip(*maxima))
        embeddings, text_features, probs = self._combine(pooled, chunk_counts)
        grad_logits, (text_idx, _) = (probs - labels) / len(labels), explode_indices(
            chunk_counts
        )
        is_max = embeddings == text_features[text_idx, HIDDEN:]
        tie_counts = np.add.reduceat(
            is_max, lengths_to_offsets(chunk_counts)[:-1], dtype=float
        )
        mean_weights, max_weights = np.split(self.output, 2)
        chunk_weights = (
            mean_weights / chunk_counts[text_idx, None]
            + max_weights * is_max / tie_counts[text_idx]
        )
        grad_hidden = grad_logits[text_idx, None] * chunk_weights * (1 - embeddings**2)
        grad_pooled = grad_hidden @ self.hidden.T
        tap_inputs = (
            np.take_along_axis(chunks, max_positions + tap, axis=1)
            for tap in range(WIDTH)
        )
        weight_idx = [
            (inputs * FILTERS + np.arange(FILTERS)).ravel() for inputs in tap_inputs
        ]
        grad_filters = [
            np.bincount(idx, grad_pooled.ravel(), self.filters[0].size)
            for idx in weight_idx
        ]
        return [
            np.reshape(grad_filters, self.filters.shape),
            (pooled + self.filter_bias).T @ grad_hidden,
            grad_logits @ text_features,
            grad_pooled.sum(axis=0),
            grad_hidden.sum(axis=0),
            grad_logits.sum(keepdims=True),
        ]


def _fit(sample: pa.Table, steps: int) -> list[np.ndarray]:
    texts = sample["text"].combine_chunks().cast(pa.binary())
    labels = sample["label"].to_numpy()
    network = QualityNetwork()
    optimiser = Adam(network.weights(), RATE, steps)
    for step, batch_idx in enumerate(
        sample_balanced_batches(labels, BATCH_TEXTS, steps)
    ):
        batch = texts.take(batch_idx)
        shifted = pc.binary_slice(batch, 7 * step % STRIDE, texts.nbytes)
        batch = pc.if_else(pc.greater(pc.binary_length(shifted), CHUNK), shifted, batch)
        optimiser.descend(network.gradients(batch, labels[batch_idx]))
        network.filters *= 1 - FILTER_DECAY * (1 - step / steps)
    return network.weights()


def train_network(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample_rows: int = 6000,
    sample_bytes: int = 16 << 20,
    steps: int = 400,
) -> QualityNetwork:
    """Train the network on the ``label`` column of ``labels``, joined to ``docs`` on ``doc_id``.

    Training uses at most ``sample_rows`` whole texts totalling at most ``sample_bytes``, selected
    by ``sample_labelled_documents``, and weights both classes equally. To limit overfitting, each
    step shifts the chunk boundaries and applies weight decay to the filters.
    """
    labels = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    sample = sample_labelled_documents(docs, labels, sample_rows, sample_bytes)
    network = QualityNetwork()
    for weight, fitted in zip(
        network.weights(), fit_on_executor(sample, partial(_fit, steps=steps))
    ):
        weight[:] = fitted
    return network


def score_quality(docs: DataFrame, network: QualityNetwork) -> DataFrame:
    """Return ``doc_id`` and ``score`` (the probability of label 1) per row, without a shuffle.

    Texts are never truncated. A null or empty text is scored as one chunk of padding. Null ids and
    duplicate rows are preserved.
    """
    configure_arrow_batch_size(docs.sparkSession)
    score_udf = make_text_udf(
        lambda texts: pa.array(network.probabilities(texts)), "double"
    )
    return docs.select(doc_id(), score_udf(sanitize_text()).alias("score"))
