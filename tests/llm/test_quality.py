"""Tests for the convolutional quality classifier: chunking, gradients and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import documents, make_edge_case_rows, prose
from wardpulse.llm.corpus import read_corpus_table
from wardpulse.llm.quality import (
    WIDTH,
    QualityNetwork,
    chunk_bytes,
    score_quality,
    train_network,
)
from wardpulse.llm.queries import quality_scores
from wardpulse.llm.training import sample_labelled_documents

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed, words):
    """Generate synthetic low-quality text: uppercase words separated by exclamation marks."""
    return prose(seed, words).upper().replace(" ", "!! ")


@pytest.mark.parametrize("size", [4, 95, 96, 97, 184, 185, 1000])
def test_chunks_cover_every_window(size):
    text = np.random.default_rng(size).integers(0, 256, size).tolist()
    chunks, counts = chunk_bytes(pa.array([b"", bytes(text), b"after"]))

    def get_windows(row):
        return {
            tuple(row[start : start + WIDTH]) for start in range(len(row) - WIDTH + 1)
        }

    chunk_windows = set().union(*map(get_windows, chunks[1 : 1 + counts[1]].tolist()))
    assert {window for window in chunk_windows if max(window) < 256} == get_windows(
        text
    )


def test_gradients_match_finite_differences():
    network = QualityNetwork()
    rng = np.random.default_rng(1)
    network.filters, network.output = network.filters.astype(float), rng.normal(size=32)
    texts = pa.array([prose(1, 90), junk(2, 40), "", "ab" * 200])
    labels = np.array([1, 0, 1, 0])

    def loss():
        return -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()

    for weight, gradient in zip(
        network.weights(), network.gradients(texts, labels), strict=True
    ):
        delta = rng.normal(0, 1e-8, weight.shape)
        base_loss = loss()
        weight += delta
        assert loss() - base_loss == pytest.approx((gradient * delta).sum(), rel=1e-3)
        weight -= delta


def test_scoring_handles_edge_case_rows_and_uses_full_text(spark):
    rows = [(n, (prose if n % 3 else junk)(n, 20 + n)) for n in range(120)]
    labels = [(n, int(n % 3 > 0)) for n in range(120)] + [
        (None, 1),
        (5, None),
        (900, 0),
    ]
    docs = documents(spark, rows + make_edge_case_rows())
    network = train_network(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), steps=100
    )
    junk_suffix_row = (1, f"{prose('long', 30_000)} {junk(1, 90_000)}")
    scores = score_quality(
        documents(spark, [*make_edge_case_rows(), junk_suffix_row]), network
    ).collect()
    assert [row.doc_id for row in scores] == [
        doc_id for doc_id, _ in [*make_edge_case_rows(), junk_suffix_row]
    ]
    assert all(0 <= row.score <= 1 for row in scores)
    scores_by_id = dict(scores)
    assert (
        scores_by_id[900] == pytest.approx(scores_by_id[901])
        and scores_by_id[1] < 0.5 < scores_by_id[904]
    )


def test_empty_input_and_empty_training_set(spark):
    network = train_network(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_quality(documents(spark, []), network).collect() == []
    assert score_quality(documents(spark, [(1, "text")]), network).collect() == [
        (1, 0.5)
    ]


def test_training_sample_respects_limits_without_truncating_texts(spark):
    rows = [(n, "x" * (10**6 if n < 9 else n)) for n in range(300)]
    labels = spark.createDataFrame(
        [(n, n % 3) for n in range(300)], "doc_id long, label int"
    )
    for max_rows, max_bytes in [(20, 10**6), (1000, 4000)]:
        sample = sample_labelled_documents(
            documents(spark, rows), labels, max_rows, max_bytes
        ).collect()
        assert 15 < len(sample) <= max_rows and {row["label"] for row in sample} == {
            0,
            1,
        }
        assert sum(len(row["text"]) for row in sample) <= max_bytes
        assert all((row["doc_id"], row["text"]) in rows for row in sample)


def test_classifies_held_out_documents_accurately(spark, large_sample_dir):
    labels = read_corpus_table(spark, large_sample_dir, "labels")
    held_out_df = (
        quality_scores(spark, large_sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    pass_rates = dict(held_out_df.groupBy("quality").avg("predicted").collect())
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05
