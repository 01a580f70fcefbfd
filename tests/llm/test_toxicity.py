"""Tests for CRF inference against brute-force enumeration, and the tagger on held-out texts."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import documents, in_order, make_edge_case_rows, prose
from wardpulse.llm.corpus import in_fold, read_corpus_table
from wardpulse.llm.queries import TOXICITY_FOLD, toxicity_scores
from wardpulse.llm.toxicity import (
    START,
    drop_toxic,
    compute_pairwise_marginals,
    tag_documents,
    train_tagger,
)

# The insults are made up for the test.
INSULTS = ["wretchling", "quuxface", "ñoñozzz"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed):
    words = prose(seed, 80).split()
    rng = random.Random(seed)
    for _ in range(2):
        words.insert(rng.randrange(80), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def tagger(spark):
    """Train a tagger on document-level labels, where a third of the toxic texts are identical."""
    rows = [
        (n, make_toxic_text(max(n, 100)) if n % 5 == 0 else prose(n, 80))
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] * 2 + [
        (None, 1),
        (900, 0),
        (904, None),
    ]
    return train_tagger(
        documents(spark, rows + make_edge_case_rows()),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


@pytest.mark.parametrize("firsts", ["1", "10", "1000000", "101100010"])
def test_forward_backward_matches_brute_force_marginals(firsts):
    rng = np.random.default_rng(len(firsts))
    is_first = np.array(list(firsts)) == "1"
    emissions = rng.normal(0, 2, len(firsts))
    transitions = rng.normal(0, 1, (3, 2))
    positions = np.arange(len(firsts))
    expected = np.zeros((2, 2, len(firsts)))
    for tags in map(np.array, product((0, 1), repeat=len(firsts))):
        prev_tags = np.where(is_first, START, np.roll(tags, 1))
        weight = np.exp(emissions @ tags + transitions[prev_tags, tags].sum())
        expected[np.roll(tags, 1), tags, positions] += weight
    expected /= expected.sum(axis=(0, 1))
    actual = compute_pairwise_marginals(emissions, is_first, transitions)
    assert actual.sum(axis=0) == pytest.approx(expected.sum(axis=0))
    assert actual[:, :, 1:] == pytest.approx(expected[:, :, 1:])


def test_toxic_spans_use_code_point_offsets(spark, tagger):
    text = f"İ 😀 {prose('new', 60)} “Wretchling”, {prose('more', 30)} ÑOÑOZZZ!"
    result = tag_documents(documents(spark, [(1, text)]), tagger).first()
    assert [text[span.start : span.stop] for span in result.spans] == [
        "Wretchling",
        "ÑOÑOZZZ",
    ]
    assert result.score > 0.5


def test_benign_words_from_duplicated_toxic_text_are_not_flagged(spark, tagger):
    result = tag_documents(documents(spark, [(1, prose(100, 80))]), tagger).first()
    assert result.spans == [] and result.score < 0.5


def test_keeps_edge_cases_and_detects_toxicity_at_end_of_long_text(spark, tagger):
    docs = documents(
        spark,
        [*make_edge_case_rows(), (1, f"{prose(1, 100_000)} {' '.join(INSULTS * 9)}")],
    )
    scores = tag_documents(docs, tagger).collect()
    assert [(row.doc_id, 0 <= row.score < 0.5) for row in scores] == [
        *[(doc_id, True) for doc_id, _ in make_edge_case_rows()],
        (1, False),
    ]
    filtered_df = drop_toxic(docs, tagger)
    assert filtered_df.columns == docs.columns
    assert in_order(filtered_df.select("doc_id", "text").collect()) == in_order(
        make_edge_case_rows()
    )


def test_learns_phrases_from_span_labels(spark):
    rows, labels = [], []
    for n in range(200):
        prefix = prose(n, 20)
        phrase = ["go jump now", "go home", "high jump", "here now"][n % 4]
        rows.append((n, f"{prefix} {phrase} {prose(-n, 20)}"))
        spans = (
            [(len(prefix) + 1, len(prefix) + 1 + len(phrase))] if n % 4 == 0 else None
        )
        labels.append((n, int(n % 4 == 0), spans))
    labels = spark.createDataFrame(
        labels, f"{LABELS_SCHEMA}, marks array<struct<start int, stop int>>"
    )
    tagger = train_tagger(documents(spark, rows), labels, spans="marks")
    tagged_df = tag_documents(
        documents(spark, [(1, "high jump ka go jump now lo go home")]), tagger
    )
    assert [span[:2] for span in tagged_df.first().spans] == [(13, 24)]


@pytest.mark.parametrize(
    "rows, labels",
    [([], [(1, 1)]), (make_edge_case_rows(9), []), ([(1, None)], [(1, 0)])],
)
def test_drops_no_documents_without_usable_training_data(spark, rows, labels):
    docs = documents(spark, rows)
    tagger = train_tagger(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert drop_toxic(docs, tagger).count() == len(rows)


def test_held_out_recall_and_false_positive_rate(spark, large_sample_dir):
    labels = read_corpus_table(spark, large_sample_dir, "labels")
    held_out_df = (
        toxicity_scores(spark, large_sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    flipped = F.when(in_fold(*TOXICITY_FOLD), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels, docs = (
        read_corpus_table(spark, sample_dir, name) for name in ("labels", "documents")
    )
    labels.withColumn("toxic", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        dict(toxicity_scores(spark, data_dir).select("doc_id", "score").collect())
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert before == pytest.approx(after)
