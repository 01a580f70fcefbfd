"""Tests for the n-gram backoff automaton against a recursive reference implementation."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import documents, make_edge_case_rows, prose
from wardpulse.llm.language_model import Smoothing, score_documents
from wardpulse.llm.queries import language_model_scores

START, END = "start", "end"


def tokenize(text):
    return [*(text or "").encode().lower().split(), END]


def compute_reference_scores(rows, is_held_out, order):
    ngram_counts = Counter()
    context_counts = Counter()
    smoothing = Smoothing()
    for doc_id, text in rows:
        tokens = [START, *tokenize(text)]
        for stop in range(2, len(tokens) + 1) if not is_held_out(doc_id) else ():
            for start in range(max(stop - order, 0), stop):
                ngram_counts[tuple(tokens[start:stop])] += 1
                context_counts[tuple(tokens[start : stop - 1])] += 1
    normalizer = context_counts[()] + 0.5 * (
        sum(len(ngram) == 1 for ngram in ngram_counts) + 1
    )

    def probability(ngram):
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 0.5) / normalizer
        prior_weight = (
            smoothing.weight * max(context_counts[ngram[:-1]], 1) ** smoothing.power
        )
        return (ngram_counts[ngram] + prior_weight * probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + prior_weight
        )

    for doc_id, text in rows:
        tokens = [START, *tokenize(text)]
        ngrams = [
            tuple(tokens[max(stop - order, 0) : stop])
            for stop in range(2, len(tokens) + 1)
        ]
        num_known = sum(ngram_counts[ngram[-1:]] > 0 for ngram in ngrams)
        base_score = sum(math.log10(probability(ngram[-1:])) for ngram in ngrams)
        score = sum(math.log10(probability(ngram)) for ngram in ngrams)
        yield doc_id, is_held_out(doc_id), len(ngrams), num_known, context_counts[
            ()
        ], base_score, score


def sort_score_rows(rows):
    return sorted(map(tuple, rows), key=lambda row: (repr(row[0]), row[5]))


@pytest.mark.parametrize(
    "order, block_bytes, most_parcels",
    [(1, 10**6, 512), (2, 9000, 4), (3, 4000, 512), (3, 2000, 4), (5, 30_000, 2)],
)
def test_scores_match_reference_for_any_partitioning(
    spark, order, block_bytes, most_parcels
):
    rows = [(n, prose(n % 50, n % 90)) for n in range(120)] + make_edge_case_rows(5000)
    held_out = F.col("doc_id") % 5 == 1
    docs = documents(spark, rows)
    scores = score_documents(
        docs, held_out, order, Smoothing(), block_bytes, most_parcels
    )
    expected = compute_reference_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 5 == 1, order
    )
    for row, expected_row in zip(
        sort_score_rows(scores.collect()), sort_score_rows(expected), strict=True
    ):
        assert row[:5] == expected_row[:5]
        assert row[5:] == pytest.approx(expected_row[5:], rel=1e-10)


def test_text_probabilities_sum_to_one(spark):
    train_rows = [(-1, ""), (-2, ""), (-3, "a"), (-4, "a a")] * 2000
    held_out_rows = [(length, "a " * length) for length in range(40)]
    scores = score_documents(
        documents(spark, train_rows + held_out_rows), F.col("doc_id") >= 0
    )
    total = scores.where("held_out").agg(F.sum(F.pow(10, "score"))).first()[0]
    assert 0.999 < total <= 1


def test_empty_input_and_empty_training_set(spark):
    assert score_documents(documents(spark, []), F.lit(False)).collect() == []
    untrained_scores = score_documents(
        documents(spark, [(1, "a b"), (2, None)]), F.lit(True)
    )
    assert sort_score_rows(untrained_scores.collect()) == [
        (1, True, 3, 0, 0, 0, 0),
        (2, True, 1, 0, 0, 0, 0),
    ]


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = language_model_scores(spark, sample_dir).where("held_out").toPandas()
    assert held_out.score.sum() > held_out.base_score.sum()
    assert (held_out.score > held_out.base_score).mean() > 0.5
