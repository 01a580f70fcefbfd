"""Toxic span tagging with a linear-chain conditional random field (Lafferty et al., 2001).

Each word is tagged clean or toxic. Its features are the word itself, its prefixes and suffix, and
its two neighbours; transition weights model the dependency on the previous tag. Forward-backward
over the whole text gives each word's marginal probability of being toxic. A text's score is a
logistic regression on the maximum, total and density of its marginals, so the amount of toxicity
that makes a text toxic is learned from the labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.llm.arrays import (
    changes,
    hash_spans,
    build_list_array,
    iter_batch_slices,
    build_struct_array,
    make_text_udf,
    explode_indices,
)
from wardpulse.llm.corpus import doc_id, configure_arrow_batch_size, sanitize_text
from wardpulse.llm.training import (
    sample_balanced_batches,
    fit_on_executor,
    sample_labelled_documents,
    sigmoid,
)
from wardpulse.llm.words import WordSpans, tokenize_alphanumeric

PREFIX_BYTES, SUFFIX_BYTES = (4, 5, 6, 7, 8), 3
STEMS_PER_WORD = 1 + len(PREFIX_BYTES)
# One clean occurrence offsets EXCUSE toxic ones; FALSE_STEMS caps the expected false positives.
EXCUSE, FALSE_STEMS = 4, 0.5
# Row indices of the transition matrix: the previous tag, or the start of the text.
CLEAN, TOXIC, START = 0, 1, 2
# Prior for the text-level weights: one toxic word in a few hundred makes a text toxic.
PRIOR_TEXT_WEIGHTS = (-4.0, 2.0, 2.0, 2.0)
SPAN_ARRAY_DDL = "array<struct<start: long, stop: long, score: double>>"


def _extract_features(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's vocabulary id and the hashed features of each distinct word.

    The features are the word, its prefixes, its suffix, and the word as a left and right neighbour.
    """
    word_ids, hashes = pd.factorize(words.hashes())
    occurrence_idx = np.empty(len(hashes), np.int64)
    occurrence_idx[word_ids] = np.arange(len(word_ids))
    starts = words.starts[occurrence_idx]
    stops = words.stops[occurrence_idx]
    prefixes = [
        hash_spans(words.data, starts, np.minimum(stops - starts, n))
        for n in PREFIX_BYTES
    ]
    suffix_lengths = np.minimum(stops - starts, SUFFIX_BYTES)
    features = [
        hashes,
        *prefixes,
        hash_spans(words.data, stops - suffix_lengths, suffix_lengths),
        hashes,
        hashes,
    ]
    features = np.stack(features)
    features += np.arange(len(features), dtype=np.uint64)[:, None]
    return word_ids, features


def _compute_messages(steps: np.ndarray) -> np.ndarray:
    """Return the column sums of the prefix products of 2 x 2 matrices, normalised to sum to 1.

    Adjacent matrices are multiplied pairwise, so a chain of n takes O(log n) array operations.
    """
    num_steps = steps.shape[2]
    messages = np.empty((2, num_steps))
    messages[:, :1] = steps[:, :, :1].sum(axis=0)
    if num_steps > 1:
        left = steps[:, :, : num_steps - 1 : 2]
        right = steps[:, :, 1::2]
        products = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        messages[:, 1::2] = _compute_messages(products / products.sum(axis=(0, 1)))
        prev_messages = messages[:, 1 : num_steps - 1 : 2]
        even_steps = steps[:, :, 2::2]
        messages[:, 2::2] = (
            prev_messages[0] * even_steps[0] + prev_messages[1] * even_steps[1]
        )
    return messages / messages.sum(axis=0)


def compute_pairwise_marginals(
    emissions: np.ndarray, is_first: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Run forward-backward. Entry ``[i, j, t]`` is P(previous tag = i, tag = j) at word ``t``."""
    potentials = np.repeat(np.exp(transitions[:START, :, None]), len(emissions), axis=2)
    potentials[:, :, is_first] = np.exp(transitions[START])[:, None]
    potentials[:, TOXIC] *= np.exp(np.clip(emissions, -30, 30))
    reversed_potentials = potentials.transpose(1, 0, 2)[:, :, :0:-1]
    forward = _compute_messages(potentials[:, :, :-1])
    backward = _compute_messages(reversed_potentials)[:, ::-1]
    potentials[:, :, 1:] *= forward[:, None]
    potentials[:, :, :-1] *= backward
    return potentials / potentials.sum(axis=(0, 1))


@dataclass(frozen=True)
class CrfTagger:
    """A linear-chain CRF. The last of ``weights`` is reserved for unseen features and stays 0."""

    traits: pd.Index
    weights: np.ndarray
    transitions: np.ndarray
    text_weights: Sequence[float] = PRIOR_TEXT_WEIGHTS

    def features(self, words: WordSpans, is_first: np.ndarray) -> np.ndarray:
        """Return the index into ``weights`` for each feature type and word."""
        word_ids, feature_hashes = _extract_features(words)
        features = np.empty((len(feature_hashes), len(word_ids)), np.int32)
        for row, hashes in zip(features, feature_hashes):
            row[:] = self.traits.get_indexer(hashes)[word_ids]
        features[-2] = np.where(is_first, -1, np.roll(features[-2], 1))
        features[-1] = np.roll(np.where(is_first, -1, features[-1]), -1)
        return features

    def marginals(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word toxicity marginals and per-text features (bias, max, total, density)."""
        text_idx = words.owners
        max_probs = np.zeros(len(words.counts))
        is_first = changes(text_idx)
        emissions = self.weights[self.features(words, is_first)].sum(axis=0)
        toxic_probs = compute_pairwise_marginals(emissions, is_first, self.transitions)[
            :, TOXIC
        ].sum(axis=0)
        max_probs[text_idx[is_first]] = np.maximum.reduceat(
            toxic_probs, np.flatnonzero(is_first)
        )
        # Square the marginals so that small values don't accumulate over a long clean text.
        totals = np.bincount(text_idx, toxic_probs**2, len(max_probs))
        density_pct = 100 * totals / np.maximum(words.counts, 1)
        return toxic_probs, np.column_stack(
            [max_probs**0, max_probs, np.log1p(totals), np.log1p(density_pct)]
        )

    def tag(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's score and its spans of words with toxicity probability >= 0.5."""
        words = tokenize_alphanumeric(texts)
        text_idx, (toxic_probs, text_features) = words.owners, self.marginals(words)
        toxic_idx = np.flatnonzero(toxic_probs >= 0.5)
        is_span_start = changes(toxic_idx - np.arange(len(toxic_idx))) | changes(
            text_idx[toxic_idx]
        )
        first_words = toxic_idx[is_span_start]
        last_words = toxic_idx[np.roll(is_span_start, -1)]
        spans = build_struct_array(
            start=words.code_points(words.starts[first_words], text_idx[first_words]),
            stop=words.code_points(words.stops[last_words], text_idx[first_words]),
            score=np.maximum.reduceat(
                toxic_probs[toxic_idx], np.flatnonzero(is_span_start)
            ),
        )
        scores = sigmoid(text_features @ self.text_weights)
        return build_struct_array(
            score=scores,
            spans=build_list_array(spans, text_idx[first_words], len(texts)),
        )


def _extract_stems(words: WordSpans) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each word's vocabulary id, each distinct word's stem ids, and the number of stems."""
    word_ids, feature_hashes = _extract_features(words)
    stems = np.empty(feature_hashes[:STEMS_PER_WORD].shape, np.int32)
    num_stems = 0
    for row, hashes in zip(stems, feature_hashes):
        codes, unique_hashes = pd.factorize(hashes)
        row[:], num_stems = codes + num_stems, num_stems + len(unique_hashes)
    return word_ids, stems, num_stems


def infer_word_tags(words: WordSpans, labels: np.ndarray) -> np.ndarray:
    """Infer word-level tags from text-level labels.

    A stem (a word or a prefix) is flagged if its association with toxic texts is significant after
    correcting for the number of stems tested. Only occurrences whose left and right bigrams are
    both new are counted, so duplicate texts add no evidence.
    """
    word_ids, stems, num_stems = _extract_stems(words)
    in_toxic_text = np.repeat(labels == 1, words.counts)
    is_new_bigram = ~pd.Index(
        np.roll(word_ids, 1) * stems.shape[1] + word_ids
    ).duplicated()
    is_new_context = is_new_bigram & np.roll(is_new_bigram, -1)

    def count_stems(mask: np.ndarray) -> np.ndarray:
        word_counts = np.bincount(word_ids[mask], minlength=stems.shape[1])
        return sum(np.bincount(row, word_counts, num_stems) for row in stems)

    counts = count_stems(is_new_context)
    toxic_counts = count_stems(is_new_context & in_toxic_text)
    num_comparisons = len(counts) - np.searchsorted(np.sort(counts), counts)
    base_rate = ((is_new_context & in_toxic_text).sum() + 1) / (
        is_new_context.sum() + 2
    )
    is_toxic_stem = (
        num_comparisons
        * base_rate ** (toxic_counts - EXCUSE * (counts - toxic_counts)).clip(0)
        < FALSE_STEMS
    )
    return is_toxic_stem[stems].any(axis=0)[word_ids] & in_toxic_text


def _spans_to_tags(words: WordSpans, spans: list) -> np.ndarray:
    starts, stops = (
        words.code_points(bound, words.owners) for bound in (words.starts, words.stops)
    )
    tags = np.zeros(len(starts), bool)
    for text_idx, text_spans in enumerate(spans):
        word_slice = slice(*words.offsets[text_idx : text_idx + 2])
        for span in text_spans or ():
            if span and None not in (span["start"], span["stop"]):
                tags[word_slice] |= (starts[word_slice] < span["stop"]) & (
                    stops[word_slice] > span["start"]
                )
    return tags


def _select_features(words: WordSpans, tags: np.ndarray) -> pd.Index:
    """Return the features of words that are tagged toxic or occur at least twice."""
    word_ids, features = _extract_features(words)
    return pd.Index(
        np.unique(features[:, np.bincount(word_ids, 1 + tags, features.shape[1]) > 1])
    )


def fit_tagger(
    words: WordSpans, tags: np.ndarray, labels: np.ndarray, steps: int
) -> CrfTagger:
    """Maximise the conditional likelihood of the word ``tags`` using AdaGrad on whole texts.

    Texts labelled toxic that have no tagged words are skipped, as they would add label noise.
    """
    feature_index = _select_features(words, tags)
    tagger = CrfTagger(
        feature_index, np.zeros(len(feature_index) + 1), np.tile([0.0, -6.0], (3, 1))
    )
    is_first = changes(words.owners)
    features = tagger.features(words, is_first)
    weight_sq_grads = np.ones_like(tagger.weights)
    transition_sq_grads = np.ones_like(tagger.transitions)
    has_tags = np.bincount(words.owners[tags], minlength=len(labels)) > 0
    train_idx = np.flatnonzero(has_tags | (labels == 0))
    for batch_idx in sample_balanced_batches(has_tags[train_idx], 16, steps):
        text_idx = train_idx[batch_idx]
        batch_rows, positions = explode_indices(words.counts[text_idx])
        word_idx = words.offsets[text_idx][batch_rows] + positions
        batch_is_first = is_first[word_idx]
        batch_tags = tags[word_idx]
        batch_features = features[:, word_idx]
        marginals = compute_pairwise_marginals(
            tagger.weights[batch_features].sum(axis=0),
            batch_is_first,
            tagger.transitions,
        )
        errors = batch_tags - marginals[:, TOXIC].sum(axis=0)
        codes, feature_ids = pd.factorize(batch_features.ravel())
        gradient = np.bincount(codes, np.tile(errors, len(batch_features))) * (
            feature_ids >= 0
        )
        weight_sq_grads[feature_ids] += gradient**2
        tagger.weights[feature_ids] += (
            0.5 * gradient / np.sqrt(weight_sq_grads[feature_ids])
        )

        prev_tags = np.where(batch_is_first, START, np.roll(batch_tags, 1))
        gradient = (
            np.bincount(2 * prev_tags + batch_tags, minlength=6)
            .reshape(3, 2)
            .astype(float)
        )
        gradient -= np.vstack(
            [marginals @ ~batch_is_first, (marginals @ batch_is_first).sum(axis=0)]
        )
        transition_sq_grads += gradient**2
        tagger.transitions[:] += 0.2 * gradient / np.sqrt(transition_sq_grads)
    return tagger


def _fit_text_weights(
    tagger: CrfTagger, texts: pa.Array, labels: np.ndarray
) -> np.ndarray:
    """Fit the text weights by Newton's method, with weak L2 regularisation toward the prior."""
    prior = np.array(PRIOR_TEXT_WEIGHTS)
    feature_batches = [
        tagger.marginals(tokenize_alphanumeric(texts[part]))[1]
        for part in iter_batch_slices(texts)
    ]
    text_features = np.vstack([np.zeros((0, len(prior))), *feature_batches])
    weights = np.zeros(len(prior))
    for _ in range(20):
        probs = sigmoid(text_features @ weights)
        gradient = (probs - labels) @ text_features + 0.2 * (weights - prior)
        hessian = text_features.T * probs * (1 - probs) @ text_features + 0.2 * np.eye(
            len(prior)
        )
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def _fit(sample: pa.Table, steps: int) -> list[np.ndarray]:
    texts = sample["text"].combine_chunks()
    labels = sample["label"].to_numpy()
    words = tokenize_alphanumeric(texts)
    if "spans" in sample.column_names:
        tags = _spans_to_tags(words, sample["spans"].to_pylist())
    else:
        tags = infer_word_tags(words, labels)
    tagger = fit_tagger(words, tags, labels, steps)
    text_weights = _fit_text_weights(tagger, texts, labels)
    return [tagger.traits.to_numpy(), tagger.weights, tagger.transitions, text_weights]


def train_tagger(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    spans: str | None = None,
    sample_rows: int = 6000,
    sample_bytes: int = 10 << 20,
    steps: int = 400,
) -> CrfTagger:
    """Train a tagger on the ``label`` column of ``labels``, joined to ``docs`` on ``doc_id``.

    ``spans`` optionally names a column with the ``start`` and ``stop`` of toxic passages, in code
    points; otherwise word tags come from ``infer_word_tags``. Training uses at most ``sample_rows``
    whole texts totalling at most ``sample_bytes``, selected by ``sample_labelled_documents``, which
    also bounds the model size. A tagger trained without toxic examples flags nothing.
    """
    span_cols = [F.col(spans).alias("spans")] if spans else []
    labels = labels.select(
        "doc_id", F.col(label).cast("int").alias("label"), *span_cols
    )
    sample = sample_labelled_documents(docs, labels, sample_rows, sample_bytes)
    feature_hashes, *weights = fit_on_executor(sample, partial(_fit, steps=steps))
    return CrfTagger(pd.Index(feature_hashes), *weights)


def _predict_toxicity(docs: DataFrame, tagger: CrfTagger) -> Column:
    configure_arrow_batch_size(docs.sparkSession)
    return make_text_udf(tagger.tag, f"struct<score: double, spans: {SPAN_ARRAY_DDL}>")(
        sanitize_text()
    )


def tag_documents(docs: DataFrame, tagger: CrfTagger) -> DataFrame:
    """Return ``doc_id``, ``score`` and the toxic ``spans`` for every row, without a shuffle.

    Each span has ``start`` and ``stop`` in code points and its maximum marginal as ``score``. A
    text that is null or has no words scores like one without toxic words. Null ids and duplicate
    rows are preserved.
    """
    return docs.select(doc_id(), _predict_toxicity(docs, tagger).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(docs: DataFrame, tagger: CrfTagger, threshold: float = 0.5) -> DataFrame:
    """Keep the rows whose toxicity score is below ``threshold``, preserving all columns."""
    return docs.where(_predict_toxicity(docs, tagger)["score"] < threshold)
