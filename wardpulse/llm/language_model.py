"""Score texts with an n-gram model represented as a weighted backoff automaton.

The model grows with the corpus: nothing is pruned, collected or broadcast.

1. Documents are hash-partitioned into blocks. Each block counts its n-grams and sends the partial
   counts to the shards that own their keys.
2. Each shard sums the counts and returns to every block the totals for the n-grams it sent.
3. Each block builds the part of the automaton reachable from its texts and uses it to score them.

On a large corpus, an all-to-all shuffle from blocks to shards would produce many tiny messages
(``parcels``). In that case counts are routed through intermediate relay nodes, which pre-aggregate
them and pass the totals back.

A word's key is a 63-bit hash. Longer n-grams use enough bits to keep the probability of a key
collision at about one in a million.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wardpulse.llm.arrays import ROW_BYTES, mix64, lengths_to_offsets, iter_batch_slices
from wardpulse.llm.copies import (
    collapse_duplicates,
    expand_duplicates,
    has_duplicate_or_null_ids,
    salt_duplicates,
)
from wardpulse.llm.corpus import doc_id, configure_arrow_batch_size, sanitize_text
from wardpulse.llm.words import tokenize_whitespace

# The end token has the smallest key, so it is word 0 in every block. It also starts the next text.
END, ROOT = 0, 0
WORD_BITS = 63
LANE_TOKENS = 128
PARTIAL_COUNTS_SCHEMA = (
    "node long, sender long, keys array<binary>, counts array<binary>"
)
TOTAL_COUNTS_SCHEMA = "answerer long, asker long, counts array<binary>"
SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class Smoothing:
    """A history seen ``c`` times gives ``weight * c ** power`` pseudo-counts to the lower order.

    This is Witten-Bell smoothing, with the number of distinct successors estimated by Heaps' law.
    """

    weight: float = 12.0
    power: float = 0.7

    def pseudo_counts(self, counts: np.ndarray) -> np.ndarray:
        return self.weight * np.maximum(counts, 1) ** self.power


@dataclass(frozen=True)
class _NGrams:
    """A block's distinct n-grams of one order; ``at`` indexes the n-gram ending at each token."""

    keys: np.ndarray
    at: np.ndarray


def _hash_tokens(texts: pa.ChunkedArray) -> np.ndarray:
    """Hash all words, inserting an end token before the first text and after each text."""
    parts = [np.array([END], np.uint64)]
    for words in (
        tokenize_whitespace(chunk[span])
        for chunk in texts.chunks
        for span in iter_batch_slices(chunk)
    ):
        parts.append(
            np.insert(np.maximum(words.hashes() >> 1, 1), words.offsets[1:], END)
        )
    return np.concatenate(parts)


def _iter_ngrams(tokens: np.ndarray, order: int, key_bits: int) -> Iterator[_NGrams]:
    hashes = tokens
    positions = np.arange(len(tokens), dtype=np.int32)
    for length in range(1, order + 1):
        if length > 1:
            can_extend = (
                positions < len(tokens) - 1 if length == 2 else tokens[positions] != END
            )
            positions = positions[can_extend] + 1
            hashes = (
                mix64(hashes[can_extend] * 0x9E3779B97F4A7C15 + tokens[positions]) >> 1
            )
        bits = key_bits if length > 1 else WORD_BITS
        ngram_ids = np.full(len(tokens), -1, np.int32)
        keys, ngram_ids[positions] = np.unique(
            hashes >> WORD_BITS - bits, return_inverse=True
        )
        yield _NGrams(keys, ngram_ids)


class BackoffAutomaton:
    """An automaton with a state per training history and an arc per word observed after it.

    A state with no arc for the next word follows its failure arc to the history that is one word
    shorter. The root has an arc for every word, including out-of-vocabulary words.
    """

    def __init__(
        self,
        ngrams: list[_NGrams],
        counts: list,
        normalizer: float,
        smoothing: Smoothing,
    ):
        self.order = len(ngrams)
        self.words = len(ngrams[0].keys)
        state_offsets = 1 + lengths_to_offsets([len(level.keys) for level in ngrams])
        arcs = []
        failure_arcs = [(np.array([ROOT]), np.zeros(1))]
        for history_len, (level, count) in enumerate(zip(ngrams, counts)):
            position = np.empty(len(count) + 1, np.int32)
            position[level.at] = np.arange(len(level.at))
            position = position[:-1]
            state_ids = state_offsets[history_len] + np.arange(len(count))
            word, is_seen = ngrams[0].at[position], count > 0
            if history_len == 0:
                source = fallback = target = np.full(len(count), ROOT)
                prob = (count + 0.5) / normalizer
                has_arc = slice(None)
                is_state = is_seen
            else:
                history = ngrams[history_len - 1].at[position - 1]
                suffix = ngrams[history_len - 1].at[position]
                source = state_offsets[history_len - 1] + history
                fallback = state_offsets[history_len - 1] + suffix
                prob = (count + pseudo_counts[history] * prob[suffix]) / total[history]
                target = target[suffix]
                has_arc = is_seen
                is_state = is_seen & (word != END)
            if history_len + 1 < self.order:
                pseudo_counts = smoothing.pseudo_counts(count)
                total = count + pseudo_counts
                target = np.where(is_state, state_ids, target).astype(np.int32)
                failure_arcs.append((fallback, np.log10(pseudo_counts / total)))
            labels = source[has_arc] * self.words + word[has_arc]
            arcs.append((labels, target[has_arc], np.log10(prob[has_arc])))
        labels, self.targets, self.weights = map(np.concatenate, zip(*arcs))
        self.fallbacks, self.penalties = map(np.concatenate, zip(*failure_arcs))
        self.arcs = pd.Index(labels)

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place by one word each and return the accumulated arc weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.arcs.get_indexer(states[pending] * self.words + words[pending])
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self.weights[arcs]
            states[matched] = self.targets[arcs]
            weights[pending] += self.penalties[states[pending]]
            states[pending] = self.fallbacks[states[pending]]
        return weights

    def traverse(self, words: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each word given the preceding words.

        The sequence is split into lanes for vectorized processing. A state depends only on the last
        ``order - 1`` words, so each lane reads those first to initialize its state.
        """
        history_len = self.order - 1
        padded = np.pad(
            words, (history_len, -len(words) % LANE_TOKENS), constant_values=END
        )
        starts = np.arange(0, len(words), LANE_TOKENS)
        states = np.full(len(starts), ROOT)
        weights = [
            self._step(states, padded[starts + step])
            for step in range(history_len + LANE_TOKENS)
        ]
        return np.stack(weights[history_len:], axis=1).ravel()[: len(words)]


def _pack(values: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Encode small integers compactly by compressing each used byte plane separately."""
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    stream = compressor.compressobj(planes.size)
    parts = [bytes([width])]
    for plane in planes:
        parts += stream.compress(plane.tobytes()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*parts, stream.flush()])


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_idx, plane in enumerate(planes):
        value_bytes[:, byte_idx] = plane
    return value_bytes.view("<i8").ravel()


def _unpack_by_order(table: pa.Table, column: str) -> Iterator[list[np.ndarray]]:
    """Yield the unpacked arrays of all rows, one n-gram order at a time."""
    return (
        [_unpack(part) for part in parts] for parts in zip(*table[column].to_pylist())
    )


def _merge_partial_counts(
    parcels: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Yield, per order, the distinct keys, their summed counts and each message's key indices."""
    for deltas, counts in zip(
        _unpack_by_order(parcels, "keys"), _unpack_by_order(parcels, "counts")
    ):
        keys, indices = np.unique(
            np.concatenate(list(map(np.cumsum, deltas))), return_inverse=True
        )
        sums = np.bincount(indices, np.concatenate(counts)).astype(np.int64)
        yield keys.view(np.uint64), sums, np.split(
            indices, lengths_to_offsets(list(map(len, deltas)))[1:-1]
        )


def _build_count_responses(parcels: pa.Table, onward: pa.Table | None) -> pa.Table:
    """Return each message's totals, summed locally by a shard or read from ``onward`` by a relay."""
    compressor = zstandard.ZstdCompressor(1)
    responses = []
    downstream_totals = onward and _unpack_by_order(
        onward.sort_by("answerer"), "counts"
    )
    for _, sums, indices_by_message in _merge_partial_counts(parcels):
        totals = np.concatenate(next(downstream_totals)) if downstream_totals else sums
        responses.append(
            [_pack(totals[indices], compressor) for indices in indices_by_message]
        )
    counts = pa.array(zip(*responses), pa.list_(pa.binary()))
    return pa.table(
        {"answerer": parcels["node"], "asker": parcels["sender"], "counts": counts}
    )


def _compute_vocabulary_stats(parcels: pa.Table) -> pa.Table:
    _, totals, _ = next(_merge_partial_counts(parcels))
    return pa.table({"tokens": [totals.sum()], "words": [np.count_nonzero(totals)]})


@dataclass(frozen=True)
class _ShuffleStage:
    """One stage of the shuffle from blocks to shards.

    A node covers a key range within a group of blocks. Each stage narrows the ranges and enlarges
    the groups by a factor of ``fan``, until a single group contains all blocks.
    """

    number: int
    fan: int
    key_bits: int

    def _ranges(self, num_stages: int) -> int:
        return (self.fan**num_stages + 1) // 2

    def parcels(
        self, sender: int, counts_by_order: list[tuple[np.ndarray, np.ndarray]]
    ) -> pa.Table:
        """Range-partition each order's sorted keys and counts into one row per destination node."""
        compressor = zstandard.ZstdCompressor(1)
        num_ranges = self._ranges(self.number)
        first_node = sender // self._ranges(self.number - 1) // self.fan * num_ranges
        empty_payloads = [_pack(np.zeros(0), compressor)] * len(counts_by_order)
        rows = {}
        for order_idx, (keys, counts) in enumerate(counts_by_order):
            prefixes = keys >> (self.key_bits if order_idx else WORD_BITS) - 32
            nodes, sizes = np.unique(
                first_node + (prefixes * num_ranges >> 32), return_counts=True
            )
            for node, (start, stop) in zip(
                nodes.tolist(), pairwise(lengths_to_offsets(sizes))
            ):
                row = rows.setdefault(
                    node, {"keys": empty_payloads[:], "counts": empty_payloads[:]}
                )
                deltas = np.diff(keys[start:stop].view(np.int64), prepend=0)
                row["keys"][order_idx] = _pack(deltas, compressor)
                row["counts"][order_idx] = _pack(counts[start:stop], compressor)
        return pa.Table.from_pylist(
            [{"node": dest, "sender": sender} | rows[dest] for dest in rows]
        )


def _aggregate_counts(
    parcels: DataFrame, stages: list[_ShuffleStage]
) -> tuple[DataFrame, GroupedData]:
    """Aggregate ``parcels`` over the remaining ``stages``; return the responses and final shards."""
    nodes = parcels.groupBy("node")

    def build_responses(messages: pa.Table) -> pa.Table:
        return _build_count_responses(messages, None)

    def merge_and_forward(messages: pa.Table) -> pa.Table:
        return stages[0].parcels(
            messages["node"][0].as_py(),
            [merged[:2] for merged in _merge_partial_counts(messages)],
        )

    if not stages:
        return nodes.applyInArrow(build_responses, TOTAL_COUNTS_SCHEMA), nodes
    responses, shards = _aggregate_counts(
        nodes.applyInArrow(merge_and_forward, PARTIAL_COUNTS_SCHEMA), stages[1:]
    )
    return (
        nodes.cogroup(responses.groupBy("asker")).applyInArrow(
            _build_count_responses, TOTAL_COUNTS_SCHEMA
        ),
        shards,
    )


def _count_ngrams(
    block: pa.Table, order: int, key_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per order, a block's n-gram keys and their counts in its training texts."""
    tokens = _hash_tokens(block["text"])
    lengths = np.diff(np.flatnonzero(tokens == END))
    train_positions = 1 + np.flatnonzero(
        np.repeat(~block["held_out"].to_numpy(), lengths)
    )
    for level in _iter_ngrams(tokens, order, key_bits):
        yield level.keys, np.bincount(
            level.at[train_positions] + 1, minlength=len(level.keys) + 1
        )[1:]


def _score_block(
    block: pa.Table, responses: pa.Table, key_bits: int, smoothing: Smoothing
) -> pa.Table:
    counts = list(
        map(np.concatenate, _unpack_by_order(responses.sort_by("answerer"), "counts"))
    )
    ngrams = list(_iter_ngrams(_hash_tokens(block["text"]), len(counts), key_bits))
    corpus_stats = responses["corpus"][0].as_py()
    normalizer = corpus_stats["tokens"] + 0.5 * (corpus_stats["words"] + 1)
    words = ngrams[0].at
    log_probs = BackoffAutomaton(ngrams, counts, normalizer, smoothing).traverse(words)[
        1:
    ]
    boundaries = np.flatnonzero(words == END)
    unigram_counts = counts[0][words[1:]]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "n_tokens": np.diff(boundaries),
            "n_known": np.add.reduceat(
                unigram_counts > 0, boundaries[:-1], dtype=np.int64
            ),
            "train_tokens": np.full(len(block), corpus_stats["tokens"]),
            "base_score": np.add.reduceat(
                np.log10((unigram_counts + 0.5) / normalizer), boundaries[:-1]
            ),
            "score": np.add.reduceat(log_probs, boundaries[:-1]),
        }
    )


def assign_blocks(df: DataFrame, blocks: int, block_bytes: int) -> DataFrame:
    """Hash each row to a ``block`` number below ``blocks``, salting heavily duplicated rows."""
    if not has_duplicate_or_null_ids(df):
        return df.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))
        )
    salted_df = salt_duplicates(
        collapse_duplicates(df),
        F.ceil(block_bytes / 4 / (F.octet_length("text") + ROW_BYTES)),
    )
    assigned_df = salted_df.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text", "lot"), F.lit(blocks))
    )
    return expand_duplicates(assigned_df.drop("lot").repartition(blocks, "block"))


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = 5 << 20,
    most_parcels: int = 512,
) -> DataFrame:
    """Train on all rows that are not ``held_out``, and score every row.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. The
    output has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and the text's log10 probability: ``base_score`` from add-half unigrams, and
    ``score`` from n-grams up to ``order``.

    Null or empty text has only the end token, and a null ``held_out`` is treated as false. Null ids
    are preserved, and every duplicate row is counted and returned. Without training rows every
    score is 0.

    Each block holds about ``block_bytes`` of text, and each block or relay sends at most about
    ``most_parcels`` messages. Neither setting affects the results.
    """
    if order < 1 or most_parcels < 2:
        raise ValueError("The order is 1 at least, and most_parcels 2.")
    configure_arrow_batch_size(docs.sparkSession)
    df = docs.select(
        doc_id(), held_out.eqNullSafe(True).alias("held_out"), sanitize_text()
    )
    total_bytes = df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    num_blocks = total_bytes // block_bytes + 1
    key_bits = min(max(total_bytes.bit_length() + 18, 48), WORD_BITS)
    depth = max(math.ceil(math.log(num_blocks, most_parcels)), 1)
    fan_out = next(
        fan_out
        for fan_out in range(1, most_parcels + 2)
        if fan_out**depth >= num_blocks
    )
    stages = [
        _ShuffleStage(stage_idx + 1, fan_out, key_bits) for stage_idx in range(depth)
    ]

    def count_block(block: pa.Table) -> pa.Table:
        return stages[0].parcels(
            block["block"][0].as_py(), list(_count_ngrams(block, order, key_bits))
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(block, responses, key_bits, smoothing)

    blocks = assign_blocks(df, num_blocks, block_bytes).groupBy("block")
    responses, shards = _aggregate_counts(
        blocks.applyInArrow(count_block, PARTIAL_COUNTS_SCHEMA), stages[1:]
    )
    corpus_stats = shards.applyInArrow(
        _compute_vocabulary_stats, "tokens long, words long"
    ).agg(F.struct(F.sum("tokens").alias("tokens"), F.sum("words").alias("words")))
    responses = responses.withColumn("corpus", corpus_stats.scalar())
    return blocks.cogroup(responses.groupBy("asker")).applyInArrow(
        score_block, SCORES_SCHEMA
    )
