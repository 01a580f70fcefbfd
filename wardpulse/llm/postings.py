"""Exact search for text spans that contain enough of an item's words or n-grams."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from wardpulse.llm.arrays import changes, lengths_to_offsets, explode_indices

FILTER_BITS = 20
HITS_PER_BATCH = 1 << 16
# Rounding errors in summed weights may cause false positives, but must never cause false negatives.
ROUNDING_TOLERANCE = 1e-6


def hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a hash for each n-gram of ``length`` consecutive word hashes."""
    hashes = word_hashes[: max(len(word_hashes) - length + 1, 0)].copy()
    for offset in range(1, length):
        hashes *= 0x9E3779B97F4A7C15
        hashes += word_hashes[offset:][: len(hashes)]
    return hashes


class NGramQuery(NamedTuple):
    """Hashed n-grams of ``length`` words. The matched ``weights`` must total ``needed`` or more."""

    length: int
    keys: np.ndarray
    weights: np.ndarray
    needed: float


class InvertedIndex:
    """An inverted index over ``(item index, query)`` pairs with the same n-gram length."""

    def __init__(self, queries: Sequence[tuple[int, NGramQuery]]):
        keys, weights = [], []
        for _, query in queries:
            unique_keys, inverse = np.unique(query.keys, return_inverse=True)
            keys.append(unique_keys)
            weights.append(np.bincount(inverse, query.weights))
        self.length = queries[0][1].length
        self.items = np.array([item for item, _ in queries])
        self.needed = (
            np.array([query.needed for _, query in queries]) - ROUNDING_TOLERANCE
        )
        self.keys = np.concatenate(keys)
        self.weights = np.concatenate(weights)
        self.offsets = lengths_to_offsets(list(map(len, keys)))

    def _hits(self, word_hashes: np.ndarray) -> Iterator[tuple]:
        """Yield the query id, position and weight of each hit, sorted and batched by query."""
        hashes = hash_ngrams(word_hashes, self.length)
        key_filter = np.zeros(1 << FILTER_BITS, bool)
        key_filter[self.keys >> 64 - FILTER_BITS] = True
        candidates = np.flatnonzero(key_filter[hashes >> 64 - FILTER_BITS])
        candidates = candidates[np.argsort(hashes[candidates])]
        lower, upper = (
            hashes[candidates].searchsorted(self.keys, side)
            for side in ("left", "right")
        )
        key_query_ids = explode_indices(np.diff(self.offsets))[0]
        hit_counts = upper - lower
        query_starts = self.offsets[:-1]
        batch_starts = query_starts[
            changes(lengths_to_offsets(hit_counts)[query_starts] // HITS_PER_BATCH)
        ]
        for start, stop in pairwise([*batch_starts, len(hit_counts)]):
            key_idx, hit_idx = explode_indices(hit_counts[start:stop])
            key_idx += start
            query_ids = key_query_ids[key_idx]
            positions = candidates[lower[key_idx] + hit_idx]
            order = np.argsort(query_ids * len(word_hashes) + positions)
            yield query_ids[order], positions[order], self.weights[key_idx[order]]

    def spans(self, word_hashes: np.ndarray) -> Iterator[tuple]:
        """Yield the item, first word and last word of the shortest matching span from each hit."""
        for query_ids, positions, weights in self._hits(word_hashes):
            cum_weights = np.cumsum(weights)
            last_hits = cum_weights.searchsorted(
                cum_weights - weights + self.needed[query_ids]
            )
            last_hits = np.maximum(last_hits, np.arange(len(last_hits)))
            first_hits = np.flatnonzero(
                np.append(query_ids, -1)[last_hits] == query_ids
            )
            ends = positions[last_hits[first_hits]] + self.length - 1
            yield self.items[query_ids[first_hits]], positions[first_hits], ends
