"""SimHash near-duplicates by anchor points (Afrati et al., "Fuzzy joins using MapReduce", 2012).

The anchors form a covering code: two 23-bit Golay code words followed by 18 free bits. Every
fingerprint has a home (nearest) anchor within the covering radius of 6, so anything within Hamming
distance ``d`` of it is within ``6 + d`` of that anchor. Each fingerprint probes the anchors that
could be a neighbour's home anchor, and is compared with the fingerprints assigned to them.

One probe covers many anchors. An anchor has three segments, the two code words and the free bits,
and belongs to three buckets, each of which treats one segment as a wildcard. Two fingerprints are
compared in the bucket that wildcards their highest differing segment. That accounts for one
differing bit, so probes only need to cover distance ``d - 1``. For ``d = 2`` a fingerprint needs
9.5 probes on average.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardpulse.llm.arrays import lengths_to_offsets, explode_indices
from wardpulse.llm.copies import has_duplicate_or_null_ids
from wardpulse.llm.corpus import (
    ROW_KEY,
    doc_id,
    row_key,
    configure_arrow_batch_size,
    sanitize_text,
)
from wardpulse.llm.fingerprints import simhash
from wardpulse.llm.hamming import BUCKET_LIMIT, close_pairs
from wardpulse.operators.components import connected_components
from wardpulse.operators.joins import salted_join
from wardpulse.session import materialize

# The binary Golay code: its length, check bits, covering radius and generator polynomial.
LENGTH = 23
CHECK_BITS = 11
RADIUS = 3
GENERATOR = 0b110001110101
# Bit masks for an anchor's three segments, and the lowest bit of each.
LOW_WORD_MASK = (1 << LENGTH) - 1
HIGH_WORD_MASK = LOW_WORD_MASK << LENGTH
FREE_BITS_MASK = ~(LOW_WORD_MASK | HIGH_WORD_MASK)
LOWEST_BIT_BY_MASK = {
    LOW_WORD_MASK: 1,
    HIGH_WORD_MASK: 1 << LENGTH,
    FREE_BITS_MASK: 1 << 2 * LENGTH,
}
FINGERPRINTS_PER_BATCH = 2048


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainders modulo the generator polynomial, which are 0 for code words."""
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (GENERATOR << bit - CHECK_BITS)
    return words


class AnchorFinder:
    """Finds the anchors within the covering radius plus ``max_distance`` of a fingerprint.

    XORing a word with an error pattern gives a code word if and only if both have the same
    syndrome, so the patterns are sorted by syndrome, then by ascending Hamming weight.
    """

    def __init__(self, max_distance: int):
        self.max_distance = max_distance
        self.reach = 2 * RADIUS + max_distance
        patterns = np.zeros(1, np.int32)
        for bit in range(LENGTH):
            extendable = patterns[np.bitwise_count(patterns) < self.reach]
            patterns = np.concatenate([patterns, extendable | 1 << bit])
        sort_keys = _compute_syndromes(patterns) * (self.reach + 1) + np.bitwise_count(
            patterns
        )
        counts = np.bincount(sort_keys, minlength=self.reach + 1 << CHECK_BITS)
        self.patterns = patterns[np.argsort(sort_keys, kind="stable")]
        self.up_to_weight = counts.reshape(-1, self.reach + 1).cumsum(axis=1)
        self.firsts = lengths_to_offsets(self.up_to_weight[:, -1])

    def _halves(self, fingerprints: np.ndarray) -> list[np.ndarray]:
        return [
            _compute_syndromes(fingerprints >> shift & (1 << LENGTH) - 1)
            for shift in (0, LENGTH)
        ]

    def _flipped(
        self, fingerprints: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        return (
            (fingerprints & (1 << 2 * LENGTH) - 1)
            ^ low
            ^ (high.astype(np.int64) << LENGTH)
        )

    def home(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest anchors and their fingerprints as parallel arrays."""
        low, high = (
            self.patterns[self.firsts[syndromes]]
            for syndromes in self._halves(fingerprints)
        )
        return self._flipped(fingerprints, low, high), fingerprints

    def around(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all anchors within the search radius and their fingerprints as parallel arrays."""
        low_syndromes, high_syndromes = self._halves(fingerprints)
        max_weight = self.reach - np.bitwise_count(
            self.patterns[self.firsts[high_syndromes]]
        )
        row_idx, pattern_idx = explode_indices(
            self.up_to_weight[low_syndromes, max_weight]
        )
        low = self.patterns[self.firsts[low_syndromes[row_idx]] + pattern_idx]
        max_weight = self.reach - np.bitwise_count(low)
        low_idx, pattern_idx = explode_indices(
            self.up_to_weight[high_syndromes[row_idx], max_weight]
        )
        row_idx = row_idx[low_idx]
        high = self.patterns[self.firsts[high_syndromes[row_idx]] + pattern_idx]
        return (
            self._flipped(fingerprints[row_idx], low[low_idx], high),
            fingerprints[row_idx],
        )

    def visits(
        self, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchors to probe, the home anchors and the fingerprints as parallel arrays.

        An anchor from ``around`` can be a neighbour's home anchor only if ``max_distance`` bit
        flips bring the fingerprint within the covering radius of both code words. For each pair of
        neighbours, only the one with the smaller home anchor probes for the other.
        """
        anchors, probes = self.around(fingerprints)
        home_anchors, _ = self.home(probes)
        min_flips = sum(
            np.maximum(np.bitwise_count((anchors ^ probes) & mask), RADIUS) - RADIUS
            for mask in (LOW_WORD_MASK, HIGH_WORD_MASK)
        )
        should_probe = (min_flips <= self.max_distance) & (anchors >= home_anchors)
        return anchors[should_probe], home_anchors[should_probe], probes[should_probe]


def _bucket_key(wildcard_mask: int) -> Column:
    """Combine the ``anchor`` code words and ``fingerprint`` free bits, wildcarding one segment.

    That segment is set to 1, which is not a code word, so keys with different wildcard segments
    cannot collide.
    """
    anchor = F.col("anchor").bitwiseOR(F.col("fingerprint").bitwiseAND(FREE_BITS_MASK))
    return anchor.bitwiseAND(~wildcard_mask).bitwiseOR(
        LOWEST_BIT_BY_MASK[wildcard_mask]
    )


def find_pairs_by_anchor(
    distinct_df: DataFrame, max_distance: int = 2, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Find pairs ``a < b`` within ``max_distance`` bits among distinct values of ``fingerprint``.

    The result may contain duplicate pairs.
    """
    finder = AnchorFinder(max(max_distance - 1, 0))

    def map_to_anchors(anchor_fn, *columns: str) -> DataFrame:
        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), FINGERPRINTS_PER_BATCH):
                    fingerprints = (
                        batch[0].slice(start, FINGERPRINTS_PER_BATCH).to_numpy()
                    )
                    yield pa.record_batch(list(anchor_fn(fingerprints)), list(columns))

        schema = ", ".join(f"{name} long" for name in columns)
        return distinct_df.select("fingerprint").mapInArrow(map_partition, schema)

    home_anchors = materialize(map_to_anchors(finder.home, "anchor", "fingerprint"))
    index_df = reduce(
        DataFrame.union,
        [
            home_anchors.select(_bucket_key(mask).alias("bucket"), "fingerprint")
            for mask in LOWEST_BIT_BY_MASK
        ],
    )
    # Pairs agree above the wildcard segment, so a probed anchor differs from home only below it.
    anchor_diff = F.col("anchor").bitwiseXOR(F.col("home"))
    buckets = [
        F.when(anchor_diff < lowest_bit, _bucket_key(mask))
        for mask, lowest_bit in LOWEST_BIT_BY_MASK.items()
    ]
    probe_anchors = map_to_anchors(finder.visits, "anchor", "home", "fingerprint")
    probe_df = probe_anchors.select(
        F.explode(F.array(*buckets)).alias("bucket"), "fingerprint"
    ).dropna()
    return close_pairs(index_df, probe_df, max_distance, bucket_limit, mutual=False)


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return every row's fingerprint, and each fingerprint's ``first`` row and ``component``."""
    configure_arrow_batch_size(docs.sparkSession)
    fingerprint = simhash(sanitize_text(), shingle_words, damp_repeats=False).alias(
        "fingerprint"
    )
    fingerprinted = materialize(docs.select(doc_id(), *row_key(), fingerprint))
    sort_key = F.struct(F.isnull("doc_id").alias("is_nameless"), *ROW_KEY, "doc_id")
    distinct_df = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(find_pairs_by_anchor(distinct_df, max_distance))
    clusters = distinct_df.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return fingerprinted, clusters.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Null texts and texts without words have fingerprint 0
    and are linked like any other. Duplicate rows are preserved. ``component_id`` is null only if
    every id in the component is null.
    """
    fingerprinted, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    clusters = materialize(clusters.select("fingerprint", "component", "first.doc_id"))
    component_ids = clusters.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    component_lookup = salted_join(
        clusters.drop("doc_id"), component_ids, ["component"]
    ).drop("component")
    return salted_join(
        fingerprinted.select("doc_id", "fingerprint"), component_lookup, ["fingerprint"]
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, nulls last. Duplicate rows are reduced to a single copy.
    """
    fingerprinted, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    representatives = (
        clusters.groupBy("component")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )
    keyed_df = docs.select(*row_key(), F.struct("*").alias("row"))
    if has_duplicate_or_null_ids(fingerprinted):
        # Deduplicate before the join so that Spark keeps one copy per task before shuffling.
        dedup_window = Window.partitionBy(*ROW_KEY).orderBy(
            F.hash(F.col("row").cast("string"))
        )
        keyed_df = keyed_df.withColumn(
            "turn", F.row_number().over(dedup_window)
        ).filter("turn = 1")
    return keyed_df.join(representatives, ROW_KEY, "semi").select("row.*")
