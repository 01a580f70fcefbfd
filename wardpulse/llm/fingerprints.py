"""SimHash fingerprints (Charikar, 2002), searched in permuted block tables (Manku et al., 2007)."""

import math
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.llm.arrays import (
    changes,
    mix64,
    lengths_to_offsets,
    make_text_udf,
    explode_indices,
)
from wardpulse.llm.corpus import doc_id, configure_arrow_batch_size, sanitize_text
from wardpulse.llm.hamming import BUCKET_LIMIT, close_pairs, distance
from wardpulse.llm.words import WordSpans, tokenize_whitespace
from wardpulse.operators.joins import salted_join
from wardpulse.session import materialize

FINGERPRINT_BITS = 64
SEED = 42
BIT_SIGNS = 2.0 * (np.arange(256)[:, None] >> np.arange(8) & 1) - 1


def _hash_shingles(
    words: WordSpans, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and XXH64 hash of each shingle, joining words with single spaces."""
    lengths = words.stops - words.starts + 1
    offsets = lengths_to_offsets(lengths)
    source_indices = np.repeat(words.starts - offsets[:-1], lengths) + np.arange(
        offsets[-1]
    )
    normalized = words.data.take(source_indices, mode="clip")
    normalized[offsets[1:] - 1] = ord(" ")
    buffer = normalized.tobytes()
    digest = xxhash.xxh64_intdigest

    widths = np.minimum(words.counts, shingle_size)
    text_indices, positions = explode_indices(words.counts - widths + (widths > 0))
    first_words = words.offsets[text_indices] + positions
    spans = zip(
        offsets[first_words].tolist(),
        (offsets[first_words + widths[text_indices]] - 1).tolist(),
    )
    return text_indices, np.array(
        [digest(buffer[start:stop], SEED) for start, stop in spans], np.uint64
    )


def _compute_sublinear_tf(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight each text's distinct terms by 1 + ln(count), in 1/1024 fixed point for exact sums."""
    keys = hashes ^ mix64(text_indices.astype(np.uint64))
    order = np.argsort(keys)
    group_starts = np.flatnonzero(changes(keys[order]))
    counts = np.diff(group_starts, append=len(keys))
    return (
        text_indices[order[group_starts]],
        hashes[order[group_starts]],
        np.round(1024 * (1 + np.log(counts))),
    )


def simhash(text: Column, shingle_size: int = 2, damp_repeats: bool = True) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a long.

    Terms are shingles of ``shingle_size`` words, or all words if there are fewer. Each term adds
    its weight to the bits set in its hash and subtracts it from the others. The weight is
    1 + ln(count) if ``damp_repeats`` is set, otherwise the raw count. Ties resolve to 0, so null
    texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        text_indices, hashes = _hash_shingles(tokenize_whitespace(texts), shingle_size)
        weights = None
        if damp_repeats:
            text_indices, hashes, weights = _compute_sublinear_tf(text_indices, hashes)
        bin_offsets = text_indices * 256
        bit_scores = [
            np.bincount(bin_offsets + byte, weights, len(texts) * 256).reshape(-1, 256)
            @ BIT_SIGNS
            for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
        ]
        bits = np.packbits(np.hstack(bit_scores) > 0, axis=1, bitorder="little")
        return pa.array(bits.view("<i8").ravel())

    return make_text_udf(compute_fingerprints, "long")(text)


def hamming_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - distance(left, right) / FINGERPRINT_BITS


def fingerprint_documents(docs: DataFrame, shingle_size: int = 2) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including null and duplicate ids."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.select(
        doc_id(), simhash(sanitize_text(), shingle_size).alias("fingerprint")
    )


def build_permutation_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Return the prefix bitmask of each permuted table as a signed long.

    The 64 bits are split into blocks, and ``radius`` differing bits affect at most ``radius`` of
    them. There is one table per combination of remaining blocks. More blocks mean longer keys but
    more tables, so use just enough that about 16 fingerprints collide on a key by chance.
    """
    key_bits = math.log2(max(num_fingerprints / 16, 1))
    num_blocks = max(radius + 1, math.ceil(radius / (1 - key_bits / FINGERPRINT_BITS)))
    boundaries = [
        FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks + 1)
    ]
    block_masks = [(1 << stop) - (1 << start) for start, stop in pairwise(boundaries)]
    unsigned_masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - radius)
    ]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def _count_by_fingerprint(df: DataFrame) -> DataFrame:
    non_null_df = df.filter(F.col("fingerprint").isNotNull())
    return materialize(
        non_null_df.groupBy("fingerprint").agg(F.count("*").alias("copies"))
    )


def _search_permuted_tables(
    distinct_df: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    masks = F.array(
        *(
            F.lit(mask).cast("long")
            for mask in build_permutation_masks(radius, distinct_df.count())
        )
    )
    bucket_key = F.xxhash64("mask", F.col("mask").bitwiseAND(F.col("fingerprint")))
    exploded_df = distinct_df.select(F.explode(masks).alias("mask"), "fingerprint")
    bucketed_df = exploded_df.select(bucket_key.alias("bucket"), "fingerprint")
    return close_pairs(bucketed_df, bucketed_df, radius, bucket_limit).distinct()


def find_near_fingerprint_pairs(
    df: DataFrame, radius: int = 3, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return all ``fingerprint`` pairs ``a < b`` within ``radius`` bits, with their ``distance``.

    Fingerprints are deduplicated first, and nulls are ignored.
    """
    return _search_permuted_tables(
        _count_by_fingerprint(df), radius, bucket_limit
    ).withColumn("distance", distance("a", "b"))


def with_neighbour_count(df: DataFrame, radius: int = 3) -> DataFrame:
    """Add or replace ``n_near``, the count of other rows with a fingerprint within ``radius`` bits.

    Duplicate rows count as each other's neighbours, and a null fingerprint has no neighbours.
    """
    df = materialize(df.drop("n_near"))
    fingerprint_counts = _count_by_fingerprint(df)
    symmetric_pairs = F.stack(F.lit(2), "a", "b", "b", "a").alias("near", "fingerprint")
    edges = _search_permuted_tables(fingerprint_counts, radius, BUCKET_LIMIT).select(
        symmetric_pairs
    )
    neighbours = edges.join(fingerprint_counts, "fingerprint").select(
        F.col("near").alias("fingerprint"), "copies"
    )
    neighbour_counts = (
        neighbours.unionByName(
            fingerprint_counts.withColumn("copies", F.col("copies") - 1)
        )
        .filter(F.col("copies") > 0)
        .groupBy("fingerprint")
        .agg(F.sum("copies").alias("n_near"))
    )
    return salted_join(df, neighbour_counts, ["fingerprint"], "left").fillna(
        {"n_near": 0}
    )
