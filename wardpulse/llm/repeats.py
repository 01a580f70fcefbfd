"""Exact substring deduplication using a depth-limited radix sort of all suffixes.

Suffixes are sorted by their first ``window`` bytes only, most significant digit first, and
singleton groups are pruned immediately. The remaining groups are exactly the repeated windows.

The leading digit partitions the sort across the cluster. It is the hash of the window's minimizer,
a k-mer chosen by content alone. Equal windows therefore share it, as do long runs of adjacent
suffixes, which are shuffled as a single row. Most runs have a unique digit, so their bytes are
never sent to a sort bucket. The rest are sorted further by their bytes, five per pass.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardpulse.llm.arrays import (
    LOW_BYTE_MASKS,
    get_bytes_and_offsets,
    changes,
    sliding_uint64,
    hash_spans,
    build_list_array,
    lengths_to_offsets,
    iter_batch_slices,
    build_struct_array,
    explode_indices,
)
from wardpulse.llm.copies import (
    collapse_duplicates,
    expand_duplicates,
    has_duplicate_or_null_ids,
)
from wardpulse.llm.corpus import (
    ROW_KEY,
    doc_id,
    compact_partitions,
    row_key,
    configure_arrow_batch_size,
)
from wardpulse.operators.joins import Lookup, salted_join
from wardpulse.session import materialize

SUFFIXES_PER_BUCKET = 1 << 18
DIGIT_BYTES = 5
MAX_RUN_LENGTH = 1024
CACHE_BYTES = 1 << 16
RUNS_SCHEMA = (
    "key long, check int, digit long, start int, suffixes int, may_repeat boolean"
)
SNIPPETS_SCHEMA = (
    "key long, check int, bucket long, start int, is_split boolean, snippet binary"
)
MATCHES_SCHEMA = "key long, check int, start int, stop int, digest binary"


def _find_minimizers(data: np.ndarray, num_kmers: int, kmer_size: int) -> np.ndarray:
    """For each position, locate the k-mer with the lowest prefix hash in the next ``num_kmers``."""
    hashes = (
        sliding_uint64(data)[:-1] & LOW_BYTE_MASKS[min(kmer_size, 8)]
    ) * 0x9E3779B97F4A7C15
    minima = hashes >> 32 << 32 | np.arange(len(data), dtype=np.uint64)
    width = 1
    while width < num_kmers:
        step = min(width, num_kmers - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima.astype(np.uint32)


def _iter_leading_digit_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive suffixes that share a leading digit.

    Windows sharing one minimizer occurrence contain it at different offsets, so they are distinct.
    Only a run with several occurrences, as in periodic text, is flagged ``may_repeat``.
    """
    kmer_size = max(window // 3, 1)
    for batch in batches:
        run_batches = []
        for rows in (
            batch[part] for part in iter_batch_slices(batch["text"], CACHE_BYTES)
        ):
            data, offsets = get_bytes_and_offsets(rows["text"])
            minimizers = _find_minimizers(data, window - kmer_size + 1, kmer_size)
            is_first = changes(minimizers)
            is_first[offsets[offsets < len(minimizers)]] = True
            starts = np.flatnonzero(is_first)
            row_idx = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + window <= offsets[row_idx + 1]
            starts = starts[in_bounds]
            row_idx = row_idx[in_bounds]
            digits = hash_spans(
                data, minimizers[starts], np.full(len(starts), kmer_size)
            )
            positions = starts - offsets[row_idx]
            is_run_start = (
                changes(digits)
                | changes(row_idx)
                | changes(positions // MAX_RUN_LENGTH)
            )
            run_starts = np.flatnonzero(is_run_start)
            starts = starts[run_starts]
            row_idx = row_idx[run_starts]
            max_suffixes = offsets[row_idx + 1] - window + 1 - starts
            columns = {
                "digit": digits[run_starts].view(np.int64),
                "start": positions[run_starts].astype(np.int32),
                "suffixes": np.minimum(
                    np.diff(starts, append=len(data)), max_suffixes
                ).astype(np.int32),
                "may_repeat": np.diff(run_starts, append=len(digits)) > 1,
            }
            run_batches.append(pa.record_batch(_keys(rows, row_idx) | columns))
        yield pa.concat_batches(run_batches)


def _keys(rows: pa.RecordBatch, row_idx: np.ndarray) -> dict[str, pa.Array]:
    return {name: rows[name].take(row_idx) for name in ROW_KEY}


def _find_candidate_runs(df: DataFrame, window: int, bucket_suffixes: int) -> DataFrame:
    """Return each text's ``runs`` that have a shared digit, with their assigned sort buckets."""
    runs = df.select(*ROW_KEY, "text").mapInArrow(
        partial(_iter_leading_digit_runs, window=window), RUNS_SCHEMA
    )
    is_shared = (F.count("*") > 1) | F.bool_or("may_repeat")
    num_buckets = F.ceil(F.sum("suffixes") / bucket_suffixes)
    digit_stats = runs.groupBy("digit").agg(
        is_shared.alias("is_shared"), num_buckets.alias("buckets")
    )
    shared_digits = materialize(digit_stats.filter("is_shared").drop("is_shared"))
    salted_digits = shared_digits.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("buckets") - 1))
    )
    skewed_digits = Lookup(
        compact_partitions(shared_digits.filter(F.col("buckets") > 1)), ["digit"]
    )
    salt = F.pmod(F.xxhash64(*ROW_KEY, "start"), F.coalesce("buckets", F.lit(1)))
    bucket = F.xxhash64("digit", "part").alias("bucket")
    return (
        skewed_digits.join(runs, "left")
        .withColumn("part", salt)
        .select(
            *ROW_KEY,
            bucket,
            "start",
            "suffixes",
            F.isnotnull("buckets").alias("is_split"),
        )
        .join(salted_digits.select(bucket), "bucket", "semi")
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(
            F.collect_set(F.struct("bucket", "start", "suffixes", "is_split")).alias(
                "runs"
            )
        )
    )


def _extract_snippets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes covered by each run's windows."""
    for rows in (
        batch[part] for batch in batches for part in iter_batch_slices(batch["text"])
    ):
        data, offsets = get_bytes_and_offsets(rows["text"])
        runs, buffer = rows["runs"].flatten(), data.tobytes()
        row_idx, _ = explode_indices(rows["runs"].value_lengths().to_numpy())
        starts = offsets[row_idx] + runs.field("start").to_numpy()
        spans = zip(
            starts.tolist(), (starts + runs.field("suffixes") + window - 1).tolist()
        )
        columns = {name: runs.field(name) for name in ("bucket", "start", "is_split")}
        snippets = pa.array([buffer[start:stop] for start, stop in spans], pa.binary())
        yield pa.record_batch(_keys(rows, row_idx) | columns | {"snippet": snippets})


def find_duplicate_windows(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix-sort the suffixes at ``starts``, already ordered by ``groups``, to depth ``window``.

    Returns the indices of the suffixes that have a duplicate, in sort order, and a mask marking the
    first suffix of each duplicate group.
    """
    packed = sliding_uint64(data, ">")
    candidates = np.arange(len(starts))
    is_group_start = changes(groups)
    for depth in range(0, window, DIGIT_BYTES):
        digits = packed[starts[candidates] + depth] >> 8 * (
            8 - min(DIGIT_BYTES, window - depth)
        )
        sort_keys = (
            np.cumsum(is_group_start, dtype=np.uint64) << 8 * DIGIT_BYTES | digits
        )
        order = np.argsort(sort_keys, kind="stable" if depth else "quicksort")
        is_group_start = changes(sort_keys[order])
        has_duplicate = ~(is_group_start & np.roll(is_group_start, -1))
        candidates = candidates[order[has_duplicate]]
        is_group_start = is_group_start[has_duplicate]
    return candidates, is_group_start


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by bucket so that no bucket is split across batches."""
    pending = []
    for rows in (
        batch[part] for batch in batches for part in iter_batch_slices(batch["snippet"])
    ):
        if last_bucket_start := int(
            np.flatnonzero(changes(rows["bucket"].to_numpy()))[-1]
        ):
            yield pa.concat_batches([*pending, rows[:last_bucket_start]])
            pending = []
        pending.append(rows[last_bucket_start:])
    if pending:
        yield pa.concat_batches(pending)


def _build_match_batch(
    rows: pa.RecordBatch, row_idx, positions, lengths, digests=None
) -> pa.RecordBatch:
    starts = rows["start"].to_numpy()[row_idx] + positions
    spans = {
        "start": starts.astype(np.int32),
        "stop": (starts + lengths).astype(np.int32),
    }
    digests = (
        pa.array(digests, pa.binary())
        if digests
        else pa.nulls(len(row_idx), pa.binary())
    )
    return pa.record_batch(_keys(rows, row_idx) | spans | {"digest": digests})


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans, plus one window and its ``digest`` per group for salted digits."""
    for rows in _rebatch_by_bucket(batches):
        encoded = rows["snippet"].dictionary_encode()
        codes = encoded.indices.to_numpy()
        _, first_rows, snippet_counts = np.unique(
            codes, return_index=True, return_counts=True
        )
        data, offsets = get_bytes_and_offsets(encoded.dictionary)
        duplicate_rows = np.flatnonzero(snippet_counts[codes] > 1)
        yield _build_match_batch(
            rows, duplicate_rows, 0, np.diff(offsets)[codes[duplicate_rows]]
        )

        snippet_idx, positions = explode_indices(np.diff(offsets) - window + 1)
        starts, row_idx = offsets[snippet_idx] + positions, first_rows[snippet_idx]
        repeated, is_group_start = find_duplicate_windows(
            data, starts, rows["bucket"].to_numpy()[row_idx], window
        )
        matches = np.sort(repeated[snippet_counts[snippet_idx[repeated]] == 1])
        run_starts = np.flatnonzero(
            changes(matches - np.arange(len(matches))) | changes(row_idx[matches])
        )
        lengths = np.diff(run_starts, append=len(matches)) + window - 1
        yield _build_match_batch(
            rows, row_idx[matches[run_starts]], positions[matches[run_starts]], lengths
        )

        needs_digest = rows["is_split"].to_numpy(zero_copy_only=False)[row_idx]
        needs_digest[repeated[~is_group_start]] = False
        buffer = data.tobytes()
        windows = (
            buffer[start : start + window] for start in starts[needs_digest].tolist()
        )
        digests = [
            hashlib.blake2b(content, digest_size=16).digest() for content in windows
        ]
        yield _build_match_batch(
            rows, row_idx[needs_digest], positions[needs_digest], window, digests
        )


def _find_repeated_spans(df: DataFrame, window: int, bucket_suffixes: int) -> DataFrame:
    """Return the possibly overlapping ``repeats`` of each text, omitting texts that have none."""
    matches = (
        df.join(_find_candidate_runs(df, window, bucket_suffixes), ROW_KEY)
        .mapInArrow(partial(_extract_snippets, window=window), SNIPPETS_SCHEMA)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_sort_buckets, window=window), MATCHES_SCHEMA)
    )
    # Each bucket emits a digest at most once. Confirmed spans pass through, partitioned by text.
    digest_window = Window.partitionBy(
        F.when(F.isnull("digest"), F.col("key")), "digest"
    )
    return (
        matches.withColumn("peers", F.count("*").over(digest_window))
        .filter(F.isnull("digest") | (F.col("peers") > 1))
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct("start", "stop")).alias("repeats"))
    )


def _with_repeated_spans(
    docs: DataFrame, passthrough: Column, window: int, bucket_suffixes: int
) -> DataFrame:
    """Return binary ``text``, ``passthrough`` as ``rest``, and the unmerged ``repeats`` or null."""
    if window < 1:
        raise ValueError("A window has one byte at least.")
    configure_arrow_batch_size(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    keyed_docs = docs.select(*row_key(), text.alias("text"), passthrough.alias("rest"))
    if not has_duplicate_or_null_ids(docs):
        return keyed_docs.join(
            _find_repeated_spans(keyed_docs, window, bucket_suffixes), ROW_KEY, "left"
        )
    # Two copies of a row are enough to find all its repeats; the spans are joined to every copy.
    texts = collapse_duplicates(keyed_docs.drop("rest")).withColumn(
        "copies", F.least("copies", F.lit(2))
    )
    return salted_join(
        keyed_docs,
        _find_repeated_spans(expand_duplicates(texts), window, bucket_suffixes),
        ROW_KEY,
        "left",
    )


def _split_on_repeats(
    texts: pa.Array, repeats: pa.Array
) -> tuple[pa.ListArray, list[list[bytes]]]:
    """Return each text's merged repeated spans and the segments that remain around them."""
    data, offsets = get_bytes_and_offsets(texts)
    text_idx, _ = explode_indices(repeats.value_lengths().fill_null(0).to_numpy())
    starts, stops = (
        np.sort(offsets[text_idx] + bound) for bound in repeats.flatten().flatten()
    )
    is_span_start = changes(text_idx) | (starts > np.roll(stops, 1))
    text_idx, starts, stops = (
        text_idx[is_span_start],
        starts[is_span_start],
        stops[np.roll(is_span_start, -1)],
    )
    boundaries = np.sort(
        np.concatenate([offsets[:-1], starts, stops, offsets[1:]])
    ).tolist()
    buffer = data.tobytes()
    segments = [
        buffer[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    ]
    segment_offsets = lengths_to_offsets(
        np.bincount(text_idx, minlength=len(texts)) + 1
    ).tolist()
    spans = build_struct_array(
        start=starts - offsets[text_idx], stop=stops - offsets[text_idx]
    )
    return build_list_array(spans, text_idx, len(texts)), [
        segments[a:b] for a, b in zip(segment_offsets, segment_offsets[1:])
    ]


def find_repeats(
    docs: DataFrame, window: int = 200, bucket_suffixes: int = SUFFIXES_PER_BUCKET
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for every row.

    A byte is removed if it is part of a ``window``-byte substring that also occurs at another
    position in any document. All occurrences are removed, so no tie-breaking is needed. Spans are
    maximal and use UTF-8 byte offsets. Null text is treated as empty, rows are distinguished
    regardless of their ids, and duplicate rows count as repeats of each other.

    A digit with more than ``bucket_suffixes`` suffixes is salted across several buckets, whose
    groups are then matched by a 128-bit BLAKE2 digest of their window.
    """

    def remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        spans, segments_by_text = _split_on_repeats(texts, repeats)
        return build_struct_array(
            spans=spans, kept=pa.array(map(b"".join, segments_by_text), pa.binary())
        )

    return_type = "struct<spans: array<struct<start: long, stop: long>>, kept: binary>"
    return (
        _with_repeated_spans(docs, doc_id(), window, bucket_suffixes)
        .select(
            F.col("rest").alias("doc_id"),
            F.octet_length("text").cast("long").alias("n_bytes"),
            F.arrow_udf(remove_spans, return_type)("text", "repeats").alias("cut"),
        )
        .select("doc_id", "n_bytes", "cut.*")
    )


def remove_repeats(docs: DataFrame, window: int = 200) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, leaving other columns unchanged.

    A character split by a span boundary is removed entirely. A row is dropped if removal leaves
    only whitespace. Rows without repeats are preserved, even if their text is null or empty, and
    their text is not sent to the Python UDF that removes the spans.
    """

    def remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        segments_by_text = _split_on_repeats(texts, repeats)[1]
        cleaned = (
            "".join([segment.decode(errors="ignore") for segment in segments])
            for segments in segments_by_text
        )
        return pa.array(
            [[text] if text.strip() else [] for text in cleaned], pa.list_(pa.string())
        )

    passthrough = F.struct("*").withField("text", F.isnotnull("text"))
    has_repeats = F.isnotnull("repeats")
    deduplicated = F.arrow_udf(remove_spans, "array<string>")(
        F.when(has_repeats, F.col("text")), "repeats"
    )
    original = F.array(F.when(F.col("rest.text"), F.col("text").cast("string")))
    output_text = F.explode(
        F.when(has_repeats, deduplicated).otherwise(original)
    ).alias("left")
    result = _with_repeated_spans(
        docs, passthrough, window, SUFFIXES_PER_BUCKET
    ).select("rest", output_text)
    return result.select(
        F.col("rest").withField("text", F.col("left")).alias("row")
    ).select("row.*")
