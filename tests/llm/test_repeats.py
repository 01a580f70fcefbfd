"""Tests for substring deduplication by suffix radix sort against brute-force window counting."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import documents, in_order, make_edge_case_rows, prose
from wardpulse.llm.corpus import read_corpus_table
from wardpulse.llm.queries import repeated_passages
from wardpulse.llm.repeats import find_duplicate_windows, find_repeats, remove_repeats


def find_repeats_brute_force(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    hashes_by_doc = [
        [hash(t[start : start + window]) for start in range(len(t) - window + 1)]
        for t in texts
    ]
    counts = Counter(window_hash for hashes in hashes_by_doc for window_hash in hashes)
    for (doc_id, _), text, hashes in zip(rows, texts, hashes_by_doc):
        removal_mask = bytearray(len(text))
        for start in (
            start for start, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ):
            removal_mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, window, **kwargs):
    result_rows = find_repeats(documents(spark, rows), window, **kwargs).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in result_rows
    ]
    assert in_order(actual) == in_order(find_repeats_brute_force(rows, window))


@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=13, max_size=200),
    st.integers(1, 13),
)
def test_duplicate_windows_are_returned_in_sorted_order(values, window):
    data = np.array(values, np.uint8)
    starts = np.arange(len(values) - window + 1)
    windows = [bytes(values[start : start + window]) for start in starts]
    duplicate_indices, group_starts = find_duplicate_windows(
        data, starts, np.zeros(len(starts)), window
    )
    expected = sorted(
        substring for substring in windows if windows.count(substring) > 1
    )
    assert [windows[start] for start in duplicate_indices] == expected
    assert [windows[start] for start in duplicate_indices[group_starts]] == sorted(
        set(expected)
    )


@pytest.mark.parametrize(
    "window, bucket_suffixes", [(1, 500), (14, 10**6), (14, 20), (30, 5)]
)
def test_two_letter_alphabet_matches_brute_force(spark, window, bucket_suffixes):
    rng = random.Random(window)
    rows = [
        (n, "".join(rng.choices("ab", [window // 10 + 1, 1], k=n))) for n in range(150)
    ]
    assert_matches_brute_force(spark, rows, window, bucket_suffixes=bucket_suffixes)


@pytest.mark.parametrize("bucket_suffixes", [10**6, 300])
def test_shared_passages_periodic_texts_and_edge_case_rows(spark, bucket_suffixes):
    passage = prose("passage", 70)
    line = "".join(random.Random(0).choices("abcdefgh", k=200))
    rows = [(n, f"{prose(n, n)}{passage[n % 9 :]}{prose(-n, 50)}") for n in range(60)]
    rows += [
        (100, f"1{line}2"),
        (101, f"3{line}4"),
        (102, f"5{line[1:]}6"),
        (103, line[:199]),
    ]
    rows += [(104, line[:120]), (105, line[120:])]
    rows += [(106, "z" * 200), (107, "y" * 201), (108, "ab é" * 900)]
    assert_matches_brute_force(
        spark, rows + make_edge_case_rows(), 200, bucket_suffixes=bucket_suffixes
    )


def test_removal_preserves_character_boundaries_and_other_columns(spark):
    passage = prose("passage", 70)
    rows = [(1, f"a é{passage}é b"), (2, f"c ©{passage}è d"), (3, f"{passage}\n")]
    docs = documents(spark, [*rows, (4, None), (5, "")])
    deduped_df = remove_repeats(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [
        (1, "a  b", "extra"),
        (2, "c  d", "extra"),
        (4, None, "extra"),
        (5, "", "extra"),
    ]
    assert in_order(deduped_df.select("doc_id", "text", "key").collect()) == expected


def test_removal_preserves_bytes_of_text_without_repeats(spark):
    # Synthetic text that is deliberately invalid UTF-8.
    invalid_utf8 = b"caf\xe9 \xff"
    docs = spark.createDataFrame(
        [(1, invalid_utf8), (2, b" \n")], "doc_id long, text binary"
    )
    deduped_df = remove_repeats(docs.withColumn("text", docs.text.cast("string")))
    assert (
        in_order(deduped_df.select("doc_id", deduped_df.text.cast("binary")).collect())
        == docs.collect()
    )


def test_empty_input(spark):
    assert find_repeats(documents(spark, [])).collect() == []
    assert remove_repeats(documents(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in find_repeats_brute_force(rows, 200)
    ]
    assert in_order(repeated_passages(spark, sample_dir).collect()) == in_order(
        expected
    )
