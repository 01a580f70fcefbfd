"""Tests for SimHash fingerprints, permuted tables and anchor search against brute force."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.texts import documents, in_order, make_edge_case_rows, prose
from tests.support import get_physical_plan, settings
from wardpulse.llm.corpus import read_corpus_table
from wardpulse.llm.fingerprints import (
    fingerprint_documents,
    find_near_fingerprint_pairs,
    build_permutation_masks,
    with_neighbour_count,
)
from wardpulse.llm.near_duplicates import (
    GENERATOR,
    AnchorFinder,
    find_pairs_by_anchor,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from wardpulse.llm.queries import near_duplicates
from wardpulse.session import ROWS_PER_TASK


def to_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def compute_reference_simhash(text, shingle_size, weight_fn=lambda count: count):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
    counts = Counter(
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    )
    bits = (
        np.array(list(counts), np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    )
    votes = np.array([weight_fn(count) for count in counts.values()]) @ (2.0 * bits - 1)
    return to_int64(sum(1 << bit for bit in range(64) if votes[bit] > 0))


def find_pairs_brute_force(fingerprints, radius):
    pairs = combinations(sorted(set(fingerprints)), 2)
    return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius}


def compute_reference_groups(rows):
    fingerprints = [compute_reference_simhash(text, 3) for _, text in rows]
    components = {fp: {fp} for fp in fingerprints}
    for a, b in find_pairs_brute_force(fingerprints, 2):
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    docs_with_id = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    for (doc_id, _), fp in zip(rows, fingerprints):
        yield doc_id, fp, min(
            (
                other_id
                for other_id, other_fp in docs_with_id
                if other_fp in components[fp]
            ),
            default=None,
        )


def make_clustered_fingerprints(seed):
    """Generate fingerprints a few bit flips from random centres, with one oversized cluster."""
    rng = random.Random(seed)
    fingerprints = {0, -1, -(2**63)}
    for cluster_size, num_variable_bits in [(600, 14), *[(12, 64)] * 40]:
        centre = rng.getrandbits(64)
        variable_bits = rng.sample(range(64), num_variable_bits)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(
                variable_bits, rng.randint(0, 4 if cluster_size > 12 else 2)
            )
            fingerprints.add(to_int64(centre ^ sum(1 << bit for bit in flipped_bits)))
    return sorted(fingerprints)


def make_fingerprint_df(spark, fingerprints):
    return spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")


def make_near_duplicates():
    return [(n, f"{prose(n % 3, 900)} {prose(n, n % 7)}") for n in range(60)]


def test_weighted_fingerprints_match_reference_on_edge_cases(spark):
    def log_weight(count):
        return round(1024 * (1 + math.log(count)))

    expected = [
        (doc_id, compute_reference_simhash(text, 2, log_weight))
        for doc_id, text in make_edge_case_rows()
    ]
    actual = fingerprint_documents(documents(spark, make_edge_case_rows())).collect()
    assert in_order(actual) == in_order(expected)


@pytest.mark.parametrize("radius, size", [(0, 10), (3, 10), (3, 10**8), (2, 10**11)])
def test_at_least_one_mask_excludes_all_bit_flips_within_radius(radius, size):
    masks = build_permutation_masks(radius, size)
    rng = random.Random(1)
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(mask & flip_mask == 0 for mask in masks)
    assert size / 2 ** min((mask % 2**64).bit_count() for mask in masks) <= 64


@pytest.mark.parametrize("radius, bucket_limit", [(1, 512), (3, 100), (5, 512)])
def test_permuted_tables_find_every_pair_once(spark, radius, bucket_limit):
    df = make_fingerprint_df(spark, make_clustered_fingerprints(1) * 2 + [None])
    actual = (
        find_near_fingerprint_pairs(df, radius, bucket_limit).select("a", "b").collect()
    )
    assert sorted(map(tuple, actual)) == sorted(
        find_pairs_brute_force(make_clustered_fingerprints(1), radius)
    )


def test_neighbour_count_includes_exact_duplicates(spark):
    df = make_fingerprint_df(spark, [0, 0, 0b111, 0b11111, -1, None]).selectExpr(
        "*", "'x' AS n_near"
    )
    expected = [(0, 2), (0, 2), (0b111, 3), (0b11111, 1), (-1, 0), (None, 0)]
    assert in_order(with_neighbour_count(df).collect()) == in_order(expected)


def test_anchor_finder_matches_exhaustive_search():
    codewords = np.zeros(1, np.int64)
    for shift in range(12):
        codewords = np.concatenate([codewords, codewords ^ GENERATOR << shift])
    finder = AnchorFinder(2)
    all_anchors = (codewords[:, None] << 23 | codewords).ravel()
    for fingerprint in make_clustered_fingerprints(2)[::150] + [0]:
        distances = np.bitwise_count(all_anchors ^ fingerprint % 2**46)
        batch = np.array([fingerprint])
        assert sorted(finder.around(batch)[0]) == sorted(all_anchors[distances <= 8])
        assert (
            finder.home(batch)[0] == all_anchors[distances.argmin()]
            and distances.min() <= 6
        )


@pytest.mark.parametrize("max_distance, bucket_limit", [(2, 512), (2, 30), (3, 512)])
def test_anchor_pairs_match_brute_force(spark, max_distance, bucket_limit):
    actual = find_pairs_by_anchor(
        make_fingerprint_df(spark, make_clustered_fingerprints(3)),
        max_distance,
        bucket_limit,
    ).collect()
    assert set(map(tuple, actual)) == find_pairs_brute_force(
        make_clustered_fingerprints(3), max_distance
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2])
def test_anchor_pairs_are_found_for_all_flipped_bit_positions(spark, max_distance):
    rng = random.Random(4)
    fingerprints = {0, 1, -1, -2, -(2**63), 2**63 - 1}
    for flipped_bits in [*combinations(range(64), 1), *combinations(range(64), 2)]:
        fp = rng.getrandbits(64)
        fingerprints |= {
            to_int64(fp),
            to_int64(fp ^ sum(1 << bit for bit in flipped_bits)),
        }
    actual = find_pairs_by_anchor(
        make_fingerprint_df(spark, fingerprints), max_distance
    ).collect()
    assert set(map(tuple, actual)) == find_pairs_brute_force(fingerprints, max_distance)


def test_random_fingerprints_have_bounded_fanout_and_few_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        "wardpulse.llm.near_duplicates.close_pairs", lambda *args, **_: args
    )
    rng, num_rows = random.Random(5), 20_000
    df = make_fingerprint_df(
        spark, [to_int64(rng.getrandbits(64)) for _ in range(num_rows)]
    )
    build_df, probe_df, *_ = find_pairs_by_anchor(df)
    assert build_df.count() + probe_df.count() < 13 * num_rows
    collisions_df = (
        build_df.toDF("bucket", "host")
        .join(probe_df, "bucket")
        .filter("host != fingerprint")
    )
    assert collisions_df.count() < 8 * num_rows**2 / 2**24


@pytest.mark.parametrize(
    "task_rows, join", [(1000, "ShuffledHashJoin"), (20, "SortMergeJoin")]
)
def test_uses_hash_join_only_when_build_side_fits_task_limit(spark, task_rows, join):
    with settings(spark, {ROWS_PER_TASK: str(task_rows)}):
        assert join in get_physical_plan(
            find_pairs_by_anchor(
                make_fingerprint_df(spark, make_clustered_fingerprints(3))
            )
        )


def test_grouping_handles_empty_texts_and_null_ids(spark):
    rows = [
        (None, None),
        (7, ""),
        (7, ""),
        (5, " "),
        (None, "no id"),
        (5, "one id twice"),
    ]
    actual = find_near_duplicate_groups(documents(spark, rows)).collect()
    assert in_order(actual) == in_order(compute_reference_groups(rows))


def test_groups_match_reference_on_near_duplicates_and_edge_cases(spark, either_scale):
    rows = (
        make_near_duplicates()
        + make_edge_case_rows()
        + [(doc_id, "the same") for doc_id in range(100, 150)]
    )
    actual = find_near_duplicate_groups(documents(spark, rows)).collect()
    assert in_order(actual) == in_order(compute_reference_groups(rows))
    assert (
        len({row.component_id for row in actual})
        < len({row.fingerprint for row in actual}) - 3
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    rows = make_near_duplicates() + make_edge_case_rows()
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    expected = {
        row
        for row, group in zip(rows, compute_reference_groups(rows))
        if group[0] == group[2]
    }
    assert deduplicated_df.columns == docs.columns
    assert in_order(deduplicated_df.select("doc_id", "text").collect()) == in_order(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert with_neighbour_count(fingerprint_documents(docs)).collect() == []
    assert find_near_duplicate_groups(docs).collect() == []


def test_groups_match_reference_on_sample_data(spark, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fp % 2**64:016x}", component_id)
        for doc_id, fp, component_id in compute_reference_groups(rows)
    ]
    assert in_order(near_duplicates(spark, sample_dir).collect()) == in_order(expected)
