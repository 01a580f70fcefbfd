"""Skew tests: a heavily duplicated row is spread across tasks, and every copy gets its result."""

from collections import Counter

import pytest

from tests.llm.test_repeats import assert_matches_brute_force
from tests.llm.texts import documents, prose
from wardpulse.llm.bpe import Tokenizer
from wardpulse.llm.copies import has_duplicate_or_null_ids
from wardpulse.llm.language_model import assign_blocks
from wardpulse.llm.near_duplicates import drop_near_duplicates

DUPLICATED_ROW = (1000, prose("crowd", 60))
ROWS = (
    [(n, prose(n, 60)) for n in range(100)]
    + [(1001, f"x{DUPLICATED_ROW[1][:250]}x")]
    + [DUPLICATED_ROW] * 700
)


@pytest.mark.parametrize(
    "ids, repeat",
    [([], False), ([1, 2, None], False), ([1, 2, 1], True), ([None, None], True)],
)
def test_detects_duplicate_ids_including_repeated_nulls(spark, ids, repeat):
    assert (
        has_duplicate_or_null_ids(
            documents(spark, [(doc_id, "text") for doc_id in ids])
        )
        == repeat
    )


def test_duplicate_rows_are_spread_across_blocks(spark):
    docs = documents(spark, ROWS).select("doc_id", "text")
    assigned_rows = assign_blocks(docs, blocks=40, block_bytes=8000).collect()
    assert Counter((row.doc_id, row.text) for row in assigned_rows) == Counter(ROWS)
    assert (
        max(Counter(row.block for row in assigned_rows).values()) < 3 * len(ROWS) / 40
    )


def test_chunked_encoding_preserves_duplicate_rows(spark):
    result_df = Tokenizer(spark).round_trip(
        documents(spark, ROWS), chunk_chars=100, overlap=12
    )
    assert Counter(
        (row.doc_id, row.decoded.decode()) for row in result_df.collect()
    ) == Counter(ROWS)


def test_repeats_are_removed_from_every_duplicate_row(spark, either_scale):
    assert_matches_brute_force(spark, ROWS, 200)


def test_near_dedup_prunes_duplicate_rows_before_shuffle(spark, capsys):
    deduped_df = drop_near_duplicates(documents(spark, ROWS))
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(dict(ROWS))
    deduped_df.explain()
    assert "row_number(), 1, Partial" in capsys.readouterr().out
