"""Tests for chunked BPE encoding against tiktoken, and for round-trip decoding."""

import hashlib

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.llm.texts import documents, in_order, make_edge_case_rows
from wardpulse.llm.bpe import (
    PRE_TOKEN_PATTERN,
    Tokenizer,
    byte_pair_merge,
    pre_tokenize,
    read_ranks,
    merge_chunk_pre_tokens,
)
from wardpulse.llm.corpus import read_corpus_table
from wardpulse.llm.queries import token_round_trip


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def encode(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(max_examples=2000, deadline=None)
@given(
    st.text(" \n'srel1!é", min_size=1, max_size=60),
    st.integers(1, 9),
    st.integers(0, 9),
)
def test_merged_chunk_pre_tokens_match_unchunked_text(text, step, overlap):
    pattern = regex.compile(PRE_TOKEN_PATTERN)
    starts = range(0, max(len(text) - overlap, 1), step)
    chunks = [text[start : start + step + overlap] for start in starts]
    lengths = [
        np.array([len(token) for token in pattern.findall(chunk)]) for chunk in chunks
    ]
    assert merge_chunk_pre_tokens(chunks, lengths, step, pattern) == pattern.findall(
        text
    )


@settings(deadline=None)
@given(word=st.text("aaeinsté漢", min_size=1, max_size=200))
def test_byte_pair_merge_matches_tiktoken(ranks, encode, word):
    assert byte_pair_merge(word.encode(), ranks) == encode(word)


@pytest.mark.parametrize("chunk_chars, overlap", [(32768, 256), (100, 12), (37, 0)])
def test_edge_case_rows_round_trip_for_any_chunk_size(
    spark, encode, chunk_chars, overlap
):
    rows = make_edge_case_rows(8000) + [
        (1, " " * 700 + "x"),
        (2, "<|endoftext|> 12345'll" * 30),
    ]
    tokenizer = Tokenizer(spark)
    encoded_df = tokenizer.encode(documents(spark, rows), chunk_chars, overlap)
    actual = encoded_df.withColumn("decoded", tokenizer.decode("token_ids")).collect()
    expected = [(doc_id, encode(text), (text or "").encode()) for doc_id, text in rows]
    assert in_order(actual) == in_order(expected)


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(kind):
    text = "".join(chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000)
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "own", pat_str=kind, mergeable_ranks=byte_ranks, special_tokens={}
    )
    expected = set(bytes(encoding.encode_ordinary(text)).decode())
    assert not expected.symmetric_difference(pre_tokenize(text, regex.compile(kind)))


def test_recent_unicode_characters_match_tiktoken_with_and_without_chunking(
    spark, encode
):
    line = "it\U000323b0's \u088f'll 1\U00011de0'd " + "\ua7ce" * 40 + "'ve"
    rows = [(1, line), (2, line * 9)]
    encoded_df = Tokenizer(spark).encode(
        documents(spark, rows), chunk_chars=70, overlap=6
    )
    assert dict(encoded_df.collect()) == {doc_id: encode(text) for doc_id, text in rows}


def test_empty_input(spark):
    assert Tokenizer(spark).encode(documents(spark, [])).collect() == []


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(spark, ranks):
    tokenizer = Tokenizer(spark)
    lead_byte_id = ranks[b"\xc3"]
    ids = spark.createDataFrame(
        [([lead_byte_id],), (None,), ([None, lead_byte_id],)], "ids array<int>"
    )
    assert ids.select(tokenizer.decode("ids")).collect() == [
        (b"\xc3",),
        (b"",),
        (b"\xc3",),
    ]
    with pytest.raises(PythonException):
        spark.sql("SELECT array(999999) AS ids").select(
            tokenizer.decode("ids")
        ).collect()


def test_sample_checksums(spark, sample_dir, encode):
    expected = []
    for row in read_corpus_table(spark, sample_dir, "documents").collect():
        ids = np.array(encode(row.text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, row.text.encode())
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert in_order(token_round_trip(spark, sample_dir).collect()) == in_order(expected)
