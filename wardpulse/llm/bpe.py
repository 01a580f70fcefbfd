"""Byte-level BPE encoding and decoding with a pretrained rank table.

Long texts are split into overlapping chunks that tasks can pre-tokenize independently. A scan that
starts inside a pre-token quickly resynchronizes with a full-text scan, so adjacent chunks are
joined at the first boundary they share. BPE merges are then applied to each pre-token separately.
"""

import base64
import heapq
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    iter_batch_slices,
    make_text_udf,
)
from wardpulse.llm.copies import collapse_duplicates, expand_duplicates, salt_duplicates
from wardpulse.llm.corpus import (
    ROW_KEY,
    doc_id,
    row_key,
    configure_arrow_batch_size,
    sanitize_text,
)

# Pre-tokenization pattern for the 50k rank files.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"
# Letters and digits added after Unicode 16, which tiktoken treats as symbols.
POST_UNICODE_16_RANGES = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    r"\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    r"\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    r"\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    r"\U00016ff2-\U00016ff3\U00016ff4-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    r"\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    r"\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    r"\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    r"\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    r"\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    r"\U0003d000-\U0003fc3f"
)
POST_UNICODE_16_PATTERN = re.compile(rf"[^\x00-\u0557](?<=[{POST_UNICODE_16_RANGES}])")
# A boundary within this many characters of a chunk's end may be a chunking artifact.
LOOKAHEAD = 4
REMEMBERED_PIECES, REMEMBERED_CHARS = 400_000, 32
CHUNK_CHARS, OVERLAP = 32_768, 256
COPIES_PER_SALT = 256

Batches = Iterator[pa.RecordBatch]


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load the token-to-rank mapping, by default from ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb"
    ) as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def byte_pair_merge(pre_token: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the lowest-ranked adjacent pair (leftmost on ties) until none remain; return the ids."""
    if pre_token in ranks:
        return [ranks[pre_token]]
    size, get_rank = len(pre_token), ranks.get
    ends = list(range(1, size + 2))
    starts = list(range(-1, size))
    pairs = [(get_rank(pre_token[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1)]
    heap = sorted([pair for pair in pairs if pair[0] is not None])
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], starts[end] = end, 0, start
        if start and (rank := get_rank(pre_token[starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, starts[start], start, end))
        if end < size and (rank := get_rank(pre_token[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    return [
        ranks[pre_token[start : ends[start]]] for start in range(size) if ends[start]
    ]


class _Encoder(dict):
    """Per-task cache from pre-tokens to packed token ids, cleared when full."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, pre_token: str) -> bytes:
        ids = array("i", byte_pair_merge(pre_token.encode(), self.ranks)).tobytes()
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        if len(pre_token) <= REMEMBERED_CHARS:
            self[pre_token] = ids
        return ids

    def encode(self, texts: Iterable[list[str]]) -> pa.ListArray:
        packed = [b"".join(map(self.__getitem__, pre_tokens)) for pre_tokens in texts]
        offsets = pa.array(
            lengths_to_offsets([len(ids) // 4 for ids in packed]), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )


class _Decoder:
    def __init__(self, ranks: dict[bytes, int]):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.table = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        tokens = self.table.take(ids)
        if tokens.null_count > ids.null_count:
            raise IndexError("Some id is no token.")
        data, offsets = get_bytes_and_offsets(tokens)
        row_offsets = offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        return pa.array(
            [data[start:stop].tobytes() for start, stop in pairwise(row_offsets)],
            pa.binary(),
        )


def _mask_newer_characters(text: str) -> str:
    """Replace post-Unicode 16 letters and digits with U+FFFD so they match as symbols."""
    return text if text.isascii() else POST_UNICODE_16_PATTERN.sub("\ufffd", text)


def pre_tokenize(text: str, splitter) -> list[str]:
    """Split text into pre-tokens, using the Unicode 16 definitions of letters and digits."""
    masked = _mask_newer_characters(text)
    if masked == text:
        return splitter.findall(text)
    return [text[match.start() : match.end()] for match in splitter.finditer(masked)]


def merge_chunk_pre_tokens(
    chunks: list[str], lengths: list[np.ndarray], stride: int, splitter
) -> list[str]:
    """Reconstruct a text's pre-tokens from its chunks and their pre-token ``lengths``.

    Chunks start every ``stride`` characters. If an overlap has no shared boundary, e.g. inside a
    very long word, scanning resumes from the last confirmed boundary until a later chunk aligns.
    """
    text = "".join([chunk[:stride] for chunk in chunks[:-1]] + chunks[-1:])
    masked, confirmed = _mask_newer_characters(text), [0]
    for chunk_idx, chunk in enumerate(chunks):
        start, stop = chunk_idx * stride, chunk_idx * stride + len(chunk)
        boundaries = start + lengths_to_offsets(lengths[chunk_idx])
        boundaries = (
            boundaries
            if stop == len(text)
            else boundaries[boundaries <= stop - LOOKAHEAD]
        )
        while (idx := np.searchsorted(boundaries, confirmed[-1])) < len(boundaries):
            if boundaries[idx] == confirmed[-1]:
                confirmed += boundaries[idx + 1 :].tolist()
                break
            confirmed.append(splitter.match(masked, confirmed[-1]).end())
    return [text[start:stop] for start, stop in pairwise(confirmed)]


class Tokenizer:
    """BPE tokenizer backed by a broadcast rank table whose size is independent of the corpus.

    ``pattern`` must match every character, use no lookbehind, and stay within ``LOOKAHEAD``
    characters of lookahead.
    """

    def __init__(
        self,
        spark: SparkSession,
        rank_file: str | None = None,
        pattern: str = PRE_TOKEN_PATTERN,
    ):
        configure_arrow_batch_size(spark)
        self._ranks = spark.sparkContext.broadcast(read_ranks(rank_file))
        self._splitter = regex.compile(pattern)

    def _split_chunks(self, docs: DataFrame, stride: int, overlap: int) -> DataFrame:
        """Chunk and pre-tokenize texts in parallel; return ``doc_id``, ``chunks`` and ``lengths``."""
        splitter = self._splitter

        def chunk_texts(texts: pa.Array) -> pa.Array:
            chunks = [
                [
                    text[i : i + stride + overlap]
                    for i in range(0, len(text) - overlap, stride)
                ]
                for text in texts.to_pylist()
            ]
            return pa.array(chunks, pa.list_(pa.string()))

        def get_pre_token_lengths(chunks: pa.Array) -> pa.Array:
            lengths = [
                list(map(len, pre_tokenize(chunk, splitter)))
                for chunk in chunks.to_pylist()
            ]
            return pa.array(lengths, pa.list_(pa.int32()))

        chunks = F.posexplode(
            make_text_udf(chunk_texts, "array<string>")("text")
        ).alias("number", "chunk")
        lengths = make_text_udf(get_pre_token_lengths, "array<int>")("chunk").alias(
            "lengths"
        )
        key_cols = ["doc_id", *ROW_KEY]
        chunk_struct = F.struct("number", "chunk", lengths).alias("part")
        distinct_chunks = collapse_duplicates(
            docs.select("doc_id", *row_key(), "text").select(*key_cols, chunks)
        )
        return expand_duplicates(
            salt_duplicates(
                distinct_chunks.select(*key_cols, "copies", chunk_struct),
                F.lit(COPIES_PER_SALT),
            )
            .repartition(*ROW_KEY, "lot")
            .groupBy(*key_cols, "lot", "copies")
            .agg(F.sort_array(F.collect_list("part")).alias("parts"))
            .select(
                "doc_id",
                "copies",
                F.col("parts.chunk").alias("chunks"),
                "parts.lengths",
            )
        )

    def _encoded(
        self,
        docs: DataFrame,
        stride: int,
        overlap: int,
        postprocess: Callable,
        *extra_fields: str,
    ) -> DataFrame:
        """Encode documents, then run ``postprocess`` in the same worker to add ``extra_fields``."""
        ranks, splitter = self._ranks, self._splitter

        def get_pre_tokens(chunks: list[str], lengths: pa.ListScalar) -> list[str]:
            if not lengths.is_valid:
                return pre_tokenize(chunks[0], splitter)
            return merge_chunk_pre_tokens(
                chunks, [x.values.to_numpy() for x in lengths], stride, splitter
            )

        def encode(batches: Batches) -> Batches:
            encoder = _Encoder(ranks.value)
            for batch in batches:
                for rows in (
                    batch[batch_slice]
                    for batch_slice in iter_batch_slices(
                        pc.binary_join(batch["chunks"], "")
                    )
                ):
                    ids = encoder.encode(
                        map(get_pre_tokens, rows["chunks"].to_pylist(), rows["lengths"])
                    )
                    yield pa.record_batch({"doc_id": rows["doc_id"], "token_ids": ids})

        docs = docs.select(doc_id(), sanitize_text())
        is_long = (F.octet_length("text") > stride + overlap) & (
            F.length("text") > stride + overlap
        )
        short_docs = docs.filter(~is_long).select(
            "doc_id", F.array("text").alias("chunks")
        )
        long_docs = self._split_chunks(docs.filter(is_long), stride, overlap)
        schema = ", ".join(["doc_id long", "token_ids array<int>", *extra_fields])
        chunked_docs = long_docs.unionByName(short_docs, allowMissingColumns=True)
        return chunked_docs.mapInArrow(
            lambda batches: postprocess(encode(batches)), schema
        )

    def encode(
        self, docs: DataFrame, chunk_chars: int = CHUNK_CHARS, overlap: int = OVERLAP
    ) -> DataFrame:
        """Return ``doc_id`` and ``token_ids`` for every row. Chunk size does not affect the result.

        No special tokens are used. Null or empty text yields no tokens; null document ids and
        duplicate rows are preserved. Texts that fit in a single chunk are not shuffled.
        """
        return self._encoded(docs, chunk_chars, overlap, iter)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to their concatenated raw bytes, which may not be valid UTF-8.

        Null lists and null ids produce no bytes; an out-of-vocabulary id raises an error.
        """
        ranks = self._ranks

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(_Decoder(ranks.value), batches)

        return F.arrow_udf(decode, "binary")(token_ids)

    def round_trip(
        self, docs: DataFrame, chunk_chars: int = CHUNK_CHARS, overlap: int = OVERLAP
    ) -> DataFrame:
        """Encode and decode documents using a single Python worker per task.

        Adds the ``decoded`` bytes, and the ids ``packed`` as little-endian 32-bit integers.
        """
        ranks = self._ranks

        def decode(batches: Batches) -> Batches:
            decoder = _Decoder(ranks.value)
            for batch in batches:
                id_lists = batch["token_ids"]
                packed = pa.array(
                    [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists]
                )
                yield batch.append_column("decoded", decoder(id_lists)).append_column(
                    "packed", packed
                )

        return self._encoded(
            docs, chunk_chars, overlap, decode, "decoded binary", "packed binary"
        )
