"""Detect benchmark contamination, including paraphrases, using latent semantic retrieval.

Every document passage is compared with the benchmark passages by cosine similarity in the embedding
space from ``latent``. Recall on short leaks drops as the benchmark grows, so an exact inverted
index lookup (``postings``) adds every other passage whose context matches enough of an item to be a
leak. Each candidate's context is then verified by longest common subsequence and a check for the
item's answer. Verification weights words by IDF so that stop words do not count as evidence.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wardpulse.llm.arrays import ROW_BYTES, make_text_udf, explode_indices
from wardpulse.llm.corpus import doc_id, configure_arrow_batch_size, sanitize_text
from wardpulse.llm.latent import (
    STRIDE,
    NUM_FEATURES,
    Passages,
    directions,
    compute_idf,
    randomised_svd,
)
from wardpulse.llm.postings import NGramQuery, InvertedIndex, hash_ngrams
from wardpulse.llm.words import tokenize_multilingual
from wardpulse.session import materialize

LEAK_TYPE = pa.struct(
    {"item_id": pa.int64(), "kind": pa.string(), "cosine": pa.float64()}
    | {"overlap": pa.float64(), "answer_overlap": pa.float64()}
)
LEAK_ARRAY_DDL = from_arrow_type(pa.list_(LEAK_TYPE)).simpleString()
COMPARISON_BATCH_SIZE = 1024
# Each task emits a fixed-size sketch, which should be small relative to its input.
PASSAGES_PER_TASK = 500_000
# Small inputs are oversampled so that their passages fill the sketch evenly.
MIN_SAMPLES = 100_000
# Weight the benchmark above the corpus in the SVD so that the embedding separates its items.
BENCHMARK_WEIGHT = 5
# An item's most common words are assumed present rather than looked up, up to this fraction of the
# weight a leak requires. Raising it means fewer lookups but more candidates; results are the same.
PRESUMED_SHARE = 0.5


@dataclass(frozen=True)
class LeakCriteria:
    """Leak detection thresholds. Overlaps are fractions of the item's or answer's word weight.

    Passages with similarity of at least ``cosine`` are verified first, but leaks are detected at
    any similarity. A copy needs an in-order overlap of at least ``copy``. A paraphrase needs one of
    at least ``paraphrase``, plus an unordered answer overlap of at least ``answer``. An excerpt
    needs ``excerpt_words`` consecutive words. In scripts without spaces, several characters count
    as one word.

    Part of a short item can match by chance, so unless the whole item appears verbatim, the IDF of
    the matched words must sum to at least ``least_surprise`` nats. An item below both that weight
    and ``least_words`` is treated as a common phrase and is never a leak, even if verbatim.
    """

    cosine: float = 0.6
    copy: float = 0.65
    paraphrase: float = 0.4
    answer: float = 0.6
    excerpt_words: int = 13
    least_words: int = 8
    least_surprise: float = 25.0


def common_subsequence(
    item: np.ndarray,
    weights: np.ndarray,
    text: np.ndarray,
    sizes: np.ndarray | float = 1,
) -> tuple[float, float]:
    """Return the maximum common subsequence weight and the longest contiguous match by ``sizes``."""
    scores = np.zeros(len(text) + 1)
    run_lengths = np.zeros(len(text) + 1)
    longest_run = 0
    for word, weight, size in zip(item, weights, np.broadcast_to(sizes, len(item))):
        is_match = text == word
        scores[1:] = np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + weight * is_match)
        )
        run_lengths[1:] = (run_lengths[:-1] + size) * is_match
        longest_run = max(longest_run, run_lengths.max())
    return scores[-1], longest_run


class BenchmarkItem:
    """A benchmark item as hashed words. The answer defaults to the item's last quarter.

    ``sizes`` gives each token's length in words, which is fractional in scripts without spaces.
    """

    def __init__(
        self,
        item_id: int | None,
        words: np.ndarray,
        answer: np.ndarray,
        idf: np.ndarray,
        sizes: np.ndarray | float = 1,
    ):
        self.item_id = item_id
        self.words = words
        self.sizes = np.broadcast_to(sizes, len(words))
        self.answer = answer if len(answer) else words[-max(len(words) // 4, 6) :]
        self.weights, self.answer_weights = (
            weights / weights.sum()
            for weights in (idf[words % NUM_FEATURES], idf[self.answer % NUM_FEATURES])
        )
        self._listed = words.tolist()
        self._surprise = idf[words % NUM_FEATURES].sum()

    def is_distinctive(self, criteria: LeakCriteria) -> bool:
        """Return whether the item is too rare or too long to appear in a text by chance."""
        return (
            self._surprise >= criteria.least_surprise
            or self.sizes.sum() >= criteria.least_words
        )

    def clues(self, criteria: LeakCriteria) -> Iterator[NGramQuery]:
        """Yield n-gram and weighted unigram queries; any text ``judge`` accepts matches one."""
        ngram_size = min(len(self.words), criteria.excerpt_words)
        ngrams = hash_ngrams(self.words, ngram_size)
        yield NGramQuery(ngram_size, ngrams, np.ones(len(ngrams)), 1)
        min_overlap = min(criteria.copy, criteria.paraphrase)
        required_weight = max(min_overlap, criteria.least_surprise / self._surprise)
        if required_weight <= 1:
            order = np.argsort(self.weights)
            rare_indices = order[
                np.cumsum(self.weights[order]) > PRESUMED_SHARE * required_weight
            ]
            assumed_weight = 1 - self.weights[rare_indices].sum()
            yield NGramQuery(
                1,
                self.words[rare_indices],
                self.weights[rare_indices],
                required_weight - assumed_weight,
            )

    def judge(self, text: np.ndarray, criteria: LeakCriteria) -> dict | None:
        """Return the match details if the hashed words in ``text`` leak this item, else None."""
        is_present = bytes(map(set(text.tolist()).__contains__, self._listed))
        max_overlap = self.weights @ np.frombuffer(is_present, np.uint8)
        if (
            max_overlap < criteria.paraphrase
            and b"\1" * criteria.excerpt_words not in is_present
        ):
            return None
        overlap, longest_run = common_subsequence(
            self.words, self.weights, text, self.sizes
        )
        overlap, answer_overlap = np.round(
            [overlap, self.answer_weights @ np.isin(self.answer, text)], 9
        )
        is_significant = overlap * self._surprise >= criteria.least_surprise
        kinds = {
            "copy": (is_significant and overlap >= criteria.copy)
            or longest_run == self.sizes.sum(),
            "paraphrase": is_significant
            and overlap >= criteria.paraphrase
            and answer_overlap >= criteria.answer,
            "excerpt": longest_run >= criteria.excerpt_words,
        }
        details = {
            "item_id": self.item_id,
            "overlap": overlap,
            "answer_overlap": answer_overlap,
        }
        return next(
            (details | {"kind": kind} for kind, is_match in kinds.items() if is_match),
            None,
        )


class _BenchmarkBlock:
    """A block of benchmark items and their passage embeddings, sized to fit in task memory."""

    def __init__(
        self,
        items: pa.Table,
        idf: np.ndarray,
        embedding: np.ndarray,
        criteria: LeakCriteria,
    ):
        passages = Passages(items["text"].combine_chunks())
        answers, _ = tokenize_multilingual(items["answer"].combine_chunks())
        item_fields = zip(
            items["item_id"].to_pylist(),
            np.split(passages.hashes, passages.words.offsets[1:-1]),
            np.split(answers.hashes(), answers.offsets[1:-1]),
        )
        sizes = np.split(passages.sizes, passages.words.offsets[1:-1])
        self.criteria = criteria
        self.items = [
            BenchmarkItem(*fields, idf, size)
            for fields, size in zip(item_fields, sizes)
        ]
        is_distinctive = np.array(
            [item.is_distinctive(criteria) for item in self.items], bool
        )
        is_indexed = is_distinctive[passages.owners]
        self.owners = passages.owners[is_indexed]
        self.directions = directions(passages, embedding)[is_indexed]
        self.reaches = passages.words.counts
        queries_by_length = defaultdict(list)
        for item_idx in np.unique(self.owners):
            for query in self.items[item_idx].clues(criteria):
                queries_by_length[query.length].append((item_idx, query))
        self.postings = list(map(InvertedIndex, queries_by_length.values()))

    def _candidates(self, vectors: np.ndarray):
        """Yield (passage, item, cosine) for pairs that meet the cosine similarity threshold."""
        for row_start in range(0, len(vectors), COMPARISON_BATCH_SIZE):
            for col_start in range(0, len(self.directions), COMPARISON_BATCH_SIZE):
                benchmark_vectors = self.directions[
                    col_start : col_start + COMPARISON_BATCH_SIZE
                ]
                cosines = (
                    vectors[row_start : row_start + COMPARISON_BATCH_SIZE]
                    @ benchmark_vectors.T
                ).ravel()
                hits = np.flatnonzero(cosines >= self.criteria.cosine)
                rows, columns = np.divmod(hits, len(benchmark_vectors))
                items = self.owners[col_start + columns]
                yield from zip(
                    (row_start + rows).tolist(), items.tolist(), cosines[hits].tolist()
                )

    def _looked_up(self, passages: Passages, vectors: np.ndarray):
        """Yield (passage, item, None) where a passage's context matches an item's n-gram query."""
        word_offsets = passages.words.offsets
        passage_offsets = passages.owners.searchsorted(np.arange(len(word_offsets)))
        for items, starts, ends in chain(
            *(index.spans(passages.hashes) for index in self.postings)
        ):
            fits_window = ends - starts < 2 * (STRIDE + self.reaches[items])
            items, starts, ends = (
                items[fits_window],
                starts[fits_window],
                ends[fits_window],
            )
            text_indices = word_offsets.searchsorted(starts, "right") - 1
            margins = self.reaches[items]
            lows = passage_offsets[text_indices] + (
                (ends - word_offsets[text_indices] - margins) // STRIDE - 1
            ).clip(0)
            highs = (
                passage_offsets[text_indices]
                + (starts - word_offsets[text_indices] + margins) // STRIDE
                + 1
            )
            highs = np.minimum(highs, passage_offsets[text_indices + 1])
            is_within_text = ends < word_offsets[text_indices + 1]
            lows, highs = (
                (items * len(vectors) + bound)[is_within_text]
                for bound in (lows, highs)
            )
            # Ranges are sorted, so clamping each start to the previous end deduplicates passages.
            lows[1:] = np.maximum(lows[1:], highs[:-1])
            range_indices, positions = explode_indices((highs - lows).clip(0))
            for pair_key in (lows[range_indices] + positions).tolist():
                yield pair_key % len(vectors), pair_key // len(vectors), None

    def _cosine(self, vector: np.ndarray, item_idx: int) -> float:
        """Return the highest cosine similarity between ``vector`` and the item's passages."""
        start, stop = self.owners.searchsorted([item_idx, item_idx + 1])
        return float((self.directions[start:stop] @ vector).max())

    def search(self, texts: pa.Array, embedding: np.ndarray) -> pa.Array:
        """Return the best match for each item leaked by each text."""
        passages = Passages(texts)
        words = np.split(passages.hashes, passages.words.offsets[1:-1])
        leaks = [{} for _ in words]
        vectors = directions(passages, embedding)
        candidates = chain(
            self._candidates(vectors), self._looked_up(passages, vectors)
        )
        for passage_idx, item_idx, cosine in candidates:
            item = self.items[item_idx]
            text_idx = passages.owners[passage_idx]
            start = int(passages.numbers[passage_idx]) * STRIDE
            margin = len(item.words)
            context = words[text_idx][
                max(start - margin, 0) : start + 2 * STRIDE + margin
            ]
            best_overlap = leaks[text_idx].get(item_idx, {"overlap": 0})["overlap"]
            leak = best_overlap < 1 and item.judge(context, self.criteria)
            if leak and leak["overlap"] > best_overlap:
                cosine = cosine or self._cosine(vectors[passage_idx], item_idx)
                leaks[text_idx][item_idx] = leak | {"cosine": min(cosine, 1)}
        return pa.array(
            [list(text_leaks.values()) for text_leaks in leaks], pa.list_(LEAK_TYPE)
        )


def _prepare_svd_input(
    df: DataFrame, weight: float, num_passages: float, min_partitions: int = 1
) -> DataFrame:
    draws = F.lit(math.ceil(MIN_SAMPLES / num_passages)).alias("draws")
    df = df.select(
        "text", F.lit(weight).alias("weight"), draws, F.xxhash64("*").alias("seed")
    )
    return df.coalesce(max(int(num_passages) // PASSAGES_PER_TASK, min_partitions))


class BenchmarkIndex:
    """A latent semantic index fitted to a corpus and a benchmark of ``item_id`` and ``text``.

    IDF is computed over every passage of ``docs``. The SVD, truncated to ``rank``, also includes
    the benchmark passages. The benchmark is sent to tasks in blocks of about ``block_bytes``, each
    of which requires a separate scan of the documents.

    ``answer_col`` optionally names the column of item answers. Null texts and texts without words
    match nothing, items are deduplicated, and null ids are preserved.
    """

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        answer_col: str | None = None,
        criteria: LeakCriteria = LeakCriteria(),
        rank: int = 128,
        block_bytes: int = 4 << 20,
    ):
        spark = docs.sparkSession
        configure_arrow_batch_size(spark)
        answers = (sanitize_text(answer_col) if answer_col else F.lit("")).alias(
            "answer"
        )
        items = benchmark.select(
            F.col("item_id").cast("long"), sanitize_text(), answers
        ).distinct()
        benchmark_bytes, num_item_passages = items.agg(
            F.sum(F.octet_length("text") + F.octet_length("answer") + ROW_BYTES),
            F.sum(
                F.greatest(
                    F.regexp_count("text", F.lit(r"\S+")) / STRIDE - 0.5, F.lit(1)
                )
            ),
        ).first()
        texts = docs.select(doc_id(), sanitize_text())
        idf, num_doc_passages = compute_idf(texts)
        num_doc_passages = max(num_doc_passages, 1)
        num_item_passages = num_item_passages or 1
        weight = (BENCHMARK_WEIGHT * num_doc_passages / num_item_passages) ** 0.5
        corpus_input = _prepare_svd_input(
            texts, 1.0, num_doc_passages, spark.sparkContext.defaultParallelism
        )
        singular_values, components = randomised_svd(
            corpus_input.union(_prepare_svd_input(items, weight, num_item_passages)),
            idf,
            rank,
        )
        # Whiten components stronger than one benchmark passage so common words don't dominate.
        embedding = (
            components
            * idf[:, None].astype(np.float32)
            / singular_values.clip(weight).astype(np.float32)
        )
        self.idf = idf
        self._items = items
        self._criteria = criteria
        self._blocks = (benchmark_bytes or 0) // block_bytes + 1
        self._embedding = spark.sparkContext.broadcast(embedding)

    def _leaks(self, block_idx: int) -> Column:
        """Build an array column of the leaks in ``text`` for one benchmark block."""
        in_block = (
            F.pmod(F.xxhash64("item_id", "text"), F.lit(self._blocks)) == block_idx
        )
        items = self._items.where(in_block)
        embedding = self._embedding
        block = _BenchmarkBlock(
            items.toArrow(), self.idf, embedding.value, self._criteria
        )
        search_udf = make_text_udf(
            lambda texts: block.search(texts, embedding.value), LEAK_ARRAY_DDL
        )
        return search_udf(sanitize_text())

    def find_leaks(self, docs: DataFrame) -> DataFrame:
        """Return one row per input row and leaked item, without shuffling ``docs``.

        Columns are ``doc_id``, ``item_id``, ``kind`` (copy, paraphrase or excerpt), ``cosine``,
        ``overlap`` and ``answer_overlap``, taken from the first match with the highest overlap.
        """
        leak_dfs = [
            docs.select(doc_id(), F.inline(self._leaks(block_idx)))
            for block_idx in range(self._blocks)
        ]
        return reduce(DataFrame.union, leak_dfs)

    def drop_leaks(self, docs: DataFrame) -> DataFrame:
        """Filter out rows that leak any benchmark item, preserving all columns."""
        for block_idx in range(self._blocks):
            docs = (materialize(docs) if block_idx else docs).where(
                F.size(self._leaks(block_idx)) == 0
            )
        return docs
