"""Tests for the latent space against dense NumPy, and for leak detection against brute force."""

import random
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import documents, in_order, make_edge_case_rows, prose
from wardpulse.llm import latent
from wardpulse.llm.corpus import read_corpus_table
from wardpulse.llm.decontamination import (
    BenchmarkIndex,
    LeakCriteria,
    BenchmarkItem,
    common_subsequence,
)
from wardpulse.llm.queries import benchmark_leaks
from wardpulse.llm.words import tokenize_alphanumeric, tokenize_multilingual

BENCHMARK_SCHEMA = "item_id long, text string"


def hash_words(text):
    return tokenize_alphanumeric(pa.array([text])).hashes()


def reworded(text, edit_rate, rng):
    """Delete, replace or add a word after each word with probability ``edit_rate``."""
    edits = ["", "other", "{} indeed"]
    words = [
        rng.choice(edits).format(w) if rng.random() < edit_rate else w
        for w in text.split()
    ]
    return " ".join(words)


@given(*[st.lists(st.integers(0, 3), max_size=9)] * 2)
def test_common_subsequence_maximizes_weight(item, text):
    @cache
    def max_weight(i, j):
        if i == len(item) or j == len(text):
            return 0
        diagonal = max_weight(i + 1, j + 1) + (item[i] + 1) * (item[i] == text[j])
        return max(diagonal, max_weight(i + 1, j), max_weight(i, j + 1))

    substrings = [bytes(item[i:j]) for j in range(len(item) + 1) for i in range(j + 1)]
    longest_run = max(
        len(substring) for substring in substrings if substring in bytes(text)
    )
    actual = common_subsequence(np.array(item), np.array(item) + 1, np.array(text))
    assert actual == (max_weight(0, 0), longest_run)


def test_item_of_common_words_requires_exact_match():
    words = hash_words("what is the use of it to us")
    gapped = hash_words("so is the end of it all to us")
    common, rare = (
        BenchmarkItem(1, words, hash_words(""), np.full(latent.NUM_FEATURES, idf))
        for idf in (1.0, 8.0)
    )
    assert common.judge(words, LeakCriteria())["kind"] == "copy"
    assert common.judge(gapped, LeakCriteria()) is None
    assert rare.judge(gapped, LeakCriteria())["kind"] == "copy"


def test_idf_and_singular_values_match_dense_reference(spark):
    texts = [prose(n % 9, 20 + 9 * (n % 9)) for n in range(140)]
    df = spark.createDataFrame(enumerate(texts), "seed long, text string")
    df = df.selectExpr("*", "1d AS weight", "5 AS draws")
    terms = latent.Passages(pa.array(texts)).term_rows()
    vocab = np.unique(terms[terms < latent.NUM_FEATURES])
    counts = (terms[:, :, None] == vocab).sum(axis=1)

    idf, num_passages = latent.compute_idf(df.repartition(latent.FAN_IN + 3))
    assert num_passages == len(counts)
    assert idf[vocab] == pytest.approx(
        np.log1p((num_passages + 1) / ((counts > 0).sum(axis=0) + 1))
    )

    matrix = (
        counts * idf[vocab] / np.linalg.norm(counts * idf[vocab], axis=1, keepdims=True)
    )
    singular_values, components = latent.randomised_svd(df.coalesce(3), idf, rank=40)
    expected = np.linalg.svd(matrix, compute_uv=False)
    assert singular_values == pytest.approx(expected[expected > 1e-6], rel=1e-4)
    assert matrix @ components[vocab] @ components[vocab].T == pytest.approx(
        matrix, abs=1e-4
    )


def test_detects_each_leak_kind_among_edge_case_rows(spark):
    question = prose("question", 40)
    answer = "the zebra of 1848"
    long_item = prose("long item", 200)
    paraphrase = " ".join(
        word if n % 2 else prose(n, 1) for n, word in enumerate(question.split())
    )
    rows = [
        (1, f"{prose(1, 30_000)} {question.upper().replace(' ', ', ')}"),
        *[(None, f"{prose(2, 55)} {paraphrase} {answer} {prose(3, 90)}")] * 2,
        (3, f"{prose(4, 55)} {paraphrase} {prose(5, 90)}"),
        (4, f"{prose(6, 41)} {' '.join(long_item.split()[70:105])} {prose(7, 10)}"),
        (5, " ".join(sorted(question.split()))),
        (6, "ka lo"),
    ]
    items = [(1, question, answer)] * 2 + [
        (None, long_item, None),
        (3, None, ""),
        (4, "ka lo", "x"),
    ]
    benchmark = spark.createDataFrame(items, f"{BENCHMARK_SCHEMA}, solution string")
    docs = documents(spark, rows + make_edge_case_rows())
    benchmark = benchmark.selectExpr("*", "1 AS answer")
    index = BenchmarkIndex(docs, benchmark, "solution", block_bytes=1500)
    actual = index.find_leaks(docs).select("doc_id", "item_id", "kind").collect()
    expected = [(1, 1, "copy"), (4, None, "excerpt"), *[(None, 1, "paraphrase")] * 2]
    assert in_order(actual) == in_order(expected)
    clean_df = index.drop_leaks(docs)
    assert clean_df.columns == docs.columns and clean_df.count() == docs.count() - len(
        expected
    )


@pytest.mark.parametrize(
    "rows, items", [([], []), ([], [(1, prose(1, 20))]), (make_edge_case_rows(99), [])]
)
def test_empty_corpus_or_benchmark_has_no_leaks(spark, rows, items):
    docs = documents(spark, rows)
    assert (
        BenchmarkIndex(docs, spark.createDataFrame(items, BENCHMARK_SCHEMA))
        .find_leaks(docs)
        .isEmpty()
    )


def test_recall_against_all_pairs_brute_force(spark, large_sample_dir, record_property):
    benchmark = read_corpus_table(spark, large_sample_dir, "benchmark")
    corpus = read_corpus_table(spark, large_sample_dir, "documents")
    items = benchmark.collect()
    rng = random.Random(0)
    rows = []
    for doc_id, source_doc in enumerate(corpus.take(800)):
        words = source_doc.text.split()[:80]
        leak = reworded(items[doc_id % len(items)].text, doc_id // 200 * 0.15, rng)
        words.insert(rng.randint(0, len(words)), leak)
        rows.append((doc_id, " ".join(words)))
    index = BenchmarkIndex(corpus, benchmark)
    actual = {row[:2] for row in index.find_leaks(documents(spark, rows)).collect()}

    benchmark_items = [
        BenchmarkItem(row.item_id, hash_words(row.text), hash_words(""), index.idf)
        for row in items
    ]
    texts = [(doc_id, hash_words(text)) for doc_id, text in rows]
    criteria = LeakCriteria()
    expected = {
        (n, item.item_id)
        for n, text in texts
        for item in benchmark_items
        if item.judge(text, criteria)
    }
    record_property("recall", (len(actual & expected), len(expected)))
    assert len(expected) > 700 and len(actual & expected) >= 0.97 * len(expected)
    assert actual <= expected


def test_detects_items_much_shorter_than_a_passage(
    spark, large_sample_dir, record_property
):
    corpus = read_corpus_table(spark, large_sample_dir, "documents")
    full_items = read_corpus_table(spark, large_sample_dir, "benchmark").collect()
    items = [
        (n, " ".join(row.text.split()[: 8 + n % 7])) for n, row in enumerate(full_items)
    ]
    source_docs = corpus.take(800)
    rng = random.Random(0)
    rows = []
    for doc_id, source_doc in enumerate(source_docs):
        words = source_doc.text.split()[:80]
        words.insert(rng.randint(0, len(words)), items[doc_id % len(items)][1])
        rows.append((doc_id, " ".join(words)))
    index = BenchmarkIndex(corpus, spark.createDataFrame(items, BENCHMARK_SCHEMA))
    actual = {row[:2] for row in index.find_leaks(documents(spark, rows)).collect()}
    injected = {(doc_id, doc_id % len(items)) for doc_id, _ in rows}
    record_property("recall", (len(actual & injected), len(injected)))
    assert len(actual & injected) >= 0.97 * len(injected)
    assert all(
        full_items[item_id].text in source_docs[doc_id].text
        for doc_id, item_id in actual - injected
    )


def test_full_recall_with_ten_thousand_items(spark, large_sample_dir, record_property):
    # The benchmark items and their leaks are synthetic, built from document snippets.
    corpus = read_corpus_table(spark, large_sample_dir, "documents")
    texts = [row.text.split() for row in corpus.collect()]
    rng = random.Random(0)
    snippets = {
        tuple(text[start : start + 40])
        for text in texts[1000:]
        for start in range(0, 200, 40)
    }
    snippets = [
        snippet
        for snippet in sorted(snippets)
        if len(snippet) == 40 and len(set(snippet)) > 25
    ]
    snippets = rng.sample(snippets, 10_000)
    items = [
        " ".join(snippet[: 8 + n % 7] if n % 4 > 1 else snippet)
        for n, snippet in enumerate(snippets)
    ]
    cases = ["excerpt", "reworded", "short", "short reworded"]
    leaks = []
    rows = []
    for n, item_text in enumerate(items[:1000]):
        leak = reworded(item_text, 0.3, rng) if n % 2 else item_text
        leaks.append(leak if n % 4 else " ".join(snippets[n][rng.randrange(28) :][:13]))
        words = texts[n][:80]
        words.insert(rng.randint(0, len(words)), leaks[n])
        rows.append((n, " ".join(words)))
    index = BenchmarkIndex(
        corpus, spark.createDataFrame(enumerate(items), BENCHMARK_SCHEMA)
    )
    actual = {row[:2] for row in index.find_leaks(documents(spark, rows)).collect()}

    benchmark_items = [
        BenchmarkItem(n, hash_words(items[n]), hash_words(""), index.idf)
        for n in range(len(leaks))
    ]
    expected_ids = [
        n
        for n, item in enumerate(benchmark_items)
        if item.judge(hash_words(leaks[n]), LeakCriteria())
    ]
    outcomes = {
        case: [(n, n) in actual for n in expected_ids if cases[n % 4] == case]
        for case in cases
    }
    recall = {case: (sum(hits), len(hits)) for case, hits in outcomes.items()}
    record_property("recall", recall)
    assert all(hits == total > 100 for hits, total in recall.values()), recall


def test_leaks_match_per_passage_brute_force_with_cosine_disabled(spark):
    # The items and their perturbed copies are synthetic.
    rng = random.Random(0)
    criteria = LeakCriteria(cosine=2)
    items = [(n, prose(f"item {n}", 8 + 3 * n)) for n in range(20)]
    leaks = [reworded(items[n % 20][1], n // 20 * 0.15, rng) for n in range(120)]
    rows = [
        (n, f"{prose(n, n % 50)} {leak} {prose(-n, n % 37)}")
        for n, leak in enumerate(leaks)
    ]
    docs = documents(spark, rows)
    index = BenchmarkIndex(
        docs, spark.createDataFrame(items, BENCHMARK_SCHEMA), criteria=criteria
    )
    actual = {row[:2]: row.overlap for row in index.find_leaks(docs).collect()}

    benchmark_items = [
        BenchmarkItem(n, hash_words(text), hash_words(""), index.idf)
        for n, text in items
    ]
    expected = {}
    for (n, words), item in product(
        [(n, hash_words(text)) for n, text in rows], benchmark_items
    ):
        for start in range(0, max(len(words) - latent.STRIDE, 1), latent.STRIDE):
            margin, pair = len(item.words), (n, item.item_id)
            context = words[max(start - margin, 0) : start + 2 * latent.STRIDE + margin]
            if leak := item.judge(context, criteria):
                expected[pair] = max(leak["overlap"], expected.get(pair, 0))
    assert len(expected) > 60 and actual == expected


def test_tokenizes_scripts_without_spaces():
    words, sizes = tokenize_multilingual(
        pa.array(["Año漢𠀀，の12。😀", None, "กขคงจ", "ฉช longer"])
    )
    tokens = [
        bytes(words.data[start:stop]).decode()
        for start, stop in zip(words.starts, words.stops)
    ]
    assert tokens == "año 漢 𠀀 の 12 😀 กขคง ขคงจ ฉช longer".split()
    assert words.counts.tolist() == [6, 0, 2, 2]
    assert sizes.tolist() == [1, 0.5, 0.5, 0.25, 1, 1, 0.25, 0.25, 0.25, 1]


def test_detects_short_and_unspaced_items_but_ignores_common_phrases(spark):
    # The questions and their surrounding sentences are synthetic.
    short_item = "Which quokka painted Zanzibar harbour during eclipse"
    chinese = "紫色骆驼搬走了几块月亮石头，剩下多少"
    japanese = "つぎのうちただしいものはどれですか。紫色駱駝が毎朝北極灯台で温泉卵を量産する理由と経済効果を説明せよ"
    thai = "อูฐสีม่วงขนหินจากดวงจันทร์กี่ก้อน"
    leaks = [
        f"{prose(1, 70)} {short_item} {prose(2, 70)}",
        f"今天的题目是{chinese.replace('，', ', ')}请大家回答",
        f"きょうは{japanese}というもんだい",
        f"คำถามวันนี้คือ{thai}โปรดตอบ",
    ]
    clean = [
        f"{prose(3, 5000)} ka lo",
        "大家你好",
        "つぎのうちただしいものはどれですか。犬",
        thai[::-1],
    ]
    docs = documents(spark, list(enumerate(leaks + clean)))
    items = enumerate([short_item, chinese, japanese, thai, "ka lo", "你好"])
    index = BenchmarkIndex(docs, spark.createDataFrame(items, BENCHMARK_SCHEMA))
    actual = index.find_leaks(docs).select("doc_id", "item_id", "kind").collect()
    assert in_order(actual) == [(n, n, "copy") for n in range(len(leaks))]
    assert {row.text for row in index.drop_leaks(docs).collect()} == set(clean)


def test_sample_leaks_equal_verbatim_matches(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents").collect()
    items = read_corpus_table(spark, sample_dir, "benchmark").collect()
    verbatim = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    assert {row[:2] for row in benchmark_leaks(spark, sample_dir).collect()} == verbatim
