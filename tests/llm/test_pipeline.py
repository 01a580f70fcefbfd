"""Tests for the corpus pipeline on injected cases, edge-case rows and the sample data."""

import hashlib

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.test_toxicity import make_toxic_text
from tests.llm.texts import documents, make_edge_case_rows, prose
from wardpulse.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table


def test_each_stage_removes_its_target_cases_and_keeps_clean_documents(
    spark, tmp_path, out
):
    clean = {n: prose(n, 80) for n in range(200)}
    toxic = {n: make_toxic_text(n) for n in range(200, 240)}
    shared_text = prose("shared", 60)
    item = prose("item", 25)
    long_text = prose("long", 3000)
    unique_texts = {303: f"{prose(303, 50)}1", 304: f"{prose(304, 50)}2"}
    injected = {
        300: clean[7],
        301: long_text,
        302: f"{long_text} thanks",
        305: shared_text,
    }
    injected |= {n: text + shared_text for n, text in unique_texts.items()} | {
        306: f"{prose(306, 70)} {item}"
    }
    tables = {
        "documents": documents(
            spark, (clean | toxic | injected).items(), clashing=False
        ),
        "labels": spark.range(230).selectExpr(
            "id AS doc_id", "int(id >= 200) AS toxic"
        ),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")

    tokens = run(spark, str(tmp_path), out).collect()
    expected = clean | toxic | injected
    for (name, _), dropped_ids in zip(STAGES, [toxic, [300, 302], [305], [306]]):
        expected = {n: text for n, text in expected.items() if n not in dropped_ids}
        expected |= unique_texts if 305 in dropped_ids else {}
        stage_df = spark.read.parquet(f"{out}/{name}")
        assert stage_df.dtypes == tables["documents"].dtypes
        assert dict(stage_df.select("doc_id", "text").collect()) == expected
    assert stage_df.filter("n_chars <> length(text)").isEmpty()
    digests = {
        n: hashlib.sha256(text.encode()).hexdigest() for n, text in expected.items()
    }
    assert {row.doc_id: row.decoded_sha256 for row in tokens} == digests


@pytest.mark.parametrize(
    "stage, gone", list(zip(STAGES, [0, 3, 3, 0, 0])), ids=dict(STAGES)
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, sample_dir, stage, gone):
    result_df = stage[1](spark, documents(spark, make_edge_case_rows()), sample_dir)
    assert len(result_df.collect()) == len(make_edge_case_rows()) - gone
    assert result_df.columns == DOCUMENT_COLUMNS or stage == STAGES[-1]
    assert stage[1](spark, documents(spark, []), sample_dir).collect() == []


def test_sample_retention_is_high_for_non_toxic_and_low_for_toxic(spark, sample_dir):
    labels = read_corpus_table(spark, sample_dir, "labels")
    retention_df = labels.join(run(spark, sample_dir), "doc_id", "left")
    retention_df = retention_df.selectExpr("toxic", "int(n_tokens IS NOT NULL) AS kept")
    retention_rates = dict(retention_df.groupBy("toxic").avg("kept").collect())
    assert retention_rates[0] > 0.85 and retention_rates[1] < 0.1
