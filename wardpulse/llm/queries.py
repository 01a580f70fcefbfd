"""Jobs that run the operators over full tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.llm.bpe import Tokenizer
from wardpulse.llm.corpus import (
    in_fold,
    read_corpus_table,
    read_repartitioned_corpus_table,
)
from wardpulse.llm.decontamination import BenchmarkIndex
from wardpulse.llm.hamming import as_hex
from wardpulse.llm.html_text import extract_articles
from wardpulse.llm.language_model import score_documents
from wardpulse.llm.near_duplicates import find_near_duplicate_groups
from wardpulse.llm.quality import score_quality, train_network
from wardpulse.llm.repeats import find_repeats
from wardpulse.llm.toxicity import tag_documents, train_tagger
from wardpulse.llm.warc import read_archives, write_archives
from wardpulse.session import resolve_output_dir

# (number of folds, held-out fold) for each model.
LANGUAGE_FOLD = (5, 1)
TOXICITY_FOLD = (5, 0)
QUALITY_FOLD = (3, 1)


def _select_predictions(
    scores: DataFrame, held_out: Column, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on four fifths of the corpus."""
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), in_fold(*LANGUAGE_FOLD)
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_articles(read_repartitioned_corpus_table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document that contains a benchmark item, with the item and the match evidence."""
    docs = read_repartitioned_corpus_table(spark, data_dir, "documents")
    return BenchmarkIndex(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).find_leaks(docs)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and return its toxic spans."""
    held_out = in_fold(*TOXICITY_FOLD)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    tagger = train_tagger(read_corpus_table(spark, data_dir, "documents"), train_labels)
    scores = tag_documents(
        read_repartitioned_corpus_table(spark, data_dir, "documents"), tagger
    )
    return _select_predictions(scores, held_out, "spans")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality."""
    held_out = in_fold(*QUALITY_FOLD)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    network = train_network(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )
    scores = score_quality(
        read_repartitioned_corpus_table(spark, data_dir, "documents"), network
    )
    return _select_predictions(scores, held_out)


def tokenize_with_checksums(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Return each row's ``token_ids``, token count, and SHA-256 of the ids and decoded bytes."""
    encoded = Tokenizer(docs.sparkSession, rank_file).round_trip(docs)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return the checksums of both."""
    docs = read_repartitioned_corpus_table(spark, data_dir, "documents")
    return tokenize_with_checksums(docs, rank_file).drop("token_ids")


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and list the records."""
    archive_dir = resolve_output_dir(spark, output_dir, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir, with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate group."""
    docs = read_repartitioned_corpus_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    return groups.select(
        "doc_id", as_hex("fingerprint").alias("fingerprint"), "component_id"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing duplicate passages of at least 200 bytes."""
    return find_repeats(
        read_repartitioned_corpus_table(spark, data_dir, "documents"), window=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
