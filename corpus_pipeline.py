"""From documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``; ``sf_dir`` is the
directory containing ``labels`` and ``benchmark``. Every stage except the last returns only the
``documents`` columns. Null text is treated as empty, other nulls pass through, and empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.llm.corpus import (
    DOCUMENT_COLUMNS,
    in_fold,
    read_corpus_table,
    read_repartitioned_corpus_table,
)
from wardpulse.llm.decontamination import BenchmarkIndex
from wardpulse.llm.near_duplicates import drop_near_duplicates
from wardpulse.llm.queries import TOXICITY_FOLD, tokenize_with_checksums
from wardpulse.llm.repeats import remove_repeats
from wardpulse.llm.toxicity import drop_toxic, train_tagger
from wardpulse.session import build_session, resolve_output_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity tagger on the labelled rows of ``docs`` and drop rows scoring 0.5 or more.

    Empty texts are kept, and duplicate rows are kept or dropped together. Nothing is dropped if
    there are no toxic labels.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~in_fold(*TOXICITY_FOLD))
    return drop_toxic(docs.select(DOCUMENT_COLUMNS), train_tagger(docs, labels))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of SimHash fingerprints linked by Hamming distance <= 2.

    Duplicate rows fall into one cluster, as do all empty texts.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and recompute ``n_chars``.

    Documents with no text left, such as long duplicate rows, are dropped. Texts that were already
    empty are kept.
    """
    deduped_df = remove_repeats(docs.select(DOCUMENT_COLUMNS), window=200)
    return deduped_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Empty texts are kept, and duplicate rows are kept or dropped together.
    """
    index = BenchmarkIndex(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return index.drop_leaks(docs.select(DOCUMENT_COLUMNS))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and checksum its token ids and decoded text."""
    return tokenize_with_checksums(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeats),
    ("benchmark_decontamination", without_benchmark),
    ("byte_bpe", as_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet for the next stage to read.

    Each stage writes to a new subdirectory of ``output_dir``, which defaults to a location under
    ``spark.checkpoint.dir``.
    """
    output_root = resolve_output_dir(spark, output_dir, "corpus")
    docs = read_repartitioned_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="a shared folder, which gets one for each stage"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
