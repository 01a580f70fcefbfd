"""Skew handling for rows with identical id and text, which hash partitioning cannot separate.

Duplicates are collapsed to a count before the shuffle, and the count is split across salt values
(the ``lot`` column). Unlike a random salt, these are deterministic across task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.llm.corpus import doc_id


def has_duplicate_or_null_ids(docs: DataFrame) -> bool:
    """Return whether any id, including null, occurs more than once. Reads only the id column."""
    return (
        not collapse_duplicates(docs.select(doc_id()))
        .filter(F.col("copies") > 1)
        .isEmpty()
    )


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording each row's occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def salt_duplicates(df: DataFrame, copies_per_salt: Column) -> DataFrame:
    """Split collapsed rows by a ``lot`` salt, capping ``copies`` at ``copies_per_salt`` each."""
    salted_df = df.withColumn(
        "lot", F.explode(F.sequence(F.lit(0), F.col("copies") - 1, copies_per_salt))
    )
    return salted_df.withColumn(
        "copies", F.least(copies_per_salt, F.col("copies") - F.col("lot"))
    )


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Reverse ``collapse_duplicates`` by repeating each row ``copies`` times."""
    return df.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copies"
    )
