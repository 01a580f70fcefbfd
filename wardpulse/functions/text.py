"""Text helpers."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardpulse.schemas import STRING

ASCII_WHITESPACE = " \t\n\v\f\r"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Return whether the string is neither null nor empty."""
    return or_empty(text) != ""


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def nulls_last(*columns: str) -> list[Column]:
    """Return struct fields that sort ``columns`` nulls last; structs default to nulls first."""
    return [
        field
        for name in columns
        for field in (F.isnull(name).alias(f"{name}_is_null"), F.col(name))
    ]


def _normalize_nfc_lower(names: pd.Series) -> pd.Series:
    return names.astype("string").str.normalize("NFC").str.lower()


def normalize_name(name: Column | str) -> Column:
    """Trim, NFC-normalize and lowercase a name, preserving accents.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct names only.
    """
    return F.pandas_udf(_normalize_nfc_lower, STRING)(trim_whitespace(name))
