"""Synthetic documents for tests."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names the operators use internally, included to test for name collisions.
CONFLICTING_COLUMNS = (
    "key check row rest score spans fingerprint block bucket turn left held_out item_id"
)
SYLLABLES = "ka lo mi ne ru sa ti vo ba de fu gé hö".split()


def prose(seed, words: int) -> str:
    """Generate text from random syllables; short words repeat far more often than long ones."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return null, empty, blank, long and Unicode texts, with null ids and duplicate ids and rows."""
    duplicate_row = (905, prose("twice", 80))
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (None, prose("nameless", 60)),
        (None, prose("also nameless", 60)),
        (903, "ÉCOLE École x 😀😀 漢字\x00\x1f İSTANBUL “quoted” it's end"),
        (904, prose("long", long_text_words)),
        duplicate_row,
        duplicate_row,
        (905, prose("same id", 70)),
        (-(2**63), "one"),
        (2**63 - 1, "x" * 5000),
    ]


def documents(spark, rows, clashing: bool = True):
    """Build a DataFrame from (id, text) rows, with null metadata and optional conflicting columns."""
    docs = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], DOCUMENTS_SCHEMA
    ).coalesce(3)
    return docs.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS.split() * clashing),
    )


def in_order(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)
