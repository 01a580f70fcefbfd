"""Tests for writing and reading WARC archives of synthetic pages."""

import gzip
import hashlib
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PythonException

from tests.llm.texts import in_order, prose
from wardpulse.llm.queries import archive_round_trip
from wardpulse.llm.queries_sql import ARCHIVED_PAGES
from wardpulse.llm.warc import read_archives, read_files, write_archives

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_SIZE_LIMITS = {"file_bytes": 6000, "shard_bytes": 40_000}
ROWS = [
    (n, f"http://example.org/{n}", prose(n % 70, 3 * (n % 70) + 90)) for n in range(200)
]


def read_archive_bytes(archive_dir):
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(archive_dir).glob("*.warc.gz"))
    }


def test_response_and_revisit_records_match_reference_sql(
    spark, tmp_path, either_scale
):
    edge_cases = [
        (300 + n, "u", text)
        for n, text in enumerate(["é" * 500, "x" * 999, None, ""] * 2)
    ]
    duplicates = [(400 + n, "u", "y" * 2000) for n in range(100)]
    spark.createDataFrame(ROWS + edge_cases + duplicates, PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view("pages")
    actual = archive_round_trip(spark, str(tmp_path)).collect()
    assert in_order(actual) == in_order(connection.sql(ARCHIVED_PAGES).fetchall())
    assert {row.record_type for row in actual} == {"response", "revisit"}


def test_files_are_sorted_size_limited_and_independent_of_partitioning(spark, tmp_path):
    manifest = write_archives(
        spark.createDataFrame(ROWS, PAGES_SCHEMA),
        f"{tmp_path}/a b",
        **SMALL_SIZE_LIMITS,
    )
    shuffled_df = spark.createDataFrame(ROWS[::-1], PAGES_SCHEMA).repartition(5)
    write_archives(shuffled_df, f"file://{tmp_path}/other", **SMALL_SIZE_LIMITS)
    archives = read_archive_bytes(tmp_path / "a b")
    entries = manifest.orderBy("file").collect()
    assert archives == read_archive_bytes(tmp_path / "other")
    assert [entry.file for entry in entries] == list(archives)
    assert 1 < len({name.split("-")[1] for name in archives}) < len(archives)
    assert sum(entry.records for entry in entries) == len(ROWS)
    for entry, next_entry in zip(entries, entries[1:]):
        assert entry.first_page_id <= entry.last_page_id == next_entry.first_page_id - 1
        assert (
            len(archives[entry.file]) == entry.bytes <= SMALL_SIZE_LIMITS["file_bytes"]
        )
        assert hashlib.sha256(archives[entry.file]).hexdigest() == entry.sha256
        assert gzip.decompress(archives[entry.file]).startswith(
            b"WARC/1.1\r\nWARC-Type: re"
        )


def test_edge_case_rows_round_trip(spark, out):
    long_text = prose(1, 60_000)
    delimiter_text = "a\r\n\r\nWARC/1.1\r\n\x00😀"
    rows = [
        (None, None, long_text),
        (1, "a b\r\nX: y", delimiter_text),
        (1, "", None),
        *[(2, "u", long_text)] * 2,
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS shard"
    )
    write_archives(pages, out, **SMALL_SIZE_LIMITS)
    actual = (
        read_archives(spark, out)
        .select("page_id", "url", "payload", "refers_to")
        .collect()
    )
    expected = [
        (None, None, None, 2),
        (1, "a%20b%0D%0AX:%20y", delimiter_text.encode(), None),
    ]
    expected += [(1, None, b"", None), *[(2, "u", long_text.encode(), None)] * 2]
    assert in_order(actual) == in_order(expected)


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, out):
    assert write_archives(spark.createDataFrame([], PAGES_SCHEMA), out).collect() == []
    assert read_archives(spark, out).collect() == []
    with pytest.raises(FileExistsError):
        write_archives(spark.createDataFrame(ROWS, PAGES_SCHEMA), out)


def test_ignores_orphan_files_from_failed_attempts(spark, out):
    Path(out).mkdir()
    for name in ("_pending-0", "pages-000000-0000-0000000000000000.warc.gz"):
        Path(out, name).write_bytes(b"half a file")
    write_archives(spark.createDataFrame(ROWS, PAGES_SCHEMA), out)
    assert read_archives(spark, out).count() == len(ROWS)


# Deliberately corrupt the archive by altering the payload or truncating the record.
@pytest.mark.parametrize(
    "damage", [lambda raw: raw.replace(b"hel", b"jel"), lambda raw: raw[:-6]]
)
def test_corrupt_records_raise_error(spark, out, damage):
    write_archives(spark.createDataFrame([(1, "u", "hello")], PAGES_SCHEMA), out)
    (data,) = read_archive_bytes(out).values()
    Path(out, "damaged.warc").write_bytes(damage(gzip.decompress(data)))
    with pytest.raises(PythonException, match="digest|ends within"):
        read_files(
            spark.createDataFrame([(f"{out}/damaged.warc",)], "path string")
        ).collect()
