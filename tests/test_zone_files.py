"""Tests for reading zone CSV files from a file system."""

import os

import pytest

from tests.support import rows, settings
from wardpulse.plans.zone_catalog import zone_file_load
from wardpulse.sinks.tables import read_published
from wardpulse.sources.zone_files import load_zones, read_zone_lines

HEADER = "distrito,barrio,lat_min,lat_max,lon_min,lon_max"


def test_lines_are_parsed_leniently(spark, tmp_path):
    padded = " Río ,\tAlto Sur , 1,2.5,-3e0,+4.,extra"
    lines = [HEADER.upper(), "", padded, "a,b,1,2,3,,", "a,,4,3,2,1,"]
    (tmp_path / "boxes.csv").write_text("\r\n".join(lines), encoding="utf-8")
    assert rows(load_zones(spark, str(tmp_path / "boxes.csv"))) == [
        ("Río", "Alto Sur", 1.0, 2.5, -3.0, 4.0),
        ("a", "", 4.0, 3.0, 2.0, 1.0),
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (f"a,b,1,2,3,4\n{HEADER}\n", "boxes.csv, line 2: a bound is not a number"),
        (f"{HEADER}\n\n", "No zones"),
    ],
)
def test_invalid_files_are_rejected(spark, tmp_path, content, complaint):
    (tmp_path / "boxes.csv").write_text(content)
    with pytest.raises(ValueError, match=complaint):
        load_zones(spark, str(tmp_path))


def test_missing_input_error_includes_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere.csv"):
        load_zones(spark, str(tmp_path / "nowhere.csv"))
    with pytest.raises(FileNotFoundError, match="zone_lines"):
        zone_file_load(spark, str(tmp_path))


def test_numbers_lines_across_splits_and_orders_files_by_mtime(spark, tmp_path):
    for mtime, name in enumerate(["b", "a"], start=1):
        (tmp_path / name).write_text("".join(f"{name}{n}\n" for n in range(1, 301)))
        os.utime(tmp_path / name, (mtime, mtime))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        lines = read_zone_lines(spark, str(tmp_path))
    assert rows(lines, "file_id", "line_no", "line_text") == [
        (file_id, n, f"{name}{n}")
        for file_id, name in [(1, "b"), (2, "a")]
        for n in range(1, 301)
    ]


def test_invalid_and_empty_files_are_reported(spark, tables, out):
    texts = ["a,b,1,2,3,4", "﻿" + HEADER, HEADER]
    lines = [
        {"file_id": n, "line_no": 1, "line_text": text} for n, text in enumerate(texts)
    ]
    assert rows(zone_file_load(spark, tables(zone_lines=lines), out), "file_id") == [
        (0,)
    ]
    rejected = read_published(spark, f"{out}/rejected_files")
    assert rows(rejected, "file_id", "verdict") == [(1, "bad_number"), (2, "no_zones")]
