"""Tests for the append-only logs and upsert tables used as streaming sinks."""

import re
from pathlib import Path

import pytest

from tests.support import rows, settings
from wardpulse import files
from wardpulse.operators.joins import Lookup
from wardpulse.schemas import LONG, STRING, schema_of
from wardpulse.session import BATCHES_PER_PACK
from wardpulse.sinks import batches
from wardpulse.sinks.batches import BatchLog, UpsertTable, CompactedLog

SCHEMA = schema_of(key=STRING, day_no=LONG, value=LONG)


@pytest.fixture
def frame(spark):
    """Yield a DataFrame factory, with the session set to compact every three batches."""
    with settings(spark, {BATCHES_PER_PACK: "3"}):
        yield lambda *values: spark.createDataFrame(list(values), SCHEMA)


def test_append_ignores_replayed_batch(spark, frame, out):
    log = BatchLog(spark, out, SCHEMA)
    assert rows(log.read()) == rows(log.read_batch(-1)) == []
    log.append(frame(("a", 0, 1)), 0)
    log.append(frame(("b", 0, 2)), 4)
    log.append(frame(("c", 0, 3)), 4)
    assert rows(log.read()) == [(0, "a", 0, 1), (4, "b", 0, 2)]
    assert rows(log.read_batch(0)) == [("a", 0, 1)]


def test_compaction_preserves_rows_for_all_readers(spark, frame, out):
    log = CompactedLog(spark, out, SCHEMA, pack_by="day_no")
    expected = [(i, None, -(i % 2), i) for i in range(7)]
    for batch_id, *row in expected:
        log.append(frame(row), batch_id)
    assert (
        rows(log.read())
        == rows(spark.read.parquet(out), "batch_id", *SCHEMA.names)
        == expected
    )
    partitions = {re.search(r"\w+=-?\d+", file)[0] for file in log.read().inputFiles()}
    assert partitions == {"day_no=0", "day_no=-1", "batch_id=6"}


def test_search_prunes_compacted_partitions_of_other_days(spark, frame, out):
    log = CompactedLog(spark, out, SCHEMA, pack_by="day_no")
    for batch_id in range(3):
        log.append(frame(("a", batch_id, 1), ("b", batch_id, 2)), batch_id)
    for file in Path(out).glob("_packs/day_no=0/*/*.parquet"):
        file.write_text("damaged for the test")

    def search(day_no):
        return rows(log.search(Lookup(frame(("a", day_no, 0)), ["key", "day_no"]), 2))

    assert search(1) == [(1, "a", 1, 1)]
    with pytest.raises(Exception, match="day_no=0"):
        search(0)


def test_large_batch_is_compacted_immediately(spark, frame, out, monkeypatch):
    monkeypatch.setattr(batches, "LARGE_BATCH_BYTES", 1)
    log = CompactedLog(spark, out, SCHEMA, pack_by="day_no")
    log.append(frame(*[("a", day_no, 1) for day_no in range(9)]), 0)
    (input_file,) = log.read_through(0, parts=[4]).inputFiles()
    assert "_packs/day_no=4" in input_file and log.read().count() == 9


def test_next_batch_completes_interrupted_compaction(spark, frame, out, monkeypatch):
    log = CompactedLog(spark, out, SCHEMA, pack_by="day_no")
    expected = [(i, "a", i % 2, i) for i in range(4)]
    for count, (batch_id, *row) in enumerate(expected, 1):
        with monkeypatch.context() as patch:
            if batch_id == 2:
                patch.setattr(files, "mark", lambda *_: None)
            log.append(frame(row), batch_id)
        assert rows(log.read()) == expected[:count]


def test_live_table_compaction_drops_superseded_rows(spark, frame, out):
    table = UpsertTable(spark, out, SCHEMA, ["key"], is_live=True)
    for batch_id in range(7):
        table.upsert(frame(("a" if batch_id else "b", 0, batch_id)), batch_id)
    assert rows(table.history(), "key", "value") == [("a", 5), ("a", 6), ("b", 0)]


@pytest.mark.parametrize("is_live", [False, True])
def test_reads_latest_row_per_key_across_compactions(spark, frame, out, is_live):
    table = UpsertTable(spark, out, SCHEMA, ["key"], is_live=is_live)
    table.upsert(frame(("a", 0, 1), ("b", 0, 1), (None, 0, 1)), 0)
    table.upsert(frame((None, 0, 2)), 1)
    table.replace(table.read(), frame(("a", 0, 1), (None, 0, 3)), 2)
    assert rows(table.changes(2)) == [(None, 0, 3)]
    table.upsert(frame(("a", 0, None)), 3)
    assert rows(table.read()) == [(None, 0, 3), ("a", 0, None)]
