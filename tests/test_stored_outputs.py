"""Test idempotency and failure recovery for jobs that persist output."""

import csv
import io
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    read_data_files,
    make_decision_log_row,
    report,
    rows,
    write_tables,
)
from wardpulse.operators.zone_files import validate_files, load_lines
from wardpulse.plans import decisions
from wardpulse.plans.api import delivery_retry_queue, merge_into_store
from wardpulse.plans.decision_log import decision_csv_export, latest_decisions
from wardpulse.plans.decisions import (
    apply_increment,
    decisions_backfill,
    decisions_incremental_refresh,
)
from wardpulse.plans.reports import merge_into_archive
from wardpulse.plans.zone_catalog import merge_into_catalog
from wardpulse.sinks.decision_counts import get_counts_table
from wardpulse.sinks.tables import publish, read_published
from wardpulse.sources.tables import read_table

MINUTES_PER_DAY = 24 * 60


def test_failed_write_preserves_previous_version(spark, out):
    publish(spark.range(3), out)
    failing_df = spark.range(100).filter(
        F.assert_true(F.col("id") < 99, "made-up failure").isNull()
    )
    with pytest.raises(Exception, match="made-up failure"):
        publish(failing_df, out)
    assert read_published(spark, out).count() == 3

    publish(read_published(spark, out).filter("id > 0"), out)
    assert read_published(spark, out).count() == 2


def test_write_preserves_unrelated_files_in_output_dir(spark, tangled_dir, out):
    notes_path = Path(out, "decisions", "notes.txt")
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("keep")
    latest_decisions(spark, tangled_dir, out)
    assert notes_path.read_text() == "keep"


@pytest.mark.parametrize(
    ("job", "table"), [(latest_decisions, "decisions"), (delivery_retry_queue, "queue")]
)
def test_rerun_overwrites_table(spark, tables, out, job, table):
    job(spark, tables(decision_log=[make_decision_log_row(1)], delivery_log=[]), out)
    result_df = job(spark, tables(decision_log=[make_decision_log_row(2, new=2)]), out)
    assert rows(spark.read.parquet(f"{out}/{table}"), *result_df.columns) == rows(
        result_df
    )
    assert rows(read_published(spark, f"{out}/{table}"), "batch_id") == [(2,)]


def test_backfill_overwrites_only_affected_date_partitions(spark, tmp_path, out):
    day1, day2, day3 = (day * MINUTES_PER_DAY for day in range(3))
    before = [report("new", day1), report("new", day2), report("new", day3)]
    after = [report("end", day2 + 20), report("new", day3), report("end", day3)]
    decisions_backfill(spark, write_tables(tmp_path / "before", reports=before), out)
    stored_df = decisions_backfill(
        spark, write_tables(tmp_path / "after", reports=after), out
    )
    assert rows(stored_df, "window_start", "decision_reason") == [
        (at(day1), "unattended"),
        (at(day2 + 20), "resolved_only"),
    ]
    assert rows(spark.read.parquet(f"{out}/decisions").drop("window_date")) == rows(
        stored_df
    )


def test_incremental_refreshes_match_full_rebuild(spark, tables, out):
    def append_and_refresh(*reports):
        data_dir = tables(reports=list(reports))
        changes_df = decisions_incremental_refresh(
            spark, data_dir, out, at(2).isoformat()
        )
        stored_df = (
            get_counts_table(spark, f"{out}/decisions")
            .read()
            .dropna(subset="decision_reason")
        )
        columns = "window_start", "new_count", "end_count", "decision_reason"
        assert rows(stored_df, *columns) == rows(
            decisions_backfill(spark, data_dir), *columns
        )
        return rows(changes_df, "window_start", "action")

    assert append_and_refresh(report("new", 1), report("new", 3)) == [(at(0), "update")]
    assert append_and_refresh(report("end", 4), report("new", 30)) == [
        (at(0), "delete"),
        (at(30), "insert"),
    ]
    late_reports = report("new", 30), report("end", 15)
    assert append_and_refresh(*late_reports) == [(at(10), "insert"), (at(30), "update")]
    files_before = read_data_files(out)
    assert append_and_refresh() == [(at(10), "insert"), (at(30), "update")]
    assert read_data_files(out) == files_before


def test_interrupted_refresh_recovers_on_next_run(spark, tables, out, monkeypatch):
    decisions_incremental_refresh(spark, tables(reports=[report("new", 1)]), out)
    with monkeypatch.context() as patch:
        patch.setattr(decisions, "merge_counts", lambda *_: None)
        decisions_incremental_refresh(spark, tables(reports=[report("new", 2)]), out)
    changes_df = decisions_incremental_refresh(
        spark, tables(reports=[report("new", 3)]), out
    )
    assert rows(changes_df, "new_count") == [(3,)]


def test_apply_increment_is_idempotent_and_preserves_other_groups(spark, tmp_path, out):
    def make_reports_df(name, *reports):
        return read_table(
            spark, write_tables(tmp_path / name, reports=list(reports)), "reports"
        )

    table = get_counts_table(spark, out)
    apply_increment(
        table,
        make_reports_df("base", *[report("new", minute) for minute in (0, 10, 20)]),
        0,
    )
    increment_df = make_reports_df(
        "more", report("new", 0), report("end", 10), report("end", 30)
    )
    for _ in range(2):
        assert rows(
            apply_increment(table, increment_df, 5), "window_start", "action"
        ) == [
            (at(0), "update"),
            (at(10), "delete"),
            (at(30), "insert"),
        ]
        assert rows(table.read(), "window_start", "new_count", "decision_reason") == [
            (at(0), 2, "consensus_new"),
            (at(10), 1, None),
            (at(20), 1, "unattended"),
            (at(30), 0, "resolved_only"),
        ]
    with pytest.raises(ValueError, match="too late"):
        apply_increment(table, increment_df, 3)


def test_merge_into_archive_is_idempotent(spark, tangled_dir, out):
    archive_df, topic_df = (
        read_table(spark, tangled_dir, t) for t in ("reports", "report_topic")
    )
    merged_df = merge_into_archive(archive_df, topic_df, out)
    quarantine_df = read_published(spark, f"{out}/set_aside")
    assert (
        quarantine_df.filter("is_archived").count()
        == archive_df.filter("report_id IS NULL").count()
    )
    assert (b"{bad", "malformed") in rows(quarantine_df, "msg_value", "reason")

    before = rows(merged_df.drop("action"))
    remerged_df = merge_into_archive(merged_df, topic_df, out)
    assert rows(remerged_df.drop("action")) == before
    assert rows(remerged_df.select("action").distinct()) == [("kept",)]


def test_merge_into_store_is_idempotent(spark, tangled_dir):
    store_df, log_df = (
        read_table(spark, tangled_dir, t) for t in ("api_incidents", "decision_log")
    )
    merged_df = merge_into_store(store_df, log_df)
    assert rows(merge_into_store(merged_df, log_df)) == rows(
        merged_df.withColumn("action", F.lit("kept"))
    )


def test_merge_into_catalog_is_idempotent(spark, tangled_dir):
    zones_df, lines_df = (
        read_table(spark, tangled_dir, t) for t in ("zones", "zone_lines")
    )
    submitted_df = load_lines(lines_df, validate_files(lines_df))
    merged_df = merge_into_catalog(zones_df, submitted_df)
    assert rows(merge_into_catalog(merged_df, submitted_df).drop("action")) == rows(
        merged_df.drop("action")
    )


def test_csv_export_round_trips_edge_case_strings(spark, tables):
    names = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        '"a',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\r",
        "\n",
        "\\",
    ]
    names += [
        '\\"',
        "#a",
        "null",
        "\\N",
        "ñ\U0001f600",
        "﻿a",
        "a\x00b",
        "\t",
        "x" * 30_000,
    ]
    log = [
        make_decision_log_row(n, district=name, type=name, lat_avg=1 / 3)
        for n, name in enumerate(names)
    ]
    exported_df = decision_csv_export(spark, tables(decision_log=log))
    assert rows(exported_df, "batch_id", "district", "type", "lat_avg", "lon_avg") == [
        (n, name, name, 1 / 3, None) for n, name in enumerate(names)
    ]
    assert (
        exported_df.filter("district IS NULL").count()
        == exported_df.filter("type = ''").count()
        == 1
    )


def test_csv_export_rerun_appends_only_new_rows(spark, tables, out):
    data_dir = tables(
        decision_log=[make_decision_log_row(n, district=None) for n in range(20)]
    )
    assert decision_csv_export(spark, data_dir, out, file_count=1).count() == 20
    (content,) = read_data_files(out).values()
    first_row = next(csv.DictReader(io.StringIO(content.decode())))
    assert first_row["window_start"] == "2025-03-09T20:00:00.000-04:00"

    assert decision_csv_export(spark, data_dir, out, file_count=1).count() == 20
    assert len(read_data_files(out)) == 1
    tables(
        decision_log=[make_decision_log_row(n, district=None) for n in range(10, 50)]
    )
    assert decision_csv_export(spark, data_dir, out, file_count=3).count() == 50
    assert len(read_data_files(out)) == 4
