"""Streaming results are consistent across micro-batch boundaries, restarts and replays."""

import threading
from itertools import pairwise
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    at,
    read_data_files,
    remove_last_commit,
    make_topic_record,
    report,
    rows,
    settings,
    make_signal,
    zone,
)
from tests.tangled import generate_edge_case_tables
from wardpulse import files
from wardpulse.session import BATCHES_PER_PACK
from wardpulse.sources.tables import stream_table
from wardpulse.streaming.acknowledgements import delivery_ack_stream
from wardpulse.streaming.acknowledgements_sql import ACKNOWLEDGED_DECISIONS
from wardpulse.streaming.alerts import unattended_timeout_stream
from wardpulse.streaming.alerts_sql import UNATTENDED_ALERTS
from wardpulse.streaming.decisions import decisions_stream
from wardpulse.streaming.intake import (
    report_dedup_stream,
    report_ingest_stream,
    topic_resume_stream,
)
from wardpulse.streaming.intake_sql import (
    INGEST_OUTCOMES,
    RESUMED_POSITIONS,
    UNIQUE_REPORTS,
)
from wardpulse.streaming.producer import report_publish_stream
from wardpulse.streaming.registry import (
    incident_registry_stream,
    get_registry_table,
    start_registry,
)
from wardpulse.streaming.registry_sql import INCIDENT_REGISTRY
from wardpulse.streaming.runner import await_queries
from wardpulse.streaming.sessions import report_sessions_stream
from wardpulse.streaming.sessions_sql import REPORT_SESSIONS
from wardpulse.streaming.windows import (
    closed_windows_stream,
    current_decisions_stream,
    geo_decisions_stream,
    sliding_consensus_stream,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture(autouse=True)
def early_packs(spark):
    """Compact every two micro-batches so that the third one reads compacted data."""
    with settings(spark, {BATCHES_PER_PACK: "2"}):
        yield


@pytest.mark.parametrize(
    ("job", "streamed", "sql"),
    [
        pytest.param(job, streamed, sql, id=job.__name__)
        for job, streamed, sql in [
            (report_ingest_stream, ["report_topic"], INGEST_OUTCOMES),
            (report_dedup_stream, ["report_topic"], UNIQUE_REPORTS),
            (topic_resume_stream, ["report_topic"], RESUMED_POSITIONS),
            (incident_registry_stream, ["citizen_signals"], INCIDENT_REGISTRY),
            (report_sessions_stream, ["reports"], REPORT_SESSIONS),
            (
                delivery_ack_stream,
                ["decision_log", "delivery_log"],
                ACKNOWLEDGED_DECISIONS,
            ),
        ]
    ],
)
def test_handles_out_of_order_rows_and_replayed_batches(
    spark, tables, out, job, streamed, sql
):
    edge_cases = generate_edge_case_tables(seed=2)
    data_dir = tables(offset_log=edge_cases["offset_log"])
    for batch_index in range(3):
        tables(**{name: edge_cases[name][batch_index::3] for name in streamed})
        assert_matches_sql(job(spark, data_dir, out), data_dir, sql)

    files_before_replay = read_data_files(out)
    remove_last_commit(f"{out}/checkpoint")
    assert_matches_sql(job(spark, data_dir, out), data_dir, sql)
    assert read_data_files(out) == files_before_replay


def test_alerts_do_not_depend_on_batch_boundaries(spark, tables, out):
    reports = sorted(
        generate_edge_case_tables(seed=2)["reports"], key=lambda row: row["kafka_ts"]
    )
    for start in range(0, len(reports), 150):
        data_dir = tables(reports=reports[start : start + 150])
        alerts = unattended_timeout_stream(spark, data_dir, out)
        assert_matches_sql(alerts, data_dir, UNATTENDED_ALERTS)


def test_alert_fires_once_when_other_reports_advance_watermark(spark, tables, out):
    def run_batch(*reports):
        return rows(
            unattended_timeout_stream(spark, tables(reports=list(reports)), out)
        )

    assert run_batch(report("new", 0, "a", incident_id="i"), report(None, 45)) == []
    assert run_batch(report(None, 45.1)) == [("i", at(0), at(30))]
    remove_last_commit(f"{out}/checkpoint")
    assert run_batch(report("end", 46, "b", incident_id="i")) == [("i", at(0), at(30))]


def test_later_report_does_not_reopen_confirmed_or_closed_incident(spark, tables, out):
    def run_batch(*reports):
        return rows(
            unattended_timeout_stream(spark, tables(reports=list(reports)), out)
        )

    confirmed = [
        report("new", 0, reporter, incident_id="confirmed") for reporter in "ab"
    ]
    closed = report("end", 0, "a", incident_id="closed")
    assert run_batch(*confirmed, closed, report(None, 60)) == []
    follow_ups = [
        report("new", 70, "a", incident_id=key)
        for key in ("confirmed", "closed", "new")
    ]
    assert run_batch(*follow_ups) == []
    assert run_batch(report(None, 200)) == [("new", at(70), at(100))]


def test_registry_writes_only_changed_incidents(spark, tables, out):
    initial = [
        make_signal(1, "fresh", 0),
        make_signal(2, "fresh", 1),
        make_signal(3, "reuse", 1, type="fire"),
    ]
    incident_registry_stream(spark, tables(citizen_signals=initial), out)
    incident_registry_stream(
        spark, tables(citizen_signals=[make_signal(4, "end", 2), initial[2]]), out
    )
    changes = get_registry_table(spark, out).changes(1)
    assert rows(changes, "incident_id", "signal_count", "incident_state") == [
        (2, 2, "closed")
    ]


def test_in_order_signals_are_processed_without_reading_history(spark, tables, out):
    signals = generate_edge_case_tables(seed=4)["citizen_signals"]
    for start, end in pairwise([at(-60), at(-10), at(10), at(60)]):
        data_dir = tables(
            citizen_signals=[s for s in signals if start < s["signal_ts"] <= end]
        )
        with settings(spark, {BATCHES_PER_PACK: "9"}):
            registry = incident_registry_stream(spark, data_dir, out)
        assert_matches_sql(registry, data_dir, INCIDENT_REGISTRY)
        for file in read_data_files(f"{out}/signals"):
            Path(file).write_text("damaged for the test")


@pytest.mark.parametrize("minutes_late", [0, 30])
def test_new_signal_skips_files_of_old_closed_incidents(
    spark, tables, out, minutes_late
):
    today = 60 * MINUTES_PER_DAY
    history = [make_signal(n, "end", n * 60) for n in range(200)]
    for signals in (
        history,
        [make_signal(500, "fresh", today), make_signal(501, "reuse", today + 40)],
    ):
        data_dir = tables(citizen_signals=signals)
        incident_registry_stream(spark, data_dir, out)
    intact_dirs = f"day_no={int(at(today).timestamp()) // 86_400}", "latest/_packs"
    for file in read_data_files(out):
        if not any(directory in file for directory in intact_dirs):
            Path(file).write_text("damaged for the test")

    tables(citizen_signals=[make_signal(502, "reuse", today + 50 - minutes_late)])
    await_queries(start_registry(stream_table(spark, data_dir, "citizen_signals"), out))
    assert rows(
        get_registry_table(spark, out).changes(2), "incident_id", "signal_count"
    ) == [(500, 3)]


def test_late_signal_matches_much_older_incident(spark, tables, out):
    signal_specs = [
        (1, "fresh", 0),
        (2, "fresh", 100),
        (3, "end", 90),
        (4, "reuse", -5),
    ]
    for signal_id, intent, day in signal_specs:
        data_dir = tables(
            citizen_signals=[make_signal(signal_id, intent, day * MINUTES_PER_DAY)]
        )
        registry = incident_registry_stream(spark, data_dir, out)
        assert_matches_sql(registry, data_dir, INCIDENT_REGISTRY)


@pytest.mark.parametrize(
    "job",
    [
        decisions_stream,
        incident_registry_stream,
        report_dedup_stream,
        report_publish_stream,
        topic_resume_stream,
        unattended_timeout_stream,
    ],
)
def test_micro_batches_do_not_list_batch_partitions(
    spark, tables, out, monkeypatch, job
):
    def checked_partition_values(
        spark, folder, column, original=files.partition_values
    ):
        assert (
            column != "batch_id"
            or threading.current_thread() is threading.main_thread()
        )
        return original(spark, folder, column)

    monkeypatch.setattr(files, "partition_values", checked_partition_values)
    for n in range(2):
        row = report("new", n, report_id="r", incident_id="i")
        inputs = {
            "reports": [row],
            "report_topic": [make_topic_record(n, row)],
            "offset_log": [],
        }
        job(spark, tables(**inputs, citizen_signals=[make_signal(n, "reuse", n)]), out)


def test_retries_are_deduplicated_on_ingest_or_on_read_if_months_late(
    spark, tables, out
):
    for offset, day in enumerate([0, 3, 7, 100]):
        retry = make_topic_record(
            offset, report("new", day * MINUTES_PER_DAY, report_id="a")
        )
        deduplicated = report_dedup_stream(spark, tables(report_topic=[retry]), out)
        assert rows(deduplicated, "msg_offset") == [(0,)]
    assert rows(spark.read.parquet(f"{out}/reports"), "msg_offset") == [(0,), (3,)]


def test_sliding_windows_around_and_before_the_epoch(spark, tables):
    epoch = -at(0).timestamp() / 60
    data_dir = tables(
        reports=[report("new", epoch + minute) for minute in (-22, -21, -2, 2)]
    )
    expected = [(at(epoch + minute), 2) for minute in (-30, -25, -5)]
    assert (
        rows(sliding_consensus_stream(spark, data_dir), "window_start", "new_count")
        == expected
    )


def test_late_report_merges_two_sessions(spark, tables, out):
    def run_batch(*minutes):
        data_dir = tables(reports=[report("new", minute) for minute in minutes])
        return rows(
            report_sessions_stream(spark, data_dir, out),
            "first_event_ts",
            "report_count",
        )

    assert run_batch(0, 30, 45.01) == [(at(0), 1), (at(30), 1), (at(45.01), 1)]
    assert run_batch(15) == [(at(0), 3), (at(45.01), 1)]


def test_session_extends_across_midnight(spark, tables, out):
    report_sessions_stream(spark, tables(reports=[report("new", -5)]), out)
    sessions = report_sessions_stream(spark, tables(reports=[report("end", 10)]), out)
    assert rows(sessions, "first_event_ts", "last_event_ts", "end_count") == [
        (at(-5), at(10), 1)
    ]


def test_retries_are_deduplicated_after_batch_replay(spark, tables, out):
    def run_batch(offset, report_id):
        data_dir = tables(
            report_topic=[
                make_topic_record(offset, report("new", offset, report_id=report_id))
            ]
        )
        return rows(report_dedup_stream(spark, data_dir, out), "msg_offset")

    assert run_batch(0, "a") == [(0,)]
    assert run_batch(1, "b") == [(0,), (1,)]
    remove_last_commit(f"{out}/checkpoint")
    assert run_batch(9_000, "b") == [(0,), (1,)]


def test_publishes_closed_windows_once_and_quarantines_future_dated_reports(
    spark, tables, out
):
    def run_batch(first_offset, *reports):
        records = [
            make_topic_record(first_offset + n, row) for n, row in enumerate(reports)
        ]
        closed = closed_windows_stream(spark, tables(report_topic=records), out)
        return rows(closed, "window_start", "new_count")

    future_dated = report("new", 9_000, kafka_ts=at(2))
    assert run_batch(0, report("new", 1), future_dated, report(None, 24.9)) == []
    assert run_batch(3, report("new", 2), report(None, 25)) == [(at(0), 2)]
    remove_last_commit(f"{out}/checkpoint/decisions")
    assert run_batch(5, report("new", 3, kafka_ts=at(26))) == [(at(0), 2)]
    assert rows(spark.read.parquet(f"{out}/quarantine"), "msg_offset") == [(1,)]


def test_geo_counts_accumulate_until_watermark_passes(spark, tables, out):
    tables(zones=[zone("Z", "z", 0, 1, 0, 1)])

    def run_batch(*reports):
        decisions = geo_decisions_stream(spark, tables(reports=list(reports)), out)
        return rows(decisions, "district", "new_count", "moved_count")

    in_zone = report("new", 1, incident_lat=0.5, incident_lon=0.5)
    assert run_batch(in_zone, report("new", 1)) == [("D", 1, 0), ("Z", 1, 1)]
    assert run_batch(in_zone, report(None, 25)) == [("D", 1, 0), ("Z", 2, 2)]
    assert run_batch(in_zone) == [("D", 1, 0), ("Z", 2, 2)]


def test_sliding_windows_retain_state_and_close_independently(spark, tables, out):
    def run_batch(*reports):
        consensus = sliding_consensus_stream(spark, tables(reports=list(reports)), out)
        return rows(consensus, "window_start", "new_count")

    assert run_batch(report("new", 9)) == []
    assert run_batch(report("new", 11), report(None, 25)) == [(at(5), 2)]
    assert run_batch(report("new", 8)) == [(at(5), 3)]


def test_batch_replay_leaves_current_decisions_unchanged(spark, tangled_dir, out):
    current = rows(current_decisions_stream(spark, tangled_dir, out))
    remove_last_commit(f"{out}/checkpoint")
    assert rows(current_decisions_stream(spark, tangled_dir, out)) == current


def test_ingest_quarantines_raw_bytes_and_partitions_reports_by_date(
    spark, tables, out
):
    malformed = b"\xff made up"
    records = [
        make_topic_record(0, malformed),
        make_topic_record(1, report("new", -1)),
        make_topic_record(2, report("new", 1)),
    ]
    report_ingest_stream(spark, tables(report_topic=records), out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert rows(quarantine, "msg_offset", "msg_value", "outcome") == [
        (0, malformed, "malformed")
    ]
    partitions = sorted(
        path.split("/")[-2] for path in read_data_files(f"{out}/reports")
    )
    assert partitions == ["event_date=2025-03-09", "event_date=2025-03-10"]


def test_resumed_reader_writes_each_uncommitted_record_once(spark, tables, out):
    log = [
        {
            "batch_no": n,
            "partition_id": 0,
            "end_offset": end,
            "batch_ts": at(n),
            "is_committed": ok,
        }
        for n, (end, ok) in enumerate([(2, True), (6, False)])
    ]
    data_dir = tables(
        offset_log=log,
        report_topic=[make_topic_record(n, None) for n in (0, 1, 4, 5, 7)],
    )
    for _ in range(2):
        assert rows(topic_resume_stream(spark, data_dir, out)) == [(0, 2, 3, 8, 3)]
        assert rows(spark.read.parquet(f"{out}/records"), "msg_offset") == [
            (4,),
            (5,),
            (7,),
        ]
