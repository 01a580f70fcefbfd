"""Tests for the main streaming job's output, late data handling and state."""

import json
import os
import uuid
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import (
    at,
    read_data_files,
    remove_last_commit,
    make_topic_record,
    report,
    rows,
    run_sql,
)
from wardpulse.config import JobConfig
from wardpulse.schemas import DECISION_SCHEMA, TABLE_SCHEMAS
from wardpulse.sinks.api import dry_run
from wardpulse.sinks.decision_csv import read_csv
from wardpulse.sources.topic import read_topic
from wardpulse.streaming.decisions import (
    BatchReport,
    decisions_live_service,
    decisions_stream_restart,
    get_delivery_log,
    run_service,
    start_decisions,
)
from wardpulse.streaming.decisions_sql import STREAMED_PAYLOADS
from wardpulse.streaming.runner import await_queries, run_until


class DecisionStreamHarness:
    """Runs the main job against a test topic, restarting it for each set of reports."""

    def __init__(self, spark, tables, out):
        self.spark = spark
        self.tables = tables
        self.offset = 0
        source_dir = f"{tables()}/report_topic.parquet"
        self.config = JobConfig(
            source_dir=source_dir,
            starting_offsets="earliest",
            output_dir=out,
            checkpoint_dir=f"{out}/checkpoint",
            trigger=None,
        )

    def add(self, *reports):
        self.tables(
            report_topic=[
                make_topic_record(self.offset + i, message)
                for i, message in enumerate(reports)
            ]
        )
        self.offset += len(reports)

    def start(self, send=dry_run):
        self.batches = []
        records = read_topic(self.spark, self.config)
        return start_decisions(records, self.config, send, self.batches.append)

    def take(self, *reports, send=dry_run):
        """Append any reports, run the job, and return the decisions this run wrote to CSV."""
        if reports:
            self.add(*reports)
        self.query = self.start(send)
        await_queries(self.query)
        output_df = read_csv(self.spark, f"{self.config.output_dir}/csv")
        current_run_df = output_df.filter(
            output_df.batch_id.isin([batch.batch_id for batch in self.batches])
        )
        return rows(
            current_run_df, "window_start", "new_count", "end_count", "decision_reason"
        )


@pytest.fixture
def job(spark, tables, out):
    return DecisionStreamHarness(spark, tables, out)


@pytest.fixture
def mailbox(tmp_path):
    """Return a fake sender that saves each request body to a file, and a function to read them."""
    requests_dir = tmp_path / "mailbox"
    requests_dir.mkdir()

    def send(body):
        (requests_dir / uuid.uuid4().hex).write_text(body, encoding="utf-8")
        return 200

    return send, lambda: [
        json.loads(path.read_bytes()) for path in requests_dir.iterdir()
    ]


def test_decisions_are_updated_suppressed_and_evicted(job):
    assert job.take(report("new", 1)) == [(at(0), 1, 0, "unattended")]
    assert job.take(report("new", 2)) == [(at(0), 2, 0, "consensus_new")]
    assert job.take(report("end", 3)) == []
    assert job.take(report("end", 55)) == [(at(50), 0, 1, "resolved_only")]
    assert job.query.lastProgress.stateOperators[0].numRowsTotal == 1

    # The watermark is at minute 40: the window ending there is closed and the next is still open.
    invalid_time_report = report("new", 45, reported_at="soon")
    assert job.take(report("new", 39), report("new", 40), invalid_time_report) == [
        (at(40), 1, 0, "unattended")
    ]
    assert job.query.lastProgress.stateOperators[0].numRowsDroppedByWatermark == 1


def test_consecutive_batches_drop_late_reports_by_previous_watermark(spark, job, out):
    batches = [
        *[
            [report("new", 1)],
            [report("new", 2)],
            [report("end", 3)],
            [report("end", 60)],
        ],
        *[[report("new", 4), report("new", 41)], [report("new", 39)]],
    ]
    source_dir = Path(job.config.source_dir)
    seen_files = set()
    for mtime, reports in enumerate(batches):
        job.add(*reports)
        (file,) = set(source_dir.iterdir()) - seen_files
        os.utime(file, (mtime, mtime))
        seen_files.add(file)
    reader = spark.readStream.schema(TABLE_SCHEMAS["report_topic"]).option(
        "maxFilesPerTrigger", 1
    )
    query = start_decisions(reader.parquet(str(source_dir)), job.config, dry_run)
    await_queries(query)

    assert rows(
        read_csv(spark, f"{out}/csv"), "batch_id", "window_start", "decision_reason"
    ) == [
        (0, at(0), "unattended"),
        (1, at(0), "consensus_new"),
        (3, at(60), "resolved_only"),
        (4, at(40), "unattended"),
    ]
    states = [progress.stateOperators[0] for progress in query.recentProgress]
    assert [state.numRowsTotal for state in states] == [1, 1, 1, 2, 2, 2]
    assert [state.numRowsDroppedByWatermark for state in states] == [0, 0, 0, 0, 0, 1]


def test_decision_is_written_and_posted_with_all_fields(job, mailbox, out):
    send, read_payloads = mailbox
    job.config = replace(job.config, city="Ulm", files_per_batch=1)
    location = {"district": None, "neighborhood": "Río, alto"}
    reports = report("end", 1, incident_lat=1, **location), report(
        None, 2, incident_lat=2, **location
    )
    job.take(*reports, send=send)

    (body,) = read_payloads()
    assert list(body.items()) == [
        ("source", "spark"),
        ("category", "leak"),
        ("status", "closed"),
        ("city", "Ulm"),
        ("street", "Río, alto"),
        ("street_number", ""),
        ("lat", 1.5),
        ("lon", 0.0),
        ("start_ts_utc", "2025-03-10T00:00:00Z"),
        ("end_ts_utc", "2025-03-10T00:10:00Z"),
        (
            "description",
            "status=closed; rule=resolved_only; new=0; end=1; district=; neighborhood=Río, alto",
        ),
        ("event_id", "_Río, alto_leak_1741564800000"),
    ]
    (csv_bytes,) = read_data_files(f"{out}/csv").values()
    assert csv_bytes.decode().splitlines() == [
        ",".join(DECISION_SCHEMA.names),
        '2025-03-09T20:00:00.000-04:00,2025-03-09T20:10:00.000-04:00,,"Río, alto",leak,0,1,'
        "2025-03-09T20:01:00.000-04:00,2025-03-09T20:02:00.000-04:00,1.5,,resolved_only",
    ]
    assert job.batches == [BatchReport(0, 1, 0), BatchReport(1, 0, 0)]


@pytest.mark.parametrize("guarded", [False, True])
def test_future_timestamp_advances_watermark_unless_ignored(job, guarded):
    job.config = replace(job.config, ignore_clocks_ahead=guarded)
    job.take(report("new", 1), report("new", 9_000, kafka_ts=at(2)))
    assert job.take(report("new", 3)) == (
        [(at(0), 2, 0, "consensus_new")] if guarded else []
    )


def test_failed_requests_are_logged_without_stopping_the_stream(spark, job, out):
    def send(body):
        return {"fine": 204, "refused": 500}[json.loads(body)["category"]]

    assert (
        len(
            job.take(
                *[report(type=t) for t in ("fine", "refused", "unknown")], send=send
            )
        )
        == 3
    )
    assert job.batches[0] == BatchReport(0, 3, 2)
    assert rows(get_delivery_log(spark, out).read(), "status_code", "ok", "error") == [
        (None, False, "KeyError('unknown')"),
        (204, True, None),
        (500, False, None),
    ]


def test_batch_replay_is_idempotent(job, mailbox, out):
    send, read_payloads = mailbox
    job.take(report("new", 2), send=send)
    job.take(report("new", 1), send=send)
    files_before = read_data_files(out)

    remove_last_commit(job.config.checkpoint_dir)
    assert job.take(send=send) == [(at(0), 2, 0, "consensus_new")]
    assert read_data_files(out) == files_before
    assert len(read_payloads()) == 2
    assert job.take(report("new", 1), send=send) == [(at(0), 3, 0, "consensus_new")]


def test_rejects_new_checkpoint_for_existing_output(job, tmp_path):
    job.take(report())
    job.config = replace(job.config, checkpoint_dir=str(tmp_path / "other"))
    with pytest.raises(ValueError, match="another checkpoint"):
        job.start()


def test_shutdown_waits_for_running_batch(job, out):
    job.add(report())
    job.config = replace(job.config, trigger=JobConfig.trigger)
    query = job.start()
    run_until(query, should_stop=Path(out, "checkpoint/offsets/0").exists)
    assert not query.isActive
    assert Path(out, "checkpoint/commits/0").exists()


def test_repeated_restart_leaves_output_unchanged(spark, tangled_dir, out):
    emitted = rows(decisions_stream_restart(spark, tangled_dir, out))
    files_before = read_data_files(out)
    assert rows(decisions_stream_restart(spark, tangled_dir, out)) == emitted
    assert read_data_files(out) == files_before


def test_service_delivers_each_decision_once_across_restarts(spark, sample_dir, out):
    expected = rows(run_sql(sample_dir, STREAMED_PAYLOADS), "event_id")
    for _ in range(2):
        deliveries = decisions_live_service(
            spark, sample_dir, out, starting_offsets="earliest"
        )
        assert rows(deliveries, "event_id") == expected
    assert not spark.streams.active


def test_service_skips_history_and_catches_up_after_uncommitted_batch(
    spark, tables, out
):
    def run_and_get_categories(*records):
        deliveries = decisions_live_service(
            spark, tables(report_topic=list(records)), out
        )
        return [json.loads(body)["category"] for (body,) in rows(deliveries, "body")]

    assert (
        run_and_get_categories(
            make_topic_record(7, report("new", 9_000, type="history"))
        )
        == []
    )
    assert run_and_get_categories(make_topic_record(8, report("new", 5, type="a"))) == [
        "a"
    ]
    assert run_and_get_categories(
        make_topic_record(0, report("new", 4, type="b"), partition=1)
    ) == ["a", "b"]
    remove_last_commit(f"{out}/checkpoint")
    assert run_and_get_categories(make_topic_record(9, report("new", 6, type="c"))) == [
        "a",
        "b",
        "c",
    ]


def test_service_catches_up_without_interrupting_file_listing(
    job, out, mounted, late_stops
):
    def run_and_get_event_ids():
        return rows(
            decisions_live_service(job.spark, f"{mounted}/data", out), "event_id"
        )

    for _ in range(40):
        job.add(report(type="history"))
    assert run_and_get_event_ids() == []
    job.add(report())
    assert run_and_get_event_ids() == [("D_N_leak_1741564800000",)]
    assert not job.spark.streams.active


def test_service_processes_records_arriving_during_catch_up(job, out):
    job.add(report(type="meanwhile"))
    (source_file,) = Path(job.config.source_dir).iterdir()
    hidden_file = source_file.rename(source_file.with_name("_hidden"))
    job.add(report(type="waiting"))

    def send(body):
        if hidden_file.exists():
            hidden_file.rename(source_file)
        return 200

    run_service(job.spark, job.config, send)
    assert rows(get_delivery_log(job.spark, out).read(), "event_id", "ok") == [
        ("D_N_meanwhile_1741564800000", True),
        ("D_N_waiting_1741564800000", True),
    ]


def test_service_runs_on_shared_cluster_mount(spark, tables, cluster_mount):
    data_dir = tables(
        report_topic=[make_topic_record(0, report("new", 1, incident_lat=1))]
    )
    deliveries = decisions_live_service(spark, data_dir, starting_offsets="earliest")
    assert rows(deliveries, "event_id", "status_code") == [
        ("D_N_leak_1741564800000", 201)
    ]
    assert read_data_files(cluster_mount)


@pytest.mark.parametrize("way_out", ["-other", "/../other", "/.."])
def test_service_rejects_local_paths_outside_shared_mount(job, cluster_mount, way_out):
    valid_config = replace(
        job.config, output_dir=cluster_mount, checkpoint_dir=f"{cluster_mount}/state"
    )
    outside_path = cluster_mount + way_out
    for setting in ("output_dir", "checkpoint_dir"):
        with pytest.raises(ValueError) as exc_info:
            run_service(
                job.spark, replace(valid_config, **{setting: outside_path}), dry_run
            )
        assert str(exc_info.value).startswith(
            f"{outside_path} is on each machine's own disk"
        )


def test_first_start_on_empty_topic_does_not_skip_later_records(job):
    job.config = replace(job.config, starting_offsets="latest")
    Path(job.config.source_dir).mkdir(parents=True)
    await_queries(job.start())
    assert job.take(report("new", 1)) == [(at(0), 1, 0, "unattended")]


def test_infinite_coordinate_is_posted_as_zero(job, mailbox):
    send, read_payloads = mailbox
    # Synthetic message whose latitude overflows a double.
    coordinates = b'"incident_lat":1e999,"incident_lon":2'
    job.take(
        b'{"report_kind":"new","reported_at":"2025-03-10",%b}' % coordinates, send=send
    )
    assert [(body["lat"], body["lon"]) for body in read_payloads()] == [(0.0, 2.0)]
