"""Test the streaming producer in isolation and end to end with the decisions job."""

import json
import time

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    at,
    read_data_files,
    remove_last_commit,
    rows,
    settings,
    make_signal,
)
from tests.tangled import generate_edge_case_tables
from wardpulse.config import JobConfig
from wardpulse.plans.reports import report_publish
from wardpulse.session import BATCHES_PER_PACK
from wardpulse.sinks.api import dry_run
from wardpulse.sources.tables import stream_table
from wardpulse.sources.topic import read_topic
from wardpulse.streaming.decisions import (
    get_delivery_log,
    get_groups_table,
    start_decisions,
)
from wardpulse.streaming.producer import RECORD_SCHEMA, report_publish_stream
from wardpulse.streaming.runner import await_queries
from wardpulse.streaming.system import run_system, signals_to_api_stream


@pytest.mark.parametrize("folder", ["sample_dir", "tangled_dir", "empty_dir"])
def test_streaming_output_matches_batch_output(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = rows(report_publish(spark, data_dir), *RECORD_SCHEMA.names)
    assert rows(report_publish_stream(spark, data_dir)) == expected


def test_retains_incident_state_and_deduplicates_across_batches(
    spark, tables, out, as_if_huge
):
    signals = generate_edge_case_tables(seed=3)["citizen_signals"]
    signals.sort(key=lambda row: (row["signal_ts"], row["signal_id"]))
    with settings(spark, {BATCHES_PER_PACK: "2"}):
        for start in range(0, len(signals), 160):
            data_dir = tables(citizen_signals=signals[max(start - 20, 0) : start + 160])
            published = rows(report_publish_stream(spark, data_dir, out))
    assert published == rows(report_publish(spark, data_dir), *RECORD_SCHEMA.names)

    files_before = read_data_files(out)
    remove_last_commit(f"{out}/checkpoint")
    assert rows(report_publish_stream(spark, data_dir, out)) == published
    assert read_data_files(out) == files_before


def test_late_signal_matches_incident_active_at_arrival(spark, tables, out):
    report_publish_stream(
        spark, tables(citizen_signals=[make_signal(1, "fresh", 10)]), out
    )
    records_df = report_publish_stream(
        spark, tables(citizen_signals=[make_signal(2, "end", 5)]), out
    )
    kinds = [
        (key, json.loads(value)["report_kind"]) for _, key, value in rows(records_df)
    ]
    assert kinds == [("1", "new"), ("1", "end")]


def test_decisions_job_consumes_producer_output(spark, tables, out):
    signals = [
        make_signal(1, "fresh", 1),
        make_signal(2, "reuse", 2),
        make_signal(3, "end", 12),
    ]
    report_publish_stream(spark, tables(citizen_signals=signals), f"{out}/producer")
    config = JobConfig(
        source_dir=f"{out}/producer/topic/batch_id=*",
        starting_offsets="earliest",
        output_dir=f"{out}/decisions",
        checkpoint_dir=f"{out}/checkpoint",
        trigger=None,
    )
    await_queries(start_decisions(read_topic(spark, config), config, dry_run))
    decisions_df = get_groups_table(spark, config.output_dir).read()
    assert rows(decisions_df, "window_start", "decision_reason") == [
        (at(0), "consensus_new"),
        (at(10), "resolved_only"),
    ]


def test_pipeline_logs_rejections_and_does_not_resend_on_restart(spark, tables, out):
    data_dir = tables(citizen_signals=[make_signal(1, "fresh", 1, type=None, lat=1.0)])
    decisions = rows(signals_to_api_stream(spark, data_dir, out))
    files_before = read_data_files(out)
    assert rows(signals_to_api_stream(spark, data_dir, out)) == decisions
    assert read_data_files(out) == files_before
    assert rows(get_delivery_log(spark, out).read(), "status_code", "refusal") == [
        (422, "category and street must not be empty")
    ]


def test_pipeline_runs_on_shared_cluster_storage(spark, tables, cluster_mount):
    signals = [
        make_signal(1, "fresh", 1),
        make_signal(2, "reuse", 2),
        make_signal(3, "end", 12),
    ]
    decisions_df = signals_to_api_stream(spark, tables(citizen_signals=signals))
    assert rows(decisions_df, "window_start", "decision_reason", "status") == [
        (at(0), "consensus_new", "active"),
        (at(10), "resolved_only", "closed"),
    ]
    assert read_data_files(cluster_mount)


def test_shutdown_during_file_listing_does_not_raise(
    spark, tables, out, mounted, late_stops
):
    for signal_id in range(40):
        tables(citizen_signals=[make_signal(signal_id, "reuse", 1, lat=1.0)])
    signals_df = stream_table(spark, f"{mounted}/data", "citizen_signals")
    config = JobConfig(
        output_dir=out, checkpoint_dir=f"{out}/checkpoint", trigger="1 second"
    )
    for _ in range(5):
        run_system(
            signals_df,
            config,
            dry_run,
            lambda: get_delivery_log(spark, out).has_batch(0),
        )
    assert rows(get_groups_table(spark, out).read(), "new_count") == [(40,)]
    assert rows(get_delivery_log(spark, out).read(), "status_code") == [(201,)]
    assert not spark.streams.active


def test_failure_before_shutdown_is_propagated(spark, tables, out, monkeypatch):
    def failing_emit_batch(*_):
        # Simulate a failure with a synthetic error.
        raise OSError("the disk said java.lang.InterruptedException")

    monkeypatch.setattr("wardpulse.streaming.decisions.emit_batch", failing_emit_batch)
    data_dir = tables(citizen_signals=[make_signal(1, "fresh", 1)])
    config = JobConfig(output_dir=out, checkpoint_dir=f"{out}/checkpoint")
    with pytest.raises(StreamingQueryException, match="the disk said"):
        run_system(
            stream_table(spark, data_dir, "citizen_signals"),
            config,
            dry_run,
            lambda: False,
        )
    assert not spark.streams.active


def test_pipeline_processes_new_signals_until_stopped(spark, tables, out):
    data_dir = tables(citizen_signals=[])
    deadline = time.monotonic() + 120
    pending_signals = [make_signal(1, "fresh", 1, lat=1.0)]

    def should_stop():
        if pending_signals:
            tables(citizen_signals=[pending_signals.pop()])
        return get_delivery_log(spark, out).batches() or time.monotonic() > deadline

    config = JobConfig(
        output_dir=out, checkpoint_dir=f"{out}/checkpoint", trigger="1 second"
    )
    run_system(
        stream_table(spark, data_dir, "citizen_signals"), config, dry_run, should_stop
    )
    assert rows(get_delivery_log(spark, out).read(), "status_code") == [(201,)]
    assert not spark.streams.active
