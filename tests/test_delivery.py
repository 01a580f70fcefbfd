"""Tests for payload delivery. No test opens a connection."""

import http.client
import json
import os
import pickle
import time
import uuid
from itertools import accumulate
from unittest import mock

import pytest
from pyspark import TaskContext

from tests.support import assert_matches_sql, make_decision_log_row, rows, settings
from wardpulse.plans.api import delivery_retry, payload_delivery
from wardpulse.plans.api_sql import DRY_RUN_OUTCOMES
from wardpulse.schemas import PAYLOAD_SCHEMA
from wardpulse.session import CALLS_PER_TASK, SENDING_TASKS
from wardpulse.sinks.api import HttpSender, dry_run
from wardpulse.sinks.tables import read_published
from wardpulse.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sample_dir", "tangled_dir", "empty_dir"])
def test_every_stored_event_is_sent_unchanged(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    outcomes = payload_delivery(spark, data_dir)
    assert_matches_sql(outcomes.drop("body", "error"), data_dir, DRY_RUN_OUTCOMES)

    events = {
        row.event_id: row
        for row in read_table(spark, data_dir, "api_incidents").collect()
    }
    for outcome in outcomes.collect():
        expected = [
            (name, events[outcome.event_id][name]) for name in PAYLOAD_SCHEMA.names
        ]
        assert list(json.loads(outcome.body).items()) == expected
        assert (outcome.error is None) == (outcome.status_code is not None)


def test_reading_outcomes_does_not_resend_payloads(spark, tangled_dir, tmp_path):
    def failing_send(body):
        (tmp_path / uuid.uuid4().hex).touch()
        return 503

    outcomes = payload_delivery(spark, tangled_dir, send=failing_send)
    assert rows(outcomes.select("status_code", "ok").distinct()) == [(503, False)]
    assert outcomes.count() == len(list(tmp_path.iterdir()))


def test_crashed_task_is_retried_without_duplicate_outcomes(
    spark, tangled_dir, tmp_path
):
    crash_marker = tmp_path / "died"

    def send(body):
        context = TaskContext.get()
        if (context.partitionId(), context.attemptNumber()) == (0, 0):
            crash_marker.touch()
            os._exit(1)
        return dry_run(body)

    outcomes = payload_delivery(spark, tangled_dir, send=send)
    assert crash_marker.exists()
    assert_matches_sql(outcomes.drop("body", "error"), tangled_dir, DRY_RUN_OUTCOMES)


def test_slow_sender_runs_at_configured_concurrency(spark, tangled_dir, out):
    def slow_failing_send(body):
        start_time = time.time()
        time.sleep(0.05)
        return 503, json.dumps(
            [TaskContext.get().partitionId(), start_time, time.time()]
        )

    with settings(spark, {SENDING_TASKS: "2", CALLS_PER_TASK: "3"}):
        payload_delivery(spark, tangled_dir, out, slow_failing_send)
    outcomes = read_published(spark, f"{out}/outcomes")
    calls = [
        json.loads(response_body) for (response_body,) in rows(outcomes, "refusal")
    ]
    assert {task for task, *_ in calls} == {0, 1} and outcomes.filter(
        "error IS NOT NULL"
    ).isEmpty()
    for partition_id in (0, 1):
        events = [
            event
            for task, *span in calls
            if task == partition_id
            for event in zip(span, (1, -1))
        ]
        assert max(accumulate(delta for _, delta in sorted(events))) == 3


def test_subsequent_retries_send_only_failed_payloads(spark, sample_dir, out):
    first_outcomes = delivery_retry(spark, sample_dir, out)
    failed_ids = rows(first_outcomes.filter("NOT ok"), "event_id")
    assert 0 < len(failed_ids) < first_outcomes.count()
    for _ in range(2):
        assert rows(delivery_retry(spark, sample_dir, out), "event_id") == failed_ids


def test_newer_decision_is_retried_after_older_one_was_accepted(spark, tables, out):
    for log_rows, expected_calls in (
        ([make_decision_log_row(1, lat_avg=1.0)], 1),
        ([], 0),
        ([make_decision_log_row(2, lat_avg=1.0)], 1),
    ):
        data_dir = tables(decision_log=log_rows, delivery_log=[])
        assert delivery_retry(spark, data_dir, out).count() == expected_calls


@pytest.fixture
def connect():
    with mock.patch.object(http.client, "HTTPConnection") as connect:
        connect.return_value.getresponse.return_value.status = 201
        connect.return_value.getresponse.return_value.read.return_value = b"made"
        yield connect


def test_http_sender_posts_json_and_reuses_connection(connect):
    send = HttpSender("http://api.invalid:8001/incidents/?v=2", timeout_seconds=3)
    assert [send('{"a":"ñ"}'), send('{"a":"ñ"}')] == [(201, "made")] * 2
    connect.assert_called_once_with("api.invalid:8001", timeout=3)
    connect.return_value.request.assert_called_with(
        "POST",
        "/incidents/?v=2",
        '{"a":"ñ"}'.encode(),
        {"Content-Type": "application/json", "Accept": "application/json"},
    )
    assert pickle.loads(pickle.dumps(send))("{}") == (201, "made")
    assert connect.call_count == 2


def test_http_sender_reconnects_after_failure_without_retrying(connect):
    connect.return_value.request.side_effect = [TimeoutError(), None]
    send = HttpSender("http://api.invalid")
    with pytest.raises(TimeoutError):
        send("{}")
    assert send("{}") == (201, "made")
    assert (connect.call_count, connect.return_value.request.call_count) == (2, 2)


def test_http_sender_rejects_non_http_urls():
    with pytest.raises(ValueError, match="Not an HTTP address"):
        HttpSender("localhost:8001/incidents/")
