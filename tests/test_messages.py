"""Tests for parsing and serializing report messages. The malformed messages are synthetic."""

import json
from datetime import UTC, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, at, report, rows, make_signal
from wardpulse.functions.time import format_iso_utc, parse_instant
from wardpulse.operators.messages import parse_reports
from wardpulse.plans.reports import report_publish, report_republish
from wardpulse.plans.reports_sql import RENDERED_REPORTS
from wardpulse.schemas import ARCHIVE_SCHEMA, REPORT_SCHEMA
from wardpulse.sinks.tables import read_published
from wardpulse.sources.tables import read_table

MALFORMED = [
    None,
    b"",
    b" \n",
    b"null",
    b"12",
    b"[]",
    b'[{"report_id":"r"}]',
    b"plain words}",
    b'{"report_id":"r"',
    b'{"report_id":"r","reporter":{"id":"c"}',
    b'{"report_id":"r",}',
    b'{"report_id":"r","reporter":{"id":"c",}}',
    b'{"report_id":"r"} and more',
    b'{"report_id":"r"}{"report_id":"s"}',
    b'{"report_id":"r"}}',
    b'{"report_id":"r","_last":true} junk }',
    b"{'report_id':'r'}",
    b'{"report_id":"r","title":"they say "soon" again"}',
    b'{"report_id":"r","title":"raw\nline break"}',
    b'{"report_id":"r","extra":"bad \\q escape"}',
    b'{"report_id":"r","lat":NaN}',
    b'{"report_id":"r","lat":01}',
    b'{"report_id":"r","title":"\xff"}',
    b'\xef\xbb\xbf{"report_id":"r"}',
]


def parse_messages(spark, values, fields=REPORT_SCHEMA.names):
    records = spark.createDataFrame(
        list(enumerate(values)), "number int, msg_value binary"
    )
    return parse_reports(records, fields).orderBy("number").toArrow().to_pylist()


@pytest.mark.parametrize("fields", [REPORT_SCHEMA.names, ["report_id"]])
def test_malformed_messages_parse_to_null_fields(spark, fields):
    for row in parse_messages(spark, MALFORMED, fields):
        assert row["is_well_formed"] is False, row["msg_value"]
        assert all(row[name] is None for name in fields), row["msg_value"]


def test_edge_case_json_objects_are_well_formed(spark):
    values = [
        b"{}",
        b" { \n}\r\n",
        b'{"lat":"x"}',
        b'{"other":[1,{"lat":2}]}',
        b'{"a":1,"a":2}',
    ]
    assert [row["is_well_formed"] for row in parse_messages(spark, values)] == [
        True
    ] * len(values)


def test_type_mismatch_does_not_affect_other_fields(spark):
    message = {
        "incident_lat": "26.5",
        "incident_lon": {"deg": 1},
        "lat": "NaN",
        "lon": 3,
        "reporter": "cit-1",
        "title": {"a": [1, True]},
        "status": 7,
        "report_id": "ñ\U0001f600",
    }
    (row,) = parse_messages(spark, [json.dumps(message, indent=2).encode()])
    assert [row[name] for name in message] == [
        *[None, None, None, 3.0, None],
        *['{"a":[1,true]}', "7", "ñ\U0001f600"],
    ]


def is_json_object(value: bytes) -> bool:
    try:
        return isinstance(json.loads(value.decode(), parse_constant=int), dict)
    except ValueError:
        return False


VALID_MESSAGE = b'{"report_id":"r","x":[1,{"y":"z"}],"lat":-1.5e0,"title":"a\\"b","reporter":{"id":"c"}}'
edit_strategy = st.tuples(
    st.integers(0, len(VALID_MESSAGE)),
    st.integers(0, 3),
    st.text('{}[]",:\\ \n1-.ea', max_size=2),
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(edit_strategy, min_size=200, max_size=200))
def test_fuzzed_message_validation_matches_strict_parser(spark, edits):
    values = [
        VALID_MESSAGE[:start] + replacement.encode() + VALID_MESSAGE[start + length :]
        for start, length, replacement in edits
    ]
    for row in parse_messages(spark, values):
        assert row["is_well_formed"] == is_json_object(row["msg_value"]), row[
            "msg_value"
        ]


def test_parses_timestamps_with_and_without_utc_offsets(spark):
    expected = {
        "2025-03-10T00:00:00Z": at(0),
        "2025-03-10T00:00:00.123456999Z": at(microseconds=123456),
        "2025-03-10T02:00:00+02:00": at(0),
        "2025-03-09T20:30:00.5-0330": at(seconds=0.5),
        "2025-03-09T20:00:00": at(0),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 6, 30, tzinfo=UTC),
        "2025-03-09 20:00:00,25": at(seconds=0.25),
        "2025-03-10T00:01Z": at(1),
        "2025-03-10": at(hours=4),
    } | dict.fromkeys(
        [
            "",
            "10:00",
            "2025",
            "1743588900000",
            "02/04/2025 10:15",
            "2025-02-30T10:00:00Z",
            None,
        ]
    )
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(rows(df.withColumn("instant", parse_instant("text")))) == expected


def test_formats_timestamps_in_utc_during_session_dst_gap(spark):
    timestamps = [datetime(2025, 3, 9, 2, 30, tzinfo=UTC), at(microseconds=1200)]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "ts timestamp")
    assert rows(df.select(format_iso_utc("ts"))) == [
        ("2025-03-09T02:30:00Z",),
        ("2025-03-10T00:00:00.0012Z",),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "tangled_dir", "empty_dir"])
def test_republished_reports_round_trip(spark, request, folder, out):
    data_dir = request.getfixturevalue(folder)
    records = report_republish(spark, data_dir, out)
    parsed = parse_reports(records.drop("report_id")).withColumn(
        "reported_at", F.col("event_ts")
    )
    assert rows(parsed, *ARCHIVE_SCHEMA.names) == rows(
        read_table(spark, data_dir, "reports")
    )
    for key, value in rows(
        read_published(spark, f"{out}/topic"), "msg_key", "msg_value"
    ):
        message = json.loads(value)
        assert list(message) == REPORT_SCHEMA.names
        assert message["incident_id"] == key


def test_non_finite_numbers_are_republished_as_null(spark, tables):
    data_dir = tables(
        reports=[report(lat=float("nan"), lon=float("-inf"), incident_lat=1e-320)]
    )
    message = json.loads(report_republish(spark, data_dir).first().msg_value)
    assert (message["lat"], message["lon"], message["incident_lat"]) == (
        None,
        None,
        1e-320,
    )


@pytest.mark.parametrize("folder", ["sample_dir", "tangled_dir", "empty_dir"])
def test_rendered_signals_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        report_publish(spark, data_dir).drop("msg_value"), data_dir, RENDERED_REPORTS
    )


def test_published_message_has_all_fields(spark, tables):
    overrides = {"type": 'Á"x', "district": None, "lat": 1.5}
    signals = [
        make_signal(4, "reuse", 0, **overrides),
        make_signal(2, "end", 0.5, **overrides),
    ]
    records = report_publish(spark, tables(citizen_signals=signals))
    published = dict(rows(records, "signal_id", "msg_value"))
    assert json.loads(published[2]) == {
        "report_id": "2",
        "report_kind": "end",
        "incident_id": "4",
        "type": 'Á"x',
        "title": 'Cierre de Á"x',
        "description": 'Ciudadano 7 indica fin de Á"x',
        "district": None,
        "neighborhood": "N",
        "incident_lat": 1.5,
        "incident_lon": None,
        "lat": 1.5,
        "lon": None,
        "reported_at": "2025-03-10T00:00:30Z",
        "status": "ended",
        "ended_at": None,
        "source": "emulator",
        "reporter": {"id": "cit-0007"},
    }
