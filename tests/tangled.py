"""Small synthetic test tables with frequent ties, nulls, boundary values and hot keys.

Values are sampled from short lists to force collisions between rows. Some messages and lines are
deliberately malformed.
"""

import random
from datetime import UTC, datetime, timedelta

from tests.support import START, make_decision_log_row, make_topic_record, zone

ONE_MICROSECOND = timedelta(microseconds=1)
ARCHIVE_CUTOFF = datetime(2025, 3, 28, 19, 5, tzinfo=UTC)
TOPIC_CUTOFF = datetime(2025, 4, 4, 19, 5, tzinfo=UTC)
BEFORE_EPOCH = datetime(1969, 12, 31, 23, 40, tzinfo=UTC)

ZONES = [
    zone("A", "b", 10.0, 10.015625, -20.0, -19.984375),
    zone("A", "b", 10.0, 10.015625, -20.0, -19.984375),
    zone("A", "b", 10.01, 10.02, -19.99, -19.98),
    zone("A", "b_c", 10.015625, 10.03, -20.0, -19.984375),
    zone("A_b", "c", 10.0, 10.03, -19.978, -19.96),
    zone("a", "B", 10.001, 10.0011, -19.999, -19.9989),
    zone("Peñón", "Río", 10.005, 40.0, -19.97, 100.0),
    zone("\U0001f600", "b", -0.002, 0.002, -0.002, 0.002),
    zone("Ａ", "b", -0.001, 0.003, -0.001, 0.003),
    zone("Void", "b", 10.02, 10.0, -20.0, -19.9),
    zone("", "", 10.04, 10.04, -20.0, -19.9),
]
REPORTED_ZONES = [(z["district"], z["neighborhood"]) for z in ZONES] + [
    (None, "b"),
    ("", "b"),
    ("A", None),
    (" A", "b"),
    ("PEÑÓN\t", "río"),
    ('x, "y"', "line\nbreak"),
]
INCIDENT_TYPES = ["leak", "leak", "fire", "Fire", "", None]
REPORT_KINDS = ["new"] * 9 + ["end"] * 2 + ["NEW", "end ", None]
MALFORMED_VALUES = [
    None,
    b"",
    b" ",
    b"null",
    b"[]",
    b"{bad",
    b'{"report_id":"r1"',
    b"\xff\xfe",
    b"{}",
]
ZONE_FILE_LINES = [
    *[
        "A,b,1,2,3,4",
        "A,b,2,1,3,4",
        " New ,\tzone one , +1.,2.5e0,-.5,4,extra",
        ",,1,2,3,4,,,",
    ]
    * 5,
    *["", " \t", ",,,,,,", "A,b,1,2,3", "A,b,1,2,3,,", "Void,b,0,1,0,1\r"] * 3,
    *["distrito,barrio,a,b,c,d", "﻿distrito,barrio,a,b,c,d", 'A,"b, c",1,2,3,4'],
    *["A,b,1,2,NaN,4", "A,b,1d,2,3,4", "A,b,1,2,3, ,x", "A,b,1,2,3,4 "],
]


class _RandomDataGenerator(random.Random):
    def moment(self, base_ts: datetime, minutes: int) -> datetime:
        """Return ``base_ts`` shifted by a random multiple of five minutes, sometimes with jitter."""
        boundary = base_ts + timedelta(
            minutes=5 * self.randint(-minutes // 5, minutes // 5)
        )
        jitters = [0 * ONE_MICROSECOND] * 4 + [
            ONE_MICROSECOND,
            -ONE_MICROSECOND,
            timedelta(seconds=30),
            timedelta(seconds=120),
        ]
        return boundary + self.choice(jitters)

    def place(self) -> dict:
        is_hot_key = self.random() < 1 / 3
        district, neighborhood = (
            REPORTED_ZONES[0] if is_hot_key else self.choice(REPORTED_ZONES)
        )
        incident_type = INCIDENT_TYPES[0] if is_hot_key else self.choice(INCIDENT_TYPES)
        return {
            "district": district,
            "neighborhood": neighborhood,
            "type": incident_type,
        }

    def position(self) -> tuple[float | None, float | None]:
        bbox = self.choice(ZONES)
        edge_cases = [
            (None, -20.0),
            (10.0, None),
            (0.0, 0.0),
            (999.0, 1.0),
            (-90.0, 180.0),
        ]
        corner = tuple(
            bbox[f"{axis}_{self.choice(['min', 'max'])}"] for axis in ("lat", "lon")
        )
        return self.choice(
            [
                self.choice(edge_cases),
                corner,
                (self.uniform(9.98, 10.05), self.uniform(-20.02, -19.95)),
                (self.uniform(10.0, 10.004), self.uniform(-20.0, -19.994)),
                (self.uniform(-0.002, 0.002), self.uniform(-0.003, 0.003)),
            ]
        )

    def report(self, arrival_ts: datetime) -> dict:
        lat, lon = self.position()
        event_times = [arrival_ts] * 8 + [
            self.moment(arrival_ts, 10),
            self.moment(arrival_ts, 40),
            None,
        ]
        report_ids = [
            f"r{self.randrange(cardinality)}" for cardinality in (1, 150, 999)
        ]
        reporters = [
            {"id": f"c{self.randrange(cardinality)}"} for cardinality in (1, 1, 9, 40)
        ]
        return self.place() | {
            "report_id": self.choice([None, *report_ids]),
            "report_kind": self.choice(REPORT_KINDS),
            "incident_id": self.choice(
                [None, "i0", "i0", *[f"i{self.randrange(90)}"] * 5]
            ),
            "description": self.choice(
                [None, "", "agua", 'say "hi"\\\r\n\U0001f600 ', "Ａ"]
            ),
            "incident_lat": lat,
            "incident_lon": lon,
            "lat": lat,
            "lon": self.choice([lon, 5.0]),
            "reported_at": self.choice([*event_times, self.moment(BEFORE_EPOCH, 25)]),
            "status": self.choice(["open", "ended", None]),
            "source": self.choice(["app", "app", "", None]),
            "reporter": self.choice([None, {"id": None}, {"id": ""}, *reporters]),
            "kafka_ts": arrival_ts,
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 30
        return self.sample(rows, len(rows))


def _generate_reports(rng: _RandomDataGenerator) -> list[dict]:
    time_ranges = [
        (ARCHIVE_CUTOFF, 60),
        (ARCHIVE_CUTOFF, 600),
        (ARCHIVE_CUTOFF - timedelta(hours=168), 90),
    ]
    return rng.with_copies(
        [rng.report(rng.moment(*rng.choice(time_ranges))) for _ in range(600)]
    )


def _generate_topic_records(rng: _RandomDataGenerator) -> list[dict]:
    records = []
    for partition, offset in enumerate([0, 2**31 - 40, 7]):
        for _ in range(120):
            offset += rng.choice([1] * 30 + [2, 25, 70_000])
            message = rng.report(rng.moment(TOPIC_CUTOFF, 120))
            type_mismatches = [
                {"incident_lat": "1.5"},
                {"reporter": "c1"},
                {"reported_at": "soon"},
            ]
            row = make_topic_record(
                offset, message | rng.choice([{}] * 20 + type_mismatches), partition
            )
            if rng.random() < 0.1:
                row["msg_value"] = rng.choice(MALFORMED_VALUES)
            records.append(
                row | {"msg_key": rng.choice([None, b"", b"\xff", rng.randbytes(2)])}
            )
    return rng.sample(records, len(records))


def _generate_offset_log(
    rng: _RandomDataGenerator, topic_records: list[dict]
) -> list[dict]:
    """Generate offsets for empty, small and large batches, including one offset rewind."""
    offset_log = []
    for partition in (0, 1, 9):
        offsets = sorted(
            r["msg_offset"] for r in topic_records if r["partition_id"] == partition % 9
        )
        for batch_no, offset_index in enumerate([3, 3, 5, 40, 30, 41, 90, 100]):
            offset_log.append(
                {
                    "batch_no": 2 * batch_no,
                    "partition_id": partition,
                    "end_offset": offsets[offset_index] + rng.randrange(2),
                    "batch_ts": TOPIC_CUTOFF,
                    "is_committed": batch_no not in (2, 7) and partition != 1,
                }
            )
    return offset_log


def _generate_signals(rng: _RandomDataGenerator) -> list[dict]:
    intents = ["end"] * 5 + ["reuse"] * 3 + ["fresh", "END", None]
    end_only_fields = {
        "district": "E",
        "neighborhood": None,
        "type": None,
        "intent": "end",
    }
    signals = [
        rng.place()
        | dict(zip(("lat", "lon"), rng.position()))
        | {"signal_id": signal_id, "citizen_id": rng.choice([-7, 0, 7, 123456])}
        | {"signal_ts": rng.moment(START, 30), "intent": rng.choice(intents)}
        | rng.choice([{}, {}, end_only_fields])
        for signal_id in rng.sample(range(-50, 950), 400)
    ]
    return rng.with_copies(signals)


def _generate_decision_log(rng: _RandomDataGenerator) -> list[dict]:
    versions = {}
    for _ in range(500):
        new_count, end_count = rng.choice([(1, 0), (1, 0), (2, 0), (5, 0), (0, 1)])
        minute = 10 * rng.randrange(16) + rng.choice([0] * 9 + [3])
        lat, lon = rng.position()
        key_fields = rng.place()
        batch_id = rng.randrange(70)
        row = make_decision_log_row(
            batch_id,
            new_count,
            end_count,
            minute,
            lat_avg=lat,
            lon_avg=lon,
            **key_fields,
        )
        row["last_event_ts"] += 1_999 * ONE_MICROSECOND
        row["batch_ts"] += timedelta(minutes=2) * (batch_id // 30)
        versions[batch_id, minute, *key_fields.values()] = row | rng.choice(
            [{}] * 30 + [{"decision_reason": "other"}]
        )
    return rng.with_copies(list(versions.values()))


def _build_event_id(decision: dict) -> str:
    key_parts = [decision[key] or "" for key in ("district", "neighborhood", "type")]
    return "_".join([*key_parts, str(int(decision["window_start"].timestamp() * 1000))])


def _generate_delivery_log(
    rng: _RandomDataGenerator, decision_log: list[dict]
) -> list[dict]:
    return [
        {
            "attempt_id": attempt_id,
            "batch_id": decision["batch_id"] + rng.choice([0] * 9 + [1]),
            "event_id": _build_event_id(decision),
            "sent_ts": rng.moment(decision["batch_ts"], rng.choice([10, 10, 200])),
            "status_code": rng.choice([199, 200, 201, 299, 300, None]),
        }
        for attempt_id, decision in enumerate(rng.choices(decision_log, k=500))
    ]


def _generate_api_incidents(
    rng: _RandomDataGenerator, decision_log: list[dict]
) -> list[dict]:
    events = {}
    for index, decision in enumerate(rng.sample(decision_log, 300)):
        lat, lon = rng.choice(
            [rng.position(), (89.999, rng.uniform(-180, 180)), (5.0, 180.0)]
        )
        start = rng.moment(START, 30)
        events[rng.choice([_build_event_id(decision), f"by_hand_{index}"])] = {
            **dict.fromkeys(["source", "city", "street_number", "end_ts_utc"], "x"),
            "category": decision["type"] or "",
            "status": rng.choice(["active", "active", "active", "closed"]),
            "street": decision["neighborhood"] or "",
            "lat": lat or 0.0,
            "lon": (lon or 0.0) * rng.choice([1, 1, -1]),
            "start_ts_utc": rng.choice(
                [start.isoformat()] * 5 + [START.isoformat()] * 4 + ["?"]
            ),
            "description": f"status=active; rule={decision['decision_reason']}; new={decision['new_count']}; "
            f"end=0; district={decision['district'] or ''}; neighborhood={decision['neighborhood'] or ''}",
            "stored_ts": min(decision["batch_ts"], START + timedelta(minutes=25)),
        }
    return [event | {"event_id": event_id} for event_id, event in events.items()]


def _generate_zone_lines(rng: _RandomDataGenerator) -> list[dict]:
    header = " DISTRITO,barrio,lat_min,lat_max,lon_min,lon_max"
    zone_files = [
        [header],
        [header, *ZONE_FILE_LINES[:38]],
        [*ZONE_FILE_LINES[:38], ZONE_FILE_LINES[-1]],
    ] + [
        rng.choice([[header], []]) + rng.choices(ZONE_FILE_LINES, k=rng.randint(1, 5))
        for _ in range(60)
    ]
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in enumerate(zone_files)
        for line_no, text in enumerate(lines, start=1)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, deterministically for a given ``seed``."""
    rng = _RandomDataGenerator(seed)
    topic_records = _generate_topic_records(rng)
    decision_log = _generate_decision_log(rng)
    return {
        "reports": _generate_reports(rng),
        "report_topic": topic_records,
        "offset_log": _generate_offset_log(rng, topic_records),
        "citizen_signals": _generate_signals(rng),
        "zones": ZONES,
        "zone_lines": _generate_zone_lines(rng),
        "decision_log": decision_log,
        "delivery_log": _generate_delivery_log(rng, decision_log),
        "api_incidents": _generate_api_incidents(rng, decision_log),
    }
