"""Helpers for building test tables and comparing results."""

import json
import math
import uuid
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from wardpulse.schemas import TABLE_SCHEMAS

START = datetime(2025, 3, 10, tzinfo=UTC)
DEFAULT_INCIDENT_FIELDS = {"district": "D", "neighborhood": "N", "type": "leak"}


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


def report(
    kind: str | None = "new", minute: float = 0, by: str | None = None, **fields
) -> dict:
    """Build a ``reports`` row whose Kafka timestamp defaults to its event time."""
    timestamps = {"reported_at": at(minute), "kafka_ts": at(minute)}
    return (
        DEFAULT_INCIDENT_FIELDS
        | timestamps
        | {"report_kind": kind, "reporter": {"id": by}}
        | fields
    )


def make_topic_record(
    offset: int, value: dict | bytes | None, partition: int = 0, **fields
) -> dict:
    """Build a ``report_topic`` row holding raw bytes or a JSON-serialized ``report``."""
    row = {
        "partition_id": partition,
        "msg_offset": offset,
        "kafka_ts": START,
        "msg_value": value,
    }
    if isinstance(value, dict):
        message = {name: field for name, field in value.items() if name != "kafka_ts"}
        payload = json.dumps(message, default=datetime.isoformat)
        row |= {"msg_value": payload.encode(), "kafka_ts": value.get("kafka_ts", START)}
    return row | fields


def make_signal(signal_id: int, intent: str | None, minute: float, **fields) -> dict:
    """Build a ``citizen_signals`` row."""
    row = {
        "signal_id": signal_id,
        "citizen_id": 7,
        "signal_ts": at(minute),
        "intent": intent,
    }
    return DEFAULT_INCIDENT_FIELDS | row | fields


def make_decision_log_row(
    batch_id: int, new: int = 1, end: int = 0, minute: float = 0, **fields
) -> dict:
    """Build a ``decision_log`` row for the window that starts at ``minute``."""
    reason = "resolved_only" if end else "unattended" if new == 1 else "consensus_new"
    row = {
        "batch_id": batch_id,
        "batch_ts": at(batch_id / 2),
        "window_start": at(minute),
        "window_end": at(minute + 10),
        "new_count": new,
        "end_count": end,
        "first_event_ts": at(minute),
        "last_event_ts": at(minute),
        "decision_reason": reason,
    }
    return DEFAULT_INCIDENT_FIELDS | row | fields


def zone(district: str, neighborhood: str, *bounds: float) -> dict:
    """Build a ``zones`` row."""
    return dict(
        zip(
            TABLE_SCHEMAS["zones"].names, (district, neighborhood, *bounds), strict=True
        )
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each table, filling missing columns with null."""
    for name, table_rows in tables.items():
        path = Path(data_dir, f"{name}.parquet")
        path.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(table_rows, to_arrow_schema(TABLE_SCHEMAS[name]))
        pq.write_table(table, path / "_pending")
        (path / "_pending").rename(path / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(source)).create_view(name)
        return pa.table(connection.sql(sql))


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        map(_normalize_value, table[name].to_pylist())
        for name in columns or table.column_names
    ]
    return sort_rows(zip(*values, strict=True))


def sort_rows(tuples) -> list[tuple]:
    """Sort tuples with nulls first, using float values only to break ties."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0,) if v is None else (1,) if isinstance(v, float) else (2, v) for v in row
        ]
        return exact_key, [round(v, 7) for v in row if isinstance(v, float)]

    return sorted(tuples, key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that sorted rows match, tolerating floating-point error from summation order."""
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the SQL result."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(rows(actual), rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output for a DataFrame."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def read_data_files(data_dir: str) -> dict[str, bytes]:
    """Return the contents of every Parquet and CSV file under ``data_dir``, keyed by path."""
    paths = [
        path for ext in ("parquet", "csv") for path in Path(data_dir).rglob(f"*.{ext}")
    ]
    return {str(path): path.read_bytes() for path in paths if path.is_file()}


def remove_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest commit to simulate a crash just before the last micro-batch commits."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@contextmanager
def settings(spark, values: dict[str, str]):
    """Override Spark session configuration for the duration of a ``with`` block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return json.dumps(value) if isinstance(value, dict) else value


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
