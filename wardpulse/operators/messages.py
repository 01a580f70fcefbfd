"""Serialize and deserialize reports as the topic's JSON messages. Supports batch and streaming."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardpulse.functions.evaluation import built_once, prevent_inlining
from wardpulse.functions.geo import finite_or_null
from wardpulse.functions.rules import END, NEW, is_end, is_new
from wardpulse.functions.text import or_empty
from wardpulse.functions.time import format_iso_utc, parse_instant
from wardpulse.schemas import BOOLEAN, DOUBLE, REPORT_SCHEMA, STRING, schema_of

# The producer's (title, description, status) templates for each report kind.
REPORT_TEMPLATES = {
    NEW: ("Reporte de %s", "Ciudadano %d reporta %s", "open"),
    END: ("Cierre de %s", "Ciudadano %d indica fin de %s", "ended"),
}
REPORTER_ID_FORMAT = "cit-%04d"
PRODUCER_SOURCE = "emulator"

_JSON_SPACE = " \t\n\r"
# Randomly generated per process so that a sender cannot spoof it.
_SENTINEL_KEY = f"_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_suspect",
}


@built_once
def _insert_sentinel_key(column: str) -> Column:
    """Insert ``_SENTINEL_KEY`` before the final brace; null unless the text is UTF-8 ending in one.

    Spark's parser ignores trailing content after the first object. It sees this key only if the
    final brace is the one that closes that object.
    """
    raw = F.col(column).cast("string")
    trimmed = F.when(raw.endswith("}"), raw).otherwise(F.rtrim(raw, F.lit(_JSON_SPACE)))
    prefix = (
        trimmed.cast("binary")
        .substr(F.lit(1), F.octet_length(trimmed) - 1)
        .cast("string")
    )
    suffix = F.when(raw.contains('"'), f',"{_SENTINEL_KEY}":true}}').otherwise(
        f'"{_SENTINEL_KEY}":true}}'
    )
    return F.when(
        F.is_valid_utf8(raw) & trimmed.endswith("}"), F.concat(prefix, suffix)
    )


def parse_reports(
    records: DataFrame, fields: Sequence[str] = REPORT_SCHEMA.names
) -> DataFrame:
    """Parse the report ``fields`` from ``msg_value`` and add ``event_ts`` and ``is_well_formed``.

    Never fails on bad input. If the value isn't a single UTF-8 JSON object, all fields are null; a
    type mismatch nulls only that field. ``event_ts`` is ``reported_at`` as a timestamp, or null if
    it cannot be parsed.
    """
    fields = list(dict.fromkeys([*fields, "reported_at"]))
    projected_schema = StructType([REPORT_SCHEMA[name] for name in fields])
    schema = schema_of(projected_schema, **{_SENTINEL_KEY: BOOLEAN}, _suspect=STRING)

    parsed = records.withColumn("_text", _insert_sentinel_key("msg_value")).withColumn(
        "_json", prevent_inlining(F.from_json("_text", schema, _STRICT_JSON_OPTIONS))
    )

    # Syntax and type errors are both flagged as corrupt; reparse those few rows to tell them apart.
    corrupt_record = F.col("_json._suspect")
    well_formed = F.col("_json")[_SENTINEL_KEY].isNotNull() & (
        corrupt_record.isNull() | F.json_object_keys(corrupt_record).isNotNull()
    )
    message = F.when(F.col("is_well_formed"), F.col("_json"))
    reports = parsed.withColumn("is_well_formed", well_formed).select(
        *records.columns,
        "is_well_formed",
        *[message[name].alias(name) for name in fields],
    )
    return reports.withColumn(
        "event_ts", prevent_inlining(parse_instant("reported_at"))
    )


def parse_timestamped_reports(
    records: DataFrame, fields: Sequence[str] = REPORT_SCHEMA.names
) -> DataFrame:
    """Run ``parse_reports`` and drop records that are malformed or have no valid timestamp."""
    return parse_reports(records, fields).filter(F.col("event_ts").isNotNull())


def with_flags(reports: DataFrame) -> DataFrame:
    """Add ``is_new`` and ``is_end`` as 1 or 0."""
    return reports.withColumns(
        {"is_new": is_new().cast("int"), "is_end": is_end().cast("int")}
    )


def encode_reports(reports: DataFrame) -> DataFrame:
    """Add ``msg_key`` (the incident ID) and ``msg_value`` (all fields as JSON) to typed reports.

    Null fields are included, and ``reported_at`` is a UTC string with microsecond precision.
    """
    values = {
        field.name: (
            finite_or_null(field.name)
            if field.dataType == DOUBLE
            else F.col(field.name)
        )
        for field in REPORT_SCHEMA
    } | {"reported_at": format_iso_utc("reported_at")}
    message = F.struct(*[value.alias(name) for name, value in values.items()])
    return reports.withColumns(
        {
            "msg_key": F.col("incident_id"),
            "msg_value": F.to_json(message, {"ignoreNullFields": "false"}),
        }
    )


def render_reports(correlated: DataFrame) -> DataFrame:
    """Populate all report fields for signals that have been assigned to incidents."""

    def render_template(kind: str) -> Column:
        title, description, status = REPORT_TEMPLATES[kind]
        return F.struct(
            F.format_string(title, or_empty("type")).alias("title"),
            F.format_string(description, "citizen_id", or_empty("type")).alias(
                "description"
            ),
            F.lit(status).alias("status"),
        )

    rendered = F.when(is_end(), render_template(END)).otherwise(render_template(NEW))
    return correlated.withColumns(
        {
            "report_id": F.col("signal_id").cast("string"),
            "incident_id": F.col("incident_id").cast("string"),
            "title": rendered["title"],
            "description": rendered["description"],
            "incident_lat": F.col("lat"),
            "incident_lon": F.col("lon"),
            "reported_at": F.col("signal_ts"),
            "status": rendered["status"],
            "ended_at": F.lit(None).cast("string"),
            "source": F.lit(PRODUCER_SOURCE),
            "reporter": F.struct(
                F.format_string(REPORTER_ID_FORMAT, "citizen_id").alias("id")
            ),
        }
    )
