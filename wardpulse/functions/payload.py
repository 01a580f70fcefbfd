"""Column expressions that map decisions to incident API payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardpulse.functions.evaluation import built_once
from wardpulse.functions.geo import finite_or_null
from wardpulse.functions.rules import RESOLVED_ONLY
from wardpulse.functions.text import or_empty
from wardpulse.functions.time import format_iso_utc
from wardpulse.schemas import DOUBLE, PAYLOAD_SCHEMA, ZONE, ZONE_AND_TYPE

# Constants and description format expected by the API.
PAYLOAD_SOURCE = "spark"
DEFAULT_CITY = "Madrid"
ACTIVE = "active"
CLOSED = "closed"
DESCRIPTION_FORMAT = "status=%s; rule=%s; new=%d; end=%d; district=%s; neighborhood=%s"


@built_once
def event_id() -> Column:
    """Build the event ID by joining zone, type and window start (epoch milliseconds) with ``_``.

    IDs can collide across groups, since names may contain underscores and null is treated as empty.
    """
    start_millis = F.unix_millis("window_start").cast("string")
    return F.concat_ws("_", *map(or_empty, ZONE_AND_TYPE), start_millis)


@built_once
def event_status() -> Column:
    """Return ``closed`` for a decision with only ``end`` reports, otherwise ``active``."""
    has_only_end_reports = (F.col("end_count") > 0) & (F.col("new_count") == 0)
    is_resolved = F.col("decision_reason") == RESOLVED_ONLY
    return F.when(is_resolved | has_only_end_reports, CLOSED).otherwise(ACTIVE)


def event_description() -> Column:
    """Format a decision's status, rule, counts and zone as a single line."""
    return F.format_string(
        DESCRIPTION_FORMAT,
        event_status(),
        or_empty("decision_reason"),
        "new_count",
        "end_count",
        *map(or_empty, ZONE),
    )


def _finite_or_zero(column: str) -> Column:
    return F.coalesce(finite_or_null(column), F.lit(0.0))


@built_once
def payload_columns(city: str = DEFAULT_CITY) -> tuple[Column, ...]:
    """Return the twelve payload columns for a decision row.

    Values are never null: missing strings become empty, and missing or non-finite numbers become 0.
    """
    values = {
        "source": F.lit(PAYLOAD_SOURCE),
        "category": or_empty("type"),
        "status": event_status(),
        "city": F.lit(city),
        "street": or_empty("neighborhood"),
        "street_number": F.lit(""),
        "lat": _finite_or_zero("lat_avg"),
        "lon": _finite_or_zero("lon_avg"),
        "start_ts_utc": format_iso_utc("window_start"),
        "end_ts_utc": format_iso_utc("window_end"),
        "description": event_description(),
        "event_id": event_id(),
    }
    return tuple(values[name].alias(name) for name in PAYLOAD_SCHEMA.names)


@built_once
def payload_body() -> Column:
    """Serialize the row's payload fields as a JSON object."""
    fields = [
        (
            _finite_or_zero(field.name).alias(field.name)
            if field.dataType == DOUBLE
            else field.name
        )
        for field in PAYLOAD_SCHEMA
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


@built_once
def call_succeeded() -> Column:
    """Return whether ``status_code`` is 2xx; false if the request raised an exception."""
    return F.col("status_code").isNotNull() & F.col("status_code").between(200, 299)
