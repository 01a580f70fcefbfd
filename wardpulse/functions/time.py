"""Timestamp helpers that use epoch microseconds to be independent of the session time zone.

Durations are integer microseconds throughout the library, e.g. ``10 * MINUTE``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardpulse.functions.evaluation import built_once

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# UTC offset for client timestamps without a time zone and for the analysts' CSV files.
LOCAL_OFFSET = "-04:00"

_DATE = r"\d{4}-\d\d-\d\d"
_OFFSET = r"Z|[+-]\d\d(?::?\d\d)?"
_FULL_TIMESTAMP_PATTERN = rf"\A{_DATE}T\d\d:\d\d:\d\d(?:\.\d+)?(?:{_OFFSET})\z"
_PARTIAL_TIMESTAMP_PATTERN = (
    rf"\A({_DATE})(?:[T ](\d\d:\d\d)(?::(\d\d(?:[.,]\d+)?))?({_OFFSET})?)?\z"
)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def time_bucket_index(ts: Column | str, width: int) -> Column:
    """Return the index of the epoch-aligned bucket of size ``width`` containing ``ts``."""
    return floor_div(F.unix_micros(ts), width)


def slot_start(ts: Column | str, width: Column | int) -> Column:
    """Return the start of the epoch-aligned bucket of size ``width`` containing ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def add_duration(ts: Column | str, duration: Column | int) -> Column:
    """Add ``duration`` microseconds to ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) + duration)


def elapsed_micros(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the microseconds elapsed from ``start_ts`` to ``end_ts``."""
    return F.unix_micros(end_ts) - F.unix_micros(start_ts)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(ts, DAY).cast("int"))


def format_interval(duration: int) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{duration} microseconds"


def instant(text: str) -> Column:
    """Create a timestamp literal from an ISO-8601 string with a time zone."""
    return F.lit(text).cast("timestamp")


@built_once
def parse_instant(column: str) -> Column:
    """Parse ISO-8601 strings as timestamps truncated to microseconds; invalid input yields null.

    Strings without an offset use ``LOCAL_OFFSET``. A plain cast would use the session time zone and
    assign today's date to ``10:00``, so input is first normalized to a full date, time and offset.
    """
    text = F.col(column)

    def extract(group: int, default: str) -> Column:
        matched = F.regexp_extract(text, _PARTIAL_TIMESTAMP_PATTERN, group)
        return F.when(matched == "", default).otherwise(matched)

    seconds = F.translate(extract(3, "00"), ",", ".")
    normalized = F.format_string(
        "%sT%s:%s%s",
        extract(1, ""),
        extract(2, "00:00"),
        seconds,
        extract(4, LOCAL_OFFSET),
    )
    return (
        F.when(text.rlike(_FULL_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_PARTIAL_TIMESTAMP_PATTERN), normalized)
        .try_cast("timestamp")
    )


def format_iso_utc(ts: Column | str) -> Column:
    """Format a timestamp like ``2025-01-31T10:20:00Z``, with fractional seconds only if nonzero."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_string = F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch).cast("string")
    return F.concat(F.replace(utc_string, F.lit(" "), F.lit("T")), F.lit("Z"))
