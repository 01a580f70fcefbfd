"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules define a reference query for each job, written for clarity rather than scale, and the
tests compare job output against them. Nothing here depends on DuckDB's time zone.
"""

KEYS = "district, neighborhood, type"
GROUP = f"window_start, {KEYS}"


def _floor_micros(ts: str, micros: str) -> str:
    return f"make_timestamptz(epoch_us({ts}) - (epoch_us({ts}) % {micros} + {micros}) % {micros})"


def floor_to(ts: str, seconds: int | str) -> str:
    """Return SQL that floors a timestamp to an epoch-aligned interval of ``seconds``."""
    return _floor_micros(ts, f"({seconds} * 1000000::BIGINT)")


def truncate_to_millis(ts: str) -> str:
    """Return SQL that truncates a timestamp to milliseconds."""
    return _floor_micros(ts, "1000")


def trim_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing ASCII whitespace."""
    return f"trim({text}, concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13)))"


def utc_date(ts: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({ts}))::DATE"


def seconds_between(start_ts: str, end_ts: str) -> str:
    """Return SQL for the fractional seconds from ``start_ts`` to ``end_ts``."""
    return f"(epoch_us({end_ts}) - epoch_us({start_ts})) / 1e6"


def parse_timestamp(text: str) -> str:
    """Return SQL that parses an ISO-8601 timestamp with seconds; the offset defaults to UTC-4."""
    local_pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
    truncated = rf"regexp_replace({text}, '(\.\d{{6}})\d+', '\1')"
    return rf"""TRY_CAST(CASE
        WHEN regexp_full_match({text}, '{local_pattern}(Z|[+-]\d\d:\d\d)') THEN {truncated}
        WHEN regexp_full_match({text}, '{local_pattern}') THEN {truncated} || '-04:00'
    END AS TIMESTAMPTZ)"""


def reason(new_count: str = "new_count", end_count: str = "end_count") -> str:
    """Return SQL that derives the decision reason from the new and end report counts."""
    return f"""CASE
        WHEN {new_count} = 0 AND {end_count} > 0 THEN 'resolved_only'
        WHEN {new_count} = 1 AND {end_count} = 0 THEN 'unattended'
        WHEN {new_count} > 1 AND {end_count} = 0 THEN 'consensus_new'
    END"""


def _json_string_fields(*fields: str) -> str:
    return ", ".join(f"doc ->> '{field}' AS {field}" for field in fields)


def _json_numeric_fields(*fields: str) -> str:
    return ", ".join(
        f"CASE WHEN json_type(doc, '{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
        f"THEN (doc ->> '{field}')::DOUBLE END AS {field}"
        for field in fields
    )


KIND_COUNTS = """
    count(*) FILTER (report_kind = 'new') AS new_count,
    count(*) FILTER (report_kind = 'end') AS end_count"""

EVENT_ID = "concat(district, '_', neighborhood, '_', type, '_', epoch_ms(window_start))"

EVENT_STATUS = """if(
    decision_reason = 'resolved_only' OR (end_count > 0 AND new_count = 0), 'closed', 'active'
)"""

EVENT_DESCRIPTION = f"""concat(
    'status=', {EVENT_STATUS}, '; rule=', decision_reason, '; new=', new_count,
    '; end=', end_count, '; district=', district, '; neighborhood=', neighborhood)"""

IS_LOCATED = """
    incident_lat BETWEEN -90 AND 90 AND incident_lon BETWEEN -180 AND 180
    AND NOT (incident_lat = 0 AND incident_lon = 0)"""

BOX_CONTAINS_POINT = """
    lat_min <= incident_lat AND incident_lat < lat_max
    AND lon_min <= incident_lon AND incident_lon < lon_max"""

MESSAGES = f"""
bodies AS (SELECT *, try(decode(msg_value)) AS body FROM report_topic),
objects AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS doc
    FROM bodies
),
fields AS (
    SELECT partition_id, msg_offset, msg_value, doc IS NOT NULL AS is_well_formed,
        {_json_string_fields("report_id", "report_kind", "incident_id", "type", "title", "description")},
        {_json_string_fields("district", "neighborhood")},
        {_json_numeric_fields("incident_lat", "incident_lon", "lat", "lon")},
        {_json_string_fields("reported_at", "status", "ended_at", "source")},
        CASE WHEN json_type(doc, 'reporter') = 'OBJECT'
            THEN struct_pack(id := (doc ->> '$.reporter.id')) END AS reporter,
        kafka_ts
    FROM objects
),
messages AS MATERIALIZED (SELECT *, {parse_timestamp("reported_at")} AS event_ts FROM fields)"""

TIMESTAMPED_TOPIC = f"""{MESSAGES},
dated AS (
    SELECT *, {floor_to("event_ts", 600)} AS window_start, {floor_to("kafka_ts", 30)} AS slot_start
    FROM messages WHERE event_ts IS NOT NULL
)"""

TIMESTAMPED_ARCHIVE = f"""
dated AS (
    SELECT *, reported_at AS event_ts, {floor_to("reported_at", 600)} AS window_start,
        {floor_to("kafka_ts", 30)} AS slot_start
    FROM reports WHERE reported_at IS NOT NULL
)"""

DECISIONS = f"""
judged AS (
    SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, {KEYS}, {KIND_COUNTS},
        min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
        avg(incident_lat) AS lat_avg, avg(incident_lon) AS lon_avg, {reason()} AS decision_reason
    FROM dated GROUP BY {GROUP}
),
decisions AS (SELECT * FROM judged WHERE decision_reason IS NOT NULL)"""

PAYLOADS = f"""
SELECT 'spark' AS source, coalesce(type, '') AS category, {EVENT_STATUS} AS status,
    'Madrid' AS city, coalesce(neighborhood, '') AS street, '' AS street_number,
    if(isfinite(lat_avg), lat_avg, 0) AS lat, if(isfinite(lon_avg), lon_avg, 0) AS lon,
    strftime(make_timestamp(epoch_us(window_start)), '%Y-%m-%dT%H:%M:%SZ') AS start_ts_utc,
    strftime(make_timestamp(epoch_us(window_end)), '%Y-%m-%dT%H:%M:%SZ') AS end_ts_utc,
    {EVENT_DESCRIPTION} AS description, {EVENT_ID} AS event_id
FROM decisions"""

FINAL_DECISIONS = f"""
finals AS (
    SELECT * FROM decision_log
    QUALIFY row_number() OVER (PARTITION BY {GROUP} ORDER BY batch_id DESC) = 1
)"""

IS_LATEST_OF_EVENT = f"""row_number() OVER (
    PARTITION BY {EVENT_ID}
    ORDER BY batch_id DESC, district NULLS FIRST, neighborhood NULLS FIRST, type NULLS FIRST
) = 1"""

INCIDENTS = """
openings AS (
    SELECT incident_id, min(reported_at) AS opened_ts FROM reports
    WHERE report_kind = 'new' AND incident_id IS NOT NULL AND reported_at IS NOT NULL
    GROUP BY incident_id
),
incidents AS (
    SELECT incident_id, opened_ts,
        min(reported_at) FILTER (report_kind = 'end' AND reported_at >= opened_ts) AS closed_ts
    FROM openings JOIN reports USING (incident_id) GROUP BY ALL
)"""

# Recursive CTE that assigns signals to incidents, in order within each zone and type.
CORRELATED = f"""
signals AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY {KEYS}) AS line,
        row_number() OVER (PARTITION BY {KEYS} ORDER BY signal_ts, signal_id) AS step
    FROM (SELECT DISTINCT * FROM citizen_signals WHERE intent IN ('fresh', 'reuse', 'end'))
),
walk AS (
    SELECT line, step, signal_id AS incident_id, false AS closes FROM signals WHERE step = 1
    UNION ALL
    SELECT s.line, s.step, if(w.closes OR s.intent = 'fresh', s.signal_id, w.incident_id),
        NOT w.closes AND s.intent = 'end'
    FROM walk w JOIN signals s ON s.line = w.line AND s.step = w.step + 1
),
correlated AS (
    SELECT *, step = max(step) OVER (PARTITION BY line) AS is_latest
    FROM signals JOIN walk USING (line, step)
)"""

# Connected components. Requires nodes(node) and links(a, b), with each edge in both directions.
COMPONENTS = """
reached AS (
    SELECT node, node AS other FROM nodes
    UNION
    SELECT b, other FROM reached JOIN links ON a = node WHERE other < b
),
components AS (SELECT node, min(other) AS component FROM reached GROUP BY node)"""
