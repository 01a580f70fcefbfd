"""DuckDB SQL equivalents of the queries in ``plans.reports``."""

from wardpulse.operators.shared_sql import CORRELATED, IS_LOCATED, MESSAGES, utc_date
from wardpulse.schemas import REPORT_SCHEMA

# All published columns except the JSON payload, whose exact serialization may vary.
RENDERED_REPORTS = f"""
WITH RECURSIVE {CORRELATED}
SELECT signal_id, incident_id::VARCHAR AS msg_key, if(closes, 'end', 'new') AS report_kind,
    concat(if(closes, 'Cierre de ', 'Reporte de '), type) AS title,
    concat('Ciudadano ', citizen_id, if(closes, ' indica fin de ', ' reporta '), type)
        AS description,
    if(closes, 'ended', 'open') AS status, printf('cit-%04d', citizen_id) AS reporter_id
FROM correlated
"""

DECODED_REPORTS = f"""
WITH {MESSAGES}
SELECT * EXCLUDE (msg_value, is_well_formed),
    if(report_kind = 'new', 1, 0) AS is_new, if(report_kind = 'end', 1, 0) AS is_end
FROM messages
"""

MERGED_ARCHIVE = f"""
WITH {MESSAGES},
versions AS (
    SELECT report_id, true AS archived, kafka_ts, reported_at, description, incident_lat
    FROM reports
    UNION ALL
    SELECT report_id, false, kafka_ts, event_ts, description, incident_lat FROM messages
)
SELECT report_id,
    CASE WHEN NOT bool_or(archived) OVER (PARTITION BY report_id) THEN 'inserted'
        WHEN archived THEN 'kept' ELSE 'updated' END AS action,
    kafka_ts, reported_at, description, incident_lat
FROM versions WHERE report_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY report_id ORDER BY kafka_ts DESC, archived DESC, reported_at DESC NULLS LAST,
        description DESC NULLS LAST, incident_lat DESC NULLS LAST
) = 1
"""

QUALITY_PROFILE = f"""
SELECT {utc_date("kafka_ts")} AS arrival_date, source, count(*) AS report_count,
    count(report_id) - count(DISTINCT report_id) AS repeated_ids,
    count(*) FILTER (coalesce(report_kind, '') NOT IN ('new', 'end')) AS bad_kind,
    count(*) FILTER (report_kind = 'new' AND status IS DISTINCT FROM 'open')
        + count(*) FILTER (report_kind = 'end' AND status IS DISTINCT FROM 'ended')
        AS status_conflict,
    count(*) - count(*) FILTER (district <> '' AND neighborhood <> '' AND type <> '')
        AS missing_key,
    count(*) - count(reporter.id) AS missing_reporter,
    count(*) - count(reported_at) AS missing_time,
    count(*) FILTER (reported_at > kafka_ts + INTERVAL 5 MINUTE) AS future_time,
    count(*) - count(*) FILTER ({IS_LOCATED}) AS bad_position
FROM reports GROUP BY ALL
"""

KEY_DRIFT = f"""
WITH {MESSAGES},
keyed AS (
    SELECT kafka_ts, json_keys(doc) AS keys,
        unnest(list_distinct(keys || {REPORT_SCHEMA.names})) AS key
    FROM objects WHERE doc IS NOT NULL
)
SELECT {utc_date("kafka_ts")} AS arrival_date,
    if(key IN keys, 'undeclared', 'missing') AS deviation, key, count(*) AS message_count,
    min(kafka_ts) AS first_seen_ts
FROM keyed WHERE (key IN keys) <> (key IN {REPORT_SCHEMA.names}) GROUP BY ALL
"""
