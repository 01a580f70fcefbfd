"""DuckDB SQL equivalents of ``streaming.intake``."""

from wardpulse.operators.shared_sql import MESSAGES, utc_date

INGEST_OUTCOMES = f"""
WITH {MESSAGES}
SELECT partition_id, msg_offset,
    CASE WHEN msg_value IS NULL OR octet_length(msg_value) = 0 THEN 'empty'
        WHEN NOT is_well_formed THEN 'malformed' WHEN event_ts IS NULL THEN 'bad_time'
        WHEN report_kind IN ('new', 'end') THEN 'accepted' ELSE 'bad_kind' END AS outcome,
    report_id, if(outcome = 'accepted', {utc_date("event_ts")}, NULL) AS event_date
FROM messages
"""

UNIQUE_REPORTS = f"""
WITH {MESSAGES}
SELECT partition_id, msg_offset, kafka_ts, report_id, report_kind, incident_id, description
FROM messages WHERE is_well_formed
QUALIFY report_id IS NULL
    OR row_number() OVER (PARTITION BY report_id ORDER BY kafka_ts, partition_id, msg_offset) = 1
"""

RESUMED_POSITIONS = """
WITH commits AS (
    SELECT partition_id, arg_max(end_offset, batch_no) AS end_offset
    FROM offset_log WHERE is_committed GROUP BY ALL
),
records AS (
    SELECT *,
        coalesce(end_offset, min(msg_offset) OVER (PARTITION BY partition_id)) AS resume_offset
    FROM report_topic LEFT JOIN commits USING (partition_id)
)
SELECT partition_id, resume_offset, count(*) FILTER (msg_offset >= resume_offset) AS records_read,
    greatest(max(msg_offset) + 1, resume_offset) AS next_offset,
    next_offset - resume_offset - records_read AS lost_offsets
FROM records GROUP BY partition_id, resume_offset
"""
