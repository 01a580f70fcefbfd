"""DuckDB SQL equivalent of ``streaming.alerts``."""

UNATTENDED_ALERTS = """
WITH openings AS (
    SELECT incident_id, min(kafka_ts) AS opened_ts, opened_ts + INTERVAL 30 MINUTE AS deadline_ts
    FROM reports WHERE report_kind = 'new' GROUP BY incident_id
)
SELECT incident_id, opened_ts, deadline_ts FROM openings JOIN reports USING (incident_id)
WHERE kafka_ts <= deadline_ts
    AND deadline_ts < (SELECT max(kafka_ts) FROM reports) - INTERVAL 15 MINUTE
GROUP BY incident_id, opened_ts, deadline_ts
HAVING count(*) FILTER (report_kind = 'end') = 0
    AND count(DISTINCT reporter.id) FILTER (report_kind = 'new') < 2
"""
