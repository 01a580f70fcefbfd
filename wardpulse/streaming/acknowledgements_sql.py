"""DuckDB reference query for ``streaming.acknowledgements``."""

from wardpulse.operators.shared_sql import EVENT_ID

ACKNOWLEDGED_DECISIONS = f"""
WITH emitted AS (SELECT DISTINCT {EVENT_ID} AS event_id, batch_id, batch_ts FROM decision_log)
SELECT d.*, count(sent_ts) > 0 AS acknowledged, min(sent_ts) AS first_ack_ts
FROM emitted d LEFT JOIN delivery_log c ON c.event_id = d.event_id AND c.batch_id = d.batch_id
    AND status_code BETWEEN 200 AND 299
    AND sent_ts BETWEEN batch_ts AND batch_ts + INTERVAL 10 MINUTE
GROUP BY ALL
"""
