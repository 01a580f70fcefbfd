"""DuckDB SQL equivalent of ``streaming.registry``."""

from wardpulse.operators.shared_sql import CORRELATED, KEYS

INCIDENT_REGISTRY = f"""
WITH RECURSIVE {CORRELATED}
SELECT incident_id, {KEYS}, min(signal_ts) AS opened_ts, max(signal_ts) AS last_signal_ts,
    count(*) AS signal_count,
    CASE WHEN bool_or(closes) THEN 'closed' WHEN bool_or(is_latest) THEN 'active'
        ELSE 'replaced' END AS incident_state
FROM correlated GROUP BY incident_id, {KEYS}
"""
