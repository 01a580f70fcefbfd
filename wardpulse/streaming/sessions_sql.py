"""DuckDB SQL equivalent of ``streaming.sessions``."""

from wardpulse.operators.shared_sql import TIMESTAMPED_ARCHIVE, KEYS, KIND_COUNTS

REPORT_SESSIONS = f"""
WITH {TIMESTAMPED_ARCHIVE},
spaced AS (
    SELECT *, lag(event_ts) OVER (PARTITION BY {KEYS} ORDER BY event_ts) AS previous_ts FROM dated
),
placed AS (
    SELECT *, max(if(event_ts <= previous_ts + INTERVAL 15 MINUTE, NULL, event_ts))
        OVER (PARTITION BY {KEYS} ORDER BY event_ts) AS first_event_ts
    FROM spaced
)
SELECT {KEYS}, first_event_ts, max(event_ts) AS last_event_ts, count(*) AS report_count,
    {KIND_COUNTS}
FROM placed GROUP BY ALL
"""
