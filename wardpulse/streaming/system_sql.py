"""DuckDB SQL equivalent of the ``streaming.system`` pipeline."""

from wardpulse.operators.shared_sql import (
    CORRELATED,
    DECISIONS,
    EVENT_ID,
    EVENT_STATUS,
    GROUP,
    KEYS,
    floor_to,
)

SIGNALLED_DECISIONS = f"""
WITH RECURSIVE {CORRELATED},
dated AS (
    SELECT {KEYS}, signal_ts AS event_ts, {floor_to("signal_ts", 600)} AS window_start,
        if(closes, 'end', 'new') AS report_kind,
        if(isfinite(lat), lat, NULL) AS incident_lat, if(isfinite(lon), lon, NULL) AS incident_lon
    FROM correlated
),
{DECISIONS}
SELECT {GROUP}, new_count, end_count, decision_reason, {EVENT_STATUS} AS status,
    coalesce(lat_avg, 0) AS lat, coalesce(lon_avg, 0) AS lon, {EVENT_ID} AS event_id
FROM decisions
"""
