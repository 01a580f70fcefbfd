"""DuckDB SQL equivalents of ``plans.decision_log``."""

from wardpulse.operators.shared_sql import (
    EVENT_ID,
    FINAL_DECISIONS,
    GROUP,
    IS_LATEST_OF_EVENT,
    KEYS,
    truncate_to_millis,
    utc_date,
)

EXPORTED_DECISIONS = f"""
SELECT * EXCLUDE (batch_ts) REPLACE (
    {truncate_to_millis("window_start")} AS window_start, {truncate_to_millis("window_end")} AS window_end,
    {truncate_to_millis("first_event_ts")} AS first_event_ts, {truncate_to_millis("last_event_ts")} AS last_event_ts
)
FROM (SELECT DISTINCT * FROM decision_log)
"""

LATEST_DECISIONS = f"""
SELECT {EVENT_ID} AS event_id, * EXCLUDE (batch_ts),
    count(DISTINCT batch_id) OVER (PARTITION BY event_id) AS version_count
FROM decision_log QUALIFY {IS_LATEST_OF_EVENT}
"""

DECISION_HISTORY = f"""
WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY {GROUP} ORDER BY batch_id)
        - row_number() OVER (PARTITION BY {GROUP}, decision_reason ORDER BY batch_id) AS island
    FROM (SELECT DISTINCT * FROM decision_log)
),
phases AS (
    SELECT {GROUP}, decision_reason, min(batch_id) AS first_batch,
        arg_min(batch_ts, batch_id) AS valid_from, count(*) AS version_count,
        arg_max(new_count, batch_id) AS new_count, arg_max(end_count, batch_id) AS end_count
    FROM versions GROUP BY {GROUP}, decision_reason, island
)
SELECT {GROUP}, (row_number() OVER in_order)::INT AS phase_no, decision_reason, valid_from,
    lead(valid_from) OVER in_order AS valid_to, version_count, new_count, end_count
FROM phases WINDOW in_order AS (PARTITION BY {GROUP} ORDER BY first_batch)
"""

DECISION_ROLLUP = f"""
WITH {FINAL_DECISIONS},
leveled AS (SELECT *, unnest([0, 1, 2, 3]) AS rollup_level FROM finals)
SELECT rollup_level, if(rollup_level > 0, {utc_date("window_start")}, NULL) AS decision_date,
    if(rollup_level > 1, district, NULL) AS district, if(rollup_level > 2, type, NULL) AS type,
    count(*) AS decision_count,
    count(*) FILTER (decision_reason = 'unattended') AS unattended,
    count(*) FILTER (decision_reason = 'consensus_new') AS consensus_new,
    count(*) FILTER (decision_reason = 'resolved_only') AS resolved_only,
    sum(new_count)::BIGINT AS new_reports, sum(end_count)::BIGINT AS end_reports
FROM leveled GROUP BY 1, 2, 3, 4
"""

DECISION_EPISODES = f"""
WITH {FINAL_DECISIONS},
active AS (
    SELECT *, lag(window_start) OVER (PARTITION BY {KEYS} ORDER BY window_start) AS previous_start
    FROM finals WHERE decision_reason IN ('unattended', 'consensus_new')
),
stitched AS (
    SELECT *, max(if(previous_start + INTERVAL 10 MINUTE = window_start, NULL, window_start))
        OVER (PARTITION BY {KEYS} ORDER BY window_start) AS episode_start
    FROM active
)
SELECT {KEYS}, episode_start, arg_max(window_end, window_start) AS episode_end,
    count(*) AS window_count, sum(new_count)::BIGINT AS new_reports,
    max(new_count) AS peak_new_count,
    min(window_start) FILTER (decision_reason = 'consensus_new') AS first_consensus_start
FROM stitched GROUP BY ALL
"""

ZONE_STATUS_BOARD = f"""
WITH standing AS (
    SELECT *, decision_reason IN ('unattended', 'consensus_new') AS is_active
    FROM decision_log WHERE type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {KEYS} ORDER BY window_start DESC, batch_id DESC) = 1
)
SELECT district, neighborhood,
    coalesce(list(type ORDER BY type) FILTER (is_active), []) AS active_types,
    count(*) FILTER (decision_reason = 'resolved_only') AS closed_type_count,
    coalesce(sum(new_count) FILTER (is_active), 0)::BIGINT AS open_reports,
    max(window_start) AS last_window_start
FROM (SELECT DISTINCT district, neighborhood FROM zones)
LEFT JOIN standing USING (district, neighborhood) GROUP BY ALL
"""

UNATTENDED_FOLLOWUP = f"""
WITH {FINAL_DECISIONS}
SELECT {GROUP}, first(window_start) OVER next_hour AS next_window_start,
    coalesce(first(decision_reason) OVER next_hour, 'silent') AS outcome
FROM finals WINDOW next_hour AS (
    PARTITION BY {KEYS} ORDER BY epoch_us(window_start)
    RANGE BETWEEN 1 FOLLOWING AND 3600000000 FOLLOWING
)
QUALIFY decision_reason = 'unattended'
"""
