"""DuckDB SQL equivalents of ``plans.api``."""

from wardpulse.operators.shared_sql import (
    EVENT_DESCRIPTION,
    EVENT_ID,
    EVENT_STATUS,
    IS_LATEST_OF_EVENT,
    PAYLOADS,
    floor_to,
)

# Dry-run outcome columns. Omits the body and error, whose exact text is implementation-specific.
_DRY_RUN = """event_id,
    CASE WHEN lat = 0 AND lon = 0 THEN NULL WHEN '' IN (category, street) THEN 422
        WHEN status = 'closed' THEN 200 ELSE 201 END AS status_code,
    coalesce(status_code < 300, false) AS ok"""

DRY_RUN_OUTCOMES = f"SELECT {_DRY_RUN} FROM api_incidents"

MERGED_STORE = f"""
WITH offered AS (
    SELECT {EVENT_ID} AS event_id, coalesce(type, '') AS category, {EVENT_STATUS} AS status,
        coalesce(neighborhood, '') AS street, if(isfinite(lat_avg), lat_avg, 0) AS lat,
        if(isfinite(lon_avg), lon_avg, 0) AS lon, {EVENT_DESCRIPTION} AS description,
        batch_ts AS stored_ts
    FROM decision_log QUALIFY {IS_LATEST_OF_EVENT}
),
taken AS (
    SELECT o.event_id, if(s.event_id IS NULL, 'inserted', 'updated') AS action,
        o.* EXCLUDE (event_id)
    FROM offered o LEFT JOIN api_incidents s ON s.event_id = o.event_id
    WHERE s.event_id IS NULL OR o.stored_ts > s.stored_ts
)
SELECT * FROM taken
UNION ALL
SELECT event_id, 'kept', category, status, street, lat, lon, description, stored_ts
FROM api_incidents ANTI JOIN taken USING (event_id)
"""

STORE_FINDINGS = f"""
WITH expected AS (
    SELECT {EVENT_ID} AS event_id, {EVENT_STATUS} AS status, {EVENT_DESCRIPTION} AS description
    FROM decision_log WHERE batch_ts <= (SELECT max(stored_ts) FROM api_incidents)
    QUALIFY {IS_LATEST_OF_EVENT}
)
SELECT event_id,
    CASE WHEN s.status IS NULL THEN 'missing' WHEN e.status IS NULL THEN 'unlogged'
        WHEN e.status <> s.status THEN 'status_differs'
        WHEN e.description <> s.description THEN 'description_differs' END AS finding,
    e.status AS expected_status, s.status AS stored_status
FROM expected e FULL JOIN api_incidents s USING (event_id) WHERE finding IS NOT NULL
"""

RETRY_QUEUE = f"""
WITH latest AS (
    SELECT {EVENT_ID} AS event_id, max(batch_id) AS batch_id FROM decision_log GROUP BY ALL
)
SELECT event_id, batch_id, count(attempt_id) AS attempts, max(sent_ts) AS last_sent_ts,
    last(status_code ORDER BY sent_ts, attempt_id) AS last_status_code,
    CASE WHEN attempts = 0 THEN 'never_sent' WHEN last_status_code IS NULL THEN 'raised'
        ELSE 'refused' END AS cause
FROM latest LEFT JOIN delivery_log USING (event_id, batch_id)
GROUP BY event_id, batch_id HAVING count(*) FILTER (status_code BETWEEN 200 AND 299) = 0
"""

RETRY_OUTCOMES = f"""
WITH decisions AS (SELECT * FROM decision_log QUALIFY {IS_LATEST_OF_EVENT})
SELECT {_DRY_RUN} FROM ({PAYLOADS}) SEMI JOIN ({RETRY_QUEUE}) USING (event_id)
"""

API_OUTAGES = f"""
WITH calls AS (
    SELECT *, {floor_to("sent_ts", 300)} AS bucket,
        coalesce(status_code NOT BETWEEN 200 AND 299, true) AS failed
    FROM delivery_log
),
judged AS (SELECT *, avg(failed::INT) OVER (PARTITION BY bucket) > 0.5 AS is_bad FROM calls),
placed AS (
    SELECT *, max(bucket) FILTER (NOT is_bad) OVER (ORDER BY bucket) AS last_good FROM judged
)
SELECT min(bucket) AS outage_start, max(bucket) + INTERVAL 5 MINUTE AS outage_end,
    count(*) AS call_count, count(*) FILTER (failed) AS failed_count,
    count(*) - count(status_code) AS raised_count,
    count(DISTINCT event_id) FILTER (failed) AS affected_events
FROM placed WHERE is_bad GROUP BY last_good HAVING failed_count >= 3
"""
