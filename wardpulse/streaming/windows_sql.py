"""DuckDB SQL equivalents of the ``streaming.windows`` jobs."""

from wardpulse.operators.shared_sql import (
    BOX_CONTAINS_POINT,
    TIMESTAMPED_ARCHIVE,
    TIMESTAMPED_TOPIC,
    GROUP,
    KEYS,
    KIND_COUNTS,
    floor_to,
    reason,
)

CURRENT_DECISIONS = f"""
WITH {TIMESTAMPED_ARCHIVE},
marked AS (SELECT *, kafka_ts < TIMESTAMPTZ '2025-03-28 19:05:00Z' AS is_early FROM dated),
counted AS (
    SELECT {GROUP}, {KIND_COUNTS}, count(*) FILTER (is_early AND report_kind = 'new') AS early_new,
        count(*) FILTER (is_early AND report_kind = 'end') AS early_end
    FROM marked GROUP BY ALL
)
SELECT {GROUP}, new_count, end_count, {reason()} AS decision_reason,
    decision_reason IS NULL AS retracted
FROM counted WHERE NOT retracted OR {reason("early_new", "early_end")} IS NOT NULL
"""

CLOSED_WINDOWS = f"""
WITH {TIMESTAMPED_TOPIC},
credible AS (SELECT * FROM dated WHERE event_ts <= kafka_ts + INTERVAL 5 MINUTE)
SELECT {GROUP}, {KIND_COUNTS}, {reason()} AS decision_reason FROM credible
WHERE window_start + INTERVAL 10 MINUTE <= (SELECT max(event_ts) FROM credible) - INTERVAL 15 MINUTE
GROUP BY {GROUP} HAVING decision_reason IS NOT NULL
"""

GEO_DECISIONS = f"""
WITH {TIMESTAMPED_ARCHIVE},
placed AS (
    SELECT *, [district, neighborhood] AS claimed, coalesce(
        (SELECT min([z.district, z.neighborhood]) FROM zones z WHERE {BOX_CONTAINS_POINT}), claimed
    ) AS place
    FROM dated
)
SELECT window_start, place[1] AS district, place[2] AS neighborhood, type, {KIND_COUNTS},
    count(*) FILTER (place IS DISTINCT FROM claimed) AS moved_count, {reason()} AS decision_reason
FROM placed GROUP BY window_start, place, type HAVING decision_reason IS NOT NULL
"""

SLIDING_CONSENSUS = f"""
WITH slid AS (
    SELECT *, {floor_to("reported_at", 300)} - to_minutes(unnest([0, 5])) AS window_start
    FROM reports WHERE reported_at IS NOT NULL AND report_kind IN ('new', 'end')
)
SELECT window_start, {KEYS}, count(*) AS new_count, min(reported_at) AS first_new_ts,
    max(reported_at) AS last_new_ts
FROM slid GROUP BY ALL HAVING count(*) >= 2 AND bool_and(report_kind = 'new')
"""
