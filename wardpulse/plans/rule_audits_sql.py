"""DuckDB SQL equivalents of the queries in ``plans.rule_audits``."""

from wardpulse.operators.shared_sql import (
    TIMESTAMPED_ARCHIVE,
    DECISIONS,
    EVENT_ID,
    GROUP,
    KEYS,
    KIND_COUNTS,
    floor_to,
    reason,
    seconds_between,
)

UNDECIDED_WINDOWS = f"""
WITH {TIMESTAMPED_ARCHIVE},
counted AS (
    SELECT {GROUP}, {KIND_COUNTS}, count(*) - new_count - end_count AS other_count,
        max(event_ts) FILTER (report_kind = 'new') AS last_new_ts,
        max(event_ts) FILTER (report_kind = 'end') AS last_end_ts
    FROM dated GROUP BY {GROUP}
)
SELECT {GROUP}, if(new_count = 0, 'no_kind', 'mixed') AS cause, * EXCLUDE ({GROUP})
FROM counted WHERE (new_count = 0) = (end_count = 0)
"""

STALE_DECISIONS = f"""
WITH {TIMESTAMPED_ARCHIVE},
running AS (
    SELECT {GROUP}, slot_start,
        count(*) FILTER (report_kind = 'new') OVER so_far AS news,
        count(*) FILTER (report_kind = 'end') OVER so_far AS ends
    FROM dated WINDOW so_far AS (PARTITION BY {GROUP} ORDER BY slot_start)
)
SELECT {GROUP}, arg_max({reason("news", "ends")}, slot_start) AS stale_reason,
    min(slot_start) FILTER (news > 0 AND ends > 0) AS stale_since,
    max(news) AS new_count, max(ends) AS end_count
FROM running GROUP BY {GROUP} HAVING stale_reason IS NOT NULL AND stale_since IS NOT NULL
"""

WINDOW_SIZE_COMPARISON = f"""
WITH {TIMESTAMPED_ARCHIVE},
counted AS (
    SELECT window_minutes, {floor_to("event_ts", "window_minutes * 60")} AS start, {KEYS},
        {KIND_COUNTS}, count(*) AS reports
    FROM (SELECT *, unnest([5, 10, 30, 60]) AS window_minutes FROM dated) GROUP BY ALL
)
SELECT window_minutes, type,
    count(*) FILTER (new_count = 0 AND end_count > 0) AS resolved_only,
    count(*) FILTER (new_count > 1 AND end_count = 0) AS consensus_new,
    count(*) FILTER (new_count = 1 AND end_count = 0) AS unattended,
    count(*) FILTER (new_count > 0 AND end_count > 0) AS mixed,
    count(*) FILTER (new_count = 0 AND end_count = 0) AS no_kind,
    sum(reports)::BIGINT AS report_count
FROM counted GROUP BY ALL
"""

CONSENSUS_REPORTER_AUDIT = f"""
WITH {TIMESTAMPED_ARCHIVE},
consensus AS (
    SELECT * FROM dated
    QUALIFY report_kind = 'new'
        AND count(*) FILTER (report_kind = 'end') OVER (PARTITION BY {GROUP}) = 0
)
SELECT {GROUP}, count(*) AS new_count,
    count(DISTINCT report_id) + count(*) - count(report_id) AS distinct_reports,
    count(DISTINCT reporter.id) AS distinct_reporters,
    count(*) - count(reporter.id) AS anonymous_count,
    CASE WHEN distinct_reports = 1 THEN 'retry_only' WHEN distinct_reporters >= 2 THEN 'confirmed'
        WHEN anonymous_count > 0 THEN 'unknown' ELSE 'single_reporter' END AS verdict
FROM consensus GROUP BY {GROUP} HAVING count(*) >= 2
"""

TIME_TO_CONSENSUS = f"""
WITH {TIMESTAMPED_ARCHIVE},
active AS (
    SELECT {GROUP}, list(kafka_ts ORDER BY kafka_ts) AS arrivals
    FROM dated WHERE report_kind IN ('new', 'end') GROUP BY ALL HAVING bool_and(report_kind = 'new')
),
waits AS (SELECT *, {seconds_between("arrivals[1]", "arrivals[2]")} AS wait FROM active)
SELECT district, type, count(*) AS active_groups, count(wait) AS consensus_groups,
    count(*) FILTER ({floor_to("arrivals[1]", 30)} = {floor_to("arrivals[2]", 30)})
        AS same_trigger_groups,
    avg(wait) AS mean_wait_seconds, max(wait) AS max_wait_seconds
FROM waits GROUP BY ALL
"""

EVENT_ID_COLLISIONS = f"""
WITH {TIMESTAMPED_ARCHIVE}, {DECISIONS}
SELECT {EVENT_ID} AS event_id, {GROUP}, new_count, end_count,
    count(*) OVER (PARTITION BY event_id) AS group_count
FROM decisions QUALIFY group_count > 1
"""
