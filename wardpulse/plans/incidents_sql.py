"""DuckDB SQL equivalents of the queries in ``plans.incidents``."""

from wardpulse.operators.shared_sql import (
    CORRELATED,
    INCIDENTS,
    KEYS,
    floor_to,
    seconds_between,
    utc_date,
)

CORRELATED_SIGNALS = f"""
WITH RECURSIVE {CORRELATED}
SELECT signal_id, {KEYS}, signal_ts, incident_id, if(closes, 'end', 'new') AS report_kind,
    incident_id = signal_id AS opens_incident
FROM correlated
"""

ACTIVE_INCIDENTS = f"""
WITH RECURSIVE {CORRELATED}
SELECT {KEYS}, incident_id, min(signal_ts) AS opened_ts, max(signal_ts) AS last_signal_ts,
    count(*) AS signal_count, count(DISTINCT citizen_id) AS citizen_count
FROM correlated GROUP BY ALL HAVING bool_or(is_latest AND NOT closes)
"""

INCIDENT_LIFECYCLES = f"""
WITH {INCIDENTS},
told AS (
    SELECT incident_id, opened_ts, closed_ts,
        first([{KEYS}] ORDER BY reported_at, district NULLS LAST, neighborhood NULLS LAST,
            type NULLS LAST) FILTER (report_kind = 'new') AS origin,
        count(*) AS report_count, count(DISTINCT reporter.id) AS reporter_count,
        count(*) FILTER (report_kind = 'new' AND reported_at > closed_ts) > 0 AS reopened
    FROM incidents JOIN reports USING (incident_id) WHERE reported_at IS NOT NULL GROUP BY 1, 2, 3
)
SELECT incident_id, origin[1] AS district, origin[2] AS neighborhood, origin[3] AS type,
    opened_ts, closed_ts, {seconds_between("opened_ts", "closed_ts")} AS open_seconds,
    report_count, reporter_count, reopened
FROM told
"""

RESOLUTION_TIME_PERCENTILES = f"""
WITH {INCIDENTS},
typed AS (
    SELECT incident_id, date_trunc('week', {utc_date("opened_ts")})::DATE AS week_start,
        {seconds_between("opened_ts", "closed_ts")} AS duration, min(type) AS type
    FROM incidents JOIN reports USING (incident_id)
    WHERE report_kind = 'new' AND reported_at = opened_ts GROUP BY ALL
),
weeks AS (
    SELECT type, week_start, count(*) AS incident_count, count(duration) AS closed_count,
        list(duration ORDER BY duration NULLS LAST) AS durations
    FROM typed GROUP BY ALL
)
SELECT * EXCLUDE (durations), durations[(50 * closed_count + 99) // 100] AS p50_seconds,
    durations[(90 * closed_count + 99) // 100] AS p90_seconds,
    durations[(99 * closed_count + 99) // 100] AS p99_seconds
FROM weeks
"""

OPEN_INCIDENT_BACKLOG = f"""
WITH {INCIDENTS},
changes AS (
    SELECT opened_ts AS ts, 1 AS change FROM incidents
    UNION ALL
    SELECT closed_ts, -1 FROM incidents WHERE closed_ts IS NOT NULL
),
levels AS (
    SELECT *, (sum(change) OVER (ORDER BY ts))::BIGINT AS level
    FROM (FROM changes UNION ALL SELECT DISTINCT {floor_to("ts", 3600)}, 0 FROM changes)
)
SELECT {floor_to("ts", 3600)} AS hour_start, count(*) FILTER (change = 1) AS opened_count,
    count(*) FILTER (change = -1) AS closed_count, arg_max(level, ts) AS open_at_end,
    max(level) AS peak_open
FROM levels GROUP BY ALL
"""

INCIDENT_KNOCK_ON = """
WITH firsts AS (
    SELECT incident_id, reported_at, district, type FROM reports
    WHERE report_kind = 'new' AND incident_id IS NOT NULL AND reported_at IS NOT NULL
        AND district IS NOT NULL AND type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY reported_at, district, type) = 1
),
counted AS (SELECT *, count(*) OVER (PARTITION BY type) AS first_count FROM firsts)
SELECT a.type AS first_type, b.type AS next_type, count(DISTINCT a.incident_id) AS followed_count,
    first_count, followed_count / first_count AS followed_share
FROM counted a JOIN firsts b ON a.district = b.district AND a.type <> b.type
    AND b.reported_at > a.reported_at AND b.reported_at <= a.reported_at + INTERVAL 30 MINUTE
GROUP BY a.type, b.type, first_count
"""
