"""DuckDB SQL equivalents of the queries in ``plans.reporters``."""

from wardpulse.operators.shared_sql import TIMESTAMPED_ARCHIVE, GROUP, utc_date

REPORTER_ACTIVITY = f"""
WITH sent AS (
    SELECT DISTINCT reporter.id AS reporter_id, report_id, reported_at FROM reports
    WHERE reporter.id IS NOT NULL AND reported_at IS NOT NULL
),
timed AS (
    SELECT *, epoch_us(reported_at) - lag(epoch_us(reported_at)) OVER in_order AS gap,
        count(*) OVER (in_order RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS in_hour
    FROM sent WINDOW in_order AS (PARTITION BY reporter_id ORDER BY epoch_us(reported_at))
)
SELECT reporter_id, count(*) AS report_count, min(reported_at) AS first_report_ts,
    max(reported_at) AS last_report_ts, count(DISTINCT {utc_date("reported_at")}) AS active_days,
    count(*) FILTER (gap < 120000000) AS too_soon_count, max(in_hour) AS peak_hour_count
FROM timed GROUP BY reporter_id
"""

_TRUST_STEPS = ",".join(f"""
trust_{step + 1} AS MATERIALIZED (
    SELECT reporter_id, count(*) AS vote_count, avg(support) AS trust FROM (
        SELECT v.reporter_id,
            (0.5 + coalesce(sum(t.trust) FILTER (o.report_kind = v.report_kind), 0))
                / (1 + coalesce(sum(t.trust), 0)) AS support
        FROM votes v
        LEFT JOIN votes o ON o.group_no = v.group_no AND o.reporter_id <> v.reporter_id
        LEFT JOIN trust_{step} t ON t.reporter_id = o.reporter_id
        GROUP BY v.reporter_id, v.group_no, v.report_kind
    ) GROUP BY reporter_id
)""" for step in range(10))

REPORTER_TRUST = f"""
WITH {TIMESTAMPED_ARCHIVE},
votes AS MATERIALIZED (
    SELECT DISTINCT reporter.id AS reporter_id, dense_rank() OVER (ORDER BY {GROUP}) AS group_no,
        report_kind
    FROM dated WHERE reporter.id IS NOT NULL AND report_kind IN ('new', 'end')
),
trust_0 AS (SELECT DISTINCT reporter_id, 0.5::DOUBLE AS trust FROM votes), {_TRUST_STEPS}
SELECT * FROM trust_10
"""
