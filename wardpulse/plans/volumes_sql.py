"""DuckDB SQL equivalents of the queries in ``plans.volumes``."""

from wardpulse.operators.shared_sql import KEYS, floor_to, utc_date

TOP_ZONES_DAILY = f"""
WITH counted AS (
    SELECT {utc_date("reported_at")} AS report_date, {KEYS},
        count(DISTINCT reporter.id) AS reporter_count, count(*) AS report_count
    FROM reports
    WHERE report_kind = 'new' AND reported_at IS NOT NULL
        AND district || neighborhood || type IS NOT NULL
    GROUP BY ALL
)
SELECT report_date, type,
    (row_number() OVER (
        PARTITION BY report_date, type
        ORDER BY reporter_count DESC, report_count DESC, district, neighborhood
    ))::INT AS zone_rank,
    district, neighborhood, reporter_count, report_count
FROM counted QUALIFY zone_rank <= 10
"""

REPORT_SURGES = f"""
WITH hours AS (
    SELECT district, type, {floor_to("kafka_ts", 3600)} AS hour_start,
        count(*) FILTER (report_kind = 'new') AS report_count
    FROM reports GROUP BY ALL
)
SELECT h.*, coalesce(sum(b.report_count), 0)::BIGINT AS baseline_count,
    h.report_count / (nullif(baseline_count, 0) / 168) AS surge_ratio
FROM hours h LEFT JOIN hours b
    ON h.district IS NOT DISTINCT FROM b.district AND h.type IS NOT DISTINCT FROM b.type
    AND b.hour_start < h.hour_start AND b.hour_start >= h.hour_start - INTERVAL 168 HOUR
WHERE h.report_count >= 10
    AND h.hour_start >= (SELECT min(hour_start) FROM hours) + INTERVAL 168 HOUR
GROUP BY 1, 2, 3, 4 HAVING 168 * h.report_count >= 10 * baseline_count
"""
