"""DuckDB SQL for the ground-truth counts and baseline of the ``models.volumes`` forecast."""

from wardpulse.operators.shared_sql import utc_date

DAILY_VOLUMES = f"""
WITH openings AS (
    SELECT district, {utc_date("kafka_ts")} AS arrival_date,
        DATE '2025-03-24' + unnest(range(7))::INT AS forecast_date
    FROM reports WHERE report_kind = 'new' AND district IS NOT NULL
)
SELECT district, forecast_date, count(*) FILTER (arrival_date = forecast_date) AS actual_count,
    count(*) FILTER (arrival_date BETWEEN '2025-03-03' AND '2025-03-23') / 21 AS mean_count
FROM openings GROUP BY ALL HAVING min(arrival_date) < '2025-03-24'
"""
