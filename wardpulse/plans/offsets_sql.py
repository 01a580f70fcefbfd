"""DuckDB SQL equivalents of the queries in ``plans.offsets``."""

from wardpulse.operators.shared_sql import MESSAGES, truncate_to_millis

OFFSET_GAPS = """
SELECT partition_id, lag(msg_offset) OVER by_offset + 1 AS first_missing,
    msg_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing_count,
    lag(kafka_ts) OVER by_offset AS before_ts, kafka_ts AS after_ts
FROM report_topic WINDOW by_offset AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY missing_count > 0
"""

MICRO_BATCH_METRICS = f"""
WITH {MESSAGES},
ranges AS (
    SELECT *, lag(end_offset) OVER (PARTITION BY partition_id ORDER BY batch_no) AS start_offset
    FROM offset_log
),
batches AS (
    SELECT batch_no, count(msg_offset) AS input_records, count(event_ts) AS usable_reports,
        count(event_ts) FILTER (report_kind = 'new') AS new_reports,
        count(event_ts) FILTER (report_kind = 'end') AS end_reports,
        max(max(event_ts)) OVER (ORDER BY batch_no) - INTERVAL 15 MINUTE AS watermark
    FROM ranges r LEFT JOIN messages m ON m.partition_id = r.partition_id
        AND msg_offset >= start_offset AND msg_offset < end_offset
    GROUP BY batch_no
)
SELECT * EXCLUDE (watermark), {truncate_to_millis("watermark")} AS next_watermark FROM batches
"""
