"""DuckDB SQL equivalents of ``streaming.decisions``."""

from wardpulse.operators.shared_sql import (
    TIMESTAMPED_TOPIC,
    DECISIONS,
    GROUP,
    PAYLOADS,
    reason,
)

STREAMED_DECISIONS = f"WITH {TIMESTAMPED_TOPIC}, {DECISIONS} SELECT * FROM decisions"

STREAMED_PAYLOADS = f"WITH {TIMESTAMPED_TOPIC}, {DECISIONS} {PAYLOADS}"

DECISIONS_ACROSS_RESTART = f"""
WITH {TIMESTAMPED_TOPIC},
runs AS (SELECT *, if(kafka_ts < TIMESTAMPTZ '2025-04-04 19:05:00Z', 1, 2) AS run_no FROM dated),
kept AS (
    SELECT * FROM runs
    QUALIFY run_no = 1 OR coalesce(
        window_start + INTERVAL 10 MINUTE
            > max(event_ts) FILTER (run_no = 1) OVER () - INTERVAL 15 MINUTE,
        true
    )
),
emitted AS (
    SELECT DISTINCT run_no, {GROUP},
        count(*) FILTER (report_kind = 'new') OVER so_far AS new_count,
        count(*) FILTER (report_kind = 'end') OVER so_far AS end_count
    FROM kept WINDOW so_far AS (PARTITION BY {GROUP} ORDER BY run_no)
)
SELECT *, {reason()} AS decision_reason FROM emitted WHERE decision_reason IS NOT NULL
"""
