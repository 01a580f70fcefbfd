"""DuckDB SQL equivalents of ``plans.decisions``."""

from wardpulse.operators.shared_sql import (
    TIMESTAMPED_ARCHIVE,
    TIMESTAMPED_TOPIC,
    DECISIONS,
    GROUP,
    KIND_COUNTS,
    PAYLOADS,
    reason,
)

TOPIC_DECISIONS = f"WITH {TIMESTAMPED_TOPIC}, {DECISIONS} SELECT * FROM decisions"

ARCHIVE_DECISIONS = f"WITH {TIMESTAMPED_ARCHIVE}, {DECISIONS} SELECT * FROM decisions"

ARCHIVE_PAYLOADS = f"WITH {TIMESTAMPED_ARCHIVE}, {DECISIONS} {PAYLOADS}"

DECISION_CHANGES = f"""
WITH {TIMESTAMPED_ARCHIVE},
marked AS (SELECT *, kafka_ts < TIMESTAMPTZ '2025-03-28 19:05:00Z' AS in_base FROM dated),
counted AS (
    SELECT {GROUP}, {KIND_COUNTS},
        count(*) FILTER (in_base AND report_kind = 'new') AS old_new,
        count(*) FILTER (in_base AND report_kind = 'end') AS old_end,
        {reason("old_new", "old_end")} AS old_reason, {reason()} AS decision_reason
    FROM marked GROUP BY {GROUP} HAVING NOT bool_and(in_base)
)
SELECT {GROUP},
    CASE WHEN old_reason IS NULL THEN 'insert' WHEN decision_reason IS NULL THEN 'delete'
        ELSE 'update' END AS action,
    old_reason, new_count, end_count, decision_reason
FROM counted WHERE coalesce(old_reason, decision_reason) IS NOT NULL
"""
