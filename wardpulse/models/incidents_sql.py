"""DuckDB SQL for the ground-truth labels that ``models.incidents`` predicts."""

from wardpulse.operators.shared_sql import INCIDENTS, seconds_between

_TEST_START = "TIMESTAMPTZ '2025-03-24 00:00:00Z'"

CONFIRMATIONS = f"""
WITH {INCIDENTS}
SELECT incident_id, opened_ts, count(DISTINCT reporter.id) >= 2 AS confirmed
FROM openings JOIN reports USING (incident_id)
WHERE opened_ts >= {_TEST_START} AND report_kind = 'new'
    AND reported_at <= opened_ts + INTERVAL 30 MINUTE
GROUP BY ALL
"""

_ALL_DURATIONS = f"""
WITH {INCIDENTS}
SELECT incident_id, {seconds_between("opened_ts", "closed_ts")} / 60 AS actual_minutes
FROM incidents
"""

DURATIONS = f"{_ALL_DURATIONS} WHERE opened_ts >= {_TEST_START}"

TRAINING_DURATIONS = f"{_ALL_DURATIONS} WHERE closed_ts < {_TEST_START}"
