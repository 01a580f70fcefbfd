"""DuckDB SQL equivalents of the queries in ``plans.health``."""

from wardpulse.operators.shared_sql import (
    EVENT_ID,
    GROUP,
    floor_to,
    seconds_between,
    utc_date,
)

CONSUMER_LAG = f"""
SELECT batch_no, b.partition_id, batch_ts, end_offset, max(msg_offset) + 1 AS head_offset,
    greatest(head_offset - end_offset, 0) AS lag
FROM offset_log b LEFT JOIN report_topic r
    ON r.partition_id = b.partition_id AND kafka_ts < {floor_to("batch_ts", 1)}
GROUP BY batch_no, b.partition_id, batch_ts, end_offset
"""

JOB_INTERRUPTIONS = f"""
WITH batches AS (
    SELECT batch_id, min(batch_ts) AS batch_ts, count(*) AS caught_up_decisions
    FROM (SELECT DISTINCT batch_id, batch_ts, {GROUP} FROM decision_log) GROUP BY batch_id
)
SELECT batch_id AS resumed_batch_id, lag(batch_ts) OVER by_id AS last_seen_ts,
    batch_ts AS resumed_ts,
    {seconds_between("last_seen_ts", "resumed_ts")} - 30 * (batch_id - lag(batch_id) OVER by_id)
        AS lost_seconds,
    caught_up_decisions
FROM batches WINDOW by_id AS (ORDER BY batch_id) QUALIFY lost_seconds >= 120
"""

DECISION_LATENCY = f"""
WITH events AS (
    SELECT {EVENT_ID} AS event_id, min(first_event_ts) AS reported_ts, min(batch_ts) AS decided_ts
    FROM decision_log GROUP BY ALL
),
timed AS (
    SELECT event_id, reported_ts, decided_ts,
        min(sent_ts) FILTER (status_code BETWEEN 200 AND 299) AS accepted_ts
    FROM events LEFT JOIN delivery_log USING (event_id) GROUP BY ALL
)
SELECT {utc_date("decided_ts")} AS decision_date, count(*) AS event_count,
    count(accepted_ts) AS delivered_count,
    count(*) FILTER (accepted_ts <= reported_ts + INTERVAL 2 MINUTE) AS timely_count,
    avg({seconds_between("reported_ts", "decided_ts")}) AS mean_decide_seconds,
    avg({seconds_between("decided_ts", "accepted_ts")}) AS mean_deliver_seconds,
    max({seconds_between("reported_ts", "accepted_ts")}) AS max_total_seconds
FROM timed GROUP BY ALL
"""
