"""DuckDB SQL equivalents of the queries in ``plans.lateness``."""

from wardpulse.operators.shared_sql import TIMESTAMPED_TOPIC, GROUP, reason, utc_date

_REPLAYED = f"""{TIMESTAMPED_TOPIC},
replayed AS (
    SELECT *, window_start + INTERVAL 10 MINUTE AS window_end, max(event_ts) OVER earlier AS clock,
        max(event_ts) FILTER (event_ts <= kafka_ts + INTERVAL 5 MINUTE) OVER earlier
            AS guarded_clock,
        clock - INTERVAL 15 MINUTE AS watermark
    FROM dated WINDOW earlier AS (
        ORDER BY epoch_us(slot_start) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)"""

LATE_REPORTS = f"""
WITH {_REPLAYED}
SELECT partition_id, msg_offset, slot_start, event_ts, window_end, watermark
FROM replayed WHERE window_end <= watermark
"""

UPDATE_LOG = f"""
WITH {_REPLAYED},
versions AS (
    SELECT DISTINCT slot_start, {GROUP},
        count(*) FILTER (report_kind = 'new') OVER so_far AS new_count,
        count(*) FILTER (report_kind = 'end') OVER so_far AS end_count
    FROM replayed WHERE watermark IS NULL OR window_end > watermark
    WINDOW so_far AS (PARTITION BY {GROUP} ORDER BY slot_start)
)
SELECT *, {reason()} AS decision_reason FROM versions WHERE decision_reason IS NOT NULL
"""

WATERMARK_DELAY_TRADEOFF = f"""
WITH {_REPLAYED},
delayed AS (SELECT *, unnest([5, 10, 15, 30, 60]) AS delay_minutes FROM replayed),
tried AS (SELECT *, unnest([true, false]) AS guarded FROM delayed)
SELECT {utc_date("kafka_ts")} AS arrival_date, delay_minutes, guarded, count(*) AS report_count,
    count(*) FILTER (window_end <= if(guarded, guarded_clock, clock) - to_minutes(delay_minutes))
        AS late_count
FROM tried GROUP BY ALL
"""

WATERMARK_CULPRITS = f"""
WITH {_REPLAYED},
losses AS (
    SELECT clock, count(*) AS dropped_reports, max(slot_start) AS last_drop_slot FROM replayed
    WHERE window_end <= watermark AND coalesce(window_end > guarded_clock - to_minutes(15), true)
        AND event_ts <= kafka_ts + INTERVAL 5 MINUTE
    GROUP BY clock, slot_start
),
charged AS (
    SELECT * FROM losses JOIN dated ON event_ts = clock AND slot_start < last_drop_slot
    QUALIFY row_number() OVER (
        PARTITION BY last_drop_slot ORDER BY partition_id DESC, msg_offset DESC
    ) = 1
)
SELECT partition_id, msg_offset, reporter.id AS reporter_id, kafka_ts, event_ts,
    sum(dropped_reports)::BIGINT AS dropped_reports, max(last_drop_slot) AS last_drop_slot
FROM charged GROUP BY ALL
"""
