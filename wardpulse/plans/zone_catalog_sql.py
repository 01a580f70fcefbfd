"""DuckDB SQL equivalents of the queries in ``plans.zone_catalog``."""

from wardpulse.operators.shared_sql import trim_whitespace

_LINES = rf"""
trimmed AS (SELECT file_id, line_no, {trim_whitespace("line_text")} AS line FROM zone_lines),
split AS (
    SELECT *, line = '' OR (line_no = 1 AND starts_with(lower(line), 'distrito,')) AS is_skipped,
        [{trim_whitespace("field")} FOR field IN string_split(rtrim(line, ','), ',')] AS fields
    FROM trimmed
),
lines AS (
    SELECT *, NOT is_skipped AND len(fields) >= 6 AS is_zone,
        is_zone AND NOT list_bool_and([
            regexp_full_match(bound, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            FOR bound IN fields[3:6]
        ]) AS is_bad
    FROM split
),
loaded AS (
    SELECT file_id, line_no, fields[1] AS district, fields[2] AS neighborhood,
        TRY_CAST(fields[3] AS DOUBLE) AS lat_min, TRY_CAST(fields[4] AS DOUBLE) AS lat_max,
        TRY_CAST(fields[5] AS DOUBLE) AS lon_min, TRY_CAST(fields[6] AS DOUBLE) AS lon_max
    FROM lines WHERE is_zone AND file_id NOT IN (SELECT file_id FROM lines WHERE is_bad)
)"""

LOADED_ZONES = f"WITH {_LINES} SELECT * FROM loaded"

FILE_VALIDATION_RESULTS = f"""
WITH {_LINES}
SELECT file_id, count(*) AS line_count, count(*) FILTER (is_zone) AS zone_line_count,
    count(*) FILTER (NOT is_skipped AND NOT is_zone) AS short_line_count,
    min(line_no) FILTER (is_bad) AS first_bad_line,
    CASE WHEN bool_or(is_bad) THEN 'bad_number' WHEN bool_or(is_zone) THEN 'ok'
        ELSE 'no_zones' END AS verdict
FROM lines GROUP BY file_id
"""

MERGED_CATALOG = f"""
WITH {_LINES},
winners AS (
    SELECT * FROM loaded WHERE lat_min < lat_max AND lon_min < lon_max
    QUALIFY row_number() OVER (
        PARTITION BY district, neighborhood ORDER BY file_id DESC, line_no DESC
    ) = 1
)
SELECT * EXCLUDE (file_id, line_no), 'updated' AS action, file_id
FROM winners SEMI JOIN zones USING (district, neighborhood)
UNION ALL
SELECT * EXCLUDE (file_id, line_no), 'inserted', file_id
FROM winners ANTI JOIN zones USING (district, neighborhood)
UNION ALL
SELECT DISTINCT *, 'kept', NULL FROM zones ANTI JOIN winners USING (district, neighborhood)
"""

ZONE_OVERLAPS = """
WITH boxes AS (SELECT DISTINCT * FROM zones),
pairs AS (
    SELECT a.district AS district_a, a.neighborhood AS neighborhood_a,
        b.district AS district_b, b.neighborhood AS neighborhood_b,
        least(a.lat_max, b.lat_max) - greatest(a.lat_min, b.lat_min) AS height,
        least(a.lon_max, b.lon_max) - greatest(a.lon_min, b.lon_min) AS width
    FROM boxes a JOIN boxes b ON [a.district, a.neighborhood] < [b.district, b.neighborhood]
)
SELECT * EXCLUDE (height, width), count(*) AS box_pairs, sum(height * width) AS overlap_area
FROM pairs WHERE height > 0 AND width > 0 GROUP BY ALL
"""
