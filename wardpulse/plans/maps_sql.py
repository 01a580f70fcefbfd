"""DuckDB SQL equivalents of the queries in ``plans.maps``."""

from wardpulse.operators.shared_sql import COMPONENTS, IS_LOCATED, parse_timestamp

REPORT_HEATMAP = f"""
WITH tiled AS (
    SELECT *, floor(incident_lat * cells_per_degree)::BIGINT AS cell_y,
        floor(incident_lon * cells_per_degree)::BIGINT AS cell_x,
        count(type) OVER (PARTITION BY cells_per_degree, cell_y, cell_x, type) AS of_type
    FROM (
        SELECT *, unnest([10, 100, 1000]) AS cells_per_degree FROM reports
        WHERE report_kind = 'new' AND {IS_LOCATED}
    )
)
SELECT cells_per_degree, cell_y, cell_x, count(*) AS report_count,
    count(DISTINCT incident_id) AS incident_count,
    first(type ORDER BY of_type DESC, type) AS top_type
FROM tiled GROUP BY ALL
"""

REPORT_HOTSPOTS = f"""
WITH RECURSIVE placed AS (
    SELECT *, floor(incident_lat * 1000)::BIGINT AS y, floor(incident_lon * 1000)::BIGINT AS x
    FROM reports WHERE report_kind = 'new' AND incident_id IS NOT NULL AND {IS_LOCATED}
),
nodes AS (
    SELECT y, x, row_number() OVER (ORDER BY y, x) AS node FROM placed
    GROUP BY y, x HAVING count(DISTINCT incident_id) >= 3
),
links AS MATERIALIZED (
    SELECT p.node AS a, q.node AS b
    FROM nodes p JOIN nodes q ON q.y BETWEEN p.y - 1 AND p.y + 1 AND abs(p.x - q.x) <= 1
),
{COMPONENTS}
SELECT arg_min(y, node) AS cell_y, arg_min(x, node) AS cell_x, count(DISTINCT node) AS cell_count,
    count(*) AS report_count, count(DISTINCT incident_id) AS incident_count,
    avg(incident_lat) AS lat_avg, avg(incident_lon) AS lon_avg
FROM placed JOIN nodes USING (y, x) JOIN components USING (node) GROUP BY component
"""

NEARBY_ACTIVE_EVENTS = f"""
WITH active AS (
    SELECT event_id, category, lat, lon, epoch_us({parse_timestamp("start_ts_utc")}) AS start
    FROM api_incidents
    WHERE status = 'active' AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
        AND NOT (lat = 0 AND lon = 0) AND start IS NOT NULL
),
near AS (
    SELECT a.event_id, b.event_id AS other_id, 2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    ))) AS metres
    FROM active a JOIN active b ON a.category = b.category AND a.event_id <> b.event_id
    WHERE abs(a.start - b.start) <= 1800000000 AND metres <= 2000
)
SELECT event_id, count(other_id) AS near_count,
    first(other_id ORDER BY round(metres, 3), other_id) AS nearest_event_id,
    first(metres ORDER BY round(metres, 3), other_id) AS nearest_metres
FROM active LEFT JOIN near USING (event_id) GROUP BY event_id
"""
