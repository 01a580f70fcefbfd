"""DuckDB SQL equivalents of ``plans.faults``."""

from wardpulse.operators.shared_sql import (
    COMPONENTS,
    TIMESTAMPED_ARCHIVE,
    FINAL_DECISIONS,
    GROUP,
)

DUPLICATE_INCIDENT_GROUPS = f"""
WITH RECURSIVE {TIMESTAMPED_ARCHIVE},
taken AS (SELECT * FROM dated WHERE report_kind = 'new' AND incident_id IS NOT NULL),
nodes AS (SELECT incident_id AS node, min(event_ts) AS opened_ts FROM taken GROUP BY ALL),
links AS MATERIALIZED (
    SELECT DISTINCT p.incident_id AS a, q.incident_id AS b FROM taken p JOIN taken q USING ({GROUP})
    WHERE district <> '' AND neighborhood <> '' AND type <> ''
),
{COMPONENTS}
SELECT node AS incident_id,
    first(node) OVER (PARTITION BY component ORDER BY opened_ts, node) AS canonical_id,
    count(*) OVER (PARTITION BY component) AS group_size
FROM nodes JOIN components USING (node)
"""

OUTAGE_AREAS = f"""
WITH RECURSIVE {FINAL_DECISIONS},
nodes AS MATERIALIZED (
    SELECT {GROUP}, [district, neighborhood] AS place, row_number() OVER (ORDER BY {GROUP}) AS node
    FROM finals SEMI JOIN zones USING (district, neighborhood)
    WHERE type IS NOT NULL AND decision_reason IN ('unattended', 'consensus_new')
),
boxes AS (SELECT * FROM zones WHERE lat_min < lat_max AND lon_min < lon_max),
adjacent AS (
    SELECT [a.district, a.neighborhood] AS here, [b.district, b.neighborhood] AS there
    FROM boxes a JOIN boxes b ON greatest(
        a.lat_min - b.lat_max, b.lat_min - a.lat_max, a.lon_min - b.lon_max, b.lon_min - a.lon_max
    ) <= 0.003
    UNION
    SELECT place, place FROM nodes
),
links AS MATERIALIZED (
    SELECT p.node AS a, q.node AS b
    FROM nodes p JOIN adjacent ON here = p.place JOIN nodes q ON q.place = there AND q.type = p.type
    WHERE abs(epoch_us(p.window_start) - epoch_us(q.window_start)) <= 600000000
),
{COMPONENTS}
SELECT m.window_start, m.district, m.neighborhood, m.type, l.window_start AS area_start,
    l.district AS area_district, l.neighborhood AS area_neighborhood,
    count(*) OVER (PARTITION BY component) AS area_members,
    count(DISTINCT m.place) OVER (PARTITION BY component) AS area_zones
FROM nodes m JOIN components c ON c.node = m.node JOIN nodes l ON l.node = component
"""
