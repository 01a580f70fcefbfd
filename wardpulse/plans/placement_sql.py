"""DuckDB SQL equivalents of the queries in ``plans.placement``."""

from wardpulse.operators.shared_sql import BOX_CONTAINS_POINT, trim_whitespace

ASSIGNED_ZONES = f"""
WITH placed AS (
    SELECT *, coalesce(
        (SELECT list_sort(list(DISTINCT [z.district, z.neighborhood])) FROM zones z
        WHERE {BOX_CONTAINS_POINT}), []
    ) AS holders
    FROM reports
)
SELECT report_id, kafka_ts, incident_lat, incident_lon, holders[1][1] AS zone_district,
    holders[1][2] AS zone_neighborhood, len(holders)::INT AS zone_count
FROM placed
"""

_IS_CLAIMED = "z.district = r.district AND z.neighborhood = r.neighborhood"

ZONE_MISMATCHES = f"""
WITH placed AS (
    SELECT district, neighborhood, EXISTS (FROM zones z WHERE {_IS_CLAIMED}) AS in_catalog,
        CASE WHEN incident_lat IS NULL OR incident_lon IS NULL THEN 'unknown'
            WHEN EXISTS (FROM zones z WHERE {BOX_CONTAINS_POINT} AND {_IS_CLAIMED}) THEN 'claimed'
            WHEN EXISTS (FROM zones z WHERE {BOX_CONTAINS_POINT}) THEN 'other' ELSE 'outside' END AS place
    FROM reports r
)
SELECT district, neighborhood, in_catalog, count(*) AS report_count,
    count(*) FILTER (place = 'unknown') AS no_position,
    count(*) FILTER (place = 'claimed') AS inside_claimed,
    count(*) FILTER (place = 'other') AS inside_other,
    count(*) FILTER (place = 'outside') AS outside_all
FROM placed GROUP BY ALL
"""

NEAREST_ZONES = f"""
WITH strays AS (
    SELECT DISTINCT incident_lat, incident_lon FROM reports
    WHERE incident_lat BETWEEN -90 AND 90 AND incident_lon BETWEEN -180 AND 180
        AND NOT EXISTS (FROM zones WHERE {BOX_CONTAINS_POINT})
),
near AS (
    SELECT s.*, district, neighborhood, round(sqrt(
        pow(incident_lat - least(greatest(incident_lat, lat_min), lat_max), 2)
        + pow(incident_lon - least(greatest(incident_lon, lon_min), lon_max), 2)
    ), 9) AS distance_deg
    FROM strays s JOIN zones ON incident_lat BETWEEN lat_min - 0.02 AND lat_max + 0.02
    WHERE lat_min < lat_max AND lon_min < lon_max AND distance_deg <= 0.01
)
SELECT incident_lat, incident_lon, district AS zone_district, neighborhood AS zone_neighborhood,
    distance_deg
FROM strays LEFT JOIN near USING (incident_lat, incident_lon)
QUALIFY row_number() OVER (
    PARTITION BY incident_lat, incident_lon ORDER BY distance_deg, district, neighborhood
) = 1
"""

_NORMALIZED_ZONE = f"""[
    lower(nfc_normalize({trim_whitespace("district")})),
    lower(nfc_normalize({trim_whitespace("neighborhood")}))
]"""

REPAIRED_NAMES = f"""
WITH claims AS (
    SELECT district, neighborhood, {_NORMALIZED_ZONE} AS plain, count(*) AS report_count
    FROM reports GROUP BY ALL
),
spellings AS (SELECT DISTINCT district, neighborhood, {_NORMALIZED_ZONE} AS plain FROM zones),
matches AS (
    SELECT r.district, r.neighborhood, report_count,
        CASE WHEN bool_or({_IS_CLAIMED}) THEN 'exact' WHEN count(z.district) = 1 THEN 'repaired'
            WHEN count(z.district) > 1 THEN 'ambiguous' ELSE 'unknown' END AS match_kind,
        first([z.district, z.neighborhood] ORDER BY ({_IS_CLAIMED}) DESC) AS best
    FROM claims r LEFT JOIN spellings z ON z.plain = r.plain GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (best), if(match_kind = 'ambiguous', NULL, best[1]) AS zone_district,
    if(match_kind = 'ambiguous', NULL, best[2]) AS zone_neighborhood
FROM matches
"""
