"""Brute-force DuckDB reference queries for testing the spatial jobs. They read views named after the tables."""

from tallymap.plans.boundaries.sql import SHAPE_CTES
from tallymap.plans.precincts.sql import TALLY_CTES
from tallymap.plans.sites.sql import IS_ELEVEN_DAY


def _haversine_meters(x1: str, y1: str, x2: str, y2: str) -> str:
    sin_half_dlat = f"sin(radians({y2} - {y1}) / 2)"
    sin_half_dlon = f"sin(radians({x2} - {x1}) / 2)"
    haversine = f"{sin_half_dlat} ^ 2 + cos(radians({y1})) * cos(radians({y2})) * {sin_half_dlon} ^ 2"
    return f"2 * 6371008.8 * asin(sqrt(least({haversine}, 1)))"


_LOCATION_CTES = f"""
{SHAPE_CTES},
points AS (
    SELECT site_id, county_id, address, {IS_ELEVEN_DAY} AS is_early,
           geom.coordinates[1][1][1][1] AS x, geom.coordinates[1][1][1][2] AS y, x <> 0 OR y <> 0 AS is_geocoded
    FROM sites
),
contained AS (
    SELECT site_id, s.county_id, s.area_key
    FROM points JOIN boxes o ON x BETWEEN west AND east AND y BETWEEN south AND north
    JOIN steps s ON s.county_id = o.county_id AND s.area_key = o.area_key
    GROUP BY ALL
    HAVING count(*) FILTER ((a[2] > y) <> (b[2] > y) AND x - a[1] < (y - a[2]) * (b[1] - a[1]) / (b[2] - a[2])) % 2 = 1
        OR bool_or((b[1] - a[1]) * (y - a[2]) = (b[2] - a[2]) * (x - a[1])
                   AND x BETWEEN least(a[1], b[1]) AND greatest(a[1], b[1])
                   AND y BETWEEN least(a[2], b[2]) AND greatest(a[2], b[2]))
),
links AS (
    SELECT DISTINCT a.county_id, a.area_key, b.county_id AS other_county, b.area_key AS other_key
    FROM segments a JOIN segments b USING (x1, y1, x2, y2)
),
nearest AS (
    SELECT county_id, area_key, first(site_id ORDER BY meters, site_id) AS site_id, min(meters) AS distance_m,
           first(site_id ORDER BY meters, site_id) FILTER (is_early) AS early_site_id,
           min(meters) FILTER (is_early) AS early_distance_m
    FROM (SELECT *, if(site_id IS NULL, NULL, {_haversine_meters("center_x", "center_y", "x", "y")}) AS meters
          FROM boxes LEFT JOIN (FROM points WHERE is_geocoded) USING (county_id))
    GROUP BY county_id, area_key
)
"""

CONTAINING_PRECINCTS = f"""
WITH {_LOCATION_CTES}
SELECT site_id, p.county_id, count(area_key) OVER (PARTITION BY site_id) AS matches, c.county_id AS found_county_id,
       area_key,
       CASE WHEN x IS NULL THEN 'no_point' WHEN area_key IS NULL THEN 'outside' WHEN c.county_id = p.county_id THEN 'ok'
            ELSE 'other_county' END AS status
FROM points p LEFT JOIN contained c USING (site_id)
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY c.county_id <> p.county_id, c.county_id, area_key) = 1
"""

COLOCATED_GROUPS = f"""
WITH RECURSIVE {_LOCATION_CTES},
near AS (
    SELECT a.site_id, b.site_id AS other FROM points a JOIN points b USING (county_id)
    WHERE a.address = b.address OR (a.is_geocoded AND b.is_geocoded AND {_haversine_meters("a.x", "a.y", "b.x", "b.y")} <= 50)
),
reach(site_id, origin) AS (
    SELECT site_id, site_id FROM sites UNION SELECT other, origin FROM reach JOIN near USING (site_id)
)
SELECT site_id, county_id, group_id, count(*) OVER w AS group_size, count(DISTINCT address) OVER w AS addresses
FROM sites JOIN (SELECT site_id, min(origin) AS group_id FROM reach GROUP BY ALL) USING (site_id)
WINDOW w AS (PARTITION BY group_id)
"""

NEAREST_SITES = f"WITH {_LOCATION_CTES} SELECT * FROM nearest"

TURNOUT_BY_BAND = f"""
WITH {TALLY_CTES}, {_LOCATION_CTES}, bands AS (
    SELECT p.county_id,
           CASE WHEN distance_m >= 2000 THEN 2000 WHEN distance_m >= 1000 THEN 1000 WHEN distance_m >= 500 THEN 500
                WHEN distance_m >= 250 THEN 250 WHEN distance_m >= 0 THEN 0 END AS band_from,
           count(*) AS precincts, sum(active_voters)::BIGINT AS active_voters, sum(total_votes)::BIGINT AS total_votes,
           sum(in_person)::BIGINT AS in_person
    FROM current_precincts p LEFT JOIN nearest n ON n.county_id = p.county_id AND area_key = precinct GROUP BY ALL
)
SELECT *, total_votes / active_voters AS turnout, in_person / nullif(total_votes, 0) AS in_person_share FROM bands
"""

HOPS_TO_EARLY_SITE = f"""
WITH RECURSIVE {_LOCATION_CTES},
reached(county_id, area_key, hops, site_id) USING KEY (county_id, area_key) AS (
    SELECT county_id, area_key, 0, min(site_id) FROM contained JOIN points USING (site_id, county_id)
    WHERE is_early GROUP BY county_id, area_key
    UNION ALL
    SELECT county_id, other_key, min(hops) + 1, min(site_id)
    FROM reached JOIN links l USING (county_id, area_key)
    WHERE other_county = county_id
      AND NOT EXISTS (FROM recurring.reached r WHERE r.county_id = l.county_id AND r.area_key = other_key)
    GROUP BY county_id, other_key
)
SELECT county_id, area_key, hops, site_id FROM boundaries LEFT JOIN reached USING (county_id, area_key)
"""

LOW_TURNOUT_REGIONS = f"""
WITH RECURSIVE {TALLY_CTES}, {_LOCATION_CTES},
low AS (
    SELECT county_id, area_key, active_voters - total_votes AS nonvoters
    FROM (SELECT *, precinct AS area_key FROM current_precincts) JOIN boxes USING (county_id, area_key)
    WHERE pctvote <= 60
),
reach(county_id, area_key, origin) AS (
    SELECT county_id, area_key, {{'county': county_id, 'key': area_key}} FROM low
    UNION
    SELECT other_county, other_key, origin FROM reach JOIN links USING (county_id, area_key)
    JOIN low ON low.county_id = other_county AND low.area_key = other_key
    WHERE origin < {{'county': other_county, 'key': other_key}}
)
SELECT county_id, area_key AS precinct, region.county AS region_county_id, region.key AS region_precinct,
       count(*) OVER w AS region_size, sum(nonvoters) OVER w::BIGINT AS region_nonvoters
FROM low JOIN (SELECT county_id, area_key, min(origin) AS region FROM reach GROUP BY ALL) USING (county_id, area_key)
WINDOW w AS (PARTITION BY region)
"""
