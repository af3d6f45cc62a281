"""DuckDB reference queries for testing the geometry jobs. They read views named after the tables."""

from tallymap.plans.precincts.sql import TALLY_CTES, percent

SHAPE_CTES = """
rings AS (
    SELECT county_id, area_key, unnest(flatten(geom.coordinates)) AS ring,
           generate_subscripts(flatten(geom.coordinates), 1) AS ring_no
    FROM boundaries
),
steps AS (SELECT county_id, area_key, ring_no, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings),
segments AS (
    SELECT county_id, area_key, ring_no, if(a < b, a, b)[1] AS x1, if(a < b, a, b)[2] AS y1,
           if(a < b, b, a)[1] AS x2, if(a < b, b, a)[2] AS y2, sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2) AS length
    FROM steps WHERE a <> b
),
boxes AS (
    SELECT county_id, area_key, min(v[1]) AS west, min(v[2]) AS south, max(v[1]) AS east, max(v[2]) AS north,
           count(*) AS vertices, (west + east) / 2 AS center_x, (south + north) / 2 AS center_y
    FROM (SELECT county_id, area_key, unnest(ring) AS v FROM rings) GROUP BY county_id, area_key
)
"""

ROUNDED_SHAPES = """
SELECT county_id, area_key,
       if(rounded, {'type': geom.type, 'coordinates':
           [[[[printf('%.6f', ordinate)::DOUBLE FOR ordinate IN vertex] FOR vertex IN geom.coordinates[1][1]]]]},
           geom) AS geom,
       rounded
FROM (SELECT *, coalesce(geom.type = 'Polygon' AND len(flatten(geom.coordinates)) = 1, false) AS rounded
      FROM boundaries)
"""

BOUNDING_BOXES = f"""
WITH {SHAPE_CTES}
SELECT county_id, area_key, area_key IS NULL AS is_county, min(west) AS west, min(south) AS south, max(east) AS east,
       max(north) AS north, coalesce(sum(vertices), 0)::BIGINT AS vertices
FROM boundaries LEFT JOIN boxes USING (county_id, area_key) GROUP BY GROUPING SETS ((county_id, area_key), (county_id))
"""

SHAPE_PROFILES = f"""
WITH {SHAPE_CTES},
ring_faults AS (
    SELECT county_id, area_key, ring_no, count(*) FILTER (a = b) AS repeats,
           max(a[1]) - min(a[1]) < 1e-6 AND max(a[2]) - min(a[2]) < 1e-6 AS is_sliver
    FROM steps GROUP BY ALL
),
faults AS (
    SELECT county_id, area_key, sum(repeats) AS repeats, count(*) FILTER (is_sliver) AS slivers FROM ring_faults
    GROUP BY ALL
),
crossed AS (
    SELECT DISTINCT county_id, area_key, true AS crosses FROM segments s
    JOIN segments t USING (county_id, area_key, ring_no)
    WHERE s.x1 <= t.x2 AND t.x1 <= s.x2
      AND sign((s.x2 - s.x1) * (t.y1 - s.y1) - (s.y2 - s.y1) * (t.x1 - s.x1))
        * sign((s.x2 - s.x1) * (t.y2 - s.y1) - (s.y2 - s.y1) * (t.x2 - s.x1)) < 0
      AND sign((t.x2 - t.x1) * (s.y1 - t.y1) - (t.y2 - t.y1) * (s.x1 - t.x1))
        * sign((t.x2 - t.x1) * (s.y2 - t.y1) - (t.y2 - t.y1) * (s.x2 - t.x1)) < 0
)
SELECT county_id, area_key, geom IS NOT NULL AS has_geometry, coalesce(len(geom.coordinates), 0) AS polygons,
       coalesce(len(flatten(geom.coordinates)), 0) - polygons AS holes, coalesce(vertices, 0) AS vertices,
       coalesce(repeats, 0)::BIGINT AS repeated_vertices, coalesce(slivers, 0) AS sliver_rings,
       coalesce(crosses, false) AS self_crossing
FROM boundaries LEFT JOIN boxes USING (county_id, area_key) LEFT JOIN faults USING (county_id, area_key)
LEFT JOIN crossed USING (county_id, area_key)
"""

# Outline metrics only. The rings are omitted because they have no canonical representation.
OUTLINE_SIZES = f"""
WITH {SHAPE_CTES},
rim AS (
    SELECT county_id, any_value(length) AS length FROM segments GROUP BY county_id, x1, y1, x2, y2
    HAVING count(*) % 2 = 1
)
SELECT county_id, shapes, count(length) AS segments, coalesce(sum(length), 0) AS outline_length
FROM (SELECT county_id, count(*) AS shapes FROM boxes GROUP BY ALL) LEFT JOIN rim USING (county_id) GROUP BY ALL
"""

ADJACENT_PRECINCTS = f"""
WITH {SHAPE_CTES}, owned AS (SELECT DISTINCT * EXCLUDE (ring_no) FROM segments)
SELECT a.county_id, a.area_key, b.county_id AS neighbor_county_id, b.area_key AS neighbor_key,
       count(*) AS shared_segments, sum(a.length) AS shared_length
FROM owned a JOIN owned b USING (x1, y1, x2, y2) WHERE (a.county_id, a.area_key) <> (b.county_id, b.area_key)
GROUP BY ALL
"""


def _tile_coordinate(fraction: str) -> str:
    return f"least(greatest(floor({fraction} * 2 ^ zoom), 0), 2 ^ zoom - 1)::BIGINT"


_TILE_COLUMNS = ", ".join(
    _tile_coordinate(f"({side} + 180) / 360") for side in ("west", "east")
)
_TILE_ROWS = ", ".join(
    _tile_coordinate(f"(1 - asinh(tan(radians({side}))) / pi()) / 2")
    for side in ("north", "south")
)

TILE_INDEX = f"""
WITH {SHAPE_CTES},
zoomed AS (SELECT *, unnest(generate_series(7, 18))::INT AS zoom FROM boxes),
in_columns AS (SELECT *, unnest(generate_series({_TILE_COLUMNS})) AS tile_x FROM zoomed),
in_tiles AS (SELECT *, unnest(generate_series({_TILE_ROWS})) AS tile_y FROM in_columns)
SELECT zoom, tile_x, tile_y, count(*) AS shapes, count(DISTINCT county_id) AS counties,
       sum(vertices)::BIGINT AS vertices
FROM in_tiles GROUP BY ALL
"""

OVERVIEW_GRID = f"""
WITH {TALLY_CTES}, {SHAPE_CTES}, cells AS (
    SELECT cells_per_degree, floor(center_x * cells_per_degree)::BIGINT AS cell_x,
           floor(center_y * cells_per_degree)::BIGINT AS cell_y, count(*) AS precincts,
           sum(active_voters)::BIGINT AS active_voters, sum(total_votes)::BIGINT AS total_votes
    FROM (SELECT *, area_key AS precinct, unnest([4, 16, 64]) AS cells_per_degree FROM boxes)
    JOIN current_precincts USING (county_id, precinct) GROUP BY ALL
)
SELECT *, {percent("total_votes", "active_voters")} AS pctvote FROM cells
"""
