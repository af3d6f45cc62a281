"""DuckDB reference queries used to test the publishing jobs. They read views named after the input tables."""

from tallymap.plans.precincts.sql import TALLY_CTES

CURRENT_TURNOUT = f"""
WITH {TALLY_CTES}
SELECT county_id, precinct, snapshot, active_voters, total_votes, pctvote, file_name,
       count(DISTINCT snapshot) OVER (PARTITION BY county_id) AS versions
FROM turnout JOIN deliveries USING (county_id, snapshot) QUALIFY snapshot = max(snapshot) OVER (PARTITION BY county_id)
"""

CURRENT_BALLOT_CELLS = f"""
WITH {TALLY_CTES},
cells AS (
    SELECT county_id, [area_key, voting_type, return_method, voter_county] AS cell, snapshot,
           coalesce(sum(votes), 0)::BIGINT AS votes
    FROM ballots GROUP BY ALL
),
traced AS (
    SELECT c.*, d.snapshot AS seen_in, bool_and(o.votes IS NOT NULL) OVER back AS always_there,
           bool_and(o.votes IS NOT DISTINCT FROM c.votes) OVER back AS always_same
    FROM (FROM cells JOIN newest USING (county_id, snapshot)) c JOIN ballot_deliveries d USING (county_id)
    LEFT JOIN cells o ON o.county_id = c.county_id AND o.snapshot = d.snapshot AND o.cell IS NOT DISTINCT FROM c.cell
    WINDOW back AS (PARTITION BY c.county_id, c.cell ORDER BY d.snapshot DESC)
)
SELECT county_id, cell[1] AS area_key, cell[2] AS voting_type, cell[3] AS return_method, cell[4] AS voter_county,
       snapshot,
       votes, min(seen_in) FILTER (always_there) AS inserted_in, min(seen_in) FILTER (always_same) AS changed_in
FROM traced GROUP BY ALL
"""

# Expected precinct export, excluding the feature JSON, which has no canonical serialization.
SHAPES_WITH_VOTES = f"""
WITH {TALLY_CTES}
SELECT b.county_id, area_key, total_votes, geom
FROM boundaries b LEFT JOIN (FROM cast_votes JOIN newest USING (county_id, snapshot)) v
    ON v.county_id = b.county_id AND precinct = area_key
"""

# Expected site export, excluding the FeatureCollection JSON.
SITES_IN_ADDRESS_ORDER = """
SELECT county_id, count(*) AS features, list(site_id ORDER BY address NULLS LAST, site_id) AS site_ids,
       list(site_name ORDER BY address NULLS LAST, site_id) AS site_names
FROM sites GROUP BY ALL
"""
