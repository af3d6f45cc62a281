"""DuckDB reference queries over the complete tables, used in tests to verify each stream's final output."""

from tallymap.plans.precincts.sql import TALLY_CTES, WARNINGS

CURRENT_VOTES = f"""
WITH {TALLY_CTES}
SELECT county_id, precinct, snapshot, total_votes, mail, drop_box, drop_off, in_person, cvr
FROM cast_votes JOIN newest USING (county_id, snapshot)
"""

TURNOUT_WITH_STATUS = f"""
WITH {TALLY_CTES} SELECT county_id, snapshot, precinct, active_voters, total_votes, pctvote, status FROM tallies
"""

DELIVERY_DRIFT = f"""
WITH {TALLY_CTES}, changes AS (
    SELECT county_id, snapshot, previous_snapshot, active_voters - lag(active_voters) OVER w AS voters_change,
           total_votes - lag(total_votes) OVER w AS votes_change, cvr - lag(cvr) OVER w AS cvr_change
    FROM ballot_deliveries JOIN totals USING (county_id, snapshot)
    WINDOW w AS (PARTITION BY county_id ORDER BY snapshot)
)
SELECT *, {WARNINGS} AS warnings FROM changes
"""

DAILY_SITE_VOTES = """
SELECT county_id, vote_date, first_snapshot, last_snapshot,
       coalesce(sum(votes) FILTER (snapshot = first_snapshot), 0)::BIGINT AS first_votes,
       coalesce(sum(votes) FILTER (snapshot = last_snapshot), 0)::BIGINT AS votes,
       count(DISTINCT site_name) FILTER (snapshot = last_snapshot) AS sites_reporting
FROM (SELECT *, min(snapshot) OVER day AS first_snapshot, max(snapshot) OVER day AS last_snapshot FROM site_votes
      WHERE site_name IS NOT NULL AND vote_date IS NOT NULL WINDOW day AS (PARTITION BY county_id, vote_date))
GROUP BY county_id, vote_date, first_snapshot, last_snapshot
"""
