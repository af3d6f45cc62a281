"""DuckDB reference queries for the rows each model must cover. Tests evaluate predictions by held-out error."""

from tallymap.plans.precincts.sql import TALLY_CTES
from tallymap.plans.sites.sql import SITE_MATCHING_CTES

EARLY_AND_FINAL_VOTES = f"""
WITH {TALLY_CTES},
early AS (SELECT county_id, max(snapshot) AS snapshot FROM ballots WHERE snapshot <= 5 GROUP BY ALL),
possible AS (FROM tallies WHERE active_voters > 0 AND total_votes <= active_voters)
SELECT county_id, precinct, e.active_voters AS early_voters, e.total_votes AS early_votes, f.total_votes AS final_votes
FROM (FROM possible JOIN early USING (county_id, snapshot)) e
JOIN (FROM possible JOIN newest USING (county_id, snapshot) WHERE snapshot > 5) f USING (county_id, precinct)
"""

CHANNEL_SHARES = f"""
WITH {TALLY_CTES}
SELECT county_id, precinct, mail / total_votes AS mail_share, drop_box / total_votes AS drop_box_share,
       drop_off / total_votes AS drop_off_share, in_person / total_votes AS in_person_share
FROM cast_votes JOIN newest USING (county_id, snapshot) WHERE total_votes > 0
"""

EQUIPPED_SITES = f"""
WITH RECURSIVE {SITE_MATCHING_CTES}
SELECT site_id, county_id, devices, votes FROM site_rows JOIN newest_site_votes USING (county_id, snapshot)
WHERE votes IS NOT NULL AND devices > 0
"""
