"""Reference vote center queries in DuckDB SQL, used to test the jobs. They expect views named after the tables."""

IS_ELEVEN_DAY = "coalesce(contains(opening_hours, 'OCTOBER 24'), true)"


def title_case(expr: str) -> str:
    """Build SQL that lowercases each letter following a cased letter and uppercases all others."""
    char_expr = f"if(i > 1 AND upper({expr}[i - 1]) <> lower({expr}[i - 1]), lower({expr}[i]), upper({expr}[i]))"
    return f"array_to_string([{char_expr} FOR i IN range(1, length({expr}) + 1)], '')"


SITE_MATCHING_CTES = """
ordered_rules AS (SELECT *, row_number() OVER (ORDER BY rule_no) AS step FROM name_rules),
rewriting(site_name, clean_name, rules_fired, step) AS (
    SELECT DISTINCT site_name, site_name, []::BIGINT[], 0::BIGINT FROM site_votes WHERE site_name IS NOT NULL
    UNION ALL
    SELECT site_name,
           CASE WHEN NOT contains(clean_name, name_contains) THEN clean_name WHEN old_text IS NULL THEN new_text
                ELSE replace(clean_name, old_text, new_text) END,
           if(contains(clean_name, name_contains), list_append(rules_fired, rule_no), rules_fired), r.step
    FROM rewriting w JOIN ordered_rules r ON r.step = w.step + 1
),
rewritten AS (SELECT site_name, clean_name, rules_fired FROM rewriting WHERE step = (SELECT count(*) FROM name_rules)),
directory AS (SELECT county_id, site_name AS clean_name, min(site_id) AS site_id FROM sites GROUP BY ALL),
named AS (SELECT * FROM site_votes JOIN rewritten USING (site_name) LEFT JOIN directory USING (county_id, clean_name)),
reported AS (SELECT * REPLACE (coalesce(votes, 0) AS votes) FROM named WHERE partial_address IS NOT NULL),
site_deliveries AS (SELECT DISTINCT county_id, snapshot FROM site_votes),
newest_site_votes AS (SELECT county_id, max(snapshot) AS snapshot FROM site_votes GROUP BY ALL),
equipment AS (
    SELECT site_id, min(size_class) AS size_class, sum(devices)::BIGINT AS devices, sum(pollbooks)::BIGINT AS pollbooks
    FROM (SELECT DISTINCT * FROM allocations) GROUP BY ALL
),
site_rows AS (
    SELECT * FROM site_deliveries JOIN sites USING (county_id) LEFT JOIN equipment USING (site_id)
    LEFT JOIN (SELECT snapshot, site_id, sum(votes)::BIGINT AS votes,
                      count(DISTINCT (site_name, partial_address)) AS forms
               FROM reported GROUP BY ALL) USING (snapshot, site_id)
)
"""

REWRITTEN_NAMES = f"""
WITH RECURSIVE {SITE_MATCHING_CTES}
SELECT DISTINCT county_id, site_name, clean_name, rules_fired, site_id IS NOT NULL AS matched FROM named
"""

VOTES_BY_SITE = f"""
WITH RECURSIVE {SITE_MATCHING_CTES}
SELECT snapshot, site_id, county_id, votes, coalesce(forms, 0) AS reported_forms, devices, pollbooks FROM site_rows
"""

SITE_LAYER = f"""
WITH RECURSIVE {SITE_MATCHING_CTES}
SELECT county_id, snapshot, address, site_id, {title_case("site_name")} AS site_name,
       coalesce(sum(votes) OVER there, 0)::BIGINT AS votes, if({IS_ELEVEN_DAY}, 'Eleven-Day', 'Five-Day') AS site_type,
       geom,
       {title_case("size_class")} AS size_class, coalesce(sum(devices) OVER there, 0)::BIGINT AS devices,
       coalesce(sum(pollbooks) OVER there, 0)::BIGINT AS pollbooks,
       count(devices) OVER there NOT IN (0, count(*) OVER there) AS allocation_partial
FROM site_rows WHERE address IS NOT NULL
WINDOW there AS (PARTITION BY county_id, snapshot, address) QUALIFY site_id = min(site_id) OVER there
"""

MARKER_SYMBOLS = f"""
SELECT county_id, address, votes, sqrt(votes) AS marker_side,
       if(site_type = 'Eleven-Day', 'early.svg', 'late.svg') AS icon,
       geom.coordinates[1][1][1][1] AS longitude, geom.coordinates[1][1][1][2] AS latitude
FROM ({SITE_LAYER}) QUALIFY snapshot = max(snapshot) OVER (PARTITION BY county_id)
"""

SHARED_ADDRESSES = f"""
WITH RECURSIVE {SITE_MATCHING_CTES},
shared AS (
    SELECT county_id, address, list(site_id ORDER BY site_id) AS site_ids, count(site_name) AS names,
           if(count(devices) = count(*), sum(devices)::VARCHAR, 'n/a') AS devices_label,
           if(count(pollbooks) = count(*), sum(pollbooks)::VARCHAR, 'n/a') AS pollbooks_label
    FROM sites LEFT JOIN equipment USING (site_id) WHERE address IS NOT NULL GROUP BY ALL HAVING count(*) > 1
),
openings AS (
    SELECT county_id, address, array_to_string(words[:taken], ' ') AS opening, count(*) AS names
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS taken
          FROM (SELECT *, string_split(site_name, ' ') AS words FROM sites))
    WHERE words[taken] NOT IN ('', '-') GROUP BY ALL
)
SELECT county_id, address, site_ids, arg_max(opening, length(opening)) AS general_name, devices_label, pollbooks_label
FROM shared LEFT JOIN openings USING (county_id, address, names) GROUP BY ALL
"""

UNMATCHED_RECORDS = f"""
WITH RECURSIVE {SITE_MATCHING_CTES}
SELECT 'votes' AS record_kind, county_id, snapshot, site_name, partial_address, site_id, clean_name,
       count(*) AS row_count, sum(votes)::BIGINT AS amount
FROM reported WHERE site_id IS NULL GROUP BY ALL
UNION ALL
SELECT 'allocation', county_id, NULL, NULL, NULL, site_id, NULL, count(*), coalesce(sum(devices), 0)::BIGINT
FROM allocations ANTI JOIN sites USING (site_id) GROUP BY county_id, site_id
"""

CONSOLIDATION_CHECK = f"""
WITH RECURSIVE {SITE_MATCHING_CTES},
accounts AS (
    SELECT r.county_id, snapshot, sum(votes) AS reported, sum(votes) FILTER (site_id IS NULL) AS unmatched,
           sum(votes) FILTER (site_id IS NOT NULL AND address IS NULL) AS unaddressed,
           sum(votes) FILTER (address IS NOT NULL) AS addressed
    FROM reported r LEFT JOIN sites USING (site_id) GROUP BY ALL
),
known AS (SELECT county_id, count(address) AS sites, count(DISTINCT address) AS addresses FROM sites GROUP BY ALL),
merged AS (SELECT county_id, snapshot, sum(votes) AS votes, count(*) AS features FROM ({SITE_LAYER}) GROUP BY ALL)
SELECT county_id, snapshot, coalesce(reported, 0)::BIGINT AS votes_reported,
       coalesce(unmatched, 0)::BIGINT AS votes_unmatched,
       coalesce(unaddressed, 0)::BIGINT AS votes_unaddressed, coalesce(addressed, 0)::BIGINT AS votes_before,
       coalesce(votes, 0)::BIGINT AS votes_after, coalesce(sites, 0) AS sites_before,
       coalesce(features, 0) AS rows_after,
       votes_after = votes_before AND rows_after = coalesce(addresses, 0) AS passed
FROM site_deliveries LEFT JOIN accounts USING (county_id, snapshot) LEFT JOIN known USING (county_id)
LEFT JOIN merged USING (county_id, snapshot)
"""

IN_PERSON_CROSS_CHECK = """
WITH by_precinct AS (
    SELECT county_id, snapshot, coalesce(sum(votes), 0)::BIGINT AS precinct_total,
           coalesce(sum(votes) FILTER (voting_type = 'In Person Live Ballot'), 0)::BIGINT AS precinct_in_person
    FROM ballots GROUP BY ALL
),
by_site AS (
    SELECT county_id, snapshot, coalesce(sum(votes), 0)::BIGINT AS site_total,
           coalesce(sum(votes) FILTER (site_name IS NOT NULL), 0)::BIGINT AS site_in_person
    FROM site_votes GROUP BY ALL
)
SELECT *, site_in_person - precinct_in_person AS difference,
       CASE WHEN precinct_total IS NULL THEN 'no_ballots' WHEN site_total IS NULL THEN 'no_site_votes'
            WHEN 100 * abs(difference) <= precinct_in_person THEN 'agree' ELSE 'differ' END AS status
FROM by_precinct FULL JOIN by_site USING (county_id, snapshot)
"""

EQUIPMENT_LOAD = f"""
WITH RECURSIVE {SITE_MATCHING_CTES},
days AS (
    SELECT site_id, county_id, vote_date, sum(votes)::BIGINT AS day_votes
    FROM reported JOIN newest_site_votes USING (county_id, snapshot)
    WHERE vote_date IS NOT NULL AND site_id IS NOT NULL GROUP BY ALL
),
loads AS (
    SELECT site_id, county_id, sum(day_votes)::BIGINT AS votes, count(*) AS days_reported,
           first(vote_date ORDER BY day_votes DESC, vote_date) AS peak_date, max(day_votes) AS peak_votes,
           max(day_votes) / nullif(max(devices), 0) AS peak_per_device,
           max(day_votes) / nullif(max(pollbooks), 0) AS peak_per_pollbook
    FROM days LEFT JOIN equipment USING (site_id) GROUP BY ALL
)
SELECT *, if(peak_per_device IS NULL, NULL,
             rank() OVER (PARTITION BY county_id ORDER BY peak_per_device DESC NULLS LAST))
              AS load_rank
FROM loads
"""

RESTATEMENTS = """
WITH steps AS (
    SELECT county_id, snapshot, lag(snapshot) OVER w AS previous_snapshot, lag(max(vote_date)) OVER w AS horizon
    FROM site_votes GROUP BY county_id, snapshot WINDOW w AS (PARTITION BY county_id ORDER BY snapshot)
),
compared AS (
    SELECT s.county_id, s.snapshot, site_name, vote_date, previous_snapshot,
           sum(coalesce(votes, 0)) FILTER (v.snapshot = previous_snapshot)::BIGINT AS old_votes,
           sum(coalesce(votes, 0)) FILTER (v.snapshot = s.snapshot)::BIGINT AS new_votes
    FROM steps s JOIN site_votes v ON v.county_id = s.county_id AND v.snapshot IN (s.snapshot, previous_snapshot)
    WHERE site_name IS NOT NULL AND vote_date <= horizon GROUP BY ALL
)
SELECT county_id, snapshot, site_name, vote_date, previous_snapshot,
       CASE WHEN old_votes IS NULL THEN 'added' WHEN new_votes IS NULL THEN 'removed'
       ELSE 'corrected' END AS change_kind,
       old_votes, new_votes
FROM compared WHERE old_votes IS DISTINCT FROM new_votes
"""

DAILY_VOTES_BY_CHANNEL = """
WITH days AS (
    SELECT county_id, if(site_name IS NOT NULL, 'In Person', coalesce(return_method, 'Unspecified')) AS channel,
           vote_date,
           coalesce(sum(votes), 0)::BIGINT AS votes
    FROM (SELECT * FROM site_votes QUALIFY snapshot = max(snapshot) OVER (PARTITION BY county_id))
    WHERE vote_date IS NOT NULL GROUP BY ALL
)
SELECT *, sum(votes) OVER (PARTITION BY county_id, channel ORDER BY vote_date)::BIGINT AS running_votes,
       votes / nullif(sum(votes) OVER (PARTITION BY county_id, vote_date), 0) AS share_of_day
FROM days
"""
