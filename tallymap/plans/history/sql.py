"""DuckDB reference queries used to test the history jobs. They run on views named after the input tables."""

from tallymap.plans.precincts.sql import PRECINCT, TALLY_CTES, WARNINGS, percent
from tallymap.plans.sites.sql import SITE_MATCHING_CTES

EXTRACT_TIME = r"""
    if(regexp_full_match(extract_ts, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}'),
       try_strptime(extract_ts, '%Y-%m-%d %H:%M:%S.%g'), NULL)
"""

_FIRST_LINES_CTE = """
first_lines AS (
    SELECT county_id, snapshot, first(extract_ts ORDER BY line_no) AS extract_ts, count(DISTINCT extract_ts) AS variants
    FROM ballots GROUP BY county_id, snapshot
)
"""

RUN_CHANGES = f"""
SELECT county_id, run_no, extract_time, epoch_ms(extract_time) - lag(epoch_ms(extract_time)) OVER w AS elapsed_ms,
       active_voters - lag(active_voters) OVER w AS voters_change,
       total_votes - lag(total_votes) OVER w AS votes_change,
       cvr - lag(cvr) OVER w AS cvr_change, run_no = max(run_no) OVER (PARTITION BY county_id) AS is_latest
FROM (SELECT *, {EXTRACT_TIME} AS extract_time FROM run_history) WINDOW w AS (PARTITION BY county_id ORDER BY run_no)
"""

RUN_WARNINGS = f"""
SELECT county_id, run_no, unnest({WARNINGS}) AS warning, voters_change, votes_change, cvr_change FROM ({RUN_CHANGES})
"""

EXTENDED_HISTORY = f"""
WITH {TALLY_CTES}, {_FIRST_LINES_CTE}, runs AS (
    SELECT county_id, run_no, NULL::INT AS snapshot, active_voters, total_votes, cvr, extract_ts FROM run_history
    UNION ALL
    SELECT county_id, place + coalesce((SELECT max(run_no) FROM run_history h WHERE h.county_id = d.county_id), 0),
           snapshot, active_voters, total_votes, cvr, extract_ts
    FROM ballot_deliveries d JOIN totals USING (county_id, snapshot) JOIN first_lines USING (county_id, snapshot)
)
SELECT *, {EXTRACT_TIME} AS extract_time FROM runs
"""

LATEST_ARRIVALS = """
WITH newest AS (
    SELECT *, count(*) OVER (PARTITION BY county_id) AS found,
           max(snapshot) OVER (PARTITION BY county_id) AS highest_snapshot
    FROM deliveries WHERE contains(file_name, '.zip')
    QUALIFY row_number() OVER (PARTITION BY county_id ORDER BY modified_at DESC, file_name DESC, snapshot DESC) = 1
)
SELECT county_id, CASE WHEN found IS NULL THEN 'no_archive' WHEN snapshot < highest_snapshot THEN 'stale'
       ELSE 'ok' END AS status,
       coalesce(found, 0) AS archives, snapshot, file_name, modified_at, highest_snapshot
FROM counties LEFT JOIN newest USING (county_id)
"""

UPDATE_STAMPS = r"""
WITH split AS (
    SELECT *, string_split(split_part(string_split(file_name, '/')[-1], '.', 1), '_') AS parts FROM deliveries
),
fields AS (
    SELECT *, if(regexp_full_match(parts[1], '\d{8}') AND parts[1][5:] <> '0000', try_strptime(parts[1], '%m%d%Y'),
                 NULL) AS day,
           lower(regexp_replace(parts[2], '\PL', '', 'g')) AS word, if(word = 'noon', 'pm', word) AS half,
           regexp_replace(parts[2], '\D', '', 'g') AS clock, try_cast(clock AS INT) AS reading
    FROM split
),
judged AS (
    SELECT *, CASE WHEN len(parts) <> 2 THEN 'bad_name' WHEN day IS NULL THEN 'bad_date'
                   WHEN half IN ('am', 'pm') AND length(clock) IN (3, 4) AND reading % 100 < 60
                        AND reading // 100 BETWEEN 1 AND 12 THEN 'ok' ELSE 'bad_time' END AS status
    FROM fields
)
SELECT county_id, snapshot, status,
       if(status = 'ok', printf('Last Updated: %s:%s %s on %d/%d/%s', clock[:-3], clock[-2:], half, month(day),
                                day(day),
                                parts[1][5:]), NULL) AS label,
       if(status = 'ok', day + to_hours(reading // 100 % 12 + if(half = 'pm', 12, 0)) + to_minutes(reading % 100), NULL)
           AS stamped_at
FROM judged
"""

DELIVERY_TIMELINESS = f"""
WITH {_FIRST_LINES_CTE}
SELECT county_id, snapshot, extract_ts, {EXTRACT_TIME} AS extract_time, coalesce(variants, 0) AS stamp_variants,
       floor((epoch_us(modified_at) - epoch_us(extract_time)) / 1000)::BIGINT AS delay_ms,
       EXISTS (FROM deliveries o
               WHERE o.county_id = d.county_id AND o.snapshot > d.snapshot AND o.modified_at < d.modified_at)
           AS out_of_order
FROM deliveries d LEFT JOIN first_lines USING (county_id, snapshot)
"""

TOTALS_BY_DAY = f"""
WITH {TALLY_CTES},
calendar AS (
    SELECT unnest(generate_series(min(modified_at)::DATE, max(modified_at)::DATE, INTERVAL 1 DAY))::DATE AS as_of
    FROM deliveries
),
known AS (
    SELECT as_of, county_id, max(snapshot) AS snapshot FROM calendar JOIN deliveries ON modified_at::DATE <= as_of
    GROUP BY ALL
),
days AS (
    SELECT known.*, 1::BIGINT AS reporting_counties, coalesce(active_voters, 0) AS active_voters,
           coalesce(total_votes, 0) AS total_votes
    FROM known LEFT JOIN totals USING (county_id, snapshot)
)
SELECT *, {percent("total_votes", "active_voters")} AS pctvote
FROM (FROM days UNION ALL SELECT as_of, NULL, NULL, count(*), sum(active_voters)::BIGINT, sum(total_votes)::BIGINT
      FROM days GROUP BY as_of)
"""

AUDIT_REPORT = f"""
WITH RECURSIVE {TALLY_CTES}, {SITE_MATCHING_CTES}, counts AS (
    SELECT county_id, snapshot,
           (SELECT count(*) FROM fates f
            WHERE (f.county_id, f.snapshot, fate) = (d.county_id, d.snapshot, 'no_registration'))
               AS no_registration,
           (SELECT count(*) FROM fates f
            WHERE (f.county_id, f.snapshot, fate) = (d.county_id, d.snapshot, 'over_limit'))
               AS over_limit,
           (SELECT count(*) FROM fates f
            WHERE (f.county_id, f.snapshot, fate) = (d.county_id, d.snapshot, 'no_geometry'))
               AS no_geometry,
           (SELECT count(DISTINCT (site_name, partial_address)) FROM reported r
            WHERE r.county_id = d.county_id AND r.snapshot = d.snapshot AND site_id IS NULL) AS unmatched_vote_sites,
           (SELECT count(*) FROM (FROM allocations ANTI JOIN sites USING (site_id)) a WHERE a.county_id = d.county_id)
               AS unmatched_allocations
    FROM (SELECT county_id, snapshot FROM totals UNION FROM site_deliveries) d
)
SELECT *, coalesce(no_registration > lag(no_registration) OVER w OR over_limit > lag(over_limit) OVER w
                   OR no_geometry > lag(no_geometry) OVER w OR unmatched_vote_sites > lag(unmatched_vote_sites) OVER w
                   OR unmatched_allocations > lag(unmatched_allocations) OVER w, false) AS worsened
FROM counts WINDOW w AS (PARTITION BY county_id ORDER BY snapshot)
"""

DUPLICATE_KEYS = f"""
SELECT source_table, county_id, snapshot, key_value, count(*) AS occurrences,
       list_sort(list(DISTINCT spelling)) AS spellings
FROM (
    SELECT 'registration' AS source_table, county_id, snapshot, {PRECINCT} AS key_value, area_key AS spelling
    FROM registration
    UNION ALL SELECT DISTINCT 'ballots', county_id, snapshot, {PRECINCT}, area_key FROM ballots
    UNION ALL SELECT 'sites', county_id, NULL, site_name, site_name FROM sites
    UNION ALL SELECT 'allocations', county_id, NULL, site_id::VARCHAR, site_id::VARCHAR FROM allocations
)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

RENUMBERED_HISTORY = """
SELECT county_id, row_number() OVER (PARTITION BY county_id ORDER BY run_no) AS run_no,
       active_voters, total_votes, cvr, nullif(extract_ts, '') AS extract_ts
FROM run_history
"""
