"""DuckDB reference queries used to test the precinct jobs. They run on views named after the input tables."""

PRECINCT = "replace(replace(area_key, '.', ''), '-', '')"


def percent(numerator: str, denominator: str) -> str:
    """Return a SQL expression for a percentage, rounded half to even to one decimal place."""
    return (
        f"round_even({numerator}::DOUBLE / nullif({denominator}, 0) * 100 * 10, 0) / 10"
    )


VOTE_SUMS = """
    coalesce(sum(votes), 0)::BIGINT AS total_votes,
    coalesce(sum(votes) FILTER (return_method = 'Mail'), 0)::BIGINT AS mail,
    coalesce(sum(votes) FILTER (return_method = 'Drop Box'), 0)::BIGINT AS drop_box,
    coalesce(sum(votes) FILTER (return_method = 'Vote Center Drop Off'), 0)::BIGINT AS drop_off,
    coalesce(sum(votes) FILTER (voting_type = 'In Person Live Ballot'), 0)::BIGINT AS in_person,
    coalesce(sum(votes) FILTER (voting_type = 'CVR'), 0)::BIGINT AS cvr
"""

WARNINGS = """
    list_concat(
        if(cvr_change > votes_change, ['cvr_outpaces_votes'], []), if(voters_change < 0, ['active_down'], []),
        if(votes_change < 0, ['votes_down'], []), if(cvr_change < 0, ['cvr_down'], [])
    )
"""

TALLY_CTES = f"""
voters AS (
    SELECT county_id, snapshot, {PRECINCT} AS precinct, coalesce(sum(active_voters), 0)::BIGINT AS active_voters,
           count(*) AS registration_rows, min(area_key) AS registration_key
    FROM registration WHERE area_key IS NOT NULL GROUP BY ALL
),
cast_votes AS (
    SELECT county_id, snapshot, {PRECINCT} AS precinct, {VOTE_SUMS},
           count(DISTINCT area_key) AS spellings, min(area_key) AS ballot_key
    FROM ballots WHERE area_key IS NOT NULL GROUP BY ALL
),
sums AS (
    SELECT county_id, snapshot, precinct, registration_key, ballot_key,
           coalesce(COLUMNS(['active_voters', 'total_votes', 'mail', 'drop_box', 'drop_off', 'in_person', 'cvr']), 0),
           coalesce(registration_rows > 1 OR spellings > 1, false) AS ambiguous
    FROM voters FULL JOIN cast_votes USING (county_id, snapshot, precinct)
),
tallies AS (
    SELECT *, {percent("total_votes", "active_voters")} AS pctvote,
           CASE WHEN registration_key IS NULL THEN 'no_registration' WHEN active_voters = 0 THEN 'zero_denominator'
                WHEN pctvote > 100 THEN 'over_limit' ELSE 'kept' END AS status
    FROM sums
),
fates AS (
    SELECT t.*, CASE WHEN status <> 'kept' THEN status WHEN b.area_key IS NULL THEN 'no_geometry'
           ELSE 'mapped' END AS fate
    FROM tallies t LEFT JOIN boundaries b ON b.county_id = t.county_id AND b.area_key = t.precinct
),
refused AS (SELECT DISTINCT county_id, snapshot FROM tallies WHERE ambiguous),
turnout AS (SELECT * FROM tallies ANTI JOIN refused USING (county_id, snapshot) WHERE status = 'kept'),
newest AS (SELECT county_id, max(snapshot) AS snapshot FROM ballots GROUP BY ALL),
current_ballots AS (SELECT * FROM ballots JOIN newest USING (county_id, snapshot)),
current_precincts AS (SELECT * FROM tallies JOIN newest USING (county_id, snapshot) WHERE status = 'kept'),
ballot_deliveries AS (
    SELECT *, lag(snapshot) OVER w AS previous_snapshot, row_number() OVER w AS place
    FROM (SELECT DISTINCT county_id, snapshot FROM ballots) WINDOW w AS (PARTITION BY county_id ORDER BY snapshot)
),
totals AS (
    SELECT county_id, snapshot,
           coalesce(COLUMNS(['active_voters', 'total_votes', 'mail', 'drop_box', 'drop_off', 'in_person', 'cvr']), 0)
    FROM (SELECT county_id, snapshot, sum(active_voters)::BIGINT AS active_voters FROM registration GROUP BY ALL)
    FULL JOIN (SELECT county_id, snapshot, {VOTE_SUMS} FROM ballots GROUP BY ALL) USING (county_id, snapshot)
)
"""

BALLOTS_BY_KEY = f"""
SELECT county_id, snapshot, area_key, {VOTE_SUMS} FROM ballots WHERE area_key IS NOT NULL GROUP BY ALL
"""

RECONCILED_EXTRACTS = f"""
WITH {TALLY_CTES}
SELECT county_id, snapshot, precinct,
       CASE WHEN ballot_key IS NULL THEN 'registration_only' WHEN registration_key IS NULL THEN 'ballots_only'
            ELSE 'both' END AS match_status,
       registration_key, ballot_key, active_voters, total_votes, ambiguous
FROM tallies
"""

PRECINCT_TURNOUT = f"""
WITH {TALLY_CTES}
SELECT county_id, snapshot, precinct, active_voters, total_votes, mail, drop_box, drop_off, in_person, cvr, pctvote
FROM turnout
"""

_CHANNELS = ("mail", "drop_box", "in_person", "drop_off")
_COUNTY_LABELS = ", ".join(
    f"coalesce(printf('%.1f%% (%,d)', {percent(channel, 'total_votes')}, {channel}), 'n/a') AS {channel}_label"
    for channel in _CHANNELS
)
_PRECINCT_LABELS = ", ".join(
    f"coalesce(printf('%.1f%% (%d)', {channel} / nullif(t.total_votes, 0) * 100, {channel}), 'n/a') AS {channel}_label"
    for channel in _CHANNELS
)

COUNTY_TOTALS = f"""
WITH {TALLY_CTES}
SELECT *, {percent("total_votes", "active_voters")} AS pctvote,
       coalesce(printf('%.1f%%', pctvote), 'n/a') AS turnout_label, {_COUNTY_LABELS}
FROM totals
"""

# The precinct layer excluding geometry, which has no canonical representation.
PRECINCT_LAYER_FIGURES = f"""
WITH {TALLY_CTES}, accepted AS (SELECT * FROM ({COUNTY_TOTALS}) ANTI JOIN refused USING (county_id, snapshot))
SELECT a.county_id, a.snapshot, false AS is_total, b.area_key AS precinct,
       coalesce(t.active_voters::VARCHAR, 'n/a') AS active_voters,
       coalesce(t.total_votes::VARCHAR, 'n/a') AS total_votes,
       t.pctvote, coalesce(printf('%.1f%%', t.total_votes / t.active_voters * 100), 'n/a') AS turnout_label,
       {_PRECINCT_LABELS}, coalesce(t.cvr::VARCHAR, 'n/a') AS cvr
FROM (SELECT county_id, snapshot FROM accepted) a JOIN boundaries b USING (county_id)
LEFT JOIN turnout t ON t.county_id = a.county_id AND t.snapshot = a.snapshot AND t.precinct = b.area_key
UNION ALL
SELECT county_id, snapshot, true, county_name, printf('%,d', active_voters), printf('%,d', total_votes), NULL,
       turnout_label, mail_label, drop_box_label, in_person_label, drop_off_label, printf('%,d', cvr)
FROM accepted LEFT JOIN counties USING (county_id)
"""

QUARANTINED_PRECINCTS = f"""
WITH {TALLY_CTES}
SELECT county_id, snapshot, precinct, fate AS reason, active_voters, total_votes, pctvote FROM fates
WHERE fate <> 'mapped'
UNION ALL
SELECT county_id, snapshot, NULL, 'null_key', 0, coalesce(sum(votes), 0)::BIGINT, NULL
FROM ballots WHERE area_key IS NULL GROUP BY county_id, snapshot
"""

_OUTCOME_SUMS = ", ".join(
    f"coalesce(sum(votes) FILTER (coalesce(fate, 'null_key') = '{outcome}'), 0)::BIGINT AS {outcome}"
    for outcome in (
        "null_key",
        "no_registration",
        "zero_denominator",
        "over_limit",
        "no_geometry",
        "mapped",
    )
)

TOTAL_RECONCILIATION = f"""
WITH {TALLY_CTES}
SELECT county_id, snapshot, coalesce(sum(votes), 0)::BIGINT AS total_votes, {_OUTCOME_SUMS}
FROM (SELECT *, {PRECINCT} AS precinct FROM ballots) LEFT JOIN fates USING (county_id, snapshot, precinct)
GROUP BY county_id, snapshot
"""

UNKNOWN_CATEGORIES = """
WITH known AS (
    SELECT 'voting_type' AS column_name, unnest(['Vote-By-Mail', 'In Person Live Ballot', 'CVR', 'Early']) AS value
    UNION ALL
    SELECT 'return_method',
           unnest(['Mail', 'Drop Box', 'Vote Center Drop Off', 'FAX', 'Drop Off Location', 'Other', 'Non-Deliverable',
                   NULL])
),
found AS (
    SELECT county_id, snapshot, column_name, found_value, count(*) AS line_count,
           coalesce(sum(votes), 0)::BIGINT AS votes, min(line_no) AS first_line
    FROM (SELECT *, 'voting_type' AS column_name, voting_type AS found_value FROM ballots
          UNION ALL SELECT *, 'return_method', return_method FROM ballots) b
    ANTI JOIN known k ON k.column_name = b.column_name AND k.value IS NOT DISTINCT FROM found_value
    GROUP BY ALL
)
SELECT f.*, k.value AS likely_value
FROM found f LEFT JOIN known k ON k.column_name = f.column_name
    AND lower(k.value) = translate(trim(found_value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""

PRECINCT_COUNTY_COMPARISON = f"""
WITH {TALLY_CTES}
SELECT county_id, precinct, snapshot, p.active_voters, p.total_votes, pctvote,
       t.active_voters AS county_voters, t.total_votes AS county_votes,
       {percent("t.total_votes", "t.active_voters")} AS county_pctvote, round(pctvote - county_pctvote, 1) AS gap,
       p.total_votes / nullif(t.total_votes, 0) AS vote_share
FROM current_precincts p JOIN totals t USING (county_id, snapshot)
"""

COLOR_CLASSES = f"""
WITH {TALLY_CTES}, classed AS (
    SELECT b.county_id, area_key, pctvote,
           (SELECT count(*) FROM unnest([1, 10, 20, 30, 40, 50, 60, 70, 80, 90]) t(at_most)
            WHERE pctvote > at_most)::INT
               AS class_no
    FROM boundaries b LEFT JOIN current_precincts p ON p.county_id = b.county_id AND precinct = area_key
)
SELECT *,
       ['#C4CACF', '#fcffdd', '#e6f9d5', '#c6edc8', '#9adcbb', '#59c8b2', '#00b1ae', '#0095af', '#0073ad', '#00468b',
        '#26185f'][class_no + 1] AS color,
       CASE class_no WHEN 0 THEN 'No Data' WHEN 1 THEN '< 10%' WHEN 10 THEN '> 90%'
            ELSE printf('%d0-%d9%%', class_no - 1, class_no - 1) END AS legend
FROM classed
"""

LOWEST_TURNOUT = f"""
WITH {TALLY_CTES}
SELECT county_id, row_number() OVER (PARTITION BY county_id ORDER BY pctvote, active_voters DESC,
                                     precinct)::INT AS rank_no,
       precinct, active_voters, total_votes, pctvote
FROM current_precincts QUALIFY rank_no <= 10
"""

TURNOUT_OUTLIERS = f"""
WITH {TALLY_CTES},
centered AS (SELECT *, round(pctvote * 10) AS tenths,
                    median(round(pctvote * 10)) OVER (PARTITION BY county_id) AS middle
             FROM current_precincts),
scaled AS (SELECT *, median(abs(tenths - middle)) OVER (PARTITION BY county_id) AS width FROM centered)
SELECT county_id, precinct, pctvote, middle / 10 AS median_pct, width / 10 AS spread,
       if(tenths > middle, 'high', 'low') AS direction
FROM scaled WHERE width > 0 AND abs(tenths - middle) > 5 * width
"""

SNAPSHOT_CHANGES = f"""
WITH {TALLY_CTES},
later AS (SELECT * FROM tallies JOIN ballot_deliveries USING (county_id, snapshot) WHERE previous_snapshot IS NOT NULL),
earlier AS (SELECT d.*, precinct, active_voters, total_votes, cvr
            FROM tallies t JOIN ballot_deliveries d ON d.county_id = t.county_id AND d.previous_snapshot = t.snapshot),
changes AS (
    SELECT county_id, snapshot, precinct, previous_snapshot,
           CASE WHEN e.cvr IS NULL THEN 'new' WHEN l.cvr IS NULL THEN 'gone' ELSE 'both' END AS presence,
           coalesce(l.active_voters, 0) - coalesce(e.active_voters, 0) AS voters_change,
           coalesce(l.total_votes, 0) - coalesce(e.total_votes, 0) AS votes_change,
           coalesce(l.cvr, 0) - coalesce(e.cvr, 0) AS cvr_change
    FROM later l FULL JOIN earlier e USING (county_id, snapshot, precinct, previous_snapshot)
)
SELECT *, {WARNINGS} AS warnings FROM changes
"""

PROBLEM_STREAKS = f"""
WITH {TALLY_CTES}, problems AS (
    SELECT *, place - row_number() OVER (PARTITION BY county_id, precinct ORDER BY snapshot) AS run
    FROM tallies JOIN ballot_deliveries USING (county_id, snapshot)
    WHERE total_votes > 0 AND (active_voters = 0 OR pctvote > 100)
)
SELECT county_id, precinct, min(p.snapshot) AS first_snapshot, max(p.snapshot) AS last_snapshot,
       count(*) AS streak_length,
       max(total_votes - active_voters) AS max_excess, max(p.snapshot) = max(n.snapshot) AS is_open
FROM problems p JOIN newest n USING (county_id) GROUP BY county_id, precinct, run
"""

CHANNEL_ROLLUP = f"""
WITH {TALLY_CTES},
scoped AS (SELECT unnest([county_id, NULL]) AS county_id, voting_type, return_method, coalesce(votes, 0) AS votes
           FROM current_ballots),
grouped AS (
    SELECT county_id, 'method' AS detail, voting_type, return_method, sum(votes)::BIGINT AS votes FROM scoped
    GROUP BY ALL
    UNION ALL SELECT county_id, 'type', voting_type, NULL, sum(votes)::BIGINT FROM scoped
    GROUP BY county_id, voting_type
    UNION ALL SELECT county_id, 'total', NULL, NULL, sum(votes)::BIGINT FROM scoped GROUP BY county_id
)
SELECT *, votes / nullif(max(votes) FILTER (detail = 'total') OVER (PARTITION BY county_id), 0) AS share FROM grouped
"""

OUT_OF_COUNTY_FLOWS = f"""
WITH {TALLY_CTES}, flows AS (
    SELECT county_id, voter_county, coalesce(sum(votes), 0)::BIGINT AS votes, count(DISTINCT {PRECINCT}) AS precincts,
           coalesce(sum(votes), 0) / nullif(any_value(total_votes), 0) AS share
    FROM current_ballots JOIN counties USING (county_id) JOIN totals USING (county_id, snapshot)
    WHERE voter_county <> county_name GROUP BY county_id, voter_county
)
SELECT *, row_number() OVER (PARTITION BY county_id ORDER BY votes DESC, voter_county) AS flow_rank FROM flows
"""

TURNOUT_PERCENTILES = f"""
WITH {TALLY_CTES}, sorted AS (
    SELECT county_id, snapshot, list(pctvote ORDER BY pctvote) AS ascending
    FROM (SELECT unnest([county_id, NULL]) AS county_id, snapshot, pctvote FROM tallies WHERE status = 'kept')
    GROUP BY ALL
)
SELECT county_id, snapshot, percentile, len(ascending) AS precincts,
       ascending[(len(ascending) * percentile + 99) // 100] AS pctvote
FROM (SELECT *, unnest([10, 25, 50, 75, 90]) AS percentile FROM sorted)
"""

# The exact distinct counts that the HyperLogLog sketches estimate.
REPORTING_PRECINCTS_EXACT = f"""
WITH seen AS (
    SELECT DISTINCT snapshot, return_method, county_id, {PRECINCT} AS precinct
    FROM ballots WHERE area_key IS NOT NULL AND return_method IS NOT NULL AND votes > 0
),
marked AS (
    SELECT *, snapshot = min(snapshot) OVER (PARTITION BY return_method, county_id, precinct) AS is_first FROM seen
)
SELECT snapshot, return_method, count(*) AS precincts,
       sum(count(*) FILTER (is_first)) OVER (PARTITION BY return_method ORDER BY snapshot)::BIGINT AS precincts_so_far
FROM marked GROUP BY snapshot, return_method
"""
