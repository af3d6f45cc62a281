"""Small test cases with hand-computed results, for reports that are otherwise only compared with reference SQL."""

from datetime import date, datetime
from tallymap.plans.history import queries as history
from tallymap.plans.precincts import queries as precincts
from tallymap.plans.sites import queries as sites
from tests.support.build import box, december, polygon, write_tables


def counts(rows):
    """Build registration and ballot rows from (county, snapshot, key, voters, votes[, voting_type]) tuples."""
    return {
        "registration": [
            (*row[:3], None, None, row[3]) for row in rows if row[3] is not None
        ],
        "ballots": [
            (
                county,
                snapshot,
                line_number,
                key,
                *(voting_type or ["Early"]),
                None,
                None,
                votes,
            )
            for line_number, (
                county,
                snapshot,
                key,
                _,
                votes,
                *voting_type,
            ) in enumerate(rows)
            if votes is not None
        ],
    }


def assert_rows(df, *expected):
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(expected, key=repr)


def test_streak_spans_snapshot_gaps_and_ends_when_precinct_is_missing(spark, tmp_path):
    rows = [(1, 1, "A", 10, 12), (1, 4, "A-", 10, 15), (1, 5, "B", 2500, 2501)]
    rows += [(1, 6, "A", None, 1), (1, 6, "B", 0, 0)]
    assert_rows(
        precincts.precinct_problem_streaks(
            spark, write_tables(tmp_path, **counts(rows))
        ),
        (1, "A", 1, 4, 2, 5, False),
        (1, "A", 6, 6, 1, 1, True),
    )


def test_snapshot_changes_detect_added_removed_and_updated_precincts(spark, tmp_path):
    rows = [
        (1, 2, "A", 10, 5),
        (1, 2, "B", 8, 3, "CVR"),
        (1, 5, "A.", 9, 4, "CVR"),
        (1, 5, "C", 7, None),
    ]
    assert_rows(
        precincts.precinct_snapshot_changes(
            spark, write_tables(tmp_path, **counts([*rows, (1, 3, "A", 99, None)]))
        ),
        (
            1,
            5,
            "A",
            2,
            "both",
            -1,
            -1,
            4,
            ["cvr_outpaces_votes", "active_down", "votes_down"],
        ),
        (1, 5, "B", 2, "gone", -8, -3, -3, ["active_down", "votes_down", "cvr_down"]),
        (1, 5, "C", 2, "new", 7, 0, 0, []),
    )


def test_restatements_include_only_previously_reported_days(spark, tmp_path):
    previous_rows = [("HALL", 1, 5), ("HALL", 2, 6), ("BARN", 1, None), (None, 3, 9)]
    current_rows = [
        ("HALL", 1, 2),
        ("HALL", 1, 3),
        ("HALL", 2, 7),
        ("HALL", 3, 1),
        ("HALL", 4, 8),
    ]
    rows = [
        (1, snapshot, site_name, None, date(2026, 11, day), None, None, votes)
        for snapshot, snapshot_rows in ((1, previous_rows), (3, current_rows))
        for site_name, day, votes in snapshot_rows
    ]
    assert_rows(
        sites.site_day_restatements(spark, write_tables(tmp_path, site_votes=rows)),
        (1, 3, "BARN", date(2026, 11, 1), 1, "removed", 0, None),
        (1, 3, "HALL", date(2026, 11, 2), 1, "corrected", 6, 7),
        (1, 3, "HALL", date(2026, 11, 3), 1, "added", None, 1),
    )


def test_turnout_as_of_day_ignores_late_arriving_older_snapshot(spark, tmp_path):
    deliveries = [
        (1, 2, "a", december(1, 23)),
        (1, 1, "b", december(3)),
        (2, 1, "c", december(2, 0)),
    ]
    rows = [(1, 1, "A", 100, 10), (1, 2, "A", 100, 30), (2, 1, None, None, 20)]
    dec_1, dec_2, dec_3 = (date(2026, 12, day) for day in (1, 2, 3))
    assert_rows(
        history.turnout_as_of_day(
            spark, write_tables(tmp_path, deliveries=deliveries, **counts(rows))
        ),
        *[(day, 1, 2, 1, 100, 30, 30.0) for day in (dec_1, dec_2, dec_3)],
        *[(day, 2, 1, 1, 0, 20, None) for day in (dec_2, dec_3)],
        (dec_1, None, None, 1, 100, 30, 30.0),
        *[(day, None, None, 2, 100, 50, 50.0) for day in (dec_2, dec_3)],
    )


def test_timeliness_uses_wall_clock_time_and_treats_ties_as_in_order(spark, tmp_path):
    # Daylight saving time ends on 1 November, which must not add an hour to the delay.
    raw_ts = "2026-11-01 00:30:00.250"
    parsed_ts = datetime(2026, 11, 1, 0, 30, 0, 250_000)
    arrival_ts = datetime(2026, 11, 1, 3)
    deliveries = [
        (1, 1, "a", december(1)),
        (1, 2, "b", arrival_ts),
        (1, 3, "c", arrival_ts),
    ]
    timestamp_rows = [(1, 7, "27:56.4"), (2, 4, raw_ts), (2, 9, "other"), (2, 10, None)]
    ballots = [
        (1, snapshot, line_number, *[None] * 5, ts_text)
        for snapshot, line_number, ts_text in timestamp_rows
    ]
    assert_rows(
        history.delivery_timeliness(
            spark, write_tables(tmp_path, deliveries=deliveries, ballots=ballots)
        ),
        (1, 1, "27:56.4", None, 1, None, True),
        (1, 2, raw_ts, parsed_ts, 2, 8_999_750, False),
        (1, 3, None, None, 0, None, False),
    )
