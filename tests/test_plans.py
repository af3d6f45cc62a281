"""Test the physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest
from pyspark.sql.functions import col

from tallymap.election import ARCHIVE_KEYS
from tallymap.operators import joins
from tallymap.operators.reshape import union_by_name
from tallymap.plans.access import queries as access
from tallymap.plans.history import queries as history
from tallymap.plans.precincts import queries as precincts
from tallymap.plans.precincts.tallies import precinct_tallies
from tallymap.plans.sites import queries as sites
from tallymap.session import apply_required_conf
from tallymap.sources.tables import read_tables
from tests.support import build
from tests.support.compare import physical_plan


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled, so queries are planned as for large tables."""
    session = apply_required_conf(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def find_shuffle_exchanges(plan):
    return re.findall(r"\bExchange (\w+)", plan)


@pytest.mark.parametrize(
    "query", [precincts.ballots_long_to_wide, precincts.county_totals]
)
def test_sums_use_partial_aggregation_and_one_shuffle(large, small_tables, query):
    plan = physical_plan(query(large, small_tables))
    assert find_shuffle_exchanges(plan) == ["hashpartitioning"]
    assert "partial_sum" in plan and "Join" not in plan
    assert "extract_ts" not in plan and "voter_county" not in plan


def test_tallies_and_key_check_share_one_hash_aggregation(large, small_tables):
    plan = physical_plan(
        precinct_tallies(*read_tables(large, small_tables, "registration", "ballots"))
    )
    assert find_shuffle_exchanges(plan) == ["hashpartitioning"] and "Sort" not in plan


def test_group_by_after_union_does_not_reuse_input_partitioning(large):
    dfs = [
        large.range(9).groupBy((col("id") % modulus).alias("key")).count()
        for modulus in (2, 3)
    ]
    assert (
        len(
            find_shuffle_exchanges(
                physical_plan(union_by_name(*dfs).groupBy("key").sum())
            )
        )
        == 3
    )


@pytest.mark.parametrize(
    "query",
    [
        precincts.precinct_snapshot_changes,
        precincts.approx_turnout_quantiles,
        sites.site_vote_totals,
        history.turnout_as_of_day,
    ],
)
def test_plan_avoids_broadcast_cartesian_product_single_partition_and_python_udfs(
    large, small_tables, query
):
    plan = physical_plan(query(large, small_tables))
    assert not re.search("Broadcast|Cartesian|Python", plan)
    assert len(re.findall("SinglePartition", plan)) == len(
        re.findall(r"\+- Subquery", plan)
    )


@pytest.mark.parametrize("max_broadcast_rows", [100, 1])
def test_unselected_archives_are_filtered_before_any_shuffle(
    large, small_tables, max_broadcast_rows
):
    (files_df,) = read_tables(large, small_tables, "inbox_files")
    keys_df = large.createDataFrame(files_df.select(*ARCHIVE_KEYS).take(3))
    filtered_df = joins.filter_by_keys(
        files_df, keys_df, ARCHIVE_KEYS, max_broadcast_rows
    )
    plan_above_scan = physical_plan(filtered_df).partition("FileScan")[0]
    assert (
        re.findall("BroadcastHashJoin|Exchange", plan_above_scan)[-1]
        == "BroadcastHashJoin"
    )
    assert sorted(filtered_df.select(*ARCHIVE_KEYS).collect()) == sorted(
        keys_df.collect()
    )


def test_distance_window_is_not_partitioned_by_skewed_county(large, tmp_path):
    points = [
        {"type": "Point", "coordinates": [[[[1 + n / 100, 1.0]]]]} for n in range(40)
    ]
    tables = build.write_tables(
        tmp_path,
        registration=[(1, 1, "P1", None, None, 10)],
        ballots=[(1, 1, 1, "P1", None, None, None, 5)],
        boundaries=[(1, "P1", build.polygon(build.box(2, 2)))],
        sites=[(n, 1, None, None, None, point) for n, point in enumerate(points)],
    )
    bands_df = access.turnout_by_distance(large, tables)
    plan_below_window = physical_plan(bands_df).partition("Window")[2]
    assert (
        "county_id"
        not in re.search(r"Exchange hashpartitioning.*", plan_below_window)[0]
    )
    assert bands_df.select("band_from", "turnout").collect() == [(2000, 0.5)]
