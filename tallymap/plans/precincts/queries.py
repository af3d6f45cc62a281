"""Entry points for the precinct jobs, which read their inputs from the ``tables`` directory.

Jobs that write output use ``output_dir``, or a new shared temporary directory by default.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymap.election import BOUNDARY_KEYS
from tallymap.plans.precincts import summaries, trends, turnout
from tallymap.plans.precincts.tallies import (
    current,
    current_precincts,
    compute_delivery_totals,
    kept,
    precinct_tallies,
)
from tallymap.sources.tables import read_table, read_tables
from tallymap.staging import new_temp_path


def _read_extracts(spark: SparkSession, tables: str) -> list[DataFrame]:
    return read_tables(spark, tables, "registration", "ballots")


def ballots_long_to_wide(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot ballots to one row per delivery and precinct key, with total votes and five channel counts."""
    return turnout.ballots_by_key(read_table(spark, tables, "ballots"))


def reconcile_registration_ballots(spark: SparkSession, tables: str) -> DataFrame:
    """Join registration and ballots on normalized precinct numbers, keeping unmatched rows from both sides."""
    return turnout.reconcile_extracts(*_read_extracts(spark, tables))


def precinct_turnout(
    spark: SparkSession, tables: str, output_dir: str | None = None
) -> DataFrame:
    """Compute turnout and channel counts per precinct, excluding invalid precincts and ambiguous deliveries."""
    return turnout.turnout_by_precinct(
        precinct_tallies(*_read_extracts(spark, tables)),
        output_dir or new_temp_path(spark, "turnout"),
    )


def county_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each delivery's county totals, turnout and channel labels from the raw extracts."""
    return turnout.with_turnout_and_labels(
        compute_delivery_totals(*_read_extracts(spark, tables))
    )


def precinct_snapshot_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Compute per-precinct deltas and drift warnings between deliveries, to trace county-level drift."""
    registration, ballots = _read_extracts(spark, tables)
    return trends.compute_snapshot_changes(
        precinct_tallies(registration, ballots), trends.build_delivery_sequence(ballots)
    )


def precinct_problem_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find each precinct's streaks of invalid counts, to distinguish transient errors from persistent ones."""
    registration, ballots = _read_extracts(spark, tables)
    return trends.find_problem_streaks(
        precinct_tallies(registration, ballots), trends.build_delivery_sequence(ballots)
    )


def channel_mix_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up current votes and shares by voting type and return method, with subtotals."""
    return summaries.rollup_votes_by_channel(read_table(spark, tables, "ballots"))


def out_of_county_ballots(spark: SparkSession, tables: str) -> DataFrame:
    """Count each county's current ballots from out-of-county voters, by the voter's home county."""
    return summaries.compute_out_of_county_flows(
        *read_tables(spark, tables, "ballots", "counties")
    )


def approx_turnout_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute five percentiles of precinct turnout, per delivery and across all counties."""
    return summaries.compute_turnout_percentiles(
        kept(precinct_tallies(*_read_extracts(spark, tables)))
    )


def approx_reporting_precincts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct precincts with ballots returned by each method."""
    return summaries.estimate_reporting_precincts(read_table(spark, tables, "ballots"))
