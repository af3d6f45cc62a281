"""Entry points for the history jobs, which read their inputs from the ``tables`` directory.

Jobs that write output use the given directory, or a new shared temporary directory by default.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymap.election import DELIVERY_KEYS
from tallymap.operators.names import load_rules
from tallymap.plans.history import arrivals
from tallymap.plans.precincts.tallies import compute_delivery_totals, precinct_tallies
from tallymap.plans.sites.matching import match_in_person_votes
from tallymap.sources.binary_files import list_county_files
from tallymap.sources.tables import read_table, read_tables
from tallymap.staging import new_temp_path


def newest_delivery(spark: SparkSession, tables: str) -> DataFrame:
    """Return each county's most recently received archive and whether it holds the latest snapshot."""
    return arrivals.get_latest_arrivals(
        *read_tables(spark, tables, "counties", "deliveries")
    )


def delivery_timeliness(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each delivery's arrival delay and flag out-of-order deliveries."""
    return arrivals.compute_timeliness(
        *read_tables(spark, tables, "deliveries", "ballots")
    )


def turnout_as_of_day(spark: SparkSession, tables: str) -> DataFrame:
    """Compute county and overall turnout as of the end of each day."""
    deliveries, registration, ballots = read_tables(
        spark, tables, "deliveries", "registration", "ballots"
    )
    return arrivals.totals_by_day(
        deliveries, compute_delivery_totals(registration, ballots)
    )
