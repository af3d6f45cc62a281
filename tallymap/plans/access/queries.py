"""Entry points that run the spatial jobs on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymap.plans.access import placement, reach, regions
from tallymap.plans.precincts.tallies import current_precincts
from tallymap.sources.tables import read_table, read_tables


def _read_current_precincts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_precincts(*read_tables(spark, tables_dir, "registration", "ballots"))


def locate_sites_in_precincts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the precinct that contains each site, to detect geocoding errors."""
    return placement.find_containing_precincts(
        *read_tables(spark, tables_dir, "sites", "boundaries")
    )


def colocated_site_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the sites that share a location, even if their addresses are spelled differently."""
    return placement.group_colocated_sites(read_table(spark, tables_dir, "sites"))


def nearest_vote_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each precinct's nearest site and nearest eleven-day site within its county."""
    return reach.find_nearest_sites(
        *read_tables(spark, tables_dir, "boundaries", "sites")
    )


def turnout_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate current turnout and in-person voting by precinct distance to the nearest site."""
    return reach.turnout_by_band(
        _read_current_precincts(spark, tables_dir),
        *read_tables(spark, tables_dir, "boundaries", "sites")
    )


def hops_to_vote_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the minimum number of precinct border crossings from each precinct to an eleven-day site."""
    return reach.compute_hops_to_early_site(
        *read_tables(spark, tables_dir, "boundaries", "sites")
    )


def low_turnout_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group adjacent precincts with low current turnout into regions."""
    return regions.find_low_turnout_regions(
        _read_current_precincts(spark, tables_dir),
        read_table(spark, tables_dir, "boundaries"),
    )
