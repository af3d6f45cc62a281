"""Publishing job entry points. Each reads the ``tables`` directory and writes to ``out`` or a new shared temp path."""

from pyspark.sql import DataFrame, SparkSession

from tallymap.operators.names import load_rules
from tallymap.plans.publishing import current_tables, exports
from tallymap.plans.publishing.backfill import backfill
from tallymap.plans.publishing.first_run import first_run
from tallymap.sources.tables import SCHEMAS, empty_table, read_table, read_tables
from tallymap.staging import new_temp_path


def first_run_from_raw_files(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Publish both layers of each new county from its shapefile, GeoJSON, equipment sheet and latest archive."""
    *inputs, rules = read_tables(
        spark, tables, "static_files", "inbox_files", "counties", "name_rules"
    )
    return first_run(*inputs, load_rules(rules), out or new_temp_path(spark, "map"))


def publish_current_turnout(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Write every delivery's precinct turnout as a version, and return each county's latest valid version."""
    out = out or new_temp_path(spark, "turnout-versions")
    current_tables.publish_turnout(
        *read_tables(spark, tables, "registration", "ballots", "deliveries"), out
    )
    return current_tables.read_current_turnout(spark, out)


def merge_current_ballots(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Merge the deliveries into one stored table of current ballot counts, and return it."""
    return current_tables.merge_ballots(
        read_table(spark, tables, "ballots"),
        out or new_temp_path(spark, "ballot-cells"),
    )


def export_precinct_features(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Write the precinct boundaries with their current votes as newline-delimited GeoJSON, and read them back."""
    inputs = read_tables(spark, tables, "boundaries", "ballots")
    return exports.export_precincts(
        *inputs, out or new_temp_path(spark, "precinct-features")
    )


def export_site_collections(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Write each county's vote centers as one GeoJSON FeatureCollection, and read them back."""
    return exports.export_sites(
        read_table(spark, tables, "sites"),
        out or new_temp_path(spark, "site-collections"),
    )
