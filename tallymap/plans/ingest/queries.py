"""Entry points for the ingestion jobs, which read raw file tables from the ``tables`` directory.

Jobs write to ``output_dir``, or a new shared temporary directory by default.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymap.plans.ingest import map_files
from tallymap.sources.tables import read_table
from tallymap.staging import new_temp_path


def ingest_shapefiles(
    spark: SparkSession, tables: str, output_dir: str | None = None
) -> DataFrame:
    """Decode each county's precinct shapefile into a table of attributes and polygons."""
    return map_files.load_boundaries(
        read_table(spark, tables, "static_files"),
        output_dir or new_temp_path(spark, "map-files"),
    )


def ingest_site_geojson(
    spark: SparkSession, tables: str, output_dir: str | None = None
) -> DataFrame:
    """Read vote center points and properties from GeoJSON collections and newline-delimited GeoJSON."""
    return map_files.load_sites(
        read_table(spark, tables, "static_files"),
        output_dir or new_temp_path(spark, "map-files"),
    )


def ingest_allocation_sheets(
    spark: SparkSession, tables: str, output_dir: str | None = None
) -> DataFrame:
    """Read each county's equipment sheet into typed allocation rows."""
    return map_files.load_allocations(
        read_table(spark, tables, "static_files"),
        output_dir or new_temp_path(spark, "map-files"),
    )
