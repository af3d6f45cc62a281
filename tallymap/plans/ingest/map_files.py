"""Ingest each county's static map files. Each job writes its table and a companion table of skipped input.

A rerun overwrites only the rows of counties present in the input files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    lit,
    regexp_replace,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tallymap.election import COUNTY_KEYS
from tallymap.functions.geometry import geometry, latitude, longitude
from tallymap.sinks.versioned import publish
from tallymap.sources.geojson import read_geojson
from tallymap.sources.shapefiles import read_shapefiles
from tallymap.sources.sheets import read_allocation_sheets
from tallymap.staging import run_concurrently

# Maps the vote center properties in a county's GeoJSON to column names.
SITE_FILE_PROPERTIES = {
    "Vote Location Id": "site_id",
    "Name": "site_name",
    "Address": "address",
    "Hours Of Operation": "opening_hours",
}


def load_boundaries(static_files: DataFrame, output_dir: str) -> DataFrame:
    """Load the precinct shapefiles into ``<output_dir>/boundaries``.

    Invalid files are recorded in ``<output_dir>/boundaries_skipped``.
    """
    return _write_ingest_results(
        *read_shapefiles(static_files), static_files, f"{output_dir}/boundaries"
    )


def load_sites(static_files: DataFrame, output_dir: str) -> DataFrame:
    """Read the vote center GeoJSON into ``<out>/sites``; invalid files and lines go to ``<out>/sites_skipped``."""
    features, invalid = read_geojson(static_files, SITE_FILE_PROPERTIES)
    position = array(longitude("geom"), latitude("geom"))
    is_point = (col("geom.type") == "Point") & (
        array_size(col("geom.coordinates")[0][0][0]) >= 2
    )
    point = when(is_point, geometry(lit("Point"), array(array(array(position)))))
    # Some tools serialize integers as floats, e.g. 12.0.
    site_id = regexp_replace("site_id", r"\.0*\z", "").try_cast("bigint")
    return _write_ingest_results(
        features.withColumns({"site_id": site_id, "geom": point}),
        invalid,
        static_files,
        f"{output_dir}/sites",
    )


def deduplicate_sites(features: DataFrame) -> DataFrame:
    """Deduplicate the output of :func:`load_sites` and fill in missing IDs for the map layers.

    Distinct features that share an ID all keep it, so each matches that ID's equipment. A feature without an ID
    stays on the map with a surrogate key, which sorts last and matches no equipment.
    """
    dedup_keys = ["site_id", *COUNTY_KEYS, "site_name", "address"]
    first_feature = F.min(
        struct(struct("file_id", "feature_no").alias("origin"), "opening_hours", "geom")
    )
    deduplicated = (
        features.groupBy(*dedup_keys)
        .agg(first_feature.alias("first"))
        .select(*dedup_keys, "first.*")
    )
    surrogate_key = shiftrightunsigned(xxhash64("origin"), 2) + 2**62
    return deduplicated.withColumn("site_id", coalesce("site_id", surrogate_key)).drop(
        "origin"
    )


def load_allocations(static_files: DataFrame, output_dir: str) -> DataFrame:
    """Load the equipment sheets into ``<output_dir>/allocations``.

    Invalid sheets are recorded in ``<output_dir>/allocations_skipped``.
    """
    return _write_ingest_results(
        *read_allocation_sheets(static_files), static_files, f"{output_dir}/allocations"
    )


def _write_ingest_results(
    parsed: DataFrame, skipped: DataFrame, source_files: DataFrame, table_path: str
) -> DataFrame:
    published, _ = run_concurrently(
        parsed.sparkSession,
        lambda: publish(parsed, table_path, COUNTY_KEYS, source_files),
        lambda: publish(skipped, f"{table_path}_skipped", COUNTY_KEYS, source_files),
    )
    return published
