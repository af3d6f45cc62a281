"""GeoJSON exports for downstream tools. Each export reads its output files back and returns their contents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, transform

from tallymap.election import BOUNDARY_KEYS, COUNTY_KEYS
from tallymap.functions.geojson import feature_json
from tallymap.plans.ingest.map_files import SITE_FILE_PROPERTIES
from tallymap.plans.precincts.standing import attach_geometry
from tallymap.plans.precincts.tallies import current, precinct_votes
from tallymap.sinks.geojson import read_documents, write_collections, write_features
from tallymap.sources.geojson import collection_features, parse_feature, unpack_features

FEATURE_PROPERTIES = {"precinct": "area_key", "Total Votes": "total_votes"}


def export_precincts(boundaries: DataFrame, ballots: DataFrame, out: str) -> DataFrame:
    """Write every boundary with its current votes as newline-delimited GeoJSON, partitioned by county."""
    votes = current(precinct_votes, ballots)
    feature_lines = write_features(
        attach_geometry(boundaries, votes),
        out,
        COUNTY_KEYS,
        feature_json(FEATURE_PROPERTIES),
    ).read()
    return unpack_features(feature_lines, "value", FEATURE_PROPERTIES).select(
        *BOUNDARY_KEYS,
        col("total_votes").cast("bigint"),
        "geom",
        col("value").alias("feature"),
    )


def export_sites(sites: DataFrame, out: str) -> DataFrame:
    """Write one FeatureCollection of sites per county, sorted by address, in the counties' source format."""
    sort_keys = [col("address").isNull(), "address", "site_id"]
    counties = sites.select(*COUNTY_KEYS).distinct()
    output_table = write_collections(
        sites,
        out,
        counties,
        sort_keys,
        feature_json(SITE_FILE_PROPERTIES),
        keep_others=False,
    )
    parsed_properties = transform(
        collection_features("document"),
        lambda feature: parse_feature(feature, SITE_FILE_PROPERTIES)["properties"],
    )
    site_properties = col("listed")
    return (
        read_documents(output_table)
        .withColumn("listed", parsed_properties)
        .select(
            *COUNTY_KEYS,
            array_size(site_properties).cast("bigint").alias("features"),
            site_properties["Vote Location Id"].cast("array<bigint>").alias("site_ids"),
            site_properties["Name"].alias("site_names"),
            col("document").alias("collection"),
        )
    )
