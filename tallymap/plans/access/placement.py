"""Vote center locations: containing precincts and groups of colocated sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, struct, when

from tallymap.election import BOUNDARY_KEYS, COUNTY_KEYS
from tallymap.functions.geometry import latitude, longitude
from tallymap.functions.numbers import total
from tallymap.functions.text import first_matching_label
from tallymap.operators.geometry.locate import locate_points
from tallymap.operators.geometry.nearest import proximity_edges
from tallymap.operators.graph import star_edges, with_components
from tallymap.operators.joins import enrich
from tallymap.operators.reshape import union_by_name

# Sites at most this many meters apart are considered colocated.
COLOCATION_RADIUS_M = 50


def with_coordinates(sites: DataFrame) -> DataFrame:
    """Replace each site's geometry with ``x`` (longitude) and ``y`` (latitude) columns."""
    return sites.withColumns({"x": longitude("geom"), "y": latitude("geom")}).drop(
        "geom"
    )


def filter_geocoded_sites(sites: DataFrame) -> DataFrame:
    """Return the sites with usable coordinates, excluding (0, 0), which indicates failed geocoding."""
    return with_coordinates(sites).filter((col("x") != 0) | (col("y") != 0))


def find_containing_precincts(sites: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Count the precincts that contain each site and select one, preferring the site's own county."""
    points = with_coordinates(sites).select("site_id", *COUNTY_KEYS, "x", "y")
    point_matches, shape_lookup = locate_points(points, boundaries, BOUNDARY_KEYS)
    county_shapes = shape_lookup.groupBy("shape_id", *COUNTY_KEYS).agg(
        count("*").alias("copies"), F.min("area_key").alias("area_key")
    )
    shape_summary = county_shapes.groupBy("shape_id").agg(
        F.sum("copies").alias("copies"), F.min(struct(*BOUNDARY_KEYS)).alias("first")
    )
    candidates = enrich(
        points, point_matches.join(shape_summary, "shape_id"), ["x", "y"]
    )
    same_county_key = F.min("area_key")
    best_match = coalesce(
        when(
            same_county_key.isNotNull(),
            struct(*COUNTY_KEYS, same_county_key.alias("area_key")),
        ),
        F.min("first"),
    )
    status_rules = {
        "no_point": col("x").isNull(),
        "outside": col("matches") == 0,
        "other_county": col("choice.county_id") != col("county_id"),
    }
    return (
        enrich(candidates, county_shapes.drop("copies"), ["shape_id", *COUNTY_KEYS])
        .groupBy("site_id", *COUNTY_KEYS, "x")
        .agg(total("copies").alias("matches"), best_match.alias("choice"))
        .select(
            "site_id",
            *COUNTY_KEYS,
            "matches",
            col("choice.county_id").alias("found_county_id"),
            "choice.area_key",
            first_matching_label(status_rules, "ok").alias("status"),
        )
    )


def group_colocated_sites(
    sites: DataFrame, radius_m: float = COLOCATION_RADIUS_M
) -> DataFrame:
    """Group each county's sites into connected components, linked by identical address or proximity."""
    nodes = sites.withColumn("node", col("site_id"))
    nearby_edges = proximity_edges(
        filter_geocoded_sites(nodes).select(*COUNTY_KEYS, "node", "x", "y"),
        COUNTY_KEYS,
        radius_m,
    )
    members = with_components(
        nodes, union_by_name(star_edges(nodes, [*COUNTY_KEYS, "address"]), nearby_edges)
    )
    groups = members.groupBy("component").agg(
        F.min("site_id").alias("group_id"),
        count("*").alias("group_size"),
        count_distinct("address").alias("addresses"),
    )
    return members.join(groups, "component").select(
        "site_id", *COUNTY_KEYS, "group_id", "group_size", "addresses"
    )
