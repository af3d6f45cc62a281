"""Distance from precincts to vote centers, in meters and in border crossings (hops)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, try_divide, when

from tallymap.election import BOUNDARY_KEYS, COUNTY_KEYS, ELEVEN_DAY
from tallymap.operators.geometry.locate import locate_points
from tallymap.operators.geometry.measure import centers
from tallymap.operators.geometry.nearest import nearest
from tallymap.operators.geometry.topology import BORDER_LENGTH, build_border_graph
from tallymap.operators.graph import nearest_sources, assign_node_ids
from tallymap.operators.joins import enrich
from tallymap.operators.reshape import union_by_name
from tallymap.plans.access.placement import filter_geocoded_sites, with_coordinates
from tallymap.plans.sites.matching import site_type
from tallymap.staging import run_concurrently

# Lower bound of each band of distance to the nearest vote center, in meters.
DISTANCE_BANDS_M = (0, 250, 500, 1000, 2000)


def _get_target_sites(sites: DataFrame) -> DataFrame:
    return filter_geocoded_sites(sites).withColumnRenamed("site_id", "target")


def find_nearest_sites(boundaries: DataFrame, sites: DataFrame) -> DataFrame:
    """Find the nearest site and nearest eleven-day site to each shape's center, within the same county."""
    is_early = col("early")
    targets = union_by_name(
        _get_target_sites(sites).withColumn("early", lit(False)),
        _get_target_sites(sites)
        .filter(site_type() == ELEVEN_DAY)
        .withColumn("early", lit(True)),
    )
    origins = centers(boundaries).select(
        *BOUNDARY_KEYS, "x", "y", explode(lit([False, True])).alias("early")
    )
    aggregations = [
        F.max(when(predicate, col(source_col))).alias(prefix + name)
        for prefix, predicate in (("", ~is_early), ("early_", is_early))
        for name, source_col in (("site_id", "target"), ("distance_m", "distance_m"))
    ]
    return (
        nearest(origins, targets, [*COUNTY_KEYS, "early"])
        .groupBy(*BOUNDARY_KEYS)
        .agg(*aggregations)
    )


def turnout_by_band(
    precincts: DataFrame,
    boundaries: DataFrame,
    sites: DataFrame,
    bands: Sequence[int] = DISTANCE_BANDS_M,
) -> DataFrame:
    """Compute turnout and in-person vote share by county and band of distance to the nearest site."""
    distances = nearest(
        centers(boundaries).select(*BOUNDARY_KEYS, "x", "y"),
        _get_target_sites(sites),
        COUNTY_KEYS,
    )
    band = coalesce(
        *[
            when(col("distance_m") >= start, start)
            for start in sorted(bands, reverse=True)
        ]
    )
    return (
        enrich(
            precincts.withColumnRenamed("precinct", "area_key"),
            distances,
            BOUNDARY_KEYS,
        )
        .groupBy(*COUNTY_KEYS, band.alias("band_from"))
        .agg(
            count("*").alias("precincts"),
            *[
                F.sum(name).alias(name)
                for name in ("active_voters", "total_votes", "in_person")
            ],
        )
        .withColumn("turnout", try_divide("total_votes", "active_voters"))
        .withColumn("in_person_share", try_divide("in_person", "total_votes"))
    )


def compute_hops_to_early_site(boundaries: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each precinct's minimum hop count to an eleven-day site within its county, and that site's ID."""
    shapes = assign_node_ids(boundaries)
    points = with_coordinates(sites.filter(site_type() == ELEVEN_DAY)).select(
        "site_id", *COUNTY_KEYS, "x", "y"
    )
    (point_matches, shape_lookup), border_graph = run_concurrently(
        sites.sparkSession,
        lambda: locate_points(points, shapes, [*COUNTY_KEYS, "node"]),
        lambda: build_border_graph(shapes, "node", COUNTY_KEYS),
    )
    source_sites = (
        points.join(point_matches, ["x", "y"])
        .groupBy(*COUNTY_KEYS, "shape_id")
        .agg(F.min("site_id").alias("source"))
    )
    distances = nearest_sources(
        border_graph, shape_lookup.join(source_sites, [*COUNTY_KEYS, "shape_id"])
    )
    return enrich(shapes, distances, ["node"]).select(
        *BOUNDARY_KEYS,
        (col("distance") / BORDER_LENGTH).cast("int").alias("hops"),
        col("source").alias("site_id"),
    )
