"""Jobs that depend only on precinct geometry."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count

from tallymap.election import (
    BOUNDARY_KEYS,
    COUNTY_KEYS,
    SHAPE_DECIMALS,
    SHAPE_TOLERANCE,
)
from tallymap.functions.geometry import RING_TYPE, vertex_count
from tallymap.operators.geometry.measure import BOX, with_bounds
from tallymap.operators.geometry.reduce import reduce_geometry
from tallymap.operators.geometry.topology import dissolve, find_neighbors
from tallymap.operators.joins import enrich
from tallymap.operators.reshape import append_total
from tallymap.sinks.versioned import publish
from tallymap.staging import stage

# Simplification tolerance for county-level maps, in degrees (about 11 meters).
OVERVIEW_TOLERANCE = 0.0001


def transform_with_vertex_counts(
    boundaries: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and add each shape's ``vertices_before`` and ``vertices_after`` counts."""
    transformed_df = transform(
        boundaries.withColumn("vertices_before", vertex_count("geom"))
    )
    other_cols = transformed_df.drop("vertices_before").columns
    return transformed_df.select(
        *other_cols, "vertices_before", vertex_count("geom").alias("vertices_after")
    )


def write_simplified_boundaries(
    boundaries: DataFrame,
    output_dir: str,
    tolerance: float = SHAPE_TOLERANCE,
    decimals: int = SHAPE_DECIMALS,
) -> DataFrame:
    """Simplify, round and write all shapes for later runs. Set ``tolerance`` or ``decimals`` to 0 to skip that step."""
    return publish(
        transform_with_vertex_counts(
            boundaries, lambda shapes: reduce_geometry(shapes, tolerance, decimals)
        ),
        output_dir,
    )


def compute_bounding_boxes(boundaries: DataFrame) -> DataFrame:
    """Compute the bounding box and vertex count per shape, with a rollup per county."""
    boxes = stage(
        with_bounds(boundaries).select(
            *BOUNDARY_KEYS, *BOX, vertex_count("geom").alias("vertices")
        )
    )
    agg_funcs = {
        "west": F.min,
        "south": F.min,
        "east": F.max,
        "north": F.max,
        "vertices": F.sum,
    }
    county_boxes = boxes.groupBy(*COUNTY_KEYS).agg(
        *[func(name).alias(name) for name, func in agg_funcs.items()]
    )
    return append_total(boxes, county_boxes).select(
        *BOUNDARY_KEYS, col("is_total").alias("is_county"), *agg_funcs
    )


def dissolve_by_county(boundaries: DataFrame) -> DataFrame:
    """Dissolve precinct shapes into county outlines, omitting counties with no geometry."""
    non_null_shapes = boundaries.filter(col("geom").isNotNull())
    shape_counts = non_null_shapes.groupBy(*COUNTY_KEYS).agg(count("*").alias("shapes"))
    return (
        enrich(shape_counts, dissolve(non_null_shapes, COUNTY_KEYS), COUNTY_KEYS)
        .fillna({"segments": 0, "outline_length": 0.0})
        .withColumn("outline", coalesce("outline", array().cast(f"array<{RING_TYPE}>")))
    )


def find_adjacent_precincts(boundaries: DataFrame) -> DataFrame:
    """Return all precinct pairs that share a border, in both directions and including cross-county pairs."""
    return find_neighbors(boundaries, BOUNDARY_KEYS).select(
        "a.*",
        col("b.county_id").alias("neighbor_county_id"),
        col("b.area_key").alias("neighbor_key"),
        "shared_segments",
        "shared_length",
    )
