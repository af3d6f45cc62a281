"""Coverage simplification that keeps the shared borders of adjacent shapes identical.

Spark first pins the vertices that must be preserved, such as border junctions. All rings that share an arc
between two pinned vertices have the same vertices along it. Each shape then simplifies its arcs independently,
in a canonical direction, so both sides of a border get the same result without shuffling the arcs.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_insert,
    array_size,
    arrays_zip,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    posexplode,
    transform,
    xxhash64,
)

from tallymap.functions.geometry import (
    COORDINATES_TYPE,
    RING_TYPE,
    map_rings,
    rings,
    with_coordinates,
    remove_repeated_points,
)
from tallymap.operators.geometry.batches import ShapeBatch, owners
from tallymap.operators.geometry.thinning import (
    MIN_RING_VERTICES,
    douglas_peucker,
    drop_needless,
    keep_triangles,
)
from tallymap.operators.joins import enrich
from tallymap.staging import stage


def simplify_coverage(
    shapes: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Simplify shapes within ``tolerance`` degrees, keeping each shared vertex in all of its rings or in none."""
    deduplicated = shapes.withColumn(
        "geom", map_rings("geom", _deduplicate_ring_vertices)
    )
    vertices = stage(_explode_vertices(deduplicated, keys))
    junctions = (
        vertices.groupBy("x", "y")
        .agg(
            (bool_or("must_stay") | (F.min("passage") != F.max("passage"))).alias(
                "is_junction"
            )
        )
        .filter("is_junction")
    )
    pinned = stage(
        enrich(
            deduplicated,
            _collect_vertex_positions(vertices, junctions, keys, "_junctions"),
            keys,
        )
    )
    # A ring with too few junctions needs support vertices to avoid collapsing, and its neighbors must keep them too.
    supports = pinned.select(
        explode(
            arrow_udf(_supports, RING_TYPE)("geom.coordinates", "_junctions")
        ).alias("point")
    )
    supports = supports.select(col("point")[0].alias("x"), col("point")[1].alias("y"))
    pinned_positions = flatten(array_compact(array("_junctions", "_supports")))
    simplified = arrow_udf(_simplify_arcs, COORDINATES_TYPE)(
        "geom.coordinates", pinned_positions, lit(float(tolerance))
    )
    return (
        enrich(
            pinned,
            _collect_vertex_positions(
                vertices, stage(supports.distinct()), keys, "_supports"
            ),
            keys,
        )
        .withColumn("geom", with_coordinates("geom", simplified))
        .select(*shapes.columns)
    )


def _deduplicate_ring_vertices(ring: Column) -> Column:
    """Remove repeated vertices, unless that would leave too few for a valid ring."""
    candidates = array(remove_repeated_points(ring), ring)
    return coalesce(
        get(
            F.filter(
                candidates, lambda candidate: array_size(candidate) >= MIN_RING_VERTICES
            ),
            0,
        ),
        ring,
    )


def _explode_vertices(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per vertex, with its ``position`` in the shape and a hash of its two adjacent vertices."""

    def zip_with_neighbors(ring: Column) -> Column:
        num_segments = array_size(ring) - 1
        prev_points = array_insert(
            F.slice(ring, 1, num_segments), 1, lit(None).cast("array<double>")
        )
        return arrays_zip(
            ring.alias("point"),
            prev_points.alias("before"),
            F.slice(ring, 2, num_segments).alias("after"),
        )

    point, prev_point, next_point = (
        col("visit")[name] for name in ("point", "before", "after")
    )
    # Repeated vertices remain only in rings that were too small to deduplicate.
    is_required = prev_point.isNull() | next_point.isNull() | (prev_point == point)
    return shapes.select(
        *keys,
        posexplode(flatten(transform(rings("geom"), zip_with_neighbors))).alias(
            "position", "visit"
        ),
    ).select(
        *keys,
        "position",
        point[0].alias("x"),
        point[1].alias("y"),
        xxhash64(least(prev_point, next_point), greatest(prev_point, next_point)).alias(
            "passage"
        ),
        is_required.alias("must_stay"),
    )


def _collect_vertex_positions(
    vertices: DataFrame, points: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Collect, for each shape, the positions of its vertices that appear in ``points``."""
    return (
        vertices.join(points, ["x", "y"], "left_semi")
        .groupBy(*keys)
        .agg(collect_list("position").alias(output_col))
    )


def _pinned_mask(batch: ShapeBatch, positions: pa.Array) -> np.ndarray:
    pinned = batch.ring_ends()
    counts = pc.list_value_length(positions).fill_null(0).to_numpy()
    pinned[
        np.repeat(batch.shape_offsets[:-1], counts) + positions.flatten().to_numpy()
    ] = True
    return pinned


def _supports(coordinates: pa.Array, positions: pa.Array) -> pa.Array:
    batch = ShapeBatch(coordinates)
    pinned = _pinned_mask(batch, positions)
    return batch.points(keep_triangles(batch, pinned) & ~pinned)


def _simplify_arcs(
    coordinates: pa.Array, positions: pa.Array, tolerances: pa.Array
) -> pa.Array:
    batch = ShapeBatch(coordinates)
    tolerance = tolerances[0].as_py()
    keep_mask = _pinned_mask(batch, positions)
    indices = _split_into_arcs(batch, keep_mask)
    x = batch.x[indices]
    y = batch.y[indices]
    is_endpoint = keep_mask[indices]
    keep_mask[
        indices[
            drop_needless(
                x,
                y,
                douglas_peucker(x, y, is_endpoint, tolerance),
                is_endpoint,
                tolerance,
            )
        ]
    ] = True
    return batch.select(keep_mask)


def _split_into_arcs(batch: ShapeBatch, pinned: np.ndarray) -> np.ndarray:
    """Return each arc's vertex indices, including both pinned endpoints, starting at the one that sorts first."""
    pinned_indices = np.flatnonzero(pinned)
    has_interior = np.diff(pinned_indices) > 1
    first = pinned_indices[:-1][has_interior]
    last = pinned_indices[1:][has_interior]
    # Complex numbers compare by x, then y. A closed arc is oriented by its second vertex.
    point = batch.x + 1j * batch.y
    is_reversed = np.where(
        point[first] == point[last],
        point[last - 1] < point[first + 1],
        point[last] < point[first],
    )
    offsets = np.concatenate([[0], np.cumsum(last - first + 1)])
    arc_ids = owners(offsets)
    index_in_arc = np.arange(offsets[-1]) - offsets[arc_ids]
    return np.where(
        is_reversed[arc_ids],
        last[arc_ids] - index_in_arc,
        first[arc_ids] + index_in_arc,
    )
