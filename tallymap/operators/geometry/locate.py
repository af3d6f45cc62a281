"""Point-in-polygon spatial join, implemented as an equi-join on grid cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    collect_set,
    concat_ws,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    transform,
    xxhash64,
)

from tallymap.functions.geometry import contains_point, rings
from tallymap.operators.geometry.measure import BOX, with_bounds
from tallymap.operators.joins import semi_join, salted_join
from tallymap.staging import stage

# Cell sizes are powers of two, in degrees, with exponents in this range.
_FINEST, _COARSEST = -24, 9


def locate_points(
    points: DataFrame, shapes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct point-in-polygon matches ``(x, y, shape_id)`` and a mapping from ``shape_id`` to ``keys``.

    A point on a boundary counts as inside. Points and shapes are deduplicated before testing and stay
    deduplicated in the matches, so duplicates on either side add no containment tests.

    Each shape is indexed at the grid level whose cells are just larger than it, where it covers at most four
    cells, and each point probes its cell at every level in use. That join uses only bounding boxes. Polygons
    are then joined to the candidate points, with salting to spread shapes with many candidates across tasks.
    """
    fingerprinted = shapes.filter(col("geom").isNotNull()).select(
        *keys, "geom", _shape_fingerprint().alias("shape_id")
    )
    extent = greatest(
        col("east") - col("west"), col("north") - col("south"), lit(2.0**_FINEST)
    )
    grid_level = least(ceil(log2(extent)), lit(_COARSEST))
    bboxes = stage(
        with_bounds(fingerprinted).drop("geom").withColumn("grid", grid_level)
    )
    grid_levels = bboxes.agg(collect_set("grid")).first()[0]

    shape_cells = (
        bboxes.select("shape_id", "grid", *BOX)
        .distinct()
        .withColumn("column", explode(sequence(_cell("west"), _cell("east"))))
        .withColumn("row", explode(sequence(_cell("south"), _cell("north"))))
    )
    point_cells = (
        points.select("x", "y")
        .dropna()
        .distinct()
        .withColumn("grid", explode(lit(grid_levels).cast("array<bigint>")))
        .withColumns({"column": _cell("x"), "row": _cell("y")})
    )
    x, y = col("x"), col("y")
    candidates = stage(
        point_cells.join(shape_cells, ["grid", "column", "row"])
        .filter(
            x.between(col("west"), col("east")) & y.between(col("south"), col("north"))
        )
        .select("x", "y", "shape_id")
    )
    polygons = semi_join(
        fingerprinted.select("shape_id", "geom"), candidates, ["shape_id"]
    ).dropDuplicates(["shape_id"])
    matches = salted_join(polygons, candidates, ["shape_id"]).filter(
        contains_point("geom", x, y)
    )
    return matches.select("x", "y", "shape_id"), bboxes.select("shape_id", *keys)


def _cell(ordinate: str) -> Column:
    return floor(col(ordinate) / F.pow(2.0, "grid"))


def _shape_fingerprint() -> Column:
    """Return a 128-bit fingerprint of a shape's rings."""
    ring_sizes = transform(rings("geom"), lambda ring: array_size(ring))
    hashes = xxhash64("geom.coordinates", ring_sizes), xxhash64(
        ring_sizes, "geom.coordinates"
    )
    return concat_ws(":", *map(F.hex, hashes))
