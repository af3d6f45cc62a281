"""Exact nearest-neighbor search on the sphere, at any distance, without a cross join."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asin,
    col,
    collect_list,
    concat,
    cos,
    count,
    explode,
    explode_outer,
    floor,
    greatest,
    hypot,
    least,
    lit,
    radians,
    row_number,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tallymap.functions.geometry import EARTH_RADIUS_M
from tallymap.functions.numbers import zero_if_null
from tallymap.operators.graph import star_edges
from tallymap.operators.joins import enrich, semi_join
from tallymap.operators.reshape import union_by_name
from tallymap.session import get_parallelism_for_size
from tallymap.staging import stage

POINTS_PER_CELL = 32
ORIGINS_PER_TASK = 50_000

# A cell over capacity is split into this many parts along each axis.
_SPLITS_PER_AXIS = 4
# About a millimeter, added to a cell's bounding radius so that rounding errors never prune a tie.
_EPSILON = 1e-10
# A cube of side radius / 1.75 has a diagonal shorter than the radius, and neighbors are at most two cubes away.
_CUBES_PER_RADIUS, _REACH = 1.75, 2
_CUBES_PER_BLOCK = 8


def nearest(
    origins: DataFrame,
    targets: DataFrame,
    by: Sequence[str],
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Add each origin's nearest ``target`` in its group and ``distance_m``, breaking ties by lowest target.

    Both inputs need the ``by``, ``x`` and ``y`` columns, and origin rows must be distinct. Both new columns are
    null for groups without targets.

    Targets are indexed by recursively splitting cells until none exceeds ``points_per_cell``. A branch-and-bound
    search descends the index with one join per level, pruning cells that cannot beat the best target so far. After
    each join, rows are repartitioned based on the origin count, so no task sorts the candidates of a whole group.
    """
    best, distances = col("best"), col("gaps")
    # Partition by a hash: Spark would add a shuffle before grouping rows partitioned by floating-point columns.
    origin_keys = ["_digest", *origins.columns]
    origin_hash = xxhash64(*origins.columns)
    origin_window = Window.partitionBy(*origin_keys).orderBy(best)
    num_partitions = get_parallelism_for_size(
        origins.sparkSession, origins.count(), ORIGINS_PER_TASK
    )

    def half_chord_distance(entry: Column) -> Column:
        """Return half the chord length on the unit sphere, which is monotonic in great-circle distance."""
        sin_half_dx, sin_half_dy = (
            sin((entry[axis] - col(axis)) * (math.pi / 360)) for axis in "xy"
        )
        return sqrt(
            F.abs(
                F.pow(sin_half_dy, 2.0)
                + col("cos_y") * entry["cos_y"] * F.pow(sin_half_dx, 2.0)
            )
        )

    def to_candidate_target(distance: Column, target: Column) -> Column:
        return struct(distance.alias("gap"), target.alias("target"))

    def to_candidate_cell(distance: Column, entry: Column) -> Column:
        return struct(
            entry["inner"].alias("inner"),
            (distance - entry["reach"]).alias("least_gap"),
        )

    def may_contain_nearest(cell: Column) -> Column:
        return cell["inner"].isNotNull() & (cell["least_gap"] <= best["gap"])

    def repartition_by_origin(df: DataFrame) -> DataFrame:
        return df.withColumn("_digest", origin_hash).repartition(
            num_partitions, "_digest"
        )

    frontier = origins.withColumns(
        {"cos_y": cos(radians("y")), "cell": lit(""), "best": lit(None)}
    )
    levels = _build_index_levels(targets, by, points_per_cell)
    for level in levels:
        frontier = (
            enrich(frontier, level, [*by, "cell"])
            .withColumn("gaps", transform("entries", half_chord_distance))
            .withColumn(
                "best",
                least(
                    best,
                    array_min(
                        zip_with(distances, "entries.target", to_candidate_target)
                    ),
                ),
            )
        )
        if level is not levels[-1]:
            # Share the best match across an origin's rows, and keep one row to retain it if all cells are pruned.
            frontier = (
                frontier.withColumn(
                    "leads",
                    F.filter(
                        zip_with(distances, "entries", to_candidate_cell),
                        may_contain_nearest,
                    ),
                )
                .transform(repartition_by_origin)
                .withColumns(
                    {
                        "best": F.first(best).over(origin_window),
                        "place": row_number().over(origin_window),
                    }
                )
                .withColumn(
                    "cell",
                    explode_outer(F.filter("leads", may_contain_nearest)["inner"]),
                )
                .filter(col("cell").isNotNull() | (col("place") == 1))
                .select(*origins.columns, "cos_y", "best", "cell")
            )
    distance_m = when(
        best.isNotNull(), 2 * EARTH_RADIUS_M * asin(least(best["gap"], lit(1.0)))
    )
    matches = (
        repartition_by_origin(frontier)
        .groupBy(*origin_keys)
        .agg(F.min(best).alias("best"))
    )
    return matches.select(
        *origins.columns, distance_m.alias("distance_m"), "best.target"
    )


def _build_index_levels(
    targets: DataFrame, by: Sequence[str], points_per_cell: int
) -> list[DataFrame]:
    """Build each level's cell ``entries``: a leaf's points, or the child cells with a representative point each."""
    cell_keys = [*by, "cell"]
    x = col("x")
    y = col("y")
    bbox_aggs = [
        F.min(x).alias("west"),
        F.min(y).alias("south"),
        F.max(x).alias("east"),
        F.max(y).alias("north"),
    ]
    west, south, east, north = map(col, ("west", "south", "east", "north"))
    grid_x = zero_if_null(try_divide(x - west, east - west)) * _SPLITS_PER_AXIS
    grid_y = zero_if_null(try_divide(y - south, north - south)) * _SPLITS_PER_AXIS
    column, row = (
        least(floor(position), lit(_SPLITS_PER_AXIS - 1))
        for position in (grid_x, grid_y)
    )
    split_columns = {
        "inner": when(
            west.isNotNull(), concat("cell", F.hex(column * _SPLITS_PER_AXIS + row))
        ),
        "off_center": hypot(grid_x - column - 0.5, grid_y - row - 0.5),
    }
    radius = (
        radians(hypot(greatest(x - west, east - x), greatest(y - south, north - y))) / 2
        + _EPSILON
    )
    entry = struct(
        "inner", "target", x, y, cos(radians(y)).alias("cos_y"), radius.alias("reach")
    )

    levels = []
    finite_targets = targets.filter((F.abs(x) < math.inf) & (F.abs(y) < math.inf))
    points = (
        finite_targets.groupBy(*by, x, y)
        .agg(F.min("target").alias("target"))
        .withColumn("cell", lit(""))
    )
    while True:
        bboxes = points.groupBy(*cell_keys).agg(*bbox_aggs, count("*").alias("points"))
        cells_to_split = bboxes.filter(col("points") > points_per_cell)
        assigned = stage(
            enrich(points, cells_to_split, cell_keys)
            .withColumns(split_columns)
            .select(*cell_keys, "target", x, y, *split_columns)
        )
        entries = (
            assigned.groupBy(
                *cell_keys, "inner", when(col("inner").isNull(), col("target"))
            )
            .agg(
                F.min(struct("off_center", "target", x, y)).alias("central"), *bbox_aggs
            )
            .select("*", "central.*")
        )
        levels.append(
            entries.groupBy(*cell_keys).agg(collect_list(entry).alias("entries"))
        )
        points = assigned.filter(col("inner").isNotNull()).select(
            *by, col("inner").alias("cell"), "target", x, y
        )
        if points.isEmpty():
            return levels


def proximity_edges(points: DataFrame, by: Sequence[str], radius_m: float) -> DataFrame:
    """Build sparse edges ``(a, b)`` with the same connectivity as linking a group's ``node`` pairs within ``radius_m``.

    Points are bucketed into cubes small enough that all points in a cube are connected. Between two nearby cubes,
    only each point's nearest neighbor is needed, so the edge count stays linear even in dense clusters.
    """
    axes = ["cube_x", "cube_y", "cube_z"]
    lon, lat = radians("x"), radians("y")
    unit_vector = [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)]
    cubes_per_unit = EARTH_RADIUS_M * _CUBES_PER_RADIUS / radius_m
    bucketed = stage(
        points.withColumns(
            {
                axis: floor(coord * cubes_per_unit)
                for axis, coord in zip(axes, unit_vector)
            }
        )
    )

    distinct_points = bucketed.groupBy(*by, *axes, "x", "y").agg(
        F.min("node").alias("node")
    )
    origins = stage(
        distinct_points.join(
            _find_nearby_cube_pairs(bucketed, by, axes), [*by, *axes]
        ).select(
            *by, "node", "x", "y", *[col(f"other_{axis}").alias(axis) for axis in axes]
        )
    )
    targets = semi_join(bucketed, origins, [*by, *axes]).withColumnRenamed(
        "node", "target"
    )
    cross_cube_pairs = nearest(origins, targets, [*by, *axes]).filter(
        col("distance_m") <= radius_m
    )
    return union_by_name(
        star_edges(bucketed, [*by, *axes]),
        cross_cube_pairs.select(col("node").alias("a"), col("target").alias("b")),
    )


def _find_nearby_cube_pairs(
    points: DataFrame, by: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    """Find the unordered pairs of occupied cubes at most ``_REACH`` apart, using fixed-size blocks as join keys."""
    cubes = points.select(*by, *axes).distinct()
    block_cols = [f"block_{axis}" for axis in axes]
    other_axes = [f"other_{axis}" for axis in axes]
    right = cubes.withColumnsRenamed(dict(zip(axes, other_axes)))
    left = cubes
    for axis, block_col, other_axis in zip(axes, block_cols, other_axes):
        first, last = (
            floor((col(axis) + offset) / _CUBES_PER_BLOCK)
            for offset in (-_REACH, _REACH)
        )
        left = left.withColumn(block_col, explode(sequence(first, last)))
        right = right.withColumn(block_col, floor(col(other_axis) / _CUBES_PER_BLOCK))
    cube_distance = greatest(
        *[
            F.abs(col(axis) - col(other_axis))
            for axis, other_axis in zip(axes, other_axes)
        ]
    )
    return left.join(right, [*by, *block_cols]).filter(
        (cube_distance <= _REACH) & (array(*axes) < array(*other_axes))
    )
