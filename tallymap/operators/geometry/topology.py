"""Topology operators based on grouping segments: neighbors, border graphs and dissolved outlines.

Shapes are adjacent when they share a segment, so no pairwise geometry comparison is needed.
"""

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    hypot,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from tallymap.functions.geometry import RING_TYPE, edges, rings, z_order
from tallymap.operators.joins import salted_join
from tallymap.operators.reshape import union_by_name, sum_by
from tallymap.staging import stage

SEGMENT = ["x1", "y1", "x2", "y2"]
# Path length between adjacent shapes in the border graph.
BORDER_LENGTH = 2
# Size, in degrees, of the grid cells within which outline segments are first merged.
OUTLINE_CELL = 0.25


def segments(shapes: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per nonzero-length segment, with its endpoints sorted to normalize direction."""
    a, b = col("a"), col("b")
    exploded_rings = shapes.select(*columns, explode(rings("geom")).alias("ring"))
    passthrough_cols = exploded_rings.columns[:-1]
    # Adding zero normalizes -0.0 to 0.0.
    coords = [
        endpoint[axis] + 0.0
        for endpoint in (least(a, b), greatest(a, b))
        for axis in (0, 1)
    ]
    return (
        exploded_rings.select(*passthrough_cols, inline(edges(col("ring"))))
        .filter(a != b)
        .select(
            *passthrough_cols,
            *[coord.alias(name) for coord, name in zip(coords, SEGMENT)],
        )
    )


def segment_length() -> Column:
    """Return the planar length of a row of :func:`segments`, in degrees."""
    return hypot(col("x2") - col("x1"), col("y2") - col("y1"))


def _shared_segments(
    shapes: DataFrame, owner: Column, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame | None]:
    """Return the segments shared by two shapes ``a`` and ``b`` in a group and, separately, those used more than twice.

    The second DataFrame has one row per ``segment_no`` and ``owner``, and requires an extra pass. It is ``None``
    if no segment is used more than twice, as in any clean layer.
    """
    shape_segments = segments(shapes, *by, owner.alias("owner"))
    segment_keys = [*by, *SEGMENT]
    shared = stage(
        shape_segments.groupBy(*segment_keys)
        .agg(
            F.min("owner").alias("a"),
            F.max("owner").alias("b"),
            count("*").alias("uses"),
        )
        .filter(col("a") != col("b"))
        .withColumn("segment_no", monotonically_increasing_id())
    )
    pairwise = shared.filter("uses = 2")
    multiway = shared.filter("uses > 2").select(*segment_keys, "segment_no")
    return pairwise.select(*SEGMENT, "a", "b"), (
        None
        if multiway.isEmpty()
        else stage(shape_segments.join(multiway, segment_keys).distinct())
    )


def find_neighbors(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ordered pairs of adjacent shapes as structs ``a`` and ``b``, with shared segment count and length."""
    pairwise, multiway = _shared_segments(shapes, struct(*keys))
    measures = {"shared_segments": lit(1), "shared_length": segment_length()}
    pairs = pairwise.withColumns(measures)
    if multiway is not None:
        # Pre-aggregate segments with the same owners, so duplicate shapes are paired once, not once per segment.
        owners_hash = struct(
            *[bit_xor(xxhash64(lit(seed), "owner")) for seed in (0, 1)]
        ).alias("border")
        border_segments = multiway.join(
            multiway.groupBy("segment_no").agg(owners_hash), "segment_no"
        ).withColumns(measures)
        border_totals = stage(
            sum_by(border_segments, ["border", "owner"], list(measures))
        )
        border_owners = border_totals.select("border", col("owner").alias("b"))
        joined = salted_join(
            border_totals.withColumnRenamed("owner", "a"), border_owners, ["border"]
        )
        pairs = union_by_name(pairs, joined.filter(col("a") < col("b")))
    both_directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    return sum_by(pairs, ["a", "b"], list(measures)).select(
        inline(both_directions), *measures
    )


def build_border_graph(
    shapes: DataFrame, node_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Build edges for :mod:`tallymap.operators.graph`, with a group's adjacent shapes :data:`BORDER_LENGTH` apart.

    ``node_col`` holds non-negative shape IDs. A segment used more than twice becomes a virtual node with a
    negative ID, half that length from each of its shapes. This keeps the graph linear in the size of the layer.
    """
    spatial_key = z_order(col("x1"), col("y1")).alias("place")
    pairwise, multiway = _shared_segments(shapes, col(node_col), by)
    graph_edges = pairwise.select(
        "a", "b", lit(BORDER_LENGTH).alias("length"), spatial_key
    )
    if multiway is not None:
        endpoints = col("owner").alias("a"), (-1 - col("segment_no")).alias("b")
        graph_edges = union_by_name(
            graph_edges,
            multiway.select(
                *endpoints, lit(BORDER_LENGTH // 2).alias("length"), spatial_key
            ),
        )
    return graph_edges.groupBy("a", "b", "length").agg(F.min("place").alias("place"))


def outline_segments(shapes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's boundary segments: those occurring an odd number of times, which excludes inner borders."""
    return (
        segments(shapes, *by)
        .groupBy(*by, *SEGMENT)
        .count()
        .filter(col("count") % 2 == 1)
        .drop("count")
    )


def dissolve(
    shapes: DataFrame, by: Sequence[str], cell_size: float = OUTLINE_CELL
) -> DataFrame:
    """Dissolve each group into an ``outline`` of closed rings, with its ``segments`` count and total length.

    A distributed aggregation removes inner borders, and the remaining segments are merged into paths per grid
    cell. Only those paths, which make up the output, are collected into the group's row.
    """
    merge_paths_udf = arrow_udf(_join_all_paths, f"array<{RING_TYPE}>")
    segment_path = array(array("x1", "y1"), array("x2", "y2"))
    cell_paths = (
        outline_segments(shapes, by)
        .groupBy(*by, floor(col("x1") / cell_size), floor(col("y1") / cell_size))
        .agg(
            count("*").alias("segments"),
            F.sum(segment_length()).alias("outline_length"),
            merge_paths_udf(sort_array(collect_list(segment_path))).alias("paths"),
        )
    )
    return cell_paths.groupBy(*by).agg(
        F.sum("segments").alias("segments"),
        F.sum("outline_length").alias("outline_length"),
        merge_paths_udf(sort_array(flatten(collect_list("paths")))).alias("outline"),
    )


def _join_all_paths(groups: pa.Array) -> pa.Array:
    return pa.array(
        [_join_paths(paths) for paths in groups.to_pylist()],
        pa.list_(pa.list_(pa.list_(pa.float64()))),
    )


def _join_paths(paths: list[list]) -> list[list]:
    """Merge paths at shared endpoints, using each once. All chains are closed if every endpoint has even degree."""
    paths_by_endpoint = defaultdict(list)
    for index, path in enumerate(paths):
        paths_by_endpoint[tuple(path[0])].append(index)
        paths_by_endpoint[tuple(path[-1])].append(index)
    chains = []
    for start in sorted(
        paths_by_endpoint, key=lambda point: len(paths_by_endpoint[point]) % 2 == 0
    ):
        while paths_by_endpoint[start]:
            chain = [list(start)]
            while candidates := paths_by_endpoint[tuple(chain[-1])]:
                index = candidates.pop()
                path = (
                    paths[index] if paths[index][0] == chain[-1] else paths[index][::-1]
                )
                paths_by_endpoint[tuple(path[-1])].remove(index)
                chain += path[1:]
            chains.append(chain)
    return chains
