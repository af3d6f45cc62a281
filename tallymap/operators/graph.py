"""Connected components and shortest paths on graphs of any size and diameter.

A graph is a DataFrame of undirected edges between node IDs ``a`` and ``b``. Edges are partitioned into blocks
of bounded size, each task solves its block locally, and only cross-block results go into the next iteration.
This converges in a few iterations, whereas hop-by-hop propagation needs one per edge on the longest path.
An optional ``place`` column, such as a position on a space-filling curve, co-locates nearby edges in a block.
Every iteration is staged, which truncates lineage and limits the cost of a lost executor to one task.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallymap.operators.joins import enrich, semi_join
from tallymap.operators.reshape import union_by_name
from tallymap.staging import stage

EDGES_PER_BLOCK = 250_000

_LABELS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("block", "node", "distance", "source")]
)


def assign_node_ids(df: DataFrame) -> DataFrame:
    """Add a unique, non-negative ``node`` ID to each row. Staging keeps the IDs stable."""
    return stage(df.withColumn("node", monotonically_increasing_id()))


def star_edges(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Connect each ``node`` to the lowest node with the same non-null ``keys``, avoiding all-pairs edges."""
    hubs = (
        nodes.groupBy(*keys)
        .agg(F.min("node").alias("b"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    return (
        nodes.join(hubs, list(keys))
        .select(col("node").alias("a"), "b")
        .filter(col("a") != col("b"))
    )


def with_components(
    nodes: DataFrame, edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Add a ``component`` column to ``nodes`` that identifies each node's connected component.

    Each block contracts its local components into roots. Roots from different blocks that share a node form the
    next, smaller graph. Roots are chosen by a hash reseeded in each iteration, so no node ID order is pathological.
    """
    root_mappings = []
    for iteration in count():
        edges = stage(edges)
        num_blocks = _block_count(edges, edges_per_block)
        roots = stage(_roots_per_block(edges, num_blocks, iteration))
        if num_blocks == 1:
            root_mappings.append(roots)
            break
        min_rank_root = min_by("root", struct(_priority("root", iteration), "root"))
        root_mappings.append(
            stage(roots.groupBy("node").agg(min_rank_root.alias("root")))
        )
        root_pairs = roots.withColumnRenamed("root", "a").join(
            root_mappings[-1].withColumnRenamed("root", "b"), "node"
        )
        edges = root_pairs.filter(col("a") != col("b")).select("a", "b").distinct()

    # Propagate labels from the smallest graph back to the largest, so each node goes through only one join.
    components = root_mappings.pop().withColumnRenamed("root", "component")
    for mapping in reversed(root_mappings):
        resolved = enrich(
            mapping, components.withColumnRenamed("node", "root"), ["root"]
        )
        components = stage(
            resolved.select("node", coalesce("component", "root").alias("component"))
        )
    return enrich(nodes, components, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )


def _block_count(edges: DataFrame, edges_per_block: int) -> int:
    return max(math.ceil(edges.count() / edges_per_block), 1)


def _priority(node_col: str, iteration: int) -> Column:
    return xxhash64(node_col, lit(iteration))


def _roots_per_block(edges: DataFrame, num_blocks: int, iteration: int) -> DataFrame:
    ranked = edges.withColumns(
        {"rank_a": _priority("a", iteration), "rank_b": _priority("b", iteration)}
    )
    # Without a place column, co-locate a node's edges to lower-rank roots so that those roots get merged.
    max_rank_node = when(col("rank_a") > col("rank_b"), col("a")).otherwise(col("b"))
    partition_key = col("place") if "place" in edges.columns else max_rank_node
    partitioned = (
        ranked.coalesce(1)
        if num_blocks == 1
        else ranked.repartitionByRange(num_blocks, partition_key, "a", "b")
    )
    return partitioned.select("a", "b", "rank_a", "rank_b").mapInArrow(
        _merge_block, "node bigint, root bigint"
    )


def _merge_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a block to the minimum-rank node of its local connected component."""
    batches = list(batches)
    if not batches:
        return
    a, b, rank_a, rank_b = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    nodes, first_indices, endpoints = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    rank_order = np.argsort(
        np.concatenate([rank_a, rank_b])[first_indices], kind="stable"
    )
    nodes = nodes[rank_order]
    endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "root": nodes[root]})


def nearest_sources(
    edges: DataFrame, sources: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each reachable node's nearest ``source`` and ``distance``, breaking ties by lowest source.

    Edges have an integer ``length``, and ``sources`` maps each ``source`` to a ``node``. A block is searched again
    only when another block finds a better path to one of its nodes. Until convergence, only the boundary nodes
    shared between blocks are stored and shuffled. A final search then labels the remaining nodes.
    """
    edges = stage(edges)
    partition_keys = [name for name in ("place", "a", "b") if name in edges.columns]
    partitioned = stage(
        edges.repartitionByRange(
            _block_count(edges, edges_per_block), *partition_keys
        ).select(spark_partition_id().cast("bigint").alias("block"), "a", "b", "length")
    )
    block_nodes = stage(
        partitioned.select("block", explode(array("a", "b")).alias("node")).distinct()
    )
    zero_distance = lit(0).cast("bigint").alias("distance")
    best_labels = stage(
        sources.groupBy("node").agg(zero_distance, F.min("source").alias("source"))
    )
    boundary_nodes = stage(
        block_nodes.join(
            block_nodes.groupBy("node").count().filter("count > 1"), "node", "left_semi"
        )
    )

    def search_blocks(seeds: DataFrame, targets: DataFrame | None = None) -> DataFrame:
        active_blocks = semi_join(partitioned, seeds, ["block"]).groupBy("block")
        input_nodes = (
            seeds
            if targets is None
            else union_by_name(seeds, semi_join(targets, seeds, ["block"]))
        )
        input_nodes_only = targets is not None
        return active_blocks.cogroup(input_nodes.groupBy("block")).applyInArrow(
            lambda block_edges, nodes: _search_block(
                block_edges, nodes, input_nodes_only
            ),
            ", ".join(f"{name} bigint" for name in _LABELS_SCHEMA.names),
        )

    frontier = semi_join(
        block_nodes.join(best_labels, "node"), boundary_nodes, ["block"]
    )
    while not (frontier := stage(frontier)).isEmpty():
        # Existing labels have a null block and so win ties: found_in is set only for strict improvements.
        min_label = F.min(
            struct("distance", "source", col("block").alias("found_in"))
        ).alias("winner")
        merged = stage(
            union_by_name(best_labels, search_blocks(frontier, boundary_nodes))
            .groupBy("node")
            .agg(min_label)
            .select("node", "winner.*")
        )
        best_labels = merged.drop("found_in")
        frontier = (
            boundary_nodes.join(merged, "node")
            .filter(col("block") != col("found_in"))
            .drop("found_in")
        )
    labels = union_by_name(
        best_labels, search_blocks(stage(block_nodes.join(best_labels, "node")))
    )
    return (
        labels.groupBy("node")
        .agg(F.min(struct("distance", "source")).alias("best"))
        .select("node", "best.*")
    )


def _search_block(edges: pa.Table, nodes: pa.Table, input_nodes_only: bool) -> pa.Table:
    """Run Dijkstra's algorithm within one block, starting from the ``nodes`` that have a known distance."""
    adjacency = defaultdict(list)
    for a, b, length in zip(
        *(edges[name].to_pylist() for name in ("a", "b", "length"))
    ):
        adjacency[a].append((b, length))
        adjacency[b].append((a, length))
    queue = sorted(
        zip(
            *(
                nodes.drop_null()[name].to_pylist()
                for name in ("distance", "source", "node")
            )
        )
    )
    block, settled = nodes["block"][0].as_py(), {}
    while queue:
        distance, source, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = {
                "block": block,
                "node": node,
                "distance": distance,
                "source": source,
            }
            for neighbor, length in adjacency[node]:
                if neighbor not in settled:
                    heapq.heappush(queue, (distance + length, source, neighbor))
    output_nodes = (
        settled.keys() & nodes["node"].to_pylist() if input_nodes_only else settled
    )
    return pa.Table.from_pylist(
        [settled[node] for node in output_nodes], _LABELS_SCHEMA
    )
