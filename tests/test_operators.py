"""Compare the generic operators with brute-force results, using size thresholds low enough to trigger partitioning."""

import heapq
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    lag,
    lead,
    least,
    lit,
    nullif,
    rank,
    spark_partition_id,
)

from tallymap.operators.geometry.nearest import nearest, proximity_edges
from tallymap.operators.graph import nearest_sources, with_components
from tallymap.operators.joins import align_on_keys, salted_join, split_by_bloom_filter
from tallymap.operators.quality import reconcile_totals, quarantine
from tallymap.operators.ranking import rank_within
from tallymap.operators.reshape import merge_rows_by_key
from tallymap.operators.sequences import with_deltas
from tests.support import shapes
from tests.support.compare import assert_same_rows, collect_rows


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.none() | st.integers(0, 9)),
        max_size=12,
    )
)
def test_quarantine_splits_rows_and_merge_preserves_totals(spark, values):
    df = spark.createDataFrame(
        [(1, index, *row) for index, row in enumerate(values)],
        "scope int, id int, key string, n int",
    )
    valid_df, rejected_df = quarantine(
        df, {"large": col("n") > 5, "odd": col("n") % 2 == 1}
    )
    reasons = {row.id: None for row in valid_df.collect()} | {
        row.id: row.reason for row in rejected_df.collect()
    }
    assert valid_df.count() + rejected_df.count() == len(values)
    assert reasons == {
        index: "large" if (n or 0) > 5 else "odd" if (n or 0) % 2 else None
        for index, (_, n) in enumerate(values)
    }
    merged_df = merge_rows_by_key(df, ["scope", "key"], ["n"], order_by="id")
    assert all(
        row.passed
        for row in reconcile_totals(df, merged_df, ["scope"], "key", "n").collect()
    )


def test_reconcile_totals_detects_sum_mismatches_and_extra_rows(spark):
    schema = "scope int, key string, n int"
    before_df = spark.createDataFrame(
        [(scope, "a", 5) for scope in (1, 2, 3, 4)], schema
    )
    after_df = spark.createDataFrame(
        [(1, "a", 5), (2, "a", 4), (3, "a", 5), (3, "a", 0)], schema
    )
    results = dict(
        reconcile_totals(before_df, after_df, ["scope"], "key", "n")
        .select("scope", "passed")
        .collect()
    )
    assert results == {1: True, 2: False, 3: False, 4: False}


def test_align_on_keys_keeps_keys_from_all_inputs(spark):
    dfs = [
        spark.createDataFrame([(key, 1), (key + 1, 2)], f"key int, v{key} int")
        for key in range(3)
    ]
    assert sorted(map(tuple, align_on_keys(dfs, ["key"]).collect())) == [
        (0, 1, None, None),
        (1, 2, 1, None),
        (2, None, 2, 1),
        (3, None, None, 2),
    ]


def test_salted_join_matches_plain_join_and_distributes_skewed_key(spark):
    left_df, right_df = (
        spark.range(60).select(
            greatest(col("id") - 40, lit(0)).alias("key"), col("id").alias(name)
        )
        for name in "lr"
    )
    joined_df = salted_join(left_df, right_df, ["key"], rows_per_slice=4)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(left_df.join(right_df, "key"))
    )
    partition_ids = {
        row.task
        for row in joined_df.withColumn("task", spark_partition_id()).collect()
        if row.key == 0
    }
    assert len(partition_ids) > 2


@pytest.mark.parametrize("positions_per_block", [1, 7, 10**6])
def test_deltas_do_not_depend_on_the_block_size(spark, positions_per_block):
    rng = random.Random(1)
    rows = [
        (group, pos, rng.choice([None, 1, 5, 9]))
        for group in (1, 2)
        for pos in rng.sample(range(-40, 90), 35)
    ]
    df = spark.createDataFrame(rows, "group int, at bigint, v int")
    window = Window.partitionBy("group").orderBy("at")
    expected_df = df.withColumns(
        {
            "change": df.v - lag("v").over(window),
            "is_latest": lead("at").over(window).isNull(),
        }
    )
    assert_same_rows(
        collect_rows(
            with_deltas(df, ["group"], "at", {"change": "v"}, positions_per_block)
        ),
        collect_rows(expected_df),
    )


def test_rank_within_matches_window_rank_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(400).select(
        least(col("id") % 7, lit(2)).alias("group"), (col("id") * 37 % 53).alias("v")
    )
    order_by = [col("v").desc()]
    ranked_df = rank_within(
        df.groupBy("group", "v").count(),
        ["group"],
        order_by,
        "rank",
        weight=col("count"),
    )
    expected_df = df.withColumn(
        "rank", rank().over(Window.partitionBy("group").orderBy(*order_by))
    ).distinct()
    assert_same_rows(collect_rows(ranked_df.drop("count")), collect_rows(expected_df))


def generate_mixed_graph():
    """Return the nodes and edges of a graph with a long path, a hub and random edges, using shuffled node IDs."""
    rng = random.Random(3)
    nodes = rng.sample(range(-500, 500), 300)
    edges = list(zip(nodes[:120], nodes[1:121])) + [
        (nodes[130], node) for node in nodes[131:200]
    ]
    return nodes, edges + [
        (rng.choice(nodes[200:]), rng.choice(nodes[200:])) for _ in range(70)
    ]


def test_connected_components_match_reference_across_blocks(spark):
    nodes, edges = generate_mixed_graph()
    result_df = with_components(
        spark.createDataFrame([(node,) for node in nodes], "node bigint"),
        spark.createDataFrame(edges, "a bigint, b bigint"),
        edges_per_block=25,
    )
    components = result_df.groupBy("component").agg(collect_list("node")).collect()
    assert {
        frozenset(members) for _, members in components
    } == shapes.connected_components(nodes, edges)


def test_nearest_sources_matches_dijkstra_across_blocks(spark):
    rng, width = random.Random(4), 14
    grid_edges = [
        (cell, cell + step)
        for cell in range(width * width)
        for step in (1, width)
        if step > 1 or (cell + 1) % width
    ]
    edges = [(a, b, rng.choice((1, 2))) for a, b in grid_edges if rng.random() < 0.7]
    sources = [(3, 40), (3, 20), (9, 30), (150, 10), (999, 50)]
    adjacency = defaultdict(list)
    expected = {}
    queue = sorted((0, source, node) for node, source in sources)
    for a, b, length in edges:
        adjacency[a].append((b, length))
        adjacency[b].append((a, length))
    while queue:
        distance, source, node = heapq.heappop(queue)
        if node not in expected:
            expected[node] = distance, source
            for neighbor, length in adjacency[node]:
                heapq.heappush(queue, (distance + length, source, neighbor))
    result_df = nearest_sources(
        spark.createDataFrame(edges, "a bigint, b bigint, length int"),
        spark.createDataFrame(sources, "node bigint, source bigint"),
        edges_per_block=70,
    )
    assert {
        row.node: (row.distance, row.source) for row in result_df.collect()
    } == expected


def generate_clustered_points(rng, count, stddev):
    """Generate points clustered at mid-latitude, on both sides of the antimeridian and near the North Pole."""
    centers = [(-120, 30), (-120, 30), (179.9999, 0), (-179.9999, 0), (40, 89.999)]
    return [
        (x + rng.gauss(0, stddev), min(y + rng.gauss(0, stddev), 90.0))
        for x, y in rng.choices(centers, k=count)
    ]


def test_nearest_matches_brute_force_across_grid_levels(spark):
    rng = random.Random(5)
    targets = generate_clustered_points(rng, 250, 0.01)
    targets += targets[:30] + [(10.0, 0.0), (12.0, 0.0)]
    origins = (
        generate_clustered_points(rng, 100, 0.02)
        + generate_clustered_points(rng, 40, 20)
        + [(11.0, 0.0)]
    )
    result_df = nearest(
        spark.createDataFrame(
            [(1, *point) for point in origins] + [(2, 0.0, 0.0)],
            "group int, x double, y double",
        ),
        spark.createDataFrame(
            [(1, *point, index) for index, point in enumerate(targets)],
            "group int, x double, y double, target bigint",
        ),
        ["group"],
        points_per_cell=4,
    )
    expected = [{"group": 2, "x": 0.0, "y": 0.0, "distance_m": None, "target": None}]
    for x, y in origins:
        distance, target = min(
            (shapes.haversine_meters((x, y), point), index)
            for index, point in enumerate(targets)
        )
        expected.append(
            {"group": 1, "x": x, "y": y, "distance_m": distance, "target": target}
        )
    assert_same_rows(collect_rows(result_df), expected)


def test_proximity_edges_preserve_connectivity_with_fewer_edges(spark):
    rng = random.Random(6)
    points = generate_clustered_points(rng, 200, 0.0015) + generate_clustered_points(
        rng, 300, 0.00003
    )
    df = spark.createDataFrame(
        [(1, index, *point) for index, point in enumerate(points)],
        "group int, node bigint, x double, y double",
    )
    edges = proximity_edges(df, ["group"], 50).collect()
    nodes = range(len(points))
    pairs = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if shapes.haversine_meters(points[a], points[b]) <= 50
    ]
    assert shapes.connected_components(nodes, edges) == shapes.connected_components(
        nodes, pairs
    )
    assert len(edges) < len(pairs) / 4


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(400_000).select(nullif("id", lit(0)).alias("key"))
    is_match = coalesce(col("key") % 2 == 0, lit(True))
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, ["key"], df.filter(is_match)
    )
    assert unmatched_df.filter(is_match).isEmpty()
    assert candidates_df.count() == 400_000 - unmatched_df.count() < 200_100


def test_nearest_partitions_skewed_group_by_origin_count(spark, monkeypatch):
    monkeypatch.setattr("tallymap.operators.geometry.nearest.ORIGINS_PER_TASK", 50)
    x = (col("id") / 1000).alias("x")
    y = lit(0.0).alias("y")
    points_df = spark.range(1500).select(lit(1).alias("group"), "id", x, y)
    result_df = nearest(
        points_df,
        points_df.filter("id % 15 = 7").withColumnRenamed("id", "target"),
        ["group"],
    )
    rows = result_df.select(
        "id", "target", spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:2] for row in rows) == [
        (id_, id_ // 15 * 15 + 7) for id_ in range(1500)
    ]
    assert max(Counter(row.task for row in rows).values()) < 100
