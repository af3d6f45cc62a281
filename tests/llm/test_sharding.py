"""Tests that shards are balanced, include every row and have contiguous slots."""

import zlib
from random import Random

from pyspark.sql.functions import col, xxhash64

from tallymap.llm import queries
from tallymap.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    has_same_rows,
    write_corpus,
)


def assert_contiguous_slots(assignments_pdf):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments_pdf.groupby("shard").slot
    )


def test_shards_stay_balanced_with_skewed_group_and_duplicate_rows(spark):
    rng = Random(0)
    rows = [
        (id_, id_ // 2 * 7919 % 10007, int(rng.lognormvariate(5, 1)) + 1)
        for id_ in range(10_000)
    ]
    rows += [(id_, -1, 250) for id_ in range(10_000, 20_000)] + [
        (None, None, 250)
    ] * 10_000
    input_df = spark.createDataFrame(
        rows, "doc_id bigint, family bigint, weight bigint"
    )
    assignments_pdf = assign_shards(
        input_df, 8, col("weight"), col("family")
    ).toPandas()
    assert len(assignments_pdf) == len(rows)
    assert_contiguous_slots(assignments_pdf)
    shard_sizes = assignments_pdf.groupby("shard").weight.sum()
    assert (
        list(shard_sizes.index) == list(range(8))
        and shard_sizes.max() / shard_sizes.min() < 1.04
    )
    assert (
        assignments_pdf[assignments_pdf.family >= 0]
        .groupby("family")
        .shard.nunique()
        .max()
        == 1
    )
    assert (
        assignments_pdf.dropna()
        .sort_values(["shard", "slot"])
        .family.is_monotonic_increasing
    )


def test_query_handles_edge_case_rows_without_python_udfs(spark, tmp_path):
    assignments_df = queries.shard_assignments(
        spark, write_corpus(tmp_path, make_edge_case_rows())
    )
    encoded_rows = [(id_, (text or "").encode()) for id_, text in make_edge_case_rows()]
    expected = [
        (id_, len(text) + 1, zlib.crc32(text), "bytes", None)
        for id_, text in encoded_rows
    ]
    assert has_same_rows(assignments_df.drop("shard", "slot"), expected)
    assert_contiguous_slots(assignments_df.toPandas())
    assert (
        "Python" not in assignments_df._jdf.queryExecution().executedPlan().toString()
    )


def test_write_shards_preserves_all_rows_and_columns(spark, out):
    docs_df = make_documents_df(spark, make_edge_case_rows(), clashing=True)
    write_shards(docs_df, out, 3)
    written_df = spark.read.parquet(out)
    assert sorted(written_df.columns) == sorted(docs_df.columns)
    assert has_same_rows(
        written_df.select("doc_id", "text", "size"),
        [(*row, "mine") for row in make_edge_case_rows()],
    )
    assert_contiguous_slots(written_df.select("shard", "slot").toPandas())


def test_shard_assignment_is_independent_of_input_order(spark):
    input_df = spark.range(20_000).withColumnRenamed("id", "doc_id")
    size = col("doc_id") % 100
    group_key = xxhash64(col("doc_id") % 7000)
    first_df, second_df = (
        assign_shards(df, 5, size, group_key)
        for df in (input_df, input_df.repartition(3))
    )
    assert has_same_rows(first_df, second_df.collect())
