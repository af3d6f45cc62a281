"""Tests that dropping and flagging documents by key return the same rows with and without broadcasting."""

import pytest
from pyspark.sql.functions import lit

from tallymap.llm.frames import (
    MAX_BROADCAST_ROWS,
    flag_matching_ids,
    row_key,
    drop_rows_by_key,
)
from tallymap.staging import stage
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    has_same_rows,
)

parametrize_join_strategies = pytest.mark.parametrize(
    "max_broadcast_rows", [MAX_BROADCAST_ROWS, 0]
)


@parametrize_join_strategies
def test_drops_only_rows_with_matching_keys(spark, max_broadcast_rows):
    rows = make_edge_case_rows()
    rows_to_drop = [
        row
        for row in rows
        if row[0] in (0, 5, -5) or row[1] in (prose(11), prose(90), prose(91))
    ]
    keys = stage(
        make_documents_df(spark, rows_to_drop)
        .select(row_key("doc_id", "text").alias("row_key"))
        .distinct()
    )
    docs = make_documents_df(spark, rows, clashing=True).withColumns(
        {"_cell": lit(1), "_bits": lit(2)}
    )
    filtered = drop_rows_by_key(docs, keys, "doc_id", "text", max_broadcast_rows)
    assert filtered.dtypes == docs.dtypes
    assert has_same_rows(
        filtered.select("doc_id", "text"),
        [row for row in rows if row not in rows_to_drop],
    )


@parametrize_join_strategies
def test_flags_only_matching_ids(spark, max_broadcast_rows):
    ids_to_flag = spark.createDataFrame(
        [(3,), (3,), (None,), (-5,), (30,), (999,)], "doc_id int"
    )
    docs = make_documents_df(spark, make_edge_case_rows(), clashing=True)
    flagged = flag_matching_ids(
        docs, ids_to_flag, "target", max_broadcast_rows=max_broadcast_rows
    )
    assert flagged.columns == docs.columns
    assert has_same_rows(
        flagged.select("doc_id", "text", "target"),
        [(*row, row[0] in (3, -5, 30)) for row in make_edge_case_rows()],
    )
