"""End-to-end pipeline tests and empty-input tests for every query. All PII is synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallymap.llm import queries
from tallymap.llm.frames import BYTES_PER_CHUNK, chunk_slices
from tallymap.staging import stage
from tests.llm.corpus import (
    make_documents_df,
    make_low_quality_text,
    make_edge_case_rows,
    prose,
    write_corpus,
)

QUERIES = [
    queries.cross_entropy_scores,
    queries.toxicity_scores,
    queries.simhash_groups,
    queries.benchmark_overlap,
    queries.quality_scores,
    queries.personal_data,
    queries.quality_verdicts,
    queries.shard_assignments,
    queries.bpe_round_trip,
    queries.token_file_index,
    corpus_pipeline.run,
]


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean = {id_: prose(id_) for id_ in range(40)}
    benchmark_item = prose(500, 20)
    texts_to_drop = [
        make_low_quality_text(0),
        make_low_quality_text(1),
        "too short",
        None,
        clean[3],
        clean[4].replace(" ", "  "),
        f"{prose(501)} {benchmark_item}",
    ]
    rows = [
        *clean.items(),
        *enumerate(texts_to_drop, 100),
        (200, f"{prose(502)} Write to ann@example.org today."),
    ]
    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, rows, [(1, benchmark_item)])
    ).collect()
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    )
    decoded_texts = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.packed_ids, "<u4").tolist())
        for row in result
    }
    assert len(result) == len(decoded_texts)
    assert decoded_texts == clean | {200: f"{prose(502)} Write to [EMAIL] today."}


@pytest.mark.parametrize(
    "name, apply",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_cases_and_conflicting_columns(
    spark, tmp_path, name, apply
):
    docs = make_documents_df(spark, make_edge_case_rows(), clashing=True)
    result = stage(apply(spark, docs, write_corpus(tmp_path, [], [(1, prose(90, 12))])))
    expected_drop_count = {
        "quality_rules": 22,
        "simhash_near_dedup": 6,
        "decontamination": 1,
    }.get(name, 0)
    assert result.count() == len(make_edge_case_rows()) - expected_drop_count
    assert name == "bpe" or result.dtypes == docs.dtypes


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    result = query(spark, write_corpus(tmp_path, []))
    assert result.columns[0] == "doc_id" and result.collect() == []


def test_oversized_text_gets_its_own_chunk():
    texts = pa.array(["a", "b", "c" * (BYTES_PER_CHUNK + 1), "", "d"])
    assert list(chunk_slices(texts)) == [slice(0, 2), slice(2, 3), slice(3, 5)]
