"""Tests for toxic passage detection. The insults are made-up words."""

import zlib
from itertools import accumulate
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymap.llm import queries
from tallymap.llm.toxicity import (
    SIGNIFICANCE,
    fit_toxicity,
    maximal_segments,
    with_toxicity,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose, write_corpus

INSULTS = ["grobnik", "snerd", "flümp"]


def make_toxic_text(seed):
    words, rng = prose(seed).split(" "), Random(seed)
    for _ in range(4):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(prose(seed), False) for seed in range(300)] + [
        (make_toxic_text(seed), True) for seed in range(300, 340)
    ]
    near_duplicates = [
        (f"{make_toxic_text(999)} harmless copy{i}", True) for i in range(200)
    ]
    return fit_toxicity(
        spark.createDataFrame(
            rows + near_duplicates + [(None, False), ("x", None)], ["text", "label"]
        )
    )


def reference_segments(scores, low, high):
    """Find maximal segments by taking the highest-scoring one (shortest on ties) and recursing on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(low, high)
        for b in range(a + 1, high + 1)
    ]
    if not spans or max(spans)[0] <= 0:
        return []
    *_, start, stop = max(spans)
    return [
        *reference_segments(scores, low, start),
        (start, stop - 1),
        *reference_segments(scores, stop, high),
    ]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(-6, 6), max_size=24))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (positive_indices[first], positive_indices[last]) for first, last in segments
    ] == reference_segments(scores, 0, len(scores))


def test_detects_short_passages_anywhere_in_long_text(spark, model):
    text = (
        f"é {prose(1, 20_000)} Grobnik, you snerd {prose(2, 20_000)} FLÜMP and grobnik"
    )
    (row,) = with_toxicity(make_documents_df(spark, [(1, text)]), model).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        "Grobnik, you snerd",
        "FLÜMP and grobnik",
    ]
    pooled_e_value = 1 / sum(1 / passage.e_value for passage in row.passages)
    assert pooled_e_value < SIGNIFICANCE / 50
    assert row.score == pytest.approx(SIGNIFICANCE / (SIGNIFICANCE + pooled_e_value))


def test_edge_case_rows_and_benign_words_from_near_duplicates_are_not_flagged(
    spark, model
):
    rows = make_edge_case_rows() + [(500, "harmless " * 20)]
    scored_rows = with_toxicity(
        make_documents_df(spark, rows, clashing=True), model
    ).collect()
    assert [(row.score, row.passages, row.label) for row in scored_rows] == [
        (0.0, [], "mine")
    ] * len(rows)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = {id_ for id_ in range(300) if zlib.crc32(str(id_).encode()) % 5 == 0}
    rows = [
        (id_, make_toxic_text(id_) if id_ in held_out_ids else prose(id_))
        for id_ in range(300)
    ]
    tables_dir = write_corpus(
        tmp_path,
        rows,
        labels=[(id_, 1, int(id_ in held_out_ids)) for id_ in range(300)],
    )
    scored_rows = queries.toxicity_scores(spark, tables_dir).collect()
    assert {row.doc_id for row in scored_rows if row.held_out} == held_out_ids
    assert not any(row.predicted for row in scored_rows)


def test_held_out_accuracy(spark, large_tables):
    labels_df = spark.read.parquet(f"{large_tables}/labels.parquet")
    scored_pdf = (
        queries.toxicity_scores(spark, large_tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    positive_rates = scored_pdf.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
