"""Tests for cross-entropy difference scoring against a naive reference implementation."""

import math
import re
import string
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, repeat

from tallymap.llm import cross_entropy
from tallymap.llm.cross_entropy import SMOOTHING, cross_entropy_difference
from tallymap.staging import stage
from tests.llm.corpus import (
    make_documents_df,
    make_low_quality_text,
    make_edge_case_rows,
    prose,
    has_same_rows,
)

PUNCTUATION = re.escape(string.punctuation)


def reference_entropies(rows, is_target):
    texts = [
        re.findall(rf"[{PUNCTUATION}]+|[^{PUNCTUATION} \t-\r]+", (text or "").lower())
        for _, text in rows
    ]
    vocabulary = {
        word
        for word, count in Counter(word for words in texts for word in words).items()
        if count > 1
    }
    texts = [
        [word if word in vocabulary else "<unk>" for word in words] + ["<end>"]
        for words in texts
    ]
    corpora = [
        [i for i, (id_, _) in enumerate(rows) if is_target(id_)],
        range(len(rows)),
    ]
    corpus_sizes = [sum(len(texts[i]) for i in corpus) for corpus in corpora]
    totals = defaultdict(lambda: np.zeros(3))
    for doc_idx, tokens in enumerate(texts):
        totals[rows[doc_idx][0]][2] += len(tokens)
        for model_idx, corpus in enumerate(corpora):
            train_docs, scale = [
                texts[i] for i in corpus if i != doc_idx
            ], corpus_sizes[0] / corpus_sizes[model_idx]
            unigrams = Counter(word for doc in train_docs for word in doc)
            bigrams = Counter(
                bigram for doc in train_docs for bigram in zip(["<end>", *doc], doc)
            )
            smoothed_total = scale * unigrams.total() + len(vocabulary) + 2
            for previous, word in zip(["<end>", *tokens], tokens):
                smoothed_count = (
                    scale * bigrams[previous, word]
                    + SMOOTHING * (scale * unigrams[word] + 1) / smoothed_total
                )
                totals[rows[doc_idx][0]][model_idx] -= math.log2(
                    smoothed_count / (scale * unigrams[previous] + SMOOTHING)
                )
    return {
        id_: (n, target / n, background / n)
        for id_, (target, background, n) in totals.items()
    }


@pytest.mark.parametrize(
    "bounds", [{}, {"max_broadcast_bigrams": 50, "max_broadcast_words": 20}]
)
def test_entropies_match_reference_across_broadcast_limits(spark, bounds):
    rows = make_edge_case_rows()
    docs = make_documents_df(spark, rows, clashing=True)
    actual = cross_entropy_difference(docs, col("doc_id") % 2 == 1, **bounds).collect()
    expected = reference_entropies(
        rows, lambda id_: id_ is not None and id_ > 0 and id_ % 2 == 1
    )
    assert Counter(row.doc_id for row in actual) == Counter(list(expected))
    for row in actual:
        assert row[1:4] == pytest.approx(expected[row.doc_id], abs=1e-4)
        assert row.score == pytest.approx(row.target_entropy - row.background_entropy)


def test_scores_are_independent_of_bigram_broadcast_limit(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    is_target = col("doc_id") % 2 == 1
    actual = cross_entropy_difference(docs, is_target, max_broadcast_bigrams=0)
    assert has_same_rows(actual, cross_entropy_difference(docs, is_target).collect())


@pytest.mark.parametrize("max_broadcast_words", [0, 20])
def test_scores_are_independent_of_word_broadcast_limit(spark, max_broadcast_words):
    docs = make_documents_df(spark, make_edge_case_rows())
    is_target = col("doc_id") % 2 == 1
    actual = cross_entropy_difference(
        docs, is_target, max_broadcast_words=max_broadcast_words
    )
    assert has_same_rows(actual, cross_entropy_difference(docs, is_target).collect())


def test_vocabulary_includes_words_seen_twice_in_large_corpus(spark):
    filler = spark.range(10, 100).select(
        col("id").alias("doc_id"), repeat(lit("a "), 100_000).alias("text")
    )
    docs = make_documents_df(
        spark, [(1, "okapi tapir"), (2, "okapi tapir"), (3, "lemur gecko")]
    ).union(filler)
    scored = cross_entropy_difference(docs, col("doc_id") == 1)
    entropies = dict(scored.select("doc_id", "target_entropy").collect())
    # The target corpus has three tokens, each occurring once, and the vocabulary size is five.
    assert entropies[2] == pytest.approx(
        -math.log2((1 + SMOOTHING * 2 / 8) / (1 + SMOOTHING)), abs=1e-4
    )
    assert entropies[2] < entropies[3]


def test_bigrams_use_native_aggregation_to_allow_spilling(spark):
    scored = cross_entropy_difference(
        make_documents_df(spark, [(1, prose(1)), (2, prose(2))]), col("doc_id") == 1
    )
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "GroupsInArrow" not in plan


def test_unseen_prose_scores_below_low_quality_text(spark):
    rows = [
        (seed, prose(seed) if seed < 120 else make_low_quality_text(seed))
        for seed in range(180)
    ]
    scored = cross_entropy_difference(
        make_documents_df(spark, rows), col("doc_id") < 60
    )
    scores = dict(scored.select("doc_id", "score").collect())
    assert max(scores[id_] for id_ in range(60, 120)) < min(
        scores[id_] for id_ in range(120, 180)
    )


def test_scores_are_zero_without_target_documents(spark):
    scored = cross_entropy_difference(
        make_documents_df(spark, [(1, prose(1)), (2, None)]), lit(None)
    )
    assert [row.score for row in scored.collect()] == [0, 0]


def test_rare_bigrams_are_processed_in_batches_with_shuffle_cleanup(spark, monkeypatch):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    original_with_pair_counts = cross_entropy._with_pair_counts
    batches = []

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def spy_with_pair_counts(bigrams, *keys):
        batches.append(bigrams)
        return original_with_pair_counts(bigrams, *keys)

    monkeypatch.setattr(cross_entropy, "_with_pair_counts", spy_with_pair_counts)
    # Use synthetic words in random order so that few bigrams repeat.
    words = np.random.default_rng(0).integers(500, size=(100, 2000)).astype(str)
    docs = make_documents_df(spark, list(enumerate(map(" ".join, words))))
    existing_files = list_shuffle_files()
    scored = cross_entropy_difference(
        stage(docs), col("doc_id") < 50, max_broadcast_bigrams=0
    )
    assert [row.n_tokens for row in scored.collect()] == [2001] * 100
    assert (
        sum(file.stat().st_size for file in list_shuffle_files() - existing_files)
        < 1_000_000
    )
    batch_sizes = [bigrams.count() for bigrams in batches]
    assert len(batch_sizes) == 3 and max(batch_sizes) < 1.1 * min(batch_sizes)
