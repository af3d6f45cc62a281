"""Tests for the quality rules and the quality classifier."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallymap.llm import queries, sql
from tallymap.llm.examples import sample_labelled_examples
from tallymap.llm.quality_classifier import (
    TextClassifier,
    fit_classifier,
    score_quality,
    parse_site,
)
from tallymap.llm.quality_rules import (
    drop_low_quality,
    fit_rules,
    with_quality_predictions,
)
from tallymap.llm.signals import with_signals
from tests.llm.corpus import (
    make_documents_df,
    make_low_quality_text,
    make_edge_case_rows,
    prose,
    run_sql,
    has_same_rows,
)

BASE_SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_signals(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_signals_match_python_reference(spark):
    rows = make_edge_case_rows() + [(70, "a b"), (71, "c a b c"), (72, "a b c d a b c")]
    predictions_df = with_quality_predictions(
        with_signals(make_documents_df(spark, rows, clashing=True))
    )
    assert has_same_rows(
        predictions_df.select("doc_id", *BASE_SIGNAL_COLUMNS),
        [(id_, *reference_signals(text)) for id_, text in rows],
    )
    assert predictions_df.filter("kept and base_failed").isEmpty()


def test_verdicts_match_sql_and_labels(spark, sample_tables):
    verdicts_df = queries.quality_verdicts(spark, sample_tables)
    columns, expected = run_sql(sample_tables, sql.WORD_AND_LINE_COUNTS)
    assert has_same_rows(verdicts_df.select(*columns), expected)
    labels_df = spark.read.parquet(f"{sample_tables}/labels.parquet")
    labelled_pdf = (
        verdicts_df.filter("not base_failed")
        .drop("quality")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (labelled_pdf.kept == (labelled_pdf.quality == 1)).mean() > 0.99


def test_fit_rules_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.5])
    true_labels = np.where(rng.random(20_000) < 0.7, 1, -1)[:, None]
    votes = np.where(
        rng.random((20_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 5)) < 0.8)
    model = fit_rules(
        spark.createDataFrame(votes.tolist(), list("abcde")),
        {name: col(name) for name in "abcde"},
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert list(model.accuracy_on_good.values()) == pytest.approx(accuracies, abs=0.03)
    assert list(model.accuracy_on_bad.values()) == pytest.approx(accuracies, abs=0.03)


def test_one_failed_rule_does_not_reject_a_document(spark):
    good_rows = [(seed, prose(seed)) for seed in range(60)] + [
        (60, prose(60).replace(".", "")),
        (None, prose(61)),
    ] * 2
    docs_df = make_documents_df(
        spark,
        good_rows
        + [(seed, make_low_quality_text(seed)) for seed in range(100, 118)]
        + [(200, None)],
        clashing=True,
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert has_same_rows(
        filtered_df.select("doc_id", "text", "kept"),
        [(*row, "mine") for row in good_rows],
    )


def test_no_rows_are_dropped_from_clean_corpus(spark):
    assert (
        drop_low_quality(
            make_documents_df(
                spark, [(seed, prose(seed, 50 + seed)) for seed in range(150)]
            )
        ).count()
        == 150
    )


def test_classifier_accuracy_on_held_out_documents(spark, sample_tables):
    labels_df = spark.read.parquet(f"{sample_tables}/labels.parquet")
    scored_pdf = (
        queries.quality_scores(spark, sample_tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (scored_pdf.kept == (scored_pdf.quality == 1)).groupby(
        scored_pdf.quality
    ).mean().min() > 0.9


def test_site_prior_shifts_borderline_scores_with_shrinkage_for_sparse_sites(spark):
    # Length is the only feature: the log-odds are negative at 1 word, zero at 20 and positive at 400.
    length_classifier = TextClassifier((1.0,) + (0.0,) * 11, -float(np.log1p(20)))
    sites = [
        ("good", "a", 400, 40),
        ("bad", "a", 1, 40),
        ("mixed", "blog", 400, 40),
        ("mixed", "tags", 1, 40),
    ]
    sites += [("sparse", "a", 1, 1), ("alone", "a", 1, 0), (None, "a", 1, 5)]
    rows = [
        (0, host, path, "w " * n_words)
        for host, path, n_words, n_docs in sites
        for _ in range(n_docs)
    ]
    rows += [(1, host, path, "w " * 20) for host, path, _, _ in sites]
    docs_df = spark.createDataFrame(
        rows, "doc_id bigint, site string, folder string, text string"
    )
    scored_rows = (
        score_quality(docs_df, length_classifier, col("site"), col("folder"))
        .filter("doc_id = 1")
        .collect()
    )
    scores = {(row.host, row.path): row.score for row in scored_rows}
    assert scores["good", "a"] > 0.9 and scores["mixed", "blog"] > 0.9
    assert scores["bad", "a"] < 0.1 and scores["mixed", "tags"] < 0.1
    assert scores["bad", "a"] + 0.1 < scores["sparse", "a"] < scores["alone", "a"]
    assert (
        scores["alone", "a"]
        == pytest.approx(scores[None, "a"])
        == pytest.approx(0.48, abs=0.05)
    )


def test_classifier_scores_all_edge_case_rows(spark):
    examples = [(prose(seed), True) for seed in range(20)] + [
        (make_low_quality_text(seed), False) for seed in range(20)
    ]
    classifier = fit_classifier(
        spark.createDataFrame(
            examples + [(None, False), ("x", None)], ["text", "label"]
        )
    )
    scored_rows = score_quality(
        make_documents_df(spark, make_edge_case_rows(), clashing=True),
        classifier,
        col("host"),
        lit(None),
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        id_ for id_, _ in make_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert [row.kept for row in scored_rows if row.doc_id in (0, 1)] == [False, False]


def test_sampling_respects_max_examples_and_skips_null_labels(spark):
    docs_df = make_documents_df(
        spark,
        [(id_, f"text {id_}") for id_ in range(30)] + [(None, "no id")],
        clashing=True,
    )
    label_rows = [(1, 0), (1, 1), (2, None), (None, 1)] + [
        (id_, 0) for id_ in range(10, 30)
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
    expected = [("text 1", True)] + [(f"text {id_}", False) for id_ in range(10, 30)]
    assert has_same_rows(
        sample_labelled_examples(docs_df, labels_df, "toxic"), expected
    )
    assert (
        sample_labelled_examples(docs_df, labels_df, "toxic", max_examples=5).count()
        == 5
    )


def test_parse_site_extracts_host_and_top_level_directory(spark):
    urls_df = spark.createDataFrame(
        [("https://WWW.Example.org/news/a/b?c",), ("http://example.org/x",), ("a b",)],
        ["u"],
    )
    assert has_same_rows(
        urls_df.select(*parse_site(col("u"))),
        [("example.org", "news"), ("example.org", ""), (None, None)],
    )
