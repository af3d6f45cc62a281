"""Tests for benchmark overlap detection against a brute-force sliding-window reference."""

import math
import re
from random import Random

import pytest

from tallymap.llm import decontamination, frames, queries, sql
from tallymap.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    run_sql,
    has_same_rows,
)


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items, clashing=True).withColumnRenamed(
        "doc_id", "item_id"
    )


def split_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def contains(passage, window, min_containment):
    if min_containment == 1:
        return passage == window
    n = min(3, len(window))
    passage_ngrams, window_ngrams = (
        set(zip(*(words[offset:] for offset in range(n))))
        for words in (passage, window)
    )
    return len(passage_ngrams & window_ngrams) >= math.ceil(
        min_containment * len(window_ngrams)
    )


def reference_overlap(text, items, min_containment):
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        window_size = min(10, len(item_words))
        for window in (
            item_words[i : i + window_size]
            for i in range(len(item_words) - window_size + 1)
            if window_size
        ):
            for start in (
                range(len(words) - window_size + 1) if set(window) & set(words) else ()
            ):
                if contains(
                    words[start : start + window_size], window, min_containment
                ):
                    matched_positions.update(range(start, start + window_size))
                    matched_item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_item_ids - {None})


@pytest.mark.parametrize("share, is_huge", [(1, False), (1, True), (0.6, False)])
def test_overlap_matches_brute_force(spark, monkeypatch, share, is_huge):
    if is_huge:
        monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    rng = Random(1)
    long_item = prose(500, 30)
    items = [
        (1, long_item),
        (2, long_item),
        (2, "One, two!"),
        (3, "ÉCOLE"),
        (4, None),
        (5, "..."),
        (None, "q r"),
    ]
    items += [
        (10 + length, " ".join(rng.choices("ab", k=length))) for length in (7, 10, 13)
    ] + [(30, "a a a a")]
    words = long_item.split()
    texts = [
        " ".join(words[:10]),
        " ".join(words[-10:]).upper(),
        " ".join(words[:9]),
        "-".join(words * 2),
    ]
    texts += [
        " ".join([*words[:9], "changed", *words[10:16]]),
        f"{prose(3, 400)} {long_item}",
    ]
    texts += [" ".join(rng.choices("ab", k=length)) for length in range(5, 200, 12)]
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    actual = find_contamination(
        make_documents_df(spark, rows, clashing=True),
        make_benchmark_df(spark, items),
        min_containment=share,
    )
    assert has_same_rows(
        actual.drop("spans"),
        [(id_, *reference_overlap(text, items, share)) for id_, text in rows],
    )


def test_query_matches_sql(spark, sample_tables):
    expected_columns, expected_rows = run_sql(sample_tables, sql.BENCHMARK_OVERLAP)
    actual = queries.benchmark_overlap(spark, sample_tables)
    assert actual.columns == expected_columns and any(row[-1] for row in expected_rows)
    assert has_same_rows(actual, expected_rows)


def test_only_contaminated_rows_are_dropped(spark):
    item = prose(500, 15)
    clean_rows = [(1, prose(1)), (1, prose(1)), (None, prose(2)), (3, None)]
    docs = make_documents_df(
        spark, clean_rows + [(1, f"{prose(4)} {item}"), (None, item)], clashing=True
    )
    decontaminated = drop_contaminated(docs, make_benchmark_df(spark, [(1, item)]))
    assert decontaminated.columns == docs.columns
    assert has_same_rows(decontaminated.select("doc_id", "text"), clean_rows)
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 6
