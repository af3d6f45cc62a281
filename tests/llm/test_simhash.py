"""Tests for SimHash grouping against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from tallymap.llm import golay, queries
from tallymap.llm.simhash import drop_near_duplicates, build_fingerprint_edges
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    read_rows,
    has_same_rows,
    write_corpus,
)


def reference_fingerprint(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def test_words_within_hamming_distance_two_share_a_fuzzy_index():
    # The Golay code is linear, so one word from each of its 2,048 cosets covers every case.
    words = np.arange(2048) + (1234 << 11)
    indices = golay.fuzzy_indices(words)
    assert {len(set(row)) for row in indices} == {1, 6}
    for a, b in combinations(range(24), 2):
        neighbor_indices = golay.fuzzy_indices((words ^ 1 << a ^ 1 << b) % 2**23)
        assert (
            (indices[:, :, None] == neighbor_indices[:, None, :]).any(axis=(1, 2)).all()
        )


@pytest.mark.parametrize(
    "max_distance, compared_per_key", [(2, 16), (2, 1), (1, 3), (3, 16), (3, 1)]
)
def test_edges_yield_same_components_as_brute_force(
    spark, max_distance, compared_per_key
):
    rng, values = Random(0), set()
    for size in [200] + [4] * 100:
        center = rng.getrandbits(64)
        values |= {
            center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
            for _ in range(size)
        }
    values = [value - 2**63 for value in values]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    edges = build_fingerprint_edges(
        fingerprints_df, max_distance, compared_per_key
    ).collect()
    close_pairs = [
        pair for pair in combinations(values, 2) if distance(*pair) <= max_distance
    ]
    assert all(distance(*edge) <= max_distance for edge in edges)
    assert reference_components(values, edges) == reference_components(
        values, close_pairs
    )


@pytest.mark.parametrize("max_distance", [2, 3])
def test_edges_are_found_for_all_differing_bit_positions(spark, max_distance):
    rng, pairs = Random(1), set()
    for bits in combinations(range(64), max_distance):
        value = rng.getrandbits(64)
        pairs.add(
            tuple(
                sorted((value - 2**63, (value ^ sum(1 << bit for bit in bits)) - 2**63))
            )
        )
    fingerprints_df = spark.createDataFrame(
        [(value,) for pair in pairs for value in pair], "fingerprint bigint"
    )
    assert (
        set(
            map(tuple, build_fingerprint_edges(fingerprints_df, max_distance).collect())
        )
        == pairs
    )


def test_groups_match_brute_force(spark, tmp_path, small_tables):
    rows = make_edge_case_rows() + [
        (id_ + 1000, text) for id_, text in read_rows(small_tables)
    ]
    rows += [(2000 + i, f"{prose(7, 1500)} edit {i}") for i in range(20)]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_components(
        fingerprints,
        [pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 2],
    )
    rows_with_id = [
        (id_, value) for (id_, _), value in zip(rows, fingerprints) if id_ is not None
    ]
    expected = [
        (
            id_,
            f"{value:016x}",
            min(
                (
                    other_id
                    for other_id, other_value in rows_with_id
                    if other_value in components[value]
                ),
                default=None,
            ),
        )
        for (id_, _), value in zip(rows, fingerprints)
    ]
    assert max(map(len, components.values())) > 1
    assert has_same_rows(
        queries.simhash_groups(spark, write_corpus(tmp_path, rows)), expected
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    a, b, c, d = map(prose, range(4))
    rows = [(5, a), (3, a.replace("\n", "  ")), (None, a), (7, b), (7, b), (7, c)]
    rows += [(None, d), (None, d), (9, ""), (8, None)]
    docs_df = make_documents_df(spark, rows, clashing=True)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert has_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [rows[1], (7, b), (7, c), (None, d), (8, None)],
    )
