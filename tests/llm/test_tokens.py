"""Tests for BPE and token files, using the tokenizers library as the reference."""

import hashlib
import string
import zlib
from itertools import accumulate
from pathlib import Path
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymap.llm import bpe, queries, token_files
from tallymap.llm.word_cache import WordCache
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    prose,
    read_rows,
    has_same_rows,
    write_corpus,
)

TEXT_FRAGMENTS = [
    *"aab s'.!1é \n\t\xa0 \x85\x1c😀́՘",
    "  ",
    "'re",
    "<|endoftext|>",
    "<|",
    "the",
    "　",
]


@pytest.fixture(scope="module")
def byte_path():
    return queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(byte_path):
    return Tokenizer.from_file(byte_path)


@pytest.fixture(scope="module")
def codec(byte_path):
    return bpe.Codec(byte_path)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_codec_matches_reference_and_round_trips(codec, library, texts):
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encode_token_ids(library, text) for text in texts
    ]
    assert codec.decode(ids, offsets) == texts


@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_lowercase, "ACGT", "aeos", "01", "-=_*.#", "ÃÂ", "漢字かなの一"],
)
def test_long_word_encoding_matches_reference(codec, library, alphabet):
    rng = Random(alphabet)
    texts = [
        "".join(
            rng.choice(alphabet) * rng.choice(run_lengths)
            for _ in range(rng.randrange(20, 200))
        )
        for run_lengths in ([1], [1, 1, 2, 3], [1, 1, 1, 2, 65, 130, 401]) * 20
    ]
    ids, offsets = codec.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encode_token_ids(library, text) for text in texts
    ]


def test_merge_rounds_are_bounded_for_text_without_spaces(codec, library):
    words = sorted(
        token for token in library.get_vocab() if token.isascii() and token.isalpha()
    )
    text = "".join(Random(1).choices(words, k=10_000))
    with patch.object(bpe, "find_sorted", wraps=bpe.find_sorted) as find_sorted_spy:
        ids, _ = codec.encode(pa.array([text]))
    assert ids.tolist() == encode_token_ids(library, text)
    assert find_sorted_spy.call_count < 400


def test_query_digests_match_reference(spark, library, tmp_path, small_tables):
    rows = make_edge_case_rows() + read_rows(small_tables)
    expected = []
    for id_, text in rows:
        ids = encode_token_ids(library, text)
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (
                id_,
                len(ids),
                *(hashlib.sha256(raw).hexdigest() for raw in (packed(ids), decoded)),
            )
        )
    assert has_same_rows(
        queries.bpe_round_trip(spark, write_corpus(tmp_path, rows)), expected
    )


def test_dataframe_encode_decode_round_trip(spark, byte_path, library):
    round_trip_df = bpe.decode(
        bpe.encode(
            make_documents_df(spark, make_edge_case_rows(), clashing=True), byte_path
        ),
        byte_path,
    )
    expected = [
        (id_, encode_token_ids(library, text), text or "")
        for id_, text in make_edge_case_rows()
    ]
    assert has_same_rows(
        round_trip_df.select("doc_id", "token_ids", "decoded"), expected
    )


def test_decoding_arbitrary_ids_matches_reference(spark, byte_path, library):
    id_lists = [
        *np.random.default_rng(0).integers(0, 400, (40, 12)).tolist(),
        [],
        None,
        [None, 64, 99_999, -1],
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame([(ids,) for ids in id_lists], "token_ids array<int>"),
        byte_path,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        *library.decode_batch(id_lists[:-2]),
        "",
        "a",
    ]


def test_codec_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Codec(queries.resolve_tokenizer_path(queries.WORD_TOKENIZER))


def test_word_cache_returns_same_ids_when_full():
    cache = WordCache(
        lambda words: [packed(list(word.encode())) for word in words], max_bytes=1
    )
    for _ in range(2):
        ids, offsets = cache.token_ids(pa.array(["ab", "c", "ab"]), np.array([0, 2, 3]))
        assert (ids.tolist(), offsets.tolist()) == ([97, 98, 99, 97, 98], [0, 3, 5])


def test_token_files_match_reference_in_doc_id_order(
    spark, tmp_path, out, small_tables
):
    random_texts = [
        "".join(fragments)
        for fragments in np.random.default_rng(0).choice(
            TEXT_FRAGMENTS + ["A", "≠"], (300, 25)
        )
    ]
    rows = list(
        enumerate(
            EDGE_CASE_TEXTS
            + random_texts
            + [text for _, text in read_rows(small_tables)],
            -3,
        )
    )
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    )
    encoded = [encode_token_ids(tokenizer, text) + [1] for _, text in rows]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (id_, start, len(ids), zlib.crc32(packed(ids)))
        for (id_, _), start, ids in zip(rows, starts, encoded)
    ]
    assert has_same_rows(
        queries.token_file_index(spark, write_corpus(tmp_path, rows[::-1]), out),
        expected,
    )

    parts = token_files.read_manifest(out)["parts"]
    stored_ids = np.concatenate(
        [np.memmap(Path(out, f"{part['name']}.tokens"), "<u2", "r") for part in parts]
    )
    assert len(parts) > 1 and stored_ids.tolist() == [
        id_ for ids in encoded for id_ in ids
    ]


def test_single_task_rolls_over_part_files_by_size(spark, byte_path, library, out):
    rows = [(id_, prose(id_) if id_ < 150 else None) for id_ in range(3000)]
    part_bytes = 8000
    manifest = token_files.write_token_files(
        make_documents_df(spark, rows),
        out,
        byte_path,
        end_id=1,
        tasks=1,
        part_bytes=part_bytes,
    )
    sizes = [
        sum(file.stat().st_size for file in Path(out).glob(f"{part['name']}.*"))
        for part in manifest["parts"]
    ]
    assert (
        len(sizes) > 5 and min(sizes[:-1]) >= part_bytes and max(sizes) < 3 * part_bytes
    )
    encoded = [encode_token_ids(library, text) + [1] for _, text in rows]
    expected = zip(
        range(len(rows)),
        accumulate(map(len, encoded), initial=0),
        map(len, encoded),
        map(packed, encoded),
    )
    assert has_same_rows(token_files.read_token_files(spark, out), expected)


def test_token_files_handle_edge_case_rows_uint32_ids_and_orphan_files(
    spark, byte_path, library, out
):
    docs_df = make_documents_df(spark, make_edge_case_rows(), clashing=True)
    assert (
        token_files.write_token_files(docs_df, out, byte_path, end_id=70_000, tasks=2)[
            "token_type"
        ]
        == "<u4"
    )
    Path(out, "part-000000-of-a-lost-task.tokens").write_bytes(b"half")
    stored_df = token_files.read_token_files(spark, out)
    expected = [
        (id_, packed(encode_token_ids(library, text) + [70_000]))
        for id_, text in make_edge_case_rows()
    ]
    assert has_same_rows(stored_df.select("doc_id", "packed_ids"), expected)
    doc_ids = [row.doc_id for row in stored_df.orderBy("start").collect()]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs_df, out, byte_path, end_id=1)
