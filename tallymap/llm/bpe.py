"""Vectorized byte-level BPE encoding and decoding, applying merges to many words per round.

The symbols of all words in a chunk are stored in one flat array. Each round looks up the ranks of adjacent pairs by
binary search over the sorted pair keys, then merges the lowest-ranked pair in each word.

A pair can only lose a symbol to a token built from a nearby lower-ranked pair. In words much longer than any token,
all pairs with the lowest rank within one maximum token length can therefore be merged in the same round.
"""

import json
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, pre_tokenizers

from tallymap.llm.frames import annotate, column, share, sanitize_text
from tallymap.llm.word_cache import TOKEN_ID, WordCache, find_punctuation_splits
from tallymap.llm.words import (
    byte_set,
    split_bytes,
    find_sorted,
    flatten_bytes,
    is_in,
    lengths_to_offsets,
)

# Byte-level pre-tokenization regex. It splits text into pieces, and merges cannot cross piece boundaries.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Re-encoding a word is cheap, so each worker caches only common words.
CACHE_BYTES = 64 * 2**20

_WHITESPACE = byte_set(string.whitespace)
# Possible second-to-last UTF-8 bytes of a non-ASCII whitespace character.
_UNICODE_WHITESPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


def encode(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Add a ``token_ids`` integer array column. Null or empty text yields an empty array.

    ``tokenizer_path`` is the JSON file of a byte-level BPE tokenizer. Special tokens that appear in the text are
    mapped to their ids, but none are inserted. No truncation or padding is applied.
    """
    codec = share(docs.sparkSession, Codec(tokenizer_path))

    def encode_batch(texts: pa.Array) -> dict:
        ids, offsets = codec.value.encode(texts)
        return {
            "token_ids": pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids.view(np.int32)
            )
        }

    return annotate(docs, sanitize_text(text_col), encode_batch, "token_ids array<int>")


def decode(
    encoded_df: DataFrame, tokenizer_path: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids into a ``decoded`` column, including special tokens.

    A null array yields an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    codec = share(encoded_df.sparkSession, Codec(tokenizer_path))

    def decode_batch(id_lists: pa.Array) -> dict:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return {
            "decoded": codec.value.decode(
                id_lists.flatten().fill_null(-1).to_numpy(), offsets
            )
        }

    return annotate(encoded_df, column(ids_col), decode_batch, "decoded string")


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one pass, adding ``n_tokens``, ``packed_ids`` and ``decoded``.

    ``packed_ids`` holds the ids as little-endian unsigned 32-bit integers.
    """
    codec = share(docs.sparkSession, Codec(tokenizer_path))

    def round_trip_batch(texts: pa.Array) -> dict:
        ids, offsets = codec.value.encode(texts)
        packed_ids = split_bytes(ids, offsets * TOKEN_ID.itemsize)
        return {
            "n_tokens": np.diff(offsets),
            "packed_ids": packed_ids,
            "decoded": codec.value.decode(ids, offsets),
        }

    return annotate(
        docs,
        sanitize_text(text_col),
        round_trip_batch,
        "n_tokens bigint, packed_ids binary, decoded string",
    )


class Codec:
    """BPE encoder and decoder backed by lookup tables built from a tokenizer file."""

    def __init__(self, tokenizer_path: str):
        spec = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        _validate_byte_level_spec(spec)
        vocab = spec["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.byte_ids = np.array(
            [vocab[symbol] for symbol in sorted(char_to_byte, key=char_to_byte.get)],
            np.int64,
        )

        id_to_bytes = {id_: text.encode() for text, id_ in self.special.items()}
        id_to_bytes |= {
            id_: bytes(map(char_to_byte.get, token))
            for token, id_ in vocab.items()
            if id_ not in id_to_bytes
        }
        self.size = max(id_to_bytes) + 1
        self.spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(self.size + 1)],
            pa.large_binary(),
        )
        # For each byte value, the length of the longest token containing it.
        self.reach, (data, offsets) = np.ones(256, np.int64), flatten_bytes(
            self.spellings
        )
        np.maximum.at(self.reach, data, np.repeat(np.diff(offsets), np.diff(offsets)))

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        keys = np.array(
            [vocab[left] * self.size + vocab[right] for left, right in merges], np.int64
        )
        self.merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )
        self.no_merge = len(merges)
        self.pair_keys, self.pair_ranks = np.sort(keys), np.append(
            np.argsort(keys), self.no_merge
        )

        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Split with the tokenizers regex engine, since engines disagree on which newer code points are letters.
        self.splitter = pre_tokenizers.Split(Regex(PRETOKENIZE_PATTERN), "isolated")
        self.cache = WordCache(self._encode_words, CACHE_BYTES)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning a flat array of token ids and each text's offset into it."""
        data, offsets = flatten_bytes(texts)
        is_whitespace = is_in(data, _WHITESPACE)
        # Pieces never extend from non-whitespace into whitespace, so split words wherever that transition is certain.
        word_ends = np.flatnonzero(is_whitespace[1:] & ~is_whitespace[:-1]) + 1
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            word_ends[~np.isin(data[word_ends - 2], _UNICODE_WHITESPACE_BYTES)]
        ] = True
        is_boundary[offsets] = is_boundary[
            find_punctuation_splits(data, self.special)
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        return self.cache.token_ids(
            split_bytes(data, boundaries, pa.large_string()),
            np.searchsorted(boundaries, offsets),
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each slice of ``ids`` delimited by ``offsets`` into a string."""
        lookup_ids = np.where((ids >= 0) & (ids < self.size), ids, self.size)
        data, byte_offsets = flatten_bytes(self.spellings.take(lookup_ids))
        return [
            raw.decode(errors="replace")
            for raw in split_bytes(data, byte_offsets[offsets]).to_pylist()
        ]

    def _encode_words(self, words: list[str]) -> np.ndarray:
        pieces = []
        word_offsets = [0]
        special_indices = []
        special_ids = []
        for word in words:
            for part in self.special_pattern.split(word):
                if part in self.special:
                    special_indices.append(len(pieces))
                    special_ids.append(self.special[part])
                    pieces.append(" ")
                else:
                    pieces += [
                        piece for piece, _ in self.splitter.pre_tokenize_str(part)
                    ]
            word_offsets.append(len(pieces))
        data, offsets = flatten_bytes(pa.array(pieces, pa.large_string()))
        symbols = self.byte_ids[data]
        # Represent each special token as a single-symbol piece so it cannot be merged.
        symbols[offsets[special_indices]] = special_ids
        ids, offsets = self._merge(symbols, offsets, self._blocks(data, offsets))
        return split_bytes(ids, offsets[word_offsets] * TOKEN_ID.itemsize).to_numpy(
            zero_copy_only=False
        )

    def _blocks(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Assign each byte a block id. Block size is the piece's maximum token length, with an id gap between pieces."""
        lengths = np.diff(offsets)
        block_sizes = np.maximum.reduceat(self.reach[data], offsets[:-1])
        piece_ids = np.repeat(np.arange(len(lengths)), lengths)
        return (
            lengths_to_offsets(lengths // block_sizes + 2)[piece_ids]
            + (np.arange(len(data)) - offsets[piece_ids]) // block_sizes[piece_ids]
        )

    def _merge(
        self, symbols: np.ndarray, offsets: np.ndarray, block_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to the pieces delimited by ``offsets``, dropping finished pieces from the working arrays."""
        output_ids = np.full(len(symbols), -1)
        positions, is_last = np.arange(len(symbols)), np.zeros(len(symbols), bool)
        is_last[offsets[1:] - 1] = True
        ranks, is_stale = np.full(len(symbols), self.no_merge), ~is_last
        while len(symbols):
            pair_starts = np.flatnonzero(is_stale & ~is_last)
            ranks[pair_starts] = self.pair_ranks[
                find_sorted(
                    self.pair_keys,
                    symbols[pair_starts] * self.size + symbols[pair_starts + 1],
                )
            ]
            ranks[is_last] = self.no_merge
            piece_offsets = np.append(0, np.flatnonzero(is_last) + 1)
            is_active = np.repeat(
                np.minimum.reduceat(ranks, piece_offsets[:-1]) < self.no_merge,
                np.diff(piece_offsets),
            )
            output_ids[positions[~is_active]] = symbols[~is_active]

            is_candidate = (ranks < self.no_merge) & (
                ranks == _min_neighbor_rank(ranks, block_ids)
            )
            left = _select_non_overlapping_merges(np.flatnonzero(is_candidate), ranks)
            symbols[left], is_last[left], block_ids[left] = (
                self.merged_ids[ranks[left]],
                is_last[left + 1],
                block_ids[left + 1],
            )
            is_active[left + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[left] = is_stale[left - 1] = True
            remaining = (
                values[is_active]
                for values in (symbols, positions, block_ids, is_last, ranks, is_stale)
            )
            symbols, positions, block_ids, is_last, ranks, is_stale = remaining
        return (
            output_ids[output_ids >= 0].astype(TOKEN_ID),
            lengths_to_offsets(output_ids >= 0)[offsets],
        )


def _min_neighbor_rank(ranks: np.ndarray, block_ids: np.ndarray) -> np.ndarray:
    """Return, for each pair, the minimum rank across its block and the two adjacent blocks."""
    block_starts = np.flatnonzero(np.append(True, block_ids[1:] != block_ids[:-1]))
    block_min = np.minimum.reduceat(ranks, block_starts)
    adjacent = np.flatnonzero(np.diff(block_ids[block_starts]) == 1)
    window_min = block_min.copy()
    for current, neighbor in ((adjacent, adjacent + 1), (adjacent + 1, adjacent)):
        window_min[current] = np.minimum(window_min[current], block_min[neighbor])
    return np.repeat(window_min, np.diff(block_starts, append=len(ranks)))


def _select_non_overlapping_merges(
    positions: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Select every other pair in an overlapping run such as ``aaaa``. Defer a run until its first pair is a candidate."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[
        ((positions - run_start) % 2 == 0) & (ranks[run_start - 1] != ranks[run_start])
    ]


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable non-space bytes use Latin-1; the rest use U+0100 onward."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    violations = [
        model["type"] != "BPE" or spec["normalizer"],
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True),
        any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        ),
        any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
        any(re.search(r"\s", token["content"]) for token in added_tokens),
    ]
    if any(violations):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")
