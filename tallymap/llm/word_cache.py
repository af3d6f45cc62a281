"""A word-level cache that avoids tokenizing the same word repeatedly."""

import string
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa

from tallymap.llm.words import byte_set, flatten_bytes, is_in, number_values

TOKEN_ID = np.dtype("<u4")
CACHE_BYTES = 192 * 2**20
# Approximate memory overhead of a dict entry and its key and value objects, excluding their contents.
_BYTES_PER_ENTRY = 150


def find_punctuation_splits(
    data: np.ndarray, special_tokens: Iterable[str]
) -> np.ndarray:
    """Return the offsets where ASCII punctuation follows an ASCII letter, ignoring punctuation used in special tokens.

    Tokenizers that separate letters from punctuation split there anyway. Pre-splitting halves the distinct word count.
    """
    split_chars = byte_set("".join(set(string.punctuation).difference(*special_tokens)))
    return (
        np.flatnonzero(
            is_in(data[:-1], byte_set(string.ascii_letters))
            & is_in(data[1:], split_chars)
        )
        + 1
    )


class WordCache:
    """A per-worker cache of token ids by word, cleared once it exceeds ``max_bytes``.

    ``encode`` takes a list of words and returns each word's token ids as the bytes of a ``TOKEN_ID`` array.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Sequence[bytes]],
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._known: dict[str, bytes] = {}
        self._bytes = 0

    def token_ids(
        self, words: pa.Array, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words, and the token offset of each word index in ``bounds``."""
        if self._bytes > self._max_bytes:
            self._known, self._bytes = {}, 0
        word_ids, vocab = number_values(words)
        vocab = vocab.to_numpy(zero_copy_only=False)
        packed_ids = list(map(self._known.get, vocab))
        cache_misses = [
            word_id for word_id, ids in enumerate(packed_ids) if ids is None
        ]
        new_words = vocab[cache_misses].tolist()
        for word_id, word, ids in zip(cache_misses, new_words, self._encode(new_words)):
            packed_ids[word_id] = self._known[word] = ids
            self._bytes += len(word) + len(ids) + _BYTES_PER_ENTRY
        data, offsets = flatten_bytes(
            pa.array(packed_ids, pa.large_binary()).take(word_ids)
        )
        return data.view(TOKEN_ID), offsets[bounds] // TOKEN_ID.itemsize
