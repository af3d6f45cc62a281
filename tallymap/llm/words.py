"""Vectorized tokenization: store a batch of texts as flat arrays to avoid per-word Python loops."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd number with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Non-ASCII punctuation stays attached to words because tokenization splits only on ASCII bytes.
_UNICODE_PUNCTUATION = "\N{NO-BREAK SPACE}¡¿«»‘’‚“”„–—…"


def byte_set(characters: str) -> np.ndarray:
    """Build a 256-entry boolean lookup table marking the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


NON_WHITESPACE = ~byte_set(string.whitespace)
ALPHANUMERIC = byte_set(string.ascii_letters + string.digits) | (np.arange(256) >= 0x80)


def is_in(data: np.ndarray, lookup_table: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in ``data`` that belong to a :func:`byte_set`."""
    return np.frombuffer(data.tobytes().translate(lookup_table.tobytes()), bool)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each run, returning 0 for an empty run."""
    return np.diff(lengths_to_offsets(values)[offsets])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_binary()
) -> pa.Array:
    """Return a zero-copy Arrow array of the slices of ``data`` between consecutive byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def number_values(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning the zero-based indices and the dictionary."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def find_sorted(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return the index of each ``wanted`` value in the sorted array ``known``, or ``len(known)`` if missing."""
    positions = np.searchsorted(known, wanted)
    if len(known):
        positions[known.take(positions, mode="clip") != wanted] = len(known)
    return positions


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each string."""
    raw = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw)).view(
        np.int64
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    mixed = values.view(np.uint64) * _HASH_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(29))).view(np.int64)


def hash_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size``-word n-gram starting at each word. Mask with :meth:`Words.followed_by` to stay within one text."""
    hashes = word_hashes
    for offset in range(1, size):
        hashes = mix64(hashes) + np.roll(word_hashes, -offset)
    return hashes


class Words:
    """Non-null texts tokenized into maximal runs of ``alphabet`` bytes, in reading order.

    Word ``i`` is ``strings[i]``, spans ``data[starts[i]:ends[i]]`` and belongs to text ``text_no[i]``.
    Text ``t`` has ``counts[t]`` words starting at ``bounds[t]``. Words are also split before the bytes at ``split_offsets``.
    """

    def __init__(
        self,
        texts: pa.Array,
        alphabet: np.ndarray,
        split_offsets: np.ndarray | None = None,
    ):
        self.data, self.text_offsets = flatten_bytes(texts)
        is_word_byte = is_in(self.data, alphabet)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.text_offsets] = False
        if split_offsets is not None:
            continues_word[split_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.bounds)
        self.text_no = np.repeat(np.arange(len(texts)), self.counts)
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        self.strings = split_bytes(self.data, offsets, pa.large_string()).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def __len__(self) -> int:
        return len(self.starts)

    def followed_by(self, num_words: int) -> np.ndarray:
        """Return a mask of the words followed by at least ``num_words`` words in the same text."""
        return np.arange(len(self)) + num_words < np.repeat(
            self.bounds[1:], self.counts
        )

    def terms(self) -> tuple[np.ndarray, pa.Array]:
        """Return each word's vocabulary index, and the vocabulary lowercased with surrounding punctuation trimmed."""
        indices, vocabulary = number_values(self.strings)
        return indices, pc.utf8_trim(pc.utf8_lower(vocabulary), _UNICODE_PUNCTUATION)

    def character_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word range within its text, in code points."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        byte_offsets = (
            self.text_offsets[self.text_no[first]],
            self.starts[first],
            self.ends[last],
        )
        text_start, start, end = (
            offset - np.searchsorted(continuation_offsets, offset)
            for offset in byte_offsets
        )
        return start - text_start, end - text_start
