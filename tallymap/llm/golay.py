"""Fuzzy hashing with the binary Golay code.

This is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords. A word's
fuzzy indices identify the codewords (either one or six) that it and its one-bit neighbors decode to. Two words within
Hamming distance 2 share a neighbor, and therefore an index (Berkovich and El-Qawasmeh, 2000).
"""

from itertools import combinations

import numpy as np

WORD_BITS, INDEX_BITS = 23, 12
MOST_INDICES = 6
_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks that yield its nearby codewords. A single mask is repeated to fill the row."""
    bit_masks = [1 << bit for bit in range(WORD_BITS)]
    errors = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    errors = errors[np.argsort(_compute_syndromes(errors))]
    neighbor_masks = np.array([0, *bit_masks])
    corrections = (
        neighbor_masks ^ errors[_compute_syndromes(errors[:, None] ^ neighbor_masks)]
    )
    return np.array(
        [np.resize(np.unique(row), MOST_INDICES) for row in corrections], np.int32
    )


_CORRECTIONS = _build_correction_table()


def fuzzy_indices(words: np.ndarray) -> np.ndarray:
    """Return six 12-bit indices for each 23-bit word, either all distinct or all equal."""
    return (words[:, None] ^ _CORRECTIONS[_compute_syndromes(words)]) >> _CHECK_BITS
