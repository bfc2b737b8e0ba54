"""The binary Golay code as a locality-sensitive hash.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096
codewords. Decoding therefore quantises a word to a 12-bit index, and nearby words often map to the
same index.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

import numpy as np

WORD_BITS = 23
CHECK_BITS = 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def generate_flip_masks(bits: Iterable[int], max_flips: int) -> np.ndarray:
    """Return every mask with at most ``max_flips`` of the given bits set, the zero mask first."""
    bit_masks = [1 << bit for bit in bits]
    masks = [
        sum(subset)
        for size in range(max_flips + 1)
        for subset in combinations(bit_masks, size)
    ]
    return np.array(masks, np.uint64)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial over GF(2)."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR << (bit - CHECK_BITS))
    return words


_CHECK_BITS_BY_INDEX = _compute_syndromes(
    np.arange(2 ** (WORD_BITS - CHECK_BITS)) << CHECK_BITS
)
_ERROR_PATTERNS = generate_flip_masks(range(WORD_BITS), 3).astype(np.int64)
_ERROR_PATTERN_BY_SYNDROME = _ERROR_PATTERNS[
    np.argsort(_compute_syndromes(_ERROR_PATTERNS))
]


def nearest_codeword_index(words: np.ndarray) -> np.ndarray:
    """Return the index of the codeword nearest to each 23-bit word."""
    syndromes = _CHECK_BITS_BY_INDEX[words >> CHECK_BITS] ^ (
        words & (2**CHECK_BITS - 1)
    )
    return (words ^ _ERROR_PATTERN_BY_SYNDROME[syndromes]) >> CHECK_BITS
