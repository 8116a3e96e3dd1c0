"""Fuzzy hashing of 23-bit words with the binary Golay code.

The code is perfect: every word is within Hamming distance 3 of exactly one of its 4,096 codewords. Decoding
a word and its 23 one-bit neighbours gives either one or six codewords. Two words within distance 2 share a
neighbour, and therefore a codeword (Berkovich and El-Qawasmeh, "Reversing the
error-correction scheme for a fault-tolerant indexing", 2000).
"""

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
CHECK_BITS = WORD_BITS - INDEX_BITS

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101


def find_nearby_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the codewords near each word, returning parallel arrays of positions in `words` and 12-bit indices."""
    corrections = _build_correction_table()[_compute_syndromes(words)]
    word_idx, correction_idx = np.nonzero(corrections >= 0)
    return (
        word_idx,
        (words[word_idx] >> CHECK_BITS) ^ corrections[word_idx, correction_idx],
    )


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's remainder modulo the generator polynomial."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + CHECK_BITS) & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words


@cache
def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks that turn a word's upper 12 bits into its indices, padded with -1."""
    bits = [1 << bit for bit in range(WORD_BITS)]
    errors = np.array(
        [
            sum(error_bits)
            for weight in range(4)
            for error_bits in combinations(bits, weight)
        ]
    )
    errors = errors[np.argsort(_compute_syndromes(errors))]
    flips = np.array([0, *bits])
    xor_masks = (
        flips ^ errors[_compute_syndromes(errors[:, None] ^ flips)]
    ) >> CHECK_BITS
    table = np.full((len(errors), 6), -1)
    for row, unique_masks in zip(table, map(np.unique, xor_masks)):
        row[: len(unique_masks)] = unique_masks
    return table
