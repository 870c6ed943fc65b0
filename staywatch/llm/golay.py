"""Fuzzy hash keys based on the binary Golay code.

The code has 4,096 codewords of 23 bits with minimum Hamming distance 7. It is a perfect code: every
23-bit value is within distance 3 of exactly one codeword. After a single bit flip, that codeword is
still within distance 4, a radius that contains at most six codewords. A codeword's index is its 12 message bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
MAX_ERROR_BITS = 4
MAX_KEYS = 6
NO_KEY = -1


def syndromes(values: np.ndarray) -> np.ndarray:
    """Return each 23-bit polynomial modulo the generator. The result is zero for a codeword."""
    for shift in reversed(range(INDEX_BITS)):
        values = values ^ (values >> (shift + CHECK_BITS) & 1) * (GENERATOR << shift)
    return values


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the message bits of its error patterns of up to four bits.

    The pattern with the lowest Hamming weight comes first and is also used to pad the row.
    """
    patterns = (
        bits
        for weight in range(MAX_ERROR_BITS + 1)
        for bits in combinations(range(WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in patterns])
    table = [[] for _ in range(2**CHECK_BITS)]
    for syndrome, error in zip(syndromes(errors), errors):
        table[syndrome].append(error >> CHECK_BITS)
    return np.array([row + row[:1] * (MAX_KEYS - len(row)) for row in table], np.int16)


CORRECTIONS = _build_correction_table()


def fuzzy_keys(values: np.ndarray) -> np.ndarray:
    """Return a row of codeword indices for each 23-bit value, padded with ``NO_KEY``.

    Two values within Hamming distance 1 share a key: each has the other's nearest codeword as a
    candidate, so both emit the higher of those two indices. Candidates with a lower index than a value's
    nearest codeword can therefore be dropped, which halves the number of keys.
    """
    keys = (values >> CHECK_BITS)[:, None] ^ CORRECTIONS[syndromes(values)]
    keys[:, 1:] = np.where(keys[:, 1:] > keys[:, :1], keys[:, 1:], NO_KEY)
    return keys
