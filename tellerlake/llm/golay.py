"""Locality-sensitive hashing with the binary Golay code: fingerprints within Hamming distance 4 share a key.

The (23, 12) Golay code is perfect: every 23-bit word is within distance 3 of exactly one of 4,096
codewords, its *nearest* codeword. A word at exactly distance 3 has five more codewords at distance 4.
These one or six *nearby* codewords include the nearest codeword of every word at distance 1. Therefore:

* for two words at distance 1, each word's nearby codewords include the other's nearest, and
* two words at distance 2 share a nearby codeword: the nearest codeword of a word between them.

A fingerprint is split into three segments. By the pigeonhole principle, four bit errors give two cases:

1. No segment has more than two errors, and either one has none or two have one each. The fingerprints
   then share a triple of nearby codewords that includes at least one nearest codeword of each.
2. One segment has three or four errors, so another has none and the last at most one. The fingerprints
   then share a pair of one exact segment and a nearby codeword of another.

This produces about 100 keys per fingerprint. A key has at least 33 bits, compared with 12 for a single
codeword index, so unrelated fingerprints rarely collide even among billions.
"""

from __future__ import annotations

from itertools import combinations, permutations, product

import numpy as np

MAX_DISTANCE = 4

_LENGTH, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_MAX_NEARBY_CODEWORDS = 6
# The bit offset and width of each segment of a 64-bit fingerprint.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for codewords."""
    for bit in reversed(range(_CHECK_BITS, _LENGTH)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_error_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to four bits, lowest Hamming weight first, padded with -1."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(_LENGTH), weight)
    ]
    table = [[] for _ in range(1 << _CHECK_BITS)]
    for pattern, syndrome in zip(patterns, _compute_syndromes(np.array(patterns))):
        table[syndrome].append(pattern)
    return np.array(
        [errors + [-1] * (_MAX_NEARBY_CODEWORDS - len(errors)) for errors in table]
    )


_ERROR_PATTERNS = _build_error_table()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the indices of each 23-bit word's nearby codewords, nearest first, padded to six with -1."""
    errors = _ERROR_PATTERNS[_compute_syndromes(words)]
    return np.where(errors >= 0, (words[:, None] ^ errors) >> _CHECK_BITS, -1)


def compute_lsh_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of all LSH keys and the int64 fingerprint that produced each one."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    first, second, third = nearby = [
        find_nearby_codewords(segment) for segment in segments
    ]
    triple_keys = [
        first[:, i] << 2 * _INDEX_BITS | second[:, j] << _INDEX_BITS | third[:, k]
        for i, j, k in product(range(_MAX_NEARBY_CODEWORDS), repeat=3)
        if 0 in (i, j, k)
    ]
    pair_keys = [
        key_type << 3 * _INDEX_BITS
        | segments[exact_idx] << _INDEX_BITS
        | nearby[fuzzy_idx][:, i]
        for key_type, (exact_idx, fuzzy_idx) in enumerate(
            permutations(range(3), 2), start=1
        )
        for i in range(_MAX_NEARBY_CODEWORDS)
    ]
    keys = np.stack(triple_keys + pair_keys, axis=1)
    # Any key built from the -1 padding has its sign bit set.
    is_valid = keys >= 0
    return keys[is_valid], np.repeat(fingerprints, is_valid.sum(axis=1))
