"""Fuzzy hashing with the perfect (23, 12, 7) Golay code: fingerprints within Hamming distance 4 always share a key.

A 23-bit segment is decoded to all codewords within distance 4, of which there are either one or six. Two segments
that differ in at most two bits share one of them: the codeword within distance 3 of a word halfway between them.

A 64-bit fingerprint has two such segments and an 18-bit tail. With four differing bits, there are only two cases:

- No part differs in more than two bits. The segments then share codewords, and one third of the tail matches exactly.
- One part differs in three or more bits. Of the other two, one then matches exactly and one shares a codeword.

Each key concatenates several parts into at least 30 bits. Unrelated fingerprints still collide in about two pairs per
million, so among a billion fingerprints each is compared with about two thousand others.
"""

from functools import cache
from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 4

_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
_RADIUS, _MOST_CODEWORDS = 4, 6
_THIRD_BITS = 6
_TABLE_SHIFT = 40
_NO_CODEWORD = -1


def nearby_codewords(segments: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of the codewords within Hamming distance 4 of each segment, padded to six with -1."""
    errors = _error_patterns()[_syndromes(segments)]
    return np.where(
        errors == _NO_CODEWORD,
        _NO_CODEWORD,
        (segments[:, None] ^ errors) >> _CHECK_BITS,
    )


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of fingerprints and their hash keys, averaging 117 keys per fingerprint."""
    parts = [
        _bit_field(fingerprints, shift, _WORD_BITS)
        for shift in range(0, 64, _WORD_BITS)
    ]
    decoded = [nearby_codewords(part) for part in parts]
    tables = [
        decoded[fuzzy] << _WORD_BITS | parts[exact][:, None]
        for fuzzy, exact in permutations(range(3), 2)
    ]
    codeword_pairs = (
        decoded[0][:, :, None] << _INDEX_BITS | decoded[1][:, None, :]
    ).reshape(-1, _MOST_CODEWORDS**2)
    for i in range(3):
        tables.append(
            codeword_pairs << _THIRD_BITS
            | _bit_field(parts[2], i * _THIRD_BITS, _THIRD_BITS)[:, None]
        )
    # The -1 padding sets the sign bit of any key built from it, so negative keys are filtered out.
    keys = np.hstack(
        [table_id << _TABLE_SHIFT | table for table_id, table in enumerate(tables)]
    )
    return fingerprints.repeat((keys >= 0).sum(axis=1)), keys[keys >= 0]


def _bit_field(values: np.ndarray, shift: int, width: int) -> np.ndarray:
    return (values.view(np.uint64) >> shift).view(np.int64) & ((1 << width) - 1)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word after division by the generator polynomial."""
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


@cache
def _error_patterns() -> np.ndarray:
    """Build a lookup table of all error patterns with at most four set bits, indexed by syndrome."""
    bit_positions = (
        bits
        for weight in range(_RADIUS + 1)
        for bits in combinations(range(_WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in bit_positions])
    table = np.full((1 << _CHECK_BITS, _MOST_CODEWORDS), _NO_CODEWORD)
    for pattern, syndrome in zip(patterns, _syndromes(patterns)):
        table[syndrome, table[syndrome].argmin()] = pattern
    return table
