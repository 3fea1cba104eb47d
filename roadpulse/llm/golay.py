"""Locality-sensitive hash (LSH) keys for 64-bit fingerprints, based on the binary Golay code.

The Golay code is a perfect code: every 23-bit word decodes to exactly one of 4,096 codewords
within Hamming distance 3. A word and its 23 one-bit neighbours decode to at most six codewords.
Two words within Hamming distance 2 have a common neighbour, so they share one of those codewords.

A fingerprint is split into two 23-bit segments, A and B, and two 9-bit segments, C and D. Each
hash table's key combines the exact bits of some segments with the codeword indices of others. For
any three differing bits, there is a table with none in its exact segments and at most two in its
decoded segments:

====================================  ================  ===============
differing bits                        exact             decoded
====================================  ================  ===============
three across A and B                  C and D           A or B
at most two there, C or D unchanged   C or D            A and B
in both C and D, at most one in A/B   A or B            the other one
====================================  ================  ===============

This gives at most 46 keys of at least 30 bits each, so unrelated fingerprints collide in about one
in ten million pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

_WORD_BITS, _CHECK_BITS = 23, 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_NUM_NEARBY_CODEWORDS = 6

# Bit offsets and masks of the fingerprint segments.
_AT_A, _AT_B = 0, _WORD_BITS
_WORD_MASK = (1 << _WORD_BITS) - 1
_A = _WORD_MASK << _AT_A
_B = _WORD_MASK << _AT_B
_C = 0x1FF << 46
_D = 0x1FF << 55
_TABLES = (
    (_C | _D, (_AT_A,)),
    (_C | _D, (_AT_B,)),
    (_C, (_AT_A, _AT_B)),
    (_D, (_AT_A, _AT_B)),
    (_A, (_AT_B,)),
    (_B, (_AT_A,)),
)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _corrections() -> np.ndarray:
    """Build per-syndrome XOR masks that map a word's top 12 bits to its nearby codeword indices."""
    bits = [1 << bit for bit in range(_WORD_BITS)]
    errors = np.array(
        [sum(subset) for n in range(4) for subset in combinations(bits, n)], np.uint64
    )
    errors = errors[np.argsort(_syndromes(errors))]
    flips = np.array([0, *bits], np.uint64)
    xor_masks = flips ^ errors[_syndromes(errors[:, None] ^ flips)]
    distinct = (list(dict.fromkeys(row)) for row in (xor_masks >> _CHECK_BITS).tolist())
    return np.array(
        [(row * _NUM_NEARBY_CODEWORDS)[:_NUM_NEARBY_CODEWORDS] for row in distinct],
        np.uint64,
    )


_CORRECTIONS = _corrections()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per word, nearest first. If there is only one, it is repeated."""
    return (words >> _CHECK_BITS)[:, None] ^ _CORRECTIONS[_syndromes(words)]


def lsh_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and keys. Fingerprints within ``MAX_DISTANCE`` bits always share a key."""
    nearby = {
        shift: nearby_codewords(fingerprints >> shift & _WORD_MASK) << shift
        for shift in (_AT_A, _AT_B)
    }
    columns = []
    for table_id, (exact_mask, shifts) in enumerate(_TABLES):
        # A codeword index is shorter than the segment it replaces, leaving bits for the table id.
        base_key = (
            fingerprints & exact_mask
            | table_id + 1 << shifts[0] + _WORD_BITS - _CHECK_BITS
        )
        for shift in shifts:
            base_key |= nearby[shift][:, 0]
        columns += [
            (base_key ^ nearby[shift][:, 0])[:, None] | nearby[shift]
            for shift in shifts
        ]
    keys = np.sort(np.hstack(columns), axis=1)
    is_distinct = np.ones(keys.shape, bool)
    is_distinct[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return np.nonzero(is_distinct)[0], keys[is_distinct]
