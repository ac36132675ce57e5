"""Fuzzy blocking keys for 64-bit fingerprints: any two within Hamming distance 3 share a key.

The binary Golay code has 4,096 codewords of 23 bits, and every 23-bit word is within distance 3 of
exactly one of them. Two words one bit apart either share that nearest codeword, or each is at
distance 4 from the other's. Indexing every word by its nearest codeword and by any smaller
codewords at distance 4 therefore makes the pair collide on the smaller of their nearest codewords.
This takes 3.2 indices per word on average.

A fingerprint is split into three segments. Three differing bits either fall one per segment, or
leave one segment identical and another within one bit. Each case has its own key family. This gives
about 50 keys of 33 to 36 bits, and roughly one in 30 million unrelated pairs collides.
"""

from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 3

_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
# The code's generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
# (bit offset, width) per segment. Zero padding goes in the check bits to keep indices uniform.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial, which is zero only for codewords."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ ((words >> (shift + _CHECK_BITS)) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    """Map each syndrome to its six error patterns of up to four bits, lowest Hamming weight first.

    If a syndrome has only one such pattern, it is repeated six times.
    """
    error_positions = (
        bits for weight in range(5) for bits in combinations(range(_WORD_BITS), weight)
    )
    errors = [sum(1 << bit for bit in bits) for bits in error_positions]
    errors_by_syndrome = [[] for _ in range(1 << _CHECK_BITS)]
    for error, syndrome in zip(
        errors, _compute_syndromes(np.array(errors)), strict=True
    ):
        errors_by_syndrome[syndrome].append(error)
    return np.array(
        [patterns * (6 // len(patterns)) for patterns in errors_by_syndrome], np.int32
    )


_SYNDROME_TABLE = _build_syndrome_table()


def find_nearby_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return six indices of codewords within distance 4 of each 23-bit word, nearest first."""
    return (words[:, None] ^ _SYNDROME_TABLE[_compute_syndromes(words)]) >> _CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of all blocking keys and the signed fingerprints they came from."""
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    paddings = [_WORD_BITS - width for _, width in _SEGMENTS]
    codeword_indices = [
        find_nearby_codeword_indices(s << padding)
        for s, padding in zip(segments, paddings, strict=True)
    ]
    is_indexed = [
        (indices < indices[:, :1]) | (np.arange(6) == 0) for indices in codeword_indices
    ]

    families = [
        (segments[exact_segment], [fuzzy_segment])
        for exact_segment, fuzzy_segment in permutations(range(3), 2)
    ]
    families.append((np.zeros_like(fingerprints), range(3)))
    all_keys, all_rows = [], []
    for family_id, (keys, fuzzy_segments) in enumerate(families):
        rows = np.arange(len(fingerprints))
        for fuzzy_segment in fuzzy_segments:
            parent_indices, candidate_indices = np.nonzero(
                is_indexed[fuzzy_segment][rows]
            )
            rows = rows[parent_indices]
            keys = (keys[parent_indices] << _INDEX_BITS) | codeword_indices[
                fuzzy_segment
            ][rows, candidate_indices]
        all_keys.append(keys * len(families) + family_id)
        all_rows.append(rows)
    return np.concatenate(all_keys), fingerprints[np.concatenate(all_rows)]
