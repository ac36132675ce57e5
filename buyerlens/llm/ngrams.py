"""Feature hashing of texts into sparse vectors of word n-gram frequencies."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from buyerlens.llm.batches import lengths_to_offsets
from buyerlens.llm.characters import HASH_MULTIPLIER, Characters, Tokens, mix64

_SPACE, _LETTER, _DIGIT, _SYMBOL = range(4)
_WORD_ORDER, _SHAPE_ORDER = 2, 3
_REPEAT_DISTANCE = 4
# Added to each text's token count so that very short texts do not get extreme scores.
_SMOOTHING_TOKENS = 8


@dataclass(frozen=True)
class NgramRows:
    """Hash buckets of the n-grams ending at each token, and the token count of each text.

    A token is a run of letters, of digits or of other visible characters. Features are
    case-insensitive token unigrams and bigrams, plus n-grams of one to three token shapes. A shape
    encodes a token's character class, capitalisation, length and whether it repeats a recent token,
    so it generalises to words unseen in training. Feature values are counts normalised by text
    length.
    """

    buckets: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], hash_bits: int) -> "NgramRows":
        """Hash the texts' n-grams into ``2**hash_bits`` buckets."""
        characters = Characters(texts)
        char_classes = characters.mapped(_classify_character)
        tokens = characters.tokens(char_classes, fold_case=True)
        shape_hashes = _hash_token_shapes(
            tokens, char_classes, characters.mapped(str.isupper)
        )
        word_ngram_hashes = _iter_ngram_hashes(tokens, tokens.hashes, _WORD_ORDER)
        hashes = [
            *word_ngram_hashes,
            *_iter_ngram_hashes(tokens, shape_hashes, _SHAPE_ORDER),
        ]
        buckets = (np.stack(hashes) >> (64 - hash_bits)).view(np.int64)
        return cls(buckets, np.bincount(tokens.rows, minlength=len(texts)))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with the per-bucket ``weights``."""
        row_indices = np.repeat(np.arange(len(self.lengths)), self.lengths)
        sums = np.bincount(
            row_indices, weights.take(self.buckets).sum(axis=0), len(self.lengths)
        )
        return sums / (self.lengths + _SMOOTHING_TOKENS)

    def sparse(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each row's unique feature indices and their values."""
        for start, end in pairwise(lengths_to_offsets(self.lengths)):
            feature_indices, counts = np.unique(
                self.buckets[:, start:end], return_counts=True
            )
            yield feature_indices, counts / (end - start + _SMOOTHING_TOKENS)


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _LETTER
    return _SPACE if character.isspace() else _DIGIT if character.isdigit() else _SYMBOL


def _hash_token_shapes(
    tokens: Tokens, char_classes: np.ndarray, is_upper: np.ndarray
) -> np.ndarray:
    lags = range(1, _REPEAT_DISTANCE + 1)
    is_repeat = np.any(
        [tokens.hashes == tokens.earlier(tokens.hashes, lag) for lag in lags], axis=0
    )
    case_flags = is_upper[tokens.starts] + 2 * is_upper[tokens.ends - 1]
    length_bucket = np.minimum((tokens.ends - tokens.starts + 1) // 3, 3)
    shape_codes = (
        1
        + is_repeat
        + 2 * case_flags
        + 8 * char_classes[tokens.starts]
        + 32 * length_bucket
    )
    return mix64(shape_codes.astype(np.uint64))


def _iter_ngram_hashes(
    tokens: Tokens, hashes: np.ndarray, max_order: int
) -> Iterator[np.ndarray]:
    ngram_hashes = hashes
    yield ngram_hashes
    for _ in range(max_order - 1):
        ngram_hashes = (
            tokens.earlier(ngram_hashes, 1) * HASH_MULTIPLIER + hashes
        ) * HASH_MULTIPLIER
        yield ngram_hashes
