"""Content-defined chunking of texts, using a rolling gear hash over words.

For each word, the hash is shifted left by eight bits and the word's hash is added, so it depends
only on the last eight words. A chunk boundary follows the word with the minimum hash in every
sliding window of ``max_words`` words. Boundaries therefore depend on the content, and an insertion
only shifts nearby ones. Unlike bitmask-based chunking, this guarantees a boundary inside every
sufficiently long passage.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from buyerlens.llm.characters import Characters, Tokens, hash_spans

_CONTEXT_WORDS = 8
_SHIFT = 64 // _CONTEXT_WORDS
_LOW_32_BITS_MASK = np.uint64((1 << 32) - 1)


@dataclass(frozen=True)
class Chunks:
    """Ordered chunks as parallel arrays: row index, first word position, word count and digest."""

    rows: np.ndarray
    firsts: np.ndarray
    words: np.ndarray
    digests: np.ndarray


@dataclass(frozen=True)
class Chunker:
    """Splits texts into chunks of at most ``max_words`` words, averaging about half that."""

    max_words: int

    @classmethod
    def for_passages(cls, length: int) -> "Chunker":
        """Return the coarsest chunker for which duplicate passages of this length share a chunk."""
        return cls((length - _CONTEXT_WORDS + 1) // 2)

    @property
    def lead(self) -> int:
        """The word offset in a duplicate passage that is guaranteed to be in the shared chunk."""
        return self.max_words + _CONTEXT_WORDS - 1

    def chunks(self, words: Tokens) -> Chunks:
        """Split the output of :func:`tokenize_words` into chunks.

        Consecutive identical chunks are merged, so repetitive text does not yield a chunk per word.
        """
        rolling_hashes = gear_hashes(words)
        ends = np.flatnonzero(self._is_cut(words, rolling_hashes)) + 1
        starts = ends - np.diff(ends, prepend=0)
        # Mix in the gear hash so that very short chunks match only if the preceding words do too.
        digests = hash_spans(words.hashes, starts, ends) ^ rolling_hashes[ends - 1]
        is_new = (digests != np.roll(digests, 1)) | (words.places[starts] == 0)
        starts = starts[is_new]
        lengths = np.diff(starts, append=len(rolling_hashes))
        return Chunks(
            words.rows[starts],
            words.places[starts],
            lengths,
            digests[is_new].view("i8"),
        )

    def _is_cut(self, words: Tokens, hashes: np.ndarray) -> np.ndarray:
        # Pack the index into the low 32 bits so that each window minimum also gives its argmin.
        minima = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < self.max_words:
            step = min(width, self.max_words - width)
            minima = np.minimum(minima, np.roll(minima, step))
            width = width + step
        is_boundary = np.roll(words.places, -1) == 0
        is_boundary[minima[words.places >= width - 1] & _LOW_32_BITS_MASK] = True
        return is_boundary


def tokenize_words(texts: Sequence[str]) -> Tokens:
    """Split texts into words on any run of whitespace."""
    characters = Characters(texts)
    return characters.tokens(characters.mapped(_is_non_whitespace), fold_case=False)


def gear_hashes(words: Tokens) -> np.ndarray:
    """Compute ``hash = (hash << 8) + word`` at each word of a text, using recursive doubling."""
    hashes, width = words.hashes, 1
    while width < _CONTEXT_WORDS:
        hashes = hashes + (words.earlier(hashes, width) << (_SHIFT * width))
        width = 2 * width
    return hashes


def _is_non_whitespace(character: str) -> bool:
    return not character.isspace()
