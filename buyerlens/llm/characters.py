"""Vectorized tokenization and token hashing for batches of texts, using NumPy."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from buyerlens.llm.batches import lengths_to_offsets, parent_indices_and_positions

# Bytes of text per slice, small enough for the arrays to fit in a CPU core's cache.
SLICE_BYTES = 1 << 17

# An odd constant with well-distributed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mix with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Tokens:
    """Ordered tokens as parallel arrays: character span, hash, row index and position in row."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray
    places: np.ndarray

    def earlier(self, values: np.ndarray, lag: int) -> np.ndarray:
        """Lag ``values`` by ``lag`` tokens within each text, filling with 0."""
        return np.roll(values, lag) * (self.places >= lag)


class Characters:
    """The code points of several texts in one array, with a newline before and after each text."""

    def __init__(self, texts: Sequence[str]) -> None:
        joined = "\n".join(["", *texts, ""])
        self._codes = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.int64)
        self._offsets = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        self._alphabet = np.flatnonzero(np.bincount(self._codes))

    def mapped(self, func: Callable[[str], int], dtype: type = np.uint8) -> np.ndarray:
        """Map each character to a number, calling ``func`` once per distinct character."""
        lookup = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup[self._alphabet] = [func(chr(code)) for code in self._alphabet.tolist()]
        return lookup.take(self._codes)

    def tokens(self, char_classes: np.ndarray, fold_case: bool) -> Tokens:
        """Tokenize by runs of one character class. Whitespace must be class 0, which is skipped."""
        boundaries = np.flatnonzero(char_classes[1:] != char_classes[:-1]) + 1
        token_indices = np.flatnonzero(char_classes[boundaries[:-1]])
        starts = boundaries[token_indices]
        ends = boundaries[token_indices + 1]
        values = (
            self.mapped(_casefold_code_point, np.uint64)
            if fold_case
            else self._codes.view(np.uint64)
        )
        positions = parent_indices_and_positions(np.searchsorted(starts, self._offsets))
        return Tokens(starts, ends, hash_spans(values, starts, ends), *positions)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent hash of each span of 64-bit values.

    This is a polynomial hash: a difference of prefix sums, rescaled to start at exponent 0.
    """
    powers = np.full(len(values) + 1, HASH_MULTIPLIER).cumprod()
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=prefix_sums[1:])
    inverse = np.uint64(pow(int(powers[-1]), -1, 1 << 64))
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(values) - starts]
        * inverse
    )


def _casefold_code_point(character: str) -> int:
    return ord(character.casefold()[0])
