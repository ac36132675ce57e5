"""Text templating that replaces numbers, units and names with typed placeholders.

Each text has three views with progressively more placeholders. The verbatim view matches copies
regardless of case or how many numbers they contain. The other two match copies with altered
quantities, or with altered quantities and names.
"""

import unicodedata
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from buyerlens.llm.characters import HASH_MULTIPLIER, Characters, Tokens

LITERAL, NUMBER, UNIT, NAME = range(4)
# Each view is identified by the highest token type that it replaces.
VIEWS = (LITERAL, UNIT, NAME)

# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
"""
# Units of length, mass, volume, time, money and others.
_UNIT_WORDS = """
    mm cm km millimeter millimeters millimetre millimetres centimeter centimeters centimetre
    centimetres meter meters metre metres kilometer kilometers kilometre kilometres inch inches
    foot feet ft yard yards mile miles acre acres hectare hectares
    mg kg gram grams kilogram kilograms kilo kilos ounce ounces oz pound pounds lb lbs ton tons
    tonne tonnes
    ml milliliter milliliters liter liters litre litres pint pints quart quarts gallon gallons
    seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen rupee rupees usd eur gbp
    percent degree degrees celsius fahrenheit kelvin mph kph watt watts volt volts joule joules
    calorie calories
"""
# Abbreviations and words that are units only after a number.
_UNITS_AFTER_NUMBERS = (
    "m mi yd g t l cup cups s sec second min h hr hrs c f k w v j n kw kwh"
)
# Common English sentence openers, which are not treated as names when capitalised.
_SENTENCE_OPENERS = """
    a after all an and are as at because before but by calculate can compute did do does during each
    every find for from given how however if in is it last later next now of on or since so solve
    some suppose that the then there these they this those to today was we were what when where
    which while who why will with yesterday you
"""

_OTHER, _LETTER, _DIGIT = range(3)


def _classify_character(character: str) -> int:
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(
        unicodedata.category(character)[0], _OTHER
    )


def _build_lexicon(*word_lists: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted word hashes and the 1-based index of each word's source list."""
    characters = Characters(word_lists)
    words = characters.tokens(characters.mapped(_classify_character), fold_case=True)
    order = np.argsort(words.hashes)
    return words.hashes[order], (words.rows[order] + 1).astype(np.uint8)


_NUMBER_WORD = 1
_UNIT_WORD = 2
_UNIT_AFTER_NUMBER = 3
_KNOWN, _LISTS = _build_lexicon(
    _NUMBER_WORDS, _UNIT_WORDS, _UNITS_AFTER_NUMBERS, _SENTENCE_OPENERS
)


@dataclass(frozen=True)
class Template:
    """One view of a batch of texts, holding each token's row index, type and content hash.

    Case and punctuation are ignored. Adjacent tokens of the same type, as in "1,200.50",
    "twenty-five" or "New York", are merged into a single placeholder.
    """

    view: int
    rows: np.ndarray
    types: np.ndarray
    values: np.ndarray

    def windows(self, widths: Collection[int]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each width with its sliding-window hashes. Windows may cross text boundaries."""
        symbols = self._symbols
        hashes = np.full(len(symbols) + 1, self.view + 1, np.uint64) * HASH_MULTIPLIER
        for width in range(1, max(widths, default=0) + 1):
            hashes = (hashes[:-1] + symbols[width - 1 :]) * HASH_MULTIPLIER
            if width in widths:
                yield width, hashes

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the same hashes as :meth:`windows` for the given ranges, in O(1) per window."""
        powers, prefix_sums = self._prefixes
        seeds = powers[ends - starts] * HASH_MULTIPLIER * np.uint64(self.view + 1)
        return seeds + (prefix_sums[ends] - prefix_sums[starts]) * powers[ends]

    @cached_property
    def _symbols(self) -> np.ndarray:
        return np.where(self.types == LITERAL, self.values, self.types)

    @cached_property
    def _prefixes(self) -> tuple[np.ndarray, np.ndarray]:
        """The multiplier's powers, and prefix sums of the symbols times the inverse powers."""
        powers, inverses = (
            np.cumulative_prod(
                np.full(len(self.rows), factor, np.uint64), include_initial=True
            )
            for factor in (HASH_MULTIPLIER, pow(int(HASH_MULTIPLIER), -1, 1 << 64))
        )
        return powers, np.cumulative_sum(
            self._symbols * inverses[:-1], include_initial=True
        )


def build_templates(texts: Sequence[str]) -> Iterator[Template]:
    """Yield a template for each of the three views of the texts."""
    characters = Characters(texts)
    char_classes = characters.mapped(_classify_character)
    tokens = characters.tokens(char_classes, fold_case=True)
    is_capitalised = characters.mapped(str.isupper, bool)[tokens.starts]
    types = _types(tokens, char_classes[tokens.starts], is_capitalised)
    is_adjacent = tokens.starts - np.roll(tokens.ends, 1) <= 1
    is_continuation = is_adjacent & (types == tokens.earlier(types, 1))
    weighted_hashes = (
        tokens.hashes
        + tokens.earlier(tokens.hashes, 1) * is_continuation * HASH_MULTIPLIER
    )
    prefix_sums = np.cumulative_sum(weighted_hashes, include_initial=True)
    for view in VIEWS:
        view_types = types * (types <= view)
        slot_starts = np.flatnonzero((view_types == LITERAL) | ~is_continuation)
        slot_hashes = np.diff(prefix_sums[slot_starts], append=prefix_sums[-1:])
        values = np.where(
            view_types[slot_starts] == LITERAL, tokens.hashes[slot_starts], slot_hashes
        )
        yield Template(view, tokens.rows[slot_starts], view_types[slot_starts], values)


def _types(
    tokens: Tokens, char_classes: np.ndarray, is_capitalised: np.ndarray
) -> np.ndarray:
    lexicon_indices = np.searchsorted(_KNOWN[:-1], tokens.hashes)
    list_ids = _LISTS[lexicon_indices] * (_KNOWN[lexicon_indices] == tokens.hashes)
    is_number = (char_classes == _DIGIT) | (list_ids == _NUMBER_WORD)
    is_unit = (list_ids == _UNIT_WORD) | (
        list_ids == _UNIT_AFTER_NUMBER
    ) & tokens.earlier(is_number, 1)
    types = np.full(len(list_ids), LITERAL, np.uint8)
    types[is_capitalised & (list_ids == 0)] = NAME
    types[is_unit] = UNIT
    types[is_number] = NUMBER
    return types
