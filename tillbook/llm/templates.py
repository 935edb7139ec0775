"""Text canonicalisation and hashing of sliding token windows.

The literal form ignores case and punctuation. The template form also replaces each number, name
and unit with a typed placeholder, called a slot, and records its original value.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    extend_hashes,
    find,
    concat_ranges,
    mix64,
)
from tillbook.llm.words import Words, character_class

# Numbers that are written as words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen
fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
ninety hundred thousand million billion dozen"""

# Words that count as a unit when they follow a number.
UNITS = """mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres
kilometer kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles mph kph
mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonne tonnes
ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
second seconds minute minutes hour hours day days week weeks month months year years
cent cents dollar dollars euro euros yen rupee rupees usd eur gbp percent degree degrees"""

# Common sentence starters, which are not treated as names even when capitalised.
SENTENCE_STARTERS = """after all also an and as at before but by calculate compute during each every find for
from given he her his how if in it its let now of on she so solve suppose that the their then there
these they this to we what when where which while who why with you"""

WORD, NUMBER, UNIT, NAME = range(4)
_SENTENCE_STARTER = 4


@dataclass(frozen=True)
class Tokens:
    """Flattened tokens for a batch of texts; text ``t`` spans ``bounds[t]:bounds[t + 1]``."""

    bounds: np.ndarray
    values: np.ndarray
    types: np.ndarray

    def windows(self, lengths: Collection[int]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each length with its sliding window hashes. Windows may cross text boundaries."""
        return window_hashes(self.codes(), lengths)

    def windows_at(
        self, starts: np.ndarray, lengths: Collection[int]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(length, starts, hashes)`` for the windows at ``starts`` that fit their text."""
        codes = self.codes()
        ends = self.bounds[self.owners(starts) + 1]
        hashes = codes[starts]
        for length in range(2, max(lengths, default=0) + 1):
            in_bounds = starts + length <= ends
            if not in_bounds.any():
                return
            starts, ends = starts[in_bounds], ends[in_bounds]
            hashes = extend_hashes(hashes[in_bounds], codes[starts + length - 1])
            if length in lengths:
                yield length, starts, mix64(hashes)

    def codes(self) -> np.ndarray:
        """Return one code per token: the value for a word, or the type for a slot."""
        return np.where(self.types == WORD, self.values, self.types)

    def word_counts(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Count the words, excluding slots, in each window beginning at ``starts``."""
        prefix_sums = lengths_to_offsets(self.types == WORD)
        return prefix_sums[starts + lengths] - prefix_sums[starts]

    def shapes(self) -> np.ndarray:
        """Fingerprint each text by its words, slot types and pattern of repeated slot values."""
        positions = concat_ranges(
            np.zeros_like(self.bounds[1:]), np.diff(self.bounds)
        ).astype(np.uint64)
        hashes = mix64(
            extend_hashes(extend_hashes(self.codes(), self.repeats()), positions)
        )
        return np.diff(np.cumsum(np.append(np.uint64(0), hashes))[self.bounds]).view(
            np.int64
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each token position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def slots(self, starts: np.ndarray, length: int) -> pa.ListArray:
        """Return the slot values in each window beginning at ``starts``."""
        indices = concat_ranges(starts, np.full(len(starts), length)).reshape(
            -1, length
        )
        is_slot = self.types[indices] != WORD
        return to_list_array(
            lengths_to_offsets(is_slot.sum(1)),
            self.values[indices[is_slot]].view(np.int64),
        )

    def repeats(self) -> np.ndarray:
        """Return each slot's token distance to the previous equal-valued slot in its text, or 0."""
        slots = np.flatnonzero(self.types != WORD)
        slots = slots[np.argsort(self.values[slots], kind="stable")]
        is_repeat = (np.diff(self.values[slots]) == 0) & (
            np.diff(self.owners(slots)) == 0
        )
        distances = np.zeros(len(self.values), np.uint64)
        distances[slots[1:][is_repeat]] = np.diff(slots)[is_repeat]
        return distances


def window_hashes(
    codes: np.ndarray, lengths: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(length, hashes)`` for sliding windows over ``codes``, in ascending length order."""
    hashes = codes
    for length in range(2, max(lengths, default=0) + 1):
        hashes = extend_hashes(hashes[:-1], codes[length - 1 :])
        if length in lengths:
            yield length, mix64(hashes)


def canonical_forms(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Return the literal and template forms of each text, treating nulls as empty.

    A name is a capitalised word that is not a known sentence starter. Adjacent tokens such as
    ``Mary Jane`` or ``1,250.50`` are merged into one slot.
    """
    words = Words(
        pa.array(
            [text and text.replace("ß", "ss") for text in texts.to_pylist()], "str"
        )
    )
    values = words.hashes()
    lexicon, roles = _build_lexicon()
    role = roles[find(lexicon, values)]
    first_char = words.points[words.starts]
    is_number = character_class(r"\p{N}")[first_char] | (role == NUMBER)
    is_name = character_class(r"\p{Lu}")[first_char] & (role != _SENTENCE_STARTER)
    is_name &= character_class(r"\p{Ll}")[words.points[words.starts + 1]]

    is_adjacent = words.starts - np.roll(words.ends, 1) == 1
    sep = words.points[words.starts - 1]
    has_word_sep = is_adjacent & ((sep == ord(" ")) | (sep == ord("-")))
    has_number_sep = is_adjacent & (
        (sep == ord(".")) | (sep == ord(",")) | (sep == ord("/"))
    )
    is_unit = (role == UNIT) & np.roll(is_number, 1) & has_word_sep
    types = np.select([is_number, is_unit, is_name], [NUMBER, UNIT, NAME], WORD).astype(
        np.uint8
    )
    extends_slot = (
        (types != WORD)
        & (types == np.roll(types, 1))
        & (has_word_sep | has_number_sep & is_number)
    )

    starts = np.flatnonzero(~extends_slot)
    prefix_sums = np.cumsum(np.append(np.uint64(0), values))[
        np.append(starts, len(values))
    ]
    template = Tokens(
        np.searchsorted(starts, words.bounds), np.diff(prefix_sums), types[starts]
    )
    return Tokens(words.bounds, values, np.zeros_like(types)), template


@cache
def _build_lexicon() -> tuple[np.ndarray, np.ndarray]:
    """Return sorted word hashes and their roles, with a trailing default role for unknown words."""
    words = Words(pa.array([NUMBER_WORDS, UNITS, SENTENCE_STARTERS]))
    order = np.argsort(words.hashes())
    roles = np.repeat([NUMBER, UNIT, _SENTENCE_STARTER], np.diff(words.bounds))
    return words.hashes()[order], np.append(roles[order], WORD)
