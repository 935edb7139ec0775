"""Vectorised word splitting by Unicode character class, with case-insensitive hashing."""

import sys
from functools import cache, cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex

from tillbook.llm.arrays import lengths_to_offsets, mix64

LETTERS = r"[\p{L}\p{M}]"
LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]"

_HASH_BASE = 0xD1342543DE82EF95


@cache
def character_class(pattern: str) -> np.ndarray:
    """Build a boolean lookup table of the code points in a character class such as ``\\p{Lu}``."""
    table = np.zeros(sys.maxunicode + 1, bool)
    for start, end in character_ranges(pattern):
        table[start:end] = True
    return table


def character_ranges(pattern: str) -> list[tuple[int, int]]:
    """Return the half-open code point ranges that make up a character class."""
    return [match.span() for match in regex.finditer(f"{pattern}+", _all_characters())]


@cache
def _all_characters() -> str:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    return code_points.tobytes().decode("utf-32-le", "surrogatepass")


@cache
def _lowercase_table() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for code_point in np.flatnonzero(character_class(r"\p{Cased}")):
        folded = chr(code_point).casefold()
        table[code_point] = ord(
            folded if len(folded) == 1 else chr(code_point).lower()[0]
        )
    return table


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class Words:
    """Words (maximal runs of ``char_class``) in a batch of texts. Nulls are treated as empty.

    ``points`` holds the code points of all texts, with a newline before and after each, and
    ``text_starts`` holds each text's offset into it. Word ``w`` spans ``starts[w]:ends[w]``,
    and text ``t`` contains the words ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, char_class: str = LETTERS_AND_DIGITS):
        strings = texts.fill_null("").to_pylist()
        joined = "\n".join(["", *strings, ""]).encode("utf-32-le")
        self.points = np.frombuffer(joined, "<u4").astype(np.intp)
        self.text_starts = (
            lengths_to_offsets(np.array([len(text) + 1 for text in strings], int)) + 1
        )
        self.in_word = character_class(char_class).take(self.points)
        boundaries = np.flatnonzero(self.in_word[1:] != self.in_word[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def folded(self) -> np.ndarray:
        """Case-folded copy of ``points``."""
        return _lowercase_table().take(self.points)

    def hashes(
        self, starts: np.ndarray | None = None, ends: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a case-insensitive 64-bit hash of each word, or each given span of ``points``."""
        starts = self.starts if starts is None else starts
        ends = self.ends if ends is None else ends
        shifted = self._polynomial.take(ends - 1) - self._polynomial.take(starts - 1)
        return mix64(shifted * self._powers_of(pow(_HASH_BASE, -1, 2**64)).take(starts))

    @cached_property
    def _polynomial(self) -> np.ndarray:
        terms = self.folded * self._powers_of(_HASH_BASE)
        return np.cumsum(terms, out=terms)

    def _powers_of(self, base: int) -> np.ndarray:
        return _powers(base, max(2**19, len(self.points)))[: len(self.points)]
