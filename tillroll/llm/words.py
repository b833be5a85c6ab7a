"""Vectorised character mapping and word tokenisation for batches of texts, using NumPy."""

import re
import sys
import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from tillroll.llm.batches import SLICE_BYTES, lengths_to_offsets
from tillroll.llm.hashing import HASH_BASE, SubstringHasher, mix64

UNCACHED_SENTINEL = 2**32 - 1
SINGLE_CHAR_WORD_FLAG = 2**30
WORD_SEPARATOR = re.compile(r"[\s.,。、，]")


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def iter_text_chunks(text: str) -> Iterator[tuple[int, str]]:
    """Yield one or more (offset, chunk) pairs, split at word boundaries to fit the CPU cache."""
    offset = 0
    while separator := WORD_SEPARATOR.search(text, offset + SLICE_BYTES // 4):
        yield offset, text[offset : separator.end()]
        offset = separator.end()
    yield offset, text[offset:]


class CharacterMap:
    """Applies a per-character function to code points, caching the results in a lookup table."""

    def __init__(self, function: Callable[[str], int]) -> None:
        self._function = function
        self._table = np.full(sys.maxunicode + 1, UNCACHED_SENTINEL, np.uint32)

    def __call__(self, points: np.ndarray) -> np.ndarray:
        values = self._table.take(points)
        if values.max(initial=0) < UNCACHED_SENTINEL:
            return values
        for point in np.unique(points[values == UNCACHED_SENTINEL]).tolist():
            self._table[point] = self._function(chr(point))
        return self._table.take(points)


def word_symbol(character: str) -> int:
    """Return the lowercase code point, flagged for single-character words, or 0 for separators."""
    category = unicodedata.category(character)
    if category[0] not in "LMN":
        return 0
    is_single_char_word = (
        category == "Lo" and unicodedata.east_asian_width(character) == "W"
    )
    return ord(character.lower()[0]) + SINGLE_CHAR_WORD_FLAG * is_single_char_word


class WordBatch(NamedTuple):
    """Word hashes for a batch of texts. Text i maps to `hashes[offsets[i] : offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of(self, text_index: int) -> np.ndarray:
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]

    def ngrams(self, size: int) -> np.ndarray:
        """Hash the n-gram of `size` words starting at each word, truncated at its text's end."""
        text_ends = np.repeat(self.offsets[1:], self.counts)
        remaining = text_ends - np.arange(len(text_ends))
        ngram_hashes = self.hashes.copy()
        for shift in range(1, size):
            ngram_hashes *= np.uint64(HASH_BASE)
            ngram_hashes[:-shift] += self.hashes[shift:] * (remaining[:-shift] > shift)
        return mix64(ngram_hashes)


class WordSplitter:
    """Tokenises text into case-insensitive alphanumeric runs and single East Asian characters."""

    def __init__(self) -> None:
        self._symbols = CharacterMap(word_symbol)
        self._hasher = SubstringHasher()

    def __call__(self, texts: list[str]) -> WordBatch:
        hashes, starts, _ = self.locate("\n".join(texts))
        return WordBatch(
            hashes,
            np.searchsorted(
                starts, lengths_to_offsets([len(text) + 1 for text in texts])
            ),
        )

    def locate(self, text: str) -> tuple[np.ndarray, ...]:
        """Return the hash, start offset and exclusive end offset of every word."""
        parts = []
        for offset, chunk in iter_text_chunks(text):
            hashes, starts, stops = self._split(chunk)
            parts.append((hashes, starts + offset, stops + offset))
        return tuple(np.concatenate(column) for column in zip(*parts, strict=True))

    def _split(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        symbols = self._symbols(code_points(f" {text} "))
        in_word = symbols != 0
        is_joinable = in_word & (symbols < SINGLE_CHAR_WORD_FLAG)
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        starts = np.flatnonzero(is_boundary & in_word[1:])
        stops = np.flatnonzero(is_boundary & in_word[:-1])
        return mix64(self._hasher(symbols[1:], starts, stops)), starts, stops
