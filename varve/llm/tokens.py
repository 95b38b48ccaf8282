"""Vectorized tokenization of many texts into arrays of code point offsets and hashes."""

import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np

from varve.llm.hashing import GOLDEN_GAMMA
from varve.llm.runtime import lengths_to_offsets

SPACE, SYMBOL, LETTER, DIGIT = range(4)

# Maximum characters per tokenization batch, regardless of text length. Exceeded only to keep a long token whole.
SLAB_CHARACTERS = 1 << 19


class TextChunk(NamedTuple):
    """A chunk of a text that may end mid-line. ``is_glued`` means the previous chunk did not end in whitespace."""

    row: int
    start: int
    text: str
    ends_line: bool
    is_glued: bool


class TokenizedLines(NamedTuple):
    """The tokens of complete lines, with one row of ``values`` per token and the token count of each line."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    values: np.ndarray
    lengths: np.ndarray


class Tokens:
    """The tokens of a batch of chunks in text order, with each token's ``row`` and ``start`` and ``end`` offsets.

    Tokens are alphanumeric runs. With ``fine``, letters and digits form separate tokens, and every other
    non-whitespace character is its own token.
    """

    def __init__(self, chunks: list[TextChunk], fine: bool):
        rows, starts, texts, ends_line, is_glued = zip(*chunks)
        joined = "".join(
            text + ("\n" if is_line_end else " ")
            for text, is_line_end in zip(texts, ends_line)
        )
        self.characters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        self.ends_line = ends_line[-1]
        kind_table, lowercase_table = _build_character_tables()
        self.kinds, self.lowered = kind_table.take(
            self.characters
        ), lowercase_table.take(self.characters)

        char_classes = (
            np.append(np.uint8(SPACE), self.kinds)
            if fine
            else np.append(False, self.kinds >= LETTER)
        )
        is_boundary = char_classes[1:] != char_classes[:-1]
        if fine:
            is_boundary |= self.kinds == SYMBOL
        self.first = np.flatnonzero(is_boundary & (char_classes[1:] != SPACE))
        self.stop = np.flatnonzero(is_boundary & (char_classes[:-1] != SPACE))

        chunk_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        token_counts = np.diff(self.first.searchsorted(chunk_offsets))
        shift = np.repeat(starts - chunk_offsets[:-1], token_counts)
        self.row, self.start, self.end = (
            np.repeat(rows, token_counts),
            self.first + shift,
            self.stop + shift,
        )
        self._glued = chunk_offsets[:-1][list(is_glued)]
        self._powers = _powers(max(len(joined), SLAB_CHARACTERS))
        self._sums = np.zeros(len(joined) + 1, np.uint64)
        np.cumsum(self.lowered * self._powers[0][: len(joined)], out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.row)

    def line_ends(self) -> np.ndarray:
        """Return the cumulative token count at the end of each line or text."""
        return self.first.searchsorted(np.flatnonzero(self.characters == ord("\n")))

    def follow_space(self) -> np.ndarray:
        """Return whether each token is preceded by whitespace or starts its text."""
        return (self.kinds.take(self.first - 1) == SPACE) & ~np.isin(
            self.first, self._glued
        )

    def hashes(self, head: int | None = None, tail: int | None = None) -> np.ndarray:
        """Return a polynomial hash of each lowercased token, or of its first ``head`` or last ``tail`` characters."""
        start = self.first if tail is None else np.maximum(self.first, self.stop - tail)
        stop = self.stop if head is None else np.minimum(self.stop, self.first + head)
        return (self._sums.take(stop) - self._sums.take(start)) * self._powers[1].take(
            start
        )


def tokenize(texts: Iterable[str], fine: bool = False) -> Iterator[Tokens]:
    """Tokenize texts without truncation, yielding one batch at a time."""
    batch, batch_chars = [], 0
    for row, text in enumerate(texts):
        for chunk in _split_text(row, text):
            if batch and batch_chars + len(chunk.text) >= SLAB_CHARACTERS:
                yield Tokens(batch, fine)
                batch, batch_chars = [], 0
            batch.append(chunk)
            batch_chars += len(chunk.text) + 1
    if batch:
        yield Tokens(batch, fine)


def tokenize_lines(
    texts: Iterable[str], featurize: Callable[[Tokens], np.ndarray], fine: bool = False
) -> Iterator[TokenizedLines]:
    """Tokenize texts and compute per-token values with ``featurize``, reassembling lines that span batches."""
    batches, line_ends, token_count = [], [], 0
    for tokens in tokenize(texts, fine):
        batches.append(
            (
                *np.array([tokens.row, tokens.start, tokens.end], np.int32),
                featurize(tokens),
            )
        )
        line_ends.append(token_count + tokens.line_ends())
        token_count += len(tokens)
        if tokens.ends_line:
            lengths = np.diff(np.concatenate(line_ends), prepend=0)
            lines = TokenizedLines(
                *map(np.concatenate, zip(*batches)), lengths[lengths > 0]
            )
            batches, line_ends, token_count = [], [], 0
            yield lines


def _split_text(row: int, text: str) -> Iterator[TextChunk]:
    """Split a text that exceeds the batch size at line breaks, falling back to token boundaries."""
    start, is_glued = 0, False
    while len(text) > (limit := start + SLAB_CHARACTERS - 1):
        stop = text.rfind("\n", start, limit) + 1 or _find_token_boundary(text, start)
        yield TextChunk(row, start, text[start:stop], text[stop - 1] == "\n", is_glued)
        start = stop
        is_glued = _build_character_tables()[0][ord(text[stop - 1])] != SPACE
    yield TextChunk(row, start, text[start:], True, is_glued)


def _find_token_boundary(text: str, start: int) -> int:
    """Return the offset after the last non-alphanumeric character in the first batch-sized window that has one."""
    for offset in range(start, len(text), SLAB_CHARACTERS - 1):
        code_points = np.frombuffer(
            text[offset : offset + SLAB_CHARACTERS - 1].encode("utf-32-le"), np.uint32
        )
        if len(
            boundaries := np.flatnonzero(
                _build_character_tables()[0].take(code_points) < LETTER
            )
        ):
            return offset + int(boundaries[-1]) + 1
    return len(text)


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for the kind and lowercase form of every code point. Combining marks count as letters."""
    lowercase_table = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = lowercase_table.copy().view("<U1")
    kind_table = np.full(len(characters), SYMBOL, np.uint8)
    kind_table[np.strings.isspace(characters)] = SPACE
    kind_table[np.strings.isalpha(characters)] = LETTER
    kind_table[np.strings.isdecimal(characters)] = DIGIT
    kind_table[
        [
            code_point
            for code_point in range(0x20000)
            if unicodedata.category(chr(code_point))[0] == "M"
        ]
    ] = LETTER
    uppercase_points = np.flatnonzero(np.strings.isupper(characters))
    lowercase_table[uppercase_points] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase_points
    ]
    return kind_table, lowercase_table


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, ...]:
    """Return the powers of the hash base, and of its inverse modulo 2 ** 64, for each position in a batch."""
    bases = int(GOLDEN_GAMMA), pow(int(GOLDEN_GAMMA), -1, 2**64)
    return tuple(np.cumprod(np.full(size, base, np.uint64)) for base in bases)
