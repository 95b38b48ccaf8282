"""Vectorized word tokenization into a single Arrow array, with helpers to hash words and join word ranges."""

import re
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from varve.llm.hashing import mix64
from varve.llm.runtime import lengths_to_offsets, ranges

SPACE = ord(" ")


def build_byte_mask(pattern: bytes) -> np.ndarray:
    """Return a mask of the 256 byte values matching a pattern. Bytes below 128 never occur in multi-byte UTF-8."""
    return np.array([bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256)])


def get_string_buffers(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and its offsets: the start of each string, followed by the end of the last."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


class Words:
    """Words in text order, each with one trailing space. The words of text ``i`` start at index ``bounds[i]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, bounds: np.ndarray):
        self.data = data
        self.offsets = offsets
        self.bounds = bounds
        self.spelled = _build_string_array(data, offsets)

    @classmethod
    def of_joined(cls, joined: pa.StringArray) -> Self:
        """Split strings produced by ``join`` back into words."""
        data, text_offsets = get_string_buffers(joined)
        offsets = np.append(0, np.flatnonzero(data == SPACE) + 1)
        return cls(data, offsets, offsets.searchsorted(text_offsets))

    def __len__(self) -> int:
        return len(self.spelled)

    def rows(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.int32), np.diff(self.bounds)
        )

    def hashes(self) -> np.ndarray:
        """Hash each word by its length and its first and last eight bytes. Collisions are possible."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        starts = self.offsets[:-1]
        lengths = np.diff(self.offsets)
        keys = windows[starts] << (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        keys[long_words] += mix64(
            windows[starts[long_words] + lengths[long_words] - 8]
            + lengths[long_words].astype(np.uint64)
        )
        return mix64(keys)

    def join(self, starts: np.ndarray, counts: np.ndarray) -> pa.StringArray:
        """Concatenate each range of words into a string with a trailing space."""
        data, offsets = get_string_buffers(self.spelled.take(ranges(starts, counts)))
        return _build_string_array(data, offsets[lengths_to_offsets(counts)])


class WordScanner:
    """Tokenizes texts into words: runs of bytes in the ``is_letter`` mask, with A-Z lowercased.

    ``data`` holds the bytes of all texts. Text ``i`` starts at ``borders[i]`` and is followed by a line feed.
    ``starts`` and ``ends`` are the words' byte offsets in ``data``. The mask must exclude spaces and line feeds.
    """

    def __init__(self, texts: pa.StringArray, is_letter: np.ndarray):
        self.data, self.borders = get_string_buffers(
            pc.binary_join_element_wise(pc.ascii_lower(texts), "", "\n")
        )
        in_word = np.frombuffer(
            self.data.tobytes().translate(is_letter.tobytes()), bool
        )
        prev_in_word = np.append(False, in_word[:-1])
        self.starts = np.flatnonzero(in_word & ~prev_in_word)
        self.ends = np.flatnonzero(prev_in_word & ~in_word)
        word_bytes = self.data[in_word | prev_in_word]
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        word_bytes[offsets[1:] - 1] = SPACE
        self.words = Words(word_bytes, offsets, self.starts.searchsorted(self.borders))

    def code_points(self, row: int, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets from the start of text ``row``."""
        text = self.data[self.borders[row] : self.borders[row + 1]]
        byte_offsets = byte_offsets - self.borders[row]
        return byte_offsets - np.flatnonzero(text >> 6 == 0b10).searchsorted(
            byte_offsets
        )
