"""Cached tokenization whose cost scales with the number of distinct words in the corpus.

Texts are split into pieces before each run of whitespace, and before a period or comma that follows a letter.
Supported tokenizers never form a token across these boundaries, so each distinct piece is encoded once per
worker and texts are reassembled with vectorized operations.
"""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Per-worker cache size, and the maximum number of uncached pieces per encoder call.
CACHE_BYTES = 40 << 20
MAX_NEW_PIECES = 4_096

# Sample text covering every kind of piece boundary, used to check tokenizer compatibility.
PROBE_TEXT = "It's one,two.\n\nThree: 4  five\t six!\r\n 7 ."

PieceEncoder = Callable[[list[str]], list[list[int]]]


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read the JSON of a byte-level BPE tokenizer from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    The file is read only on the driver. Raises ``ValueError`` if the tokenizer's words could cross piece boundaries.
    """
    definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )
    config = json.loads(definition)
    if config["model"]["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError(f"{name} is not a byte-level BPE tokenizer")

    def split_text(text: str) -> list[str]:
        return split_into_pieces(pa.array([text]))[0].to_pylist()

    pre_tokenize = build_pre_tokenizer(config)
    crosses_boundary = [
        token["lstrip"] or token["rstrip"] or split_text(token["content"])[1:]
        for token in config["added_tokens"]
    ]
    if any(crosses_boundary) or pre_tokenize(PROBE_TEXT) != [
        word for piece in split_text(PROBE_TEXT) for word in pre_tokenize(piece)
    ]:
        raise ValueError(f"the texts of {name} cannot be encoded piece by piece")
    return definition


def build_pre_tokenizer(config: dict) -> Callable[[str], list[str]]:
    """Build a function that applies a tokenizer's normalizer and pre-tokenizer to split text into byte-level words."""
    empty_model = {
        "added_tokens": [],
        "model": {"type": "BPE", "vocab": {}, "merges": []},
    }
    tokenizer = Tokenizer.from_str(json.dumps(config | empty_model))
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda text: [word for word, _ in split(normalize(text))]


def split_into_pieces(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return all pieces of the texts (zero-copy) and the index of each text's first piece, followed by the end index."""
    _, offset_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    )
    data = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]

    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.append(is_space, True)
    is_boundary[1:] &= data > 0x20
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary[1:-1] |= is_letter[:-1] & is_punct[1:]
    is_boundary[text_offsets - text_offsets[0]] = True

    boundaries = (np.flatnonzero(is_boundary) + text_offsets[0]).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    ), boundaries.searchsorted(text_offsets)


class PieceCache:
    """Encodes texts with ``encode_pieces``, caching up to ``capacity`` bytes of pieces and their token ids."""

    def __init__(self, encode_pieces: PieceEncoder, capacity: int = CACHE_BYTES):
        self.encode_pieces = encode_pieces
        self.capacity = capacity
        self.pages: list[pa.RecordBatch] = []

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        pieces, piece_offsets = split_into_pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(piece_offsets), ids.values)

    def _look_up(self, distinct_pieces: pa.StringArray) -> pa.ListArray:
        cached_pieces = pa.chunked_array(
            [page["piece"] for page in self.pages], pa.string()
        )
        positions = pc.index_in(cached_pieces, distinct_pieces).combine_chunks()
        cached_ids = pa.chunked_array(
            [page["ids"] for page in self.pages], TOKEN_IDS_TYPE
        ).filter(positions.is_valid())
        hits = positions.drop_null().to_numpy()

        misses = np.delete(np.arange(len(distinct_pieces)), hits)
        miss_batches = [
            distinct_pieces.take(misses[start : start + MAX_NEW_PIECES])
            for start in range(0, len(misses), MAX_NEW_PIECES)
        ]
        encoded = [
            pa.array(self.encode_pieces(pieces.to_pylist()), TOKEN_IDS_TYPE)
            for pieces in miss_batches
        ]
        if miss_batches:
            self._remember(
                pa.record_batch(
                    [pa.concat_arrays(miss_batches), pa.concat_arrays(encoded)],
                    ["piece", "ids"],
                )
            )

        ids = pa.chunked_array(
            [*cached_ids.chunks, *encoded], TOKEN_IDS_TYPE
        ).combine_chunks()
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _remember(self, page: pa.RecordBatch) -> None:
        """Add a page to the cache. When full, evict the newest pages, since frequent pieces tend to appear early."""
        self.pages.append(page)
        while sum(page.nbytes for page in self.pages) > self.capacity:
            del self.pages[len(self.pages) * 3 // 4 :]


@lru_cache(maxsize=1)
def worker_cache(build: Callable[[str], PieceEncoder], definition: str) -> PieceCache:
    """Return this worker process's piece cache for a tokenizer, reused across tasks."""
    return PieceCache(build(definition))
