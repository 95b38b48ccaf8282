"""Represent documents as sets of hashed word shingles."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession

from varve.llm.hashing import hash_ngrams
from varve.llm.runtime import map_texts, lengths_to_offsets


def shingle_set(
    spark: SparkSession, text: str, words: int, sample_fraction: float = 1.0
) -> Column:
    """Return a text's distinct shingles as a struct of ``size`` (their count), a 128-bit ``digest`` and ``shingles``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``words`` words produces one
    shingle, and a text with no words produces none. Shingles are 64-bit hashes. Only those in the lowest
    ``sample_fraction`` of the hash range are returned, but ``size`` and ``digest`` always cover the full set.
    """
    shingle_batch = partial(
        _build_shingle_structs,
        words=words,
        ceiling=np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1)),
    )
    return map_texts(
        spark, text, shingle_batch, "size bigint, digest binary, shingles array<bigint>"
    )


def _build_shingle_structs(
    texts: pa.StringArray, words: int, ceiling: np.uint64
) -> pa.StructArray:
    shingle_sets = list(_iter_sorted_shingle_sets(texts, words))
    samples = [
        shingles[: shingles.searchsorted(ceiling, "right")] for shingles in shingle_sets
    ]
    return pa.StructArray.from_arrays(
        [
            pa.array(map(len, shingle_sets), pa.int64()),
            pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            pa.ListArray.from_arrays(
                lengths_to_offsets([*map(len, samples)]),
                np.concatenate(samples).view(np.int64),
            ),
        ],
        ["size", "digest", "shingles"],
    )


def _iter_sorted_shingle_sets(
    texts: pa.StringArray, words: int
) -> Iterator[np.ndarray]:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that shingles never cross into the next one and a short text still gets a full shingle.
    padding = words - 1
    word_counts = np.bincount(text_indices, minlength=len(texts))
    offsets = lengths_to_offsets(word_counts + padding)
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[np.arange(len(text_indices)) + text_indices * padding] = word_hashes[
        encoded.indices.to_numpy()[is_word]
    ]
    shingle_hashes = hash_ngrams(padded_hashes, words)

    for start, count in zip(
        offsets.tolist(), np.maximum(word_counts - padding, word_counts > 0).tolist()
    ):
        shingles = np.sort(shingle_hashes[start : start + count])
        is_first = np.ones(count, bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        yield shingles[is_first]
