"""Bloom filters for pruning rows with no join match before they are sorted or shuffled.

A filter has no false negatives and a few false positives. Its size is capped, so excess keys only raise the false
positive rate; an exact check must follow it. All bits of a key are in one 64-bit word, so a lookup takes one
memory access. See Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters" (2007).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Session config key for the maximum filter size. Every task that probes the filter holds a copy.
BLOOM_BYTES_KEY = "spark.varve.bloomBytes"
DEFAULT_BLOOM_BYTES = 32 * 1024 * 1024

# Gives a false positive rate of about 1 in 250.
BYTES_PER_KEY = 2

# Each bit position is selected by six bits of the key's hash; the remaining bits select the word.
MAX_BITS_PER_KEY = 5
WORD_SHIFT = 6 * MAX_BITS_PER_KEY


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over 64-bit hashes. Each hash sets up to ``bits`` bits in one of the ``words``."""

    words: np.ndarray
    bits: int

    @classmethod
    def of(cls, hashes: DataFrame, count: int) -> Self:
        """Build a filter from about ``count`` rows of one bigint column. Only its words are collected to the driver."""
        max_bytes = int(
            hashes.sparkSession.conf.get(BLOOM_BYTES_KEY, str(DEFAULT_BLOOM_BYTES))
        )
        num_words = max(1, min(count * BYTES_PER_KEY + 64, max_bytes) // 8)
        bloom = cls(
            np.zeros(num_words, np.int64),
            bits=min(max(1, round(32 * num_words / max(count, 1))), MAX_BITS_PER_KEY),
        )
        word_index, mask = bloom._place(F.col("hash"))
        indices, values = (
            hashes.toDF("hash")
            .groupBy(word_index)
            .agg(F.bit_or(mask))
            .toArrow()
            .columns
        )
        bloom.words[indices.to_numpy()] = values.to_numpy()
        return bloom

    def admits(self, spark: SparkSession, key_hash: Column) -> Column:
        """Test whether ``key_hash`` might be in the filter. A scalar subquery keeps the words out of the plan text."""
        words_table = pa.table(
            {"words": pa.ListArray.from_arrays([0, len(self.words)], self.words)}
        )
        word_index, mask = self._place(key_hash)
        return (
            F.get(spark.createDataFrame(words_table).scalar(), word_index).bitwiseAND(
                mask
            )
            == mask
        )

    def admits_each(self, hashes: np.ndarray) -> np.ndarray:
        """Test an array of hashes inside a task. This is the NumPy equivalent of ``admits``."""
        hashes = hashes.view(np.uint64)
        mask = reduce(
            np.bitwise_or,
            (np.uint64(1) << (hashes >> 6 * bit & 63) for bit in range(self.bits)),
        )
        word_index = ((hashes >> WORD_SHIFT) % len(self.words)).view(np.int64)
        return self.words.view(np.uint64).take(word_index) & mask == mask

    def _place(self, key_hash: Column) -> tuple[Column, Column]:
        bit_positions = [
            F.shiftright(key_hash, 6 * bit).bitwiseAND(63).cast("int")
            for bit in range(self.bits)
        ]
        flags = [
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in bit_positions
        ]
        word_index = F.shiftrightunsigned(key_hash, WORD_SHIFT) % len(self.words)
        return word_index.cast("int"), reduce(
            lambda mask, flag: mask.bitwiseOR(flag), flags
        )


def build_bloom_predicate(build_df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate that matches every row whose ``keys`` occur in ``build_df``, plus a few false positives.

    ``build_df`` is scanned twice. The probe side must have key columns with the same names.
    """
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(build_df.schema[key].dataType) for key in keys]
    )
    return BloomFilter.of(build_df.select(key_hash), build_df.count()).admits(
        build_df.sparkSession, key_hash
    )
