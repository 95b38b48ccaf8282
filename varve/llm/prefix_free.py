"""Frequent word n-gram counting using prefix-free parsing.

Text is split into chunks wherever the hash of a sliding word window is a multiple of a modulus. Boundaries are
content-defined, so a repeated passage always produces the same chunks, and the dictionary stores each distinct
chunk once with its frequency. N-grams are then counted within the distinct chunks, weighted by that frequency.
Adjacent chunks overlap by one window, so every n-gram is fully contained in a chunk; n-grams that start in the
overlap are counted only in the later chunk. See Boucher et al., "Prefix-free parsing for building big BWTs"
(2019).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm.hashing import hash_ngrams, mix64
from varve.llm.runtime import prepare_workers, task_memory
from varve.llm.words import WordScanner, Words, build_byte_mask
from varve.operators.bloom import BloomFilter
from varve.operators.sets import union_all
from varve.scratch import intermediates, stage

# Byte masks for segment delimiters, which n-grams never cross, and for word characters.
IS_DELIMITER = build_byte_mask(rb"[.,;:!?\x0A-\x0D]")
IS_LETTER = build_byte_mask(rb"[^\x20\x09]") & ~IS_DELIMITER

DICTIONARY_SCHEMA = "group string, chunk string, shared tinyint, frequency bigint"


@dataclass(frozen=True)
class ChunkingConfig:
    """Content-defined chunking parameters. Neither ``modulus`` nor ``longest_gap`` affects the n-gram counts.

    About one in ``modulus`` windows of ``window`` words triggers a chunk boundary. To limit chunk size,
    a boundary is also forced after ``longest_gap`` words without one.
    """

    window: int = 4
    modulus: int = 16
    longest_gap: int = 256

    def chunks(
        self, words: Words, segment_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's start index, length and overlap with the next chunk, all in words."""
        positions = np.arange(len(words))
        segment_ends = np.append(segment_starts[1:], len(words))
        is_segment_start = np.zeros(len(words) + 1, bool)
        is_segment_start[segment_starts] = is_segment_start[-1] = True
        window_fits = positions + self.window < np.repeat(
            segment_ends, segment_ends - segment_starts
        )
        is_boundary = is_segment_start[:-1] | (
            window_fits & (hash_ngrams(words.hashes(), self.window) % self.modulus == 0)
        )
        is_boundary |= window_fits & (
            (positions - np.maximum.accumulate(positions * is_boundary))
            % self.longest_gap
            == 0
        )
        starts = np.flatnonzero(is_boundary)
        next_starts = np.append(starts[1:], len(words))
        overlaps = np.where(is_segment_start[next_starts], 0, self.window)
        return starts, next_starts - starts + overlaps, overlaps.astype(np.int8)

    def parse(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task_memory():
            for batch in batches:
                scanner = WordScanner(batch["text"].cast(pa.string()), IS_LETTER)
                if len(words := scanner.words):
                    boundaries = np.append(
                        0,
                        scanner.starts.searchsorted(
                            np.flatnonzero(IS_DELIMITER[scanner.data])
                        ),
                    )
                    starts, lengths, overlaps = self.chunks(
                        words, boundaries[:-1][np.diff(boundaries) > 0]
                    )
                    columns = [
                        batch["group"].take(words.rows()[starts]),
                        words.join(starts, lengths),
                        overlaps,
                    ]
                    chunks = pa.table(columns, ["group", "chunk", "shared"])
                    counts = chunks.group_by(
                        chunks.column_names, use_threads=False
                    ).aggregate([([], "count_all")])
                    yield from counts.rename_columns(
                        {"count_all": "frequency"}
                    ).to_batches()


def build_chunk_dictionary(texts: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return the distinct chunks of the non-null ``group`` and ``text`` columns, with ``DICTIONARY_SCHEMA``.

    Chunks are pre-aggregated within each task, so a hot key is shuffled only once per task.
    """
    prepare_workers(texts.sparkSession)
    chunks_df = texts.select("group", "text").mapInArrow(
        config.parse, DICTIONARY_SCHEMA
    )
    return chunks_df.groupBy("group", "chunk", "shared").agg(
        F.sum("frequency").alias("frequency")
    )


def count_words_by_group(dictionary: DataFrame) -> DataFrame:
    """Return the word count of each ``group`` as ``total``."""
    num_words = (
        F.octet_length("chunk")
        - F.octet_length(F.replace("chunk", F.lit(" ")))
        - F.col("shared")
    )
    return dictionary.groupBy("group").agg(
        F.sum(num_words * F.col("frequency")).alias("total")
    )


def find_frequent_ngrams(
    dictionary: DataFrame, max_words: int, min_count: int
) -> DataFrame:
    """Return each ``phrase`` of up to ``max_words`` words whose exact ``count`` in its group is at least ``min_count``.

    ``max_words`` may exceed the window of the materialised ``dictionary`` by one. An n-gram is never more frequent
    than its parts, so it is counted only if its prefix and suffix pass a Bloom filter of the frequent (n-1)-grams.
    """
    spark = dictionary.sparkSession
    salted_df = dictionary.withColumn("salt", F.xxhash64("group"))
    levels = []
    bloom_filter = None
    with intermediates() as scope:
        for length in range(1, max_words + 1):
            emit_candidates = partial(
                _emit_candidate_ngrams, length=length, shorter=bloom_filter
            )
            candidates_df = salted_df.mapInArrow(
                emit_candidates, "group string, phrase string, count bigint"
            )
            counts_df = candidates_df.groupBy("group", "phrase").agg(
                F.sum("count").alias("count")
            )
            levels.append(stage(counts_df.filter(F.col("count") >= min_count)))
            if bloom_filter is not None:
                bloom_filter.destroy()
            if length == max_words or not (num_frequent := levels[-1].count()):
                break
            phrases_df = levels[-1].select("phrase", F.xxhash64("group").alias("salt"))
            hashes_df = phrases_df.mapInArrow(
                partial(_hash_phrases, length=length), "hash bigint"
            )
            bloom_filter = spark.sparkContext.broadcast(
                BloomFilter.of(hashes_df, num_frequent)
            )
        return union_all(map(scope.keep, levels)).withColumn(
            "phrase", F.rtrim("phrase")
        )


def _salted_hashes(words: Words, salts: np.ndarray, length: int) -> np.ndarray:
    return mix64(hash_ngrams(words.hashes(), length) ^ salts.view(np.uint64))


def _hash_phrases(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = Words.of_joined(batch["phrase"].cast(pa.string()))
        hashes = _salted_hashes(words, batch["salt"].to_numpy().repeat(length), length)
        yield pa.record_batch({"hash": hashes[::length].astype(np.int64)})


def _emit_candidate_ngrams(
    batches: Iterator[pa.RecordBatch], length: int, shorter: Broadcast | None
) -> Iterator[pa.RecordBatch]:
    """Yield possibly frequent n-grams that start before each chunk's trailing overlap, weighted by chunk frequency."""
    with task_memory():
        for batch in batches:
            words = Words.of_joined(batch["chunk"].cast(pa.string()))
            chunk_ids = words.rows()
            stops = words.bounds[1:] - np.maximum(
                batch["shared"].to_numpy(), length - 1
            )
            is_candidate = np.arange(len(words)) < stops[chunk_ids]
            if shorter is not None:
                in_filter = shorter.value.admits_each(
                    _salted_hashes(
                        words, batch["salt"].to_numpy()[chunk_ids], length - 1
                    )
                )
                is_candidate &= in_filter & np.roll(in_filter, -1)
            starts = np.flatnonzero(is_candidate)
            chunk_rows = batch.select(["group", "frequency"]).take(chunk_ids[starts])
            ngrams = pa.table(chunk_rows).append_column(
                "phrase", words.join(starts, np.full(len(starts), length))
            )
            counts = ngrams.group_by(["group", "phrase"], use_threads=False).aggregate(
                [("frequency", "sum")]
            )
            yield from counts.rename_columns({"frequency_sum": "count"}).to_batches()
