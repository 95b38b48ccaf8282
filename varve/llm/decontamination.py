"""Detect benchmark contamination in training documents using suffix arrays.

Each task groups its documents into shards, builds a word-level suffix array per shard and queries it with every
suffix of every benchmark item. This gives each suffix's longest exact match and all of its occurrences. The corpus
is never shuffled: items are broadcast in size-bounded blocks, and the scan emits one narrow row per document.
Words are compared as strings rather than by hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from varve.llm.columns import unique_column_name
from varve.llm.runtime import (
    collect_bounded_blocks,
    prepare_workers,
    ranges,
    sanitize_text,
    task_memory,
)
from varve.llm.suffix_array import SuffixArray, SuffixSearch
from varve.llm.words import WordScanner, Words, build_byte_mask
from varve.operators.joins import join_dimension
from varve.operators.sets import union_all
from varve.scratch import intermediates, stage

# After lowercasing A-Z, words consist of a-z, digits and any non-ASCII character.
IS_LETTER = build_byte_mask(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

# Start or end boundaries of contaminated spans, as word indices and code point offsets.
_MARKS_TYPE = "array<struct<word: int, offset: int>>"
_LEAKS_SCHEMA = f"""
    items array<string>, opens {_MARKS_TYPE}, closes {_MARKS_TYPE},
    longest array<struct<item: string, length: int, item_word: int, word: int>>
"""

ROW_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for contamination detection.

    A match must be at least ``window`` words long, or cover the whole of a shorter item.

    Each suffix array indexes about ``shard_bytes`` of whole documents, and the corpus is scanned once per
    ``block_bytes`` of benchmark data. Both settings bound task memory and do not affect the results.
    """

    window: int = 10
    shard_bytes: int = 4 << 20
    block_bytes: int = 8 << 20


@dataclass(frozen=True)
class ContaminationResult:
    """The materialized output of ``find_contamination``, with one row per distinct ``id`` and text ``digest``."""

    findings: DataFrame
    id_column: str

    def by_document(self) -> DataFrame:
        """Return each document's id, ``n_words``, ``n_hit``, sorted ``items`` and matched ``spans`` in code points."""
        spans = F.zip_with(
            "opens",
            "closes",
            lambda a, b: F.struct(a.offset.alias("start"), b.offset.alias("end")),
        )
        lengths = F.zip_with("opens", "closes", lambda a, b: b.word - a.word)
        n_hit = F.aggregate(
            lengths, F.lit(0).cast("bigint"), lambda acc, length: acc + length
        )
        report = self.findings.select("id", "n_words", n_hit, "items", spans)
        return report.toDF(self.id_column, "n_words", "n_hit", "items", "spans")

    def by_item(self) -> DataFrame:
        """Return each leaked ``item`` with its longest exact match in the corpus and the ``n_documents`` it matched.

        The match is ``length`` words long and starts at the zero-based indices ``item_word`` in the item and ``word``
        in the document. Ties are broken by position in the item, then lowest id, then position in the document.
        """
        matches = self.findings.select("id", F.inline("longest"))
        sort_key = F.struct(
            -F.col("length"), "item_word", F.isnull("id"), "id", "word", "length"
        )
        best_matches = matches.groupBy("item").agg(F.min(sort_key).alias("best"))
        doc_counts = (
            self.findings.select(F.explode("items").alias("item"))
            .groupBy("item")
            .count()
        )
        match_columns = [
            f"best.{name}" for name in ("length", "item_word", "id", "word")
        ]
        report = best_matches.join(doc_counts, "item").select(
            "item", *match_columns, "count"
        )
        return report.toDF(
            "item", "length", "item_word", self.id_column, "word", "n_documents"
        )

    def drop_from(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Return the uncontaminated rows of the searched documents unchanged, preserving duplicates."""
        digest_column = unique_column_name(docs, "digest")
        contaminated = stage(
            self.findings.where(F.size("opens") > 0)
            .select(F.col("digest").alias(digest_column))
            .distinct()
        )
        return join_dimension(
            docs.withColumn(digest_column, _digest(text)),
            contaminated,
            [digest_column],
            "anti",
        ).drop(digest_column)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    id_column: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> ContaminationResult:
    """Find every document word covered by a match of ``window`` consecutive words from a benchmark item.

    Matching ignores ASCII case and non-alphanumeric ASCII characters. Texts are never truncated, and null or empty
    texts have no words. Rows with the same id and text are deduplicated, and a null id is treated like any other
    id. Item ids are reported as distinct strings; an item with a null id still matches but is not listed. Other
    columns are ignored regardless of name. An empty benchmark yields no matches, and an empty corpus yields no rows.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(id_column, _digest(text), sanitize_text(text)).toDF(
        "id", "digest", "text"
    )
    leaks_field = StructField("leaks", StructType.fromDDL(_LEAKS_SCHEMA))
    schema = StructType(
        [*texts.drop("text").schema, *StructType.fromDDL("n_words bigint"), leaks_field]
    )
    items = benchmark.select(
        F.col(item_id).cast("string"), sanitize_text(item_text)
    ).toDF("item", "text")

    with intermediates() as scope:
        pass_results = []
        for block in _iter_item_blocks(stage(items.distinct()), config.block_bytes):
            broadcast_block = spark.sparkContext.broadcast(
                BenchmarkBlock(block, config.window)
            )
            scan = partial(
                _scan_partition,
                block=broadcast_block,
                size=config.shard_bytes,
                leaks_type=to_arrow_type(leaks_field.dataType),
            )
            scanned = texts.mapInArrow(scan, schema)
            pass_results.append(
                stage(scanned.where("leaks IS NOT NULL") if pass_results else scanned)
            )
            broadcast_block.destroy()
        return ContaminationResult(
            scope.keep(stage(_merge_pass_results(union_all(pass_results)))), id_column
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    text: str = "text",
) -> DataFrame:
    """Drop every document in which ``find_contamination`` finds a match, leaving all other rows unchanged."""
    texts = docs.select(F.lit(0), text).toDF("doc_id", "text")
    return find_contamination(texts, benchmark, config).drop_from(docs, text)


class BenchmarkBlock:
    """Benchmark items encoded as one symbol array. ``needed`` is the minimum match length at each position."""

    def __init__(self, items: pa.Table, window: int):
        words = WordScanner(
            items["text"].cast(pa.string()).combine_chunks(), IS_LETTER
        ).words
        self.ids = items["item"].to_pylist()
        self.vocabulary = pc.unique(words.spelled)
        self.symbols, self.firsts = _encode_symbols(words, self.vocabulary)
        sizes = np.diff(self.firsts)
        self.owners = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self.needed = np.clip(sizes - 1, 1, window).astype(np.int32)[self.owners]


class CorpusShard:
    """A shard of documents and its suffix array, queried with one block of benchmark items."""

    def __init__(self, texts: pa.StringArray, block: BenchmarkBlock):
        self.block = block
        self.scan = WordScanner(texts, IS_LETTER)
        symbols, self.firsts = _encode_symbols(self.scan.words, block.vocabulary)
        self.index = SuffixArray(symbols)
        self.search = SuffixSearch(self.index, block.symbols)

    def leaks(self) -> list[dict | None]:
        """Return each document's benchmark matches, or ``None`` for a document without any."""
        longest = self.search.longest(np.arange(len(self.block.symbols)))
        match_starts = np.flatnonzero(longest.length >= self.block.needed)
        leaks = [None] * (len(self.firsts) - 1)
        if len(match_starts):
            for row, items, boundaries in self._windows(match_starts):
                leaks[row] = {
                    "items": items,
                    "opens": boundaries[::2],
                    "closes": boundaries[1::2],
                    "longest": [],
                }
            starts_by_length = match_starts[
                np.argsort(-longest.length[match_starts], kind="stable")
            ]
            for start in starts_by_length[
                np.unique(self.block.owners[starts_by_length], return_index=True)[1]
            ]:
                item = self.block.owners[start]
                match = (
                    self.block.ids[item],
                    longest.length[start],
                    start - self.block.firsts[item],
                )
                for row, word in self._first_places(
                    longest.low[start], longest.high[start]
                ):
                    leaks[row]["longest"].append((*match, word))
        return leaks

    def _windows(
        self, match_starts: np.ndarray
    ) -> Iterator[tuple[int, list[str], list[tuple[int, int]]]]:
        """Yield (row, item ids, span boundaries) for each document containing a window from ``match_starts``.

        Identical windows share a suffix array range, so each is looked up once however often the items contain it.
        """
        matches = np.stack(
            self.search.longest(match_starts, self.block.needed[match_starts])
        )
        (lengths, lows, highs), window_ids = np.unique(
            matches, axis=1, return_inverse=True
        )
        pair_windows, pair_items = np.unique(
            [window_ids.ravel(), self.block.owners[match_starts]], axis=1
        )
        item_offsets = pair_windows.searchsorted(np.arange(len(lengths) + 1))
        item_counts = np.diff(item_offsets)

        positions = self.index.order[ranges(lows, highs - lows)]
        sort_order = np.argsort(positions)
        positions = positions[sort_order]
        windows = np.repeat(np.arange(len(lengths)), highs - lows)[sort_order]
        for row, (start, stop) in enumerate(
            pairwise(positions.searchsorted(self.firsts).tolist())
        ):
            if start < stop:
                doc_windows = np.unique(windows[start:stop])
                items = np.unique(
                    pair_items[
                        ranges(item_offsets[doc_windows], item_counts[doc_windows])
                    ]
                )
                boundaries = self._marks(
                    row,
                    positions[start:stop] - self.firsts[row],
                    lengths[windows[start:stop]],
                )
                yield row, [self.block.ids[item] for item in items], boundaries

    def _marks(
        self, row: int, starts: np.ndarray, lengths: np.ndarray
    ) -> list[tuple[int, int]]:
        """Merge a document's matches, sorted by start, into spans and return alternating start and end boundaries."""
        max_ends = np.maximum.accumulate(starts + lengths)
        is_span_start = np.append(True, starts[1:] > max_ends[:-1])
        span_starts = starts[is_span_start]
        span_ends = max_ends[np.roll(is_span_start, -1)]
        first_word = self.scan.words.bounds[row]
        byte_offsets = np.column_stack(
            [
                self.scan.starts[first_word + span_starts],
                self.scan.ends[first_word + span_ends - 1],
            ]
        )
        word_indices = np.column_stack([span_starts, span_ends])
        return list(
            zip(
                word_indices.ravel().tolist(),
                self.scan.code_points(row, byte_offsets.ravel()).tolist(),
            )
        )

    def _first_places(self, low: int, high: int) -> Iterator[tuple[int, int]]:
        positions = np.sort(self.index.order[low:high])
        rows, first_indices = np.unique(
            self.firsts.searchsorted(positions, "right") - 1, return_index=True
        )
        return zip(
            rows.tolist(), (positions[first_indices] - self.firsts[rows]).tolist()
        )


def _encode_symbols(
    words: Words, vocabulary: pa.StringArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as 0-terminated symbols, and their start offsets. Out-of-vocabulary words also map to 0."""
    offsets = words.bounds + np.arange(len(words.bounds))
    symbols = np.zeros(offsets[-1], np.int32)
    symbols[np.arange(len(words)) + words.rows()] = (
        pc.index_in(words.spelled, vocabulary).fill_null(-1).to_numpy() + 1
    )
    return symbols, offsets


def _scan_partition(
    batches: Iterator[pa.RecordBatch],
    block: Broadcast,
    size: int,
    leaks_type: pa.DataType,
) -> Iterator[pa.RecordBatch]:
    def scan_shard(rows: pa.RecordBatch) -> pa.RecordBatch:
        shard = CorpusShard(rows["text"].cast(pa.string()), block.value)
        with_counts = rows.drop_columns("text").append_column(
            "n_words", pa.array(np.diff(shard.scan.words.bounds))
        )
        return with_counts.append_column("leaks", pa.array(shard.leaks(), leaks_type))

    with task_memory():
        yield from map(scan_shard, _iter_shards(batches, size))


def _iter_shards(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into shards, ending each with the document that brings it to at least ``size`` bytes."""
    pending, remaining_bytes = [], size
    for batch in batches:
        start = 0
        for row, length in enumerate(
            pc.binary_length(batch["text"]).to_pylist(), start=1
        ):
            if (remaining_bytes := remaining_bytes - length - ROW_OVERHEAD_BYTES) <= 0:
                yield pa.concat_batches([*pending, batch[start:row]])
                pending, remaining_bytes, start = [], size, row
        if start < len(batch):
            pending.append(batch[start:])
    if pending:
        yield pa.concat_batches(pending)


def _iter_item_blocks(items: DataFrame, size: int) -> Iterator[pa.Table]:
    row_bytes = (
        F.octet_length("text")
        + F.zeroifnull(F.octet_length("item"))
        + ROW_OVERHEAD_BYTES
    )
    return collect_bounded_blocks(
        items, [F.isnull("item"), F.col("item"), F.col("text")], row_bytes, size
    )


def _merge_pass_results(pass_results: DataFrame) -> DataFrame:
    """Aggregate to one row per document, merging overlapping or adjacent spans from different blocks."""
    array_aggs = [
        F.flatten(F.collect_set(f"leaks.{name}")).alias(name)
        for name in ("items", "longest")
    ]
    spans = F.collect_set(F.arrays_zip("leaks.opens", "leaks.closes"))
    aggregated = pass_results.groupBy("id", "digest", "n_words").agg(
        *array_aggs, F.flatten(spans).alias("stretches")
    )
    boundaries = aggregated.withColumns(
        {
            f"all_{name}": F.sort_array(f"stretches.{name}")
            for name in ("opens", "closes")
        }
    )

    def can_merge(prev_end: Column, next_start: Column) -> Column:
        return F.coalesce(next_start.word <= prev_end.word, F.lit(False))

    return boundaries.select(
        *["id", "digest", "n_words", "longest"],
        F.sort_array(F.array_distinct(F.array_compact("items"))).alias("items"),
        F.filter(
            "all_opens", lambda start, i: ~can_merge(F.get("all_closes", i - 1), start)
        ).alias("opens"),
        F.filter(
            "all_closes", lambda end, i: ~can_merge(end, F.get("all_opens", i + 1))
        ).alias("closes"),
    )


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(sanitize_text(text), 256))
