"""Tokenize documents and pack them into training sequences with minimal padding.

Documents are hashed into buckets (the ``lane`` column) of a few megabytes, which mixes sources and spreads out
duplicate texts. Each bucket is packed independently, so the texts are shuffled only once. Buckets are sorted
by the same hash, making the result independent of input partitioning and task retries. The exception is a hot
key: a row (same id and text) with more duplicates than one task should handle is salted across several
buckets by its input partition.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count, groupby, islice
from math import ceil
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

from varve.llm.differencing import pack_lengths
from varve.llm.pieces import PieceEncoder, worker_cache
from varve.llm.runtime import (
    split_text_batches,
    prepare_workers,
    sanitize_text,
    task_memory,
)
from varve.operators.skew import (
    SALT_BUCKETS_COL,
    find_hot_keys_from_counts,
    with_salt_bucket_counts,
)
from varve.scratch import stage
from varve.session import get_shuffle_partitions

PIECE_SCHEMA = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
TOKEN_ID_DTYPE = np.dtype("<u4")

# Limit the output batch size so that neither Python nor the JVM holds a copy of an entire bucket.
PIECES_PER_BATCH = 256


@dataclass(frozen=True)
class PackingConfig:
    """``end_id`` is appended to each document. Documents are split to fill sequences if padding exceeds ``max_padding``."""

    end_id: int
    capacity: int = 2_048
    max_padding: float = 0.005
    lane_bytes: int = 4 << 20


class TokenizedDocument(NamedTuple):
    lane: int
    id: Any
    tokens: np.ndarray


def pack_documents(
    docs: DataFrame,
    definition: str,
    packing: PackingConfig,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece. Every token is in exactly one piece.

    Each piece has the document's id and ``doc_tokens``, its ``start`` and ``length`` within the document, its
    token ``ids`` as little-endian uint32, its ``sequence_id`` and its ``offset`` in that sequence. Sequence
    ids are unique but not consecutive. ``definition`` is the tokenizer JSON from ``read_tokenizer``.

    A null or empty text produces only the end token, and a long text spans multiple sequences. Rows with
    duplicate or null ids are each packed in full. Other columns are ignored; empty input returns an empty result.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(F.col(id_column).alias("id"), sanitize_text(text).alias("text"))
    texts = texts.withColumn("draw", F.xxhash64("id", "text"))
    size = F.octet_length("text") + 1
    key_stats = stage(
        texts.groupBy("draw").agg(F.count("*").alias("rows"), F.sum(size).alias("size"))
    )
    num_buckets = ceil(
        (key_stats.agg(F.sum("size")).first()[0] or 1) / packing.lane_bytes
    )
    salted = with_salt_bucket_counts(
        texts, ["draw"], find_hot_keys_from_counts(key_stats, ["draw"], "rows")
    )
    salt = F.pmod(F.spark_partition_id(), F.col(SALT_BUCKETS_COL))
    bucketed = salted.withColumn(
        "lane", (F.pmod("draw", F.lit(num_buckets)) + salt) % num_buckets
    ).drop(SALT_BUCKETS_COL)

    schema = StructType(
        [
            StructField("id", texts.schema["id"].dataType),
            *StructType.fromDDL(PIECE_SCHEMA),
        ]
    )
    pack_partition = partial(
        _pack_lanes,
        spark.sparkContext.broadcast(definition),
        packing,
        to_arrow_schema(schema),
    )
    partitioned = bucketed.repartitionById(
        min(num_buckets, get_shuffle_partitions(spark)), F.col("lane").cast("int")
    )
    return (
        partitioned.sortWithinPartitions("lane", "draw")
        .mapInArrow(pack_partition, schema)
        .withColumnRenamed("id", id_column)
    )


def assemble_sequences(
    pieces: DataFrame, packing: PackingConfig, pad_id: int
) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into one training row per ``sequence_id``.

    ``ids`` uses the same encoding as the pieces: ``num_tokens`` real tokens, padded to capacity with ``pad_id``.
    ``offsets`` holds the start of each piece, for masking attention between documents. Group size is bounded
    by the sequence capacity, and empty input returns an empty result.
    """
    concatenated_ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)")
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return pieces.groupBy("sequence_id").agg(
        F.rpad(
            concatenated_ids, packing.capacity * TOKEN_ID_DTYPE.itemsize, padding
        ).alias("ids"),
        F.sum("length").alias("num_tokens"),
        F.sort_array(F.collect_list("offset")).alias("offsets"),
    )


def _pack_lanes(
    definition: Broadcast,
    packing: PackingConfig,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    documents = _tokenize(batches, definition, packing.end_id)
    with task_memory():
        for bucket_id, bucket_docs in groupby(
            documents, lambda document: document.lane
        ):
            sequence_ids = count(bucket_id << 32)
            for doc_batch in _batch_by_token_count(bucket_docs, 2 * packing.lane_bytes):
                pieces = _iter_piece_rows(doc_batch, packing, sequence_ids)
                while rows := list(islice(pieces, PIECES_PER_BATCH)):
                    yield pa.record_batch(list(map(list, zip(*rows))), schema)
                doc_batch.clear()


def _tokenize(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, end_id: int
) -> Iterator[TokenizedDocument]:
    for batch in batches:
        cache = worker_cache(_build_hf_encoder, definition.value)
        keys = zip(batch["lane"].to_pylist(), batch["id"].to_pylist())
        for texts in split_text_batches(batch["text"]):
            encoded = cache.encode(texts)
            ends = encoded.offsets.to_numpy()[1:]
            ids_with_eos = np.insert(
                encoded.values.to_numpy().astype(TOKEN_ID_DTYPE), ends, end_id
            )
            for tokens in np.split(ids_with_eos, ends + np.arange(1, len(ends) + 1))[
                :-1
            ]:
                yield TokenizedDocument(*next(keys), tokens)


def _build_hf_encoder(definition: str) -> PieceEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda pieces: [
        tokenizer.encode(piece, add_special_tokens=False).ids for piece in pieces
    ]


def _batch_by_token_count(
    documents: Iterable[TokenizedDocument], target_tokens: int
) -> Iterator[list[TokenizedDocument]]:
    """Split a bucket into batches of about ``target_tokens``. Only buckets skewed by duplicate rows get that large."""
    batch, num_tokens = [], 0
    for document in documents:
        if num_tokens >= target_tokens:
            yield batch
            batch, num_tokens = [], 0
        batch.append(document)
        num_tokens += len(document.tokens)
    yield batch


def _iter_piece_rows(
    documents: list[TokenizedDocument],
    packing: PackingConfig,
    sequence_ids: Iterator[int],
) -> Iterator[tuple]:
    sequences = pack_lengths(
        [len(document.tokens) for document in documents],
        packing.capacity,
        packing.max_padding,
    )
    for sequence, sequence_id in zip(sequences, sequence_ids):
        offsets = accumulate((piece.length for piece in sequence), initial=0)
        for (doc_idx, start, length), offset in zip(sequence, offsets):
            _, doc_id, tokens = documents[doc_idx]
            yield doc_id, start, length, tokens[start : start + length].tobytes(), len(
                tokens
            ), sequence_id, offset
