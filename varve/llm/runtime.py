"""Utilities for running vectorised code over a text column inside Spark tasks, in size-bounded batches."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.session import ship_package

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Vectorised code needs tens of bytes of memory per byte of text, so text is processed in batches of this size.
TEXT_BATCH_BYTES = 2 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, and cap the Arrow batch size unless the session already sets it."""
    ship_package(spark.sparkContext)
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(2 * TEXT_BATCH_BYTES))


@contextmanager
def task_memory() -> Iterator[None]:
    """Use the system allocator so Arrow and NumPy can reuse each other's freed memory, and release it on exit.

    Spark keeps idle workers for each type of Python operator, and each would otherwise hold on to its peak memory.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.default_memory_pool().release_unused()


def map_texts(
    spark: SparkSession,
    text_col: str,
    func: Callable[[pa.StringArray], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func`` to ``text_col`` as an Arrow UDF, producing one value per text.

    ``func`` receives nulls as empty strings and invalid UTF-8 as replacement characters. Other columns
    never leave the JVM, so their names, types and nulls do not matter.
    """
    prepare_workers(spark)

    @F.arrow_udf(return_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with task_memory():
            for texts in batches:
                yield from map(func, split_text_batches(texts))

    return text_udf(sanitize_text(text_col))


def sanitize_text(text_col: str) -> Column:
    """Return ``text_col`` with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def split_text_batches(
    texts: pa.Array, size: int = TEXT_BATCH_BYTES
) -> Iterator[pa.StringArray]:
    """Split an array into batches of roughly ``size`` bytes, without splitting individual texts.

    Each batch is copied, because some Arrow string kernels mishandle sliced arrays with a non-zero offset.
    """
    if len(texts):
        end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        split_points = np.linspace(
            0, end_offsets[-1], round(end_offsets[-1] / size) + 1
        )[1:-1]
        for start, stop in pairwise(
            np.unique([0, *np.searchsorted(end_offsets, split_points), len(texts)])
        ):
            yield pa.concat_arrays([texts[start:stop]]).cast(pa.string())


def collect_bounded_blocks(
    df: DataFrame,
    key_cols: Sequence[Column],
    row_bytes: Column,
    size: int,
    depth: int = 0,
) -> Iterator[pa.Table]:
    """Collect a materialised DataFrame in blocks, hash-partitioning until each fits in ``size`` bytes or is one row.

    ``key_cols`` must uniquely identify a row and ``row_bytes`` gives its size. Empty input yields one empty block.
    """
    num_rows, total_bytes = df.agg(F.count("*"), F.zeroifnull(F.sum(row_bytes))).first()
    if num_rows > 1 and total_bytes > size:
        num_buckets = min(num_rows, ceil(1.25 * total_bytes / size))
        bucket = F.pmod(F.xxhash64(F.lit(depth), *key_cols), F.lit(num_buckets))
        for bucket_id in range(num_buckets):
            yield from collect_bounded_blocks(
                df.filter(bucket == bucket_id), key_cols, row_bytes, size, depth + 1
            )
    elif num_rows or not depth:
        yield df.toArrow()


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
