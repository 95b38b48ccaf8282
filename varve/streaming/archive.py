"""Replay archived rows through a streaming job, so that backfills use the same code as live processing."""

from collections.abc import Iterator
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.operators.event_time import EVENT_TIME_COL
from varve.scratch import new_scratch_path, stage
from varve.sources.raw import SCHEMAS, get_raw_path, read_raw
from varve.streaming.clock import BoundedSource
from varve.streaming.connectors import Folder
from varve.streaming.messages import decode_messages

# Caps the micro-batch size, which bounds its state and the work lost in a crash regardless of archive size.
BATCH_BYTES = 256 * 1024**3


class UnorderedArchive(Folder):
    """A source whose batches are not ordered by event time. Only jobs without a watermark accept it."""


def archive_source(
    data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> UnorderedArchive:
    """Return a streaming source that reads a raw table in place."""
    options = {"maxBytesPerTrigger": str(batch_bytes)}
    return UnorderedArchive(
        _build_glob_pattern(data_dir, name), schema=SCHEMAS[name], options=options
    )


def replay_messages(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> Iterator[BoundedSource]:
    """Yield one source per event-time chunk of the message archive, for a windowed job to run once on each.

    Each chunk is a single batch and chunks are in event-time order, so no message is late. The last one ends
    the stream, which closes all windows and sessions.
    """
    files_df = spark.read.format("binaryFile").load(
        _build_glob_pattern(data_dir, "web_traffic")
    )
    num_chunks = ceil((files_df.agg(F.sum("length")).first()[0] or 0) / batch_bytes)
    patterns = (
        _split_by_event_time(spark, data_dir, num_chunks)
        if num_chunks > 1
        else [_build_glob_pattern(data_dir, "web_traffic")]
    )
    control_dir = new_scratch_path(spark, "control")
    *earlier_sources, last_source = (
        BoundedSource(Folder(pattern), control_dir) for pattern in patterns
    )
    yield from earlier_sources
    last_source.announce_end(spark)
    yield last_source


def _split_by_event_time(
    spark: SparkSession, data_dir: str, num_chunks: int
) -> list[str]:
    """Copy the archive to one partition per chunk. Return cumulative globs: the first chunk, the first two, etc."""
    messages_df = read_raw(spark, data_dir, "web_traffic")
    replay_dir = new_scratch_path(spark, "replay")
    decoded_df = stage(
        decode_messages(messages_df, members=()).withColumn(
            EVENT_TIME_COL, F.unix_micros(EVENT_TIME_COL)
        )
    )
    quantiles = [i / num_chunks for i in range(1, num_chunks)]
    boundaries = F.lit(
        decoded_df.agg(F.percentile_approx(EVENT_TIME_COL, quantiles)).first()[0] or [0]
    )
    chunk_id = F.size(
        F.filter(boundaries, lambda boundary: boundary < F.col(EVENT_TIME_COL))
    ).alias("portion")
    decoded_df.select(*messages_df.columns, chunk_id).hint(
        "rebalance", "portion"
    ).write.partitionBy("portion").parquet(replay_dir)
    return [
        f"{replay_dir}/portion={{{','.join(map(str, range(i + 1)))}}}"
        for i in range(num_chunks)
    ]


def _build_glob_pattern(data_dir: str, name: str) -> str:
    """Return a raw table's path as a glob. File streams need a directory or a glob, and a glob can match one file."""
    return get_raw_path(data_dir, f"{{{name}}}")
