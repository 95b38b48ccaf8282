"""Run the outputs of a streaming job concurrently, stopping all of them if any one fails."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import timedelta
from typing import Protocol
from uuid import uuid4

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from varve.files import FileSystem
from varve.operators.event_time import format_interval, window_end_micros
from varve.operators.sets import union_labelled
from varve.session import session_settings
from varve.sources.tables import append_table

logger = logging.getLogger(__name__)

POLL_SECONDS = 3

# Observed metric for a batch's row count per window. Exact up to the limit: nine years of five-minute windows.
WINDOW_COUNT_METRIC = "rows_per_window"
MAX_TRACKED_WINDOWS = 1_000_000

STATE_SETTINGS = {
    # Keep window and session state on disk instead of the heap, and upload only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge sessions locally, so a high-traffic IP address shuffles partial sessions instead of individual hits.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Filter late rows by the watermark that the current batch reports, not by the previous batch's.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}


class CheckpointMismatchError(RuntimeError):
    """The sink was written with a different checkpoint, so continuing would duplicate or lose rows."""


class Source(Protocol):
    """A source of streaming data."""

    def read(self, spark: SparkSession) -> DataFrame: ...


class Destination(Protocol):
    """A consumer of all rows of a streaming query."""

    def start(self, output: StreamOutput, config: StreamConfig) -> StreamingQuery: ...


class Sink(Destination, Protocol):
    """A destination that can run as its own query or receive individual batches through a ``Ledger``."""

    def open(self, output: StreamOutput, config: StreamConfig) -> None:
        """Initialize the sink for batches with the columns of ``output``, from the stream described by ``config``."""

    def prepare(self, output: StreamOutput, staged_batch: str) -> None:
        """Stage a batch for publishing. On failure, the same rows are retried under a new ``staged_batch``."""

    def publish(
        self, spark: SparkSession, staged_batch: str, is_current_run: bool = False
    ) -> None:
        """Make a staged batch's unpublished rows visible to readers. ``is_current_run`` means this run staged it."""


@dataclass(frozen=True)
class StreamOutput:
    """A stream and its sink. ``key`` identifies a row; ``columns`` selects the columns to publish (default: all)."""

    rows: DataFrame
    sink: Destination
    key: Sequence[str] = ()
    columns: Sequence[str] = ()

    @property
    def published(self) -> list[str]:
        return list(self.columns or self.rows.columns)


@dataclass(frozen=True)
class StreamConfig:
    """The checkpoint location and trigger interval of a streaming job.

    If ``every`` is set, the job runs until it is stopped. Otherwise it processes the available data and exits;
    the next run with the same ``checkpoint`` resumes from there.
    """

    checkpoint: str
    every: timedelta | None = None

    def writer(self, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.outputMode("append").option(
            "checkpointLocation", self.checkpoint
        )
        if self.every is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=format_interval(self.every))

    def identity(self, spark: SparkSession) -> str:
        """Get or create the stream's ID. It is stored in the checkpoint, so it is moved or deleted along with it."""
        fs = FileSystem(spark, self.checkpoint)
        identity_dir = f"{self.checkpoint}/identity"
        if not fs.names(identity_dir):
            fs.touch(f"{identity_dir}/{uuid4().hex}")
        return min(fs.names(identity_dir))

    def has_begun(self, spark: SparkSession) -> bool:
        """Return whether the stream has ever started a batch."""
        return bool(
            FileSystem(spark, self.checkpoint).names(f"{self.checkpoint}/offsets")
        )


@dataclass
class OutputReport:
    """Metrics for one output over one run.

    ``dropped_late`` counts rows if the stream uses ``observe_window_counts``. Otherwise it counts the partial
    windows or sessions that Spark aggregated them into. ``open_state`` is the number of windows or sessions still
    open at the end of the run, or ``None`` if no batch was processed.
    """

    rows_read: int = 0
    dropped_late: int = 0
    open_state: int | None = None
    last_batch: int = -1

    def catch_up(self, query: StreamingQuery, name: str) -> None:
        """Add metrics from batches completed since the last call, logging a warning for each that dropped rows."""
        for progress in query.recentProgress:
            if (
                progress.batchId <= self.last_batch
                or "addBatch" not in progress.durationMs
            ):
                continue
            self.last_batch = progress.batchId
            self.rows_read += progress.numInputRows
            self.open_state = sum(
                state.numRowsTotal for state in progress.stateOperators
            )
            if dropped_count := _count_dropped_late_rows(progress):
                self.dropped_late += dropped_count
                logger.warning(
                    "%s: batch %d dropped %d late rows",
                    name,
                    progress.batchId,
                    dropped_count,
                )


def observe_window_counts(hits_df: DataFrame, size: timedelta) -> DataFrame:
    """Observe each batch's row count per window, since Spark only counts late rows after partial aggregation."""
    window_counts = F.call_function(
        "approx_top_k",
        window_end_micros(size),
        F.lit(MAX_TRACKED_WINDOWS),
        F.lit(MAX_TRACKED_WINDOWS),
    )
    return hits_df.observe(
        WINDOW_COUNT_METRIC, F.to_json(window_counts).alias("windows")
    )


def _count_dropped_late_rows(progress: StreamingQueryProgress) -> int:
    dropped_groups = sum(
        state.numRowsDroppedByWatermark for state in progress.stateOperators
    )
    if not dropped_groups or WINDOW_COUNT_METRIC not in progress.observedMetrics:
        return dropped_groups
    watermark_micros = np.datetime64(
        progress.eventTime["watermark"].strip("+Z"), "us"
    ).astype(np.int64)
    window_counts = json.loads(progress.observedMetrics[WINDOW_COUNT_METRIC]["windows"])
    return sum(
        window["count"]
        for window in window_counts
        if window["item"] <= watermark_micros
    )


def run_outputs(
    spark: SparkSession, outputs: Mapping[str, StreamOutput], config: StreamConfig
) -> dict[str, OutputReport]:
    """Run each output as a query with its own checkpoint. If one fails, stop the rest and raise its error."""
    queries: dict[str, StreamingQuery] = {}
    reports = {name: OutputReport() for name in outputs}
    try:
        with session_settings(spark, STATE_SETTINGS):
            for name, output in outputs.items():
                output_config = replace(
                    config, checkpoint=f"{config.checkpoint}/{name}"
                )
                queries[name] = output.sink.start(output, output_config)
        active_queries = dict(queries)
        while active_queries:
            for name, query in list(active_queries.items()):
                if query.awaitTermination(POLL_SECONDS):
                    del active_queries[name]
                reports[name].catch_up(query, name)
    finally:
        for query in queries.values():
            query.stop()
    for name, report in reports.items():
        logger.info("%s: %s", name, report)
    return reports


def record_reports(
    spark: SparkSession, reports: Mapping[str, OutputReport], table: str
) -> None:
    """Append a run's reports to a monitoring table, one row per output."""

    def report_to_df(report: OutputReport) -> DataFrame:
        metric_columns = [
            F.lit(value).cast("bigint").alias(name)
            for name, value in asdict(report).items()
        ]
        return spark.range(0, 1, numPartitions=1).select(
            F.now().alias("finished_at"), *metric_columns
        )

    append_table(
        union_labelled(
            "output", {name: report_to_df(report) for name, report in reports.items()}
        ),
        table,
    )
