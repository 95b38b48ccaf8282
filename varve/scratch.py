"""Intermediate results on shared storage, which all executors can access and which survives executor loss.

Everything is written under ``spark.checkpoint.dir``. A result is deleted when the innermost
``with intermediates():`` block it was created in exits. Results created outside such a block are never deleted.
"""

from __future__ import annotations

import logging
import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from varve.files import FileSystem

logger = logging.getLogger(__name__)

# For jobs that persist every step: a step's shuffle files are never read again, so delete them to free disk space.
RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

NARROW_ROWS_PER_TASK = 50_000

_current_scope: ContextVar[ScratchScope | None] = ContextVar("lifetime", default=None)


class ScratchScope:
    """Tracks the results created by ``stage`` and ``materialize`` in one block, and only ever deletes those."""

    def __init__(self, outer: ScratchScope | None):
        self.outer = outer
        self.results: dict[str, DataFrame] = {}

    def keep(self, result: DataFrame) -> DataFrame:
        """Exclude a result from this scope's cleanup and transfer ownership to the enclosing scope, if any."""
        if not (folders := self._folders(result)):
            raise ValueError(
                "only what this block has staged or materialized can be kept"
            )
        for folder in folders:
            del self.results[folder]
            if self.outer is not None:
                self.outer.results[folder] = result
        return result

    def release(self, *results: DataFrame) -> None:
        """Delete stored results before the scope exits. Results that this scope does not own are ignored."""
        for folder in self._folders(*results):
            try:
                FileSystem(self.results.pop(folder).sparkSession, folder).remove(folder)
            except Py4JError as error:
                logger.warning("could not remove %s: %s", folder, error)

    def _folders(self, *results: DataFrame) -> list[str]:
        return [
            folder
            for folder, df in list(self.results.items())
            if any(df is result for result in results)
        ]


@contextmanager
def intermediates() -> Iterator[ScratchScope]:
    """Delete a block's staged and materialized results on exit, even on error. Also usable as a decorator.

    All actions that read those results must finish before the block exits, so a DataFrame may only be
    returned from it as ``keep(stage(result))``.
    """
    scope = ScratchScope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        scope.release(*scope.results.values())


def _owned(result: DataFrame, folder: str) -> DataFrame:
    if (scope := _current_scope.get()) is not None:
        scope.results[folder] = result
    return result


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It must be configured unless Spark runs in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="varve-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/varve-{label}-{uuid4().hex}"


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database under the checkpoint directory and return its name."""
    name = f"varve_{uuid4().hex}"
    location = new_scratch_path(spark, "warehouse")
    spark.sql(
        "CREATE DATABASE IDENTIFIER(:name) LOCATION :location",
        {"name": name, "location": location},
    )
    return name


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, so that all consumers see the same rows in the same partitions."""
    get_checkpoint_dir(df.sparkSession)
    checkpointed = df.checkpoint()
    return _owned(
        checkpointed, checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )


def stage(
    df: DataFrame, rows: int | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Eagerly write a DataFrame to scratch Parquet files, partitioned by ``partition_by``, and read it back.

    Unlike a checkpoint, the copy supports column pruning and has accurate size statistics. This suits wide
    rows, and loops, where a checkpoint's size estimate would compound with each iteration. For a narrow result,
    pass an upper bound on the row count as ``rows`` to coalesce the final stage to only the tasks and files needed.
    """
    if rows is not None:
        df = df.coalesce(rows // NARROW_ROWS_PER_TASK + 1)
    path = new_scratch_path(df.sparkSession, "stage")
    _owned(df, path).write.parquet(path, partitionBy=list(partition_by) or None)
    return _owned(df.sparkSession.read.schema(df.schema).parquet(path), path)
