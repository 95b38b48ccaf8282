"""Helpers for creating, inspecting and configuring Spark sessions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import copy_context
from functools import cache
from pathlib import Path
from typing import Any
from uuid import uuid4
from zipfile import ZipFile

from pyspark import SparkContext, SparkFiles, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "varve", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=DEFAULT_SETTINGS | dict(settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session with ``settings`` overridden. The original, and other threads using it, are unaffected."""
    cloned = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned.conf.getAll.items():
        # The conf also lists static settings requested after startup, which Spark refuses to set at runtime.
        with suppress(AnalysisException):
            cloned.conf.set(key, value)
    for key, value in settings.items():
        cloned.conf.set(key, value)
    cloned.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    return cloned


def with_session_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind ``df`` to a session from ``clone_session``. File scans still use the original session's settings."""
    return rebind_to_session(clone_session(df.sparkSession, settings), df)


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame from another session of the same application to ``spark``."""
    view = f"varve_{uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores.

    Waits for all actions, then returns their results in order or raises the first error in submission order.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


@cache
def ship_package(context: SparkContext) -> None:
    """Zip this package and distribute it to the executors. No-op if it was loaded from a --py-files archive."""
    package_dir = Path(__file__).parent
    if package_dir.is_dir():
        archive_path = Path(
            SparkFiles.getRootDirectory(), "outgoing", f"varve-{uuid4().hex}.zip"
        )
        archive_path.parent.mkdir(exist_ok=True)
        with ZipFile(archive_path, "w", strict_timestamps=False) as zip_file:
            for source_file in package_dir.rglob("*.py"):
                zip_file.write(source_file, source_file.relative_to(package_dir.parent))
        context.addPyFile(str(archive_path))
