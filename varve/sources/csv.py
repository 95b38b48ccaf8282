"""Read and write CSV files with headers, in a dialect that round-trips every value.

An empty field is null and ``""`` is an empty string. Quotes are escaped by doubling, whitespace is preserved,
fields may span lines and timestamps keep microsecond precision. Output uses LF line endings. Input may use
LF or CRLF, and may start with a byte-order mark.

Spark's built-in reader cannot split multiline files across tasks and needs an explicit line separator. It is
used when the files are small and few enough to inspect their headers up front. Other files go through
``csv_records``, which splits each file across many tasks.
"""

import re
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from varve.files import FileSystem
from varve.operators.typed import profile_text_columns
from varve.sources.csv_records import (
    FILE_PATH_COLUMN,
    OK,
    SPLIT_BYTES_KEY,
    scan_records,
)

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
FILE_OPTIONS = (
    "recursiveFileLookup",
    "pathGlobFilter",
    "modifiedAfter",
    "modifiedBefore",
)
ROWS_PER_FILE = 1_000_000

MAX_HEADERS = 10_000
HEADER_THREADS = 16


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV to a directory that must not already exist."""
    df.write.options(
        **CSV_OPTIONS, **TIME_FORMATS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    file_column: str | None = None,
    **options,
) -> DataFrame:
    """Read CSV files with the given schema, or as string columns named by the header if there is none.

    The read fails if a header or value does not match the schema. To quarantine such rows instead, use
    ``scan_records``. ``file_column`` adds a column with each row's source file. Extra ``options`` are passed to
    Spark's built-in reader, and any that are not file selection options force that reader to be used.
    """
    # Spark reads an unquoted empty field as the null marker, and any value equal to the marker as null.
    # A random marker that appears in no file therefore keeps empty strings distinct from nulls.
    strict_options = {
        "nullValue": uuid4().hex,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }

    def read(line_sep: str) -> DataFrame:
        return spark.read.options(
            **CSV_OPTIONS | strict_options | {"lineSep": line_sep} | options
        ).csv(path, schema=schema)

    def with_file_column(df: DataFrame) -> DataFrame:
        return (
            df.withColumn(file_column, F.col(FILE_PATH_COLUMN)) if file_column else df
        )

    def build_string_schema() -> StructType:
        return StructType(
            [
                StructField(name.rstrip("\r"), StringType())
                for name in read("\n").columns
            ]
        )

    if "lineSep" in options:
        return with_file_column(read(options["lineSep"]))
    text_df = spark.read.text(
        path, **{key: options[key] for key in FILE_OPTIONS if key in options}
    )
    files = text_df.inputFiles()
    can_split = options.keys() <= set(FILE_OPTIONS) and text_df.columns == ["value"]
    if can_split and (
        len(files) > MAX_HEADERS
        or max(_map_files_concurrently(spark, files, FileSystem.size), default=0)
        > _get_max_partition_bytes(spark)
    ):
        return _validate_scanned_records(
            scan_records(spark, path, schema or build_string_schema(), **options),
            file_column,
        )

    # Detect line separators here, since Spark's auto-detection would alter line breaks inside quoted fields.
    files_by_sep = defaultdict(list)
    for file, header in zip(
        files, _map_files_concurrently(spark, files, FileSystem.first_line)
    ):
        files_by_sep["\r\n" if header.endswith(b"\r") else "\n"].append(
            file.replace(":///", ":/", 1)
        )
    if len(files_by_sep) < 2:
        return with_file_column(read(next(iter(files_by_sep), "\n")))
    minority_sep, majority_sep = sorted(
        files_by_sep, key=lambda line_sep: len(files_by_sep[line_sep])
    )
    schema, uses_minority_sep = schema or build_string_schema(), F.col(
        FILE_PATH_COLUMN
    ).isin(files_by_sep[minority_sep])
    return with_file_column(read(majority_sep).filter(~uses_minority_sep)).unionByName(
        with_file_column(read(minority_sep).filter(uses_minority_sep))
    )


def _map_files_concurrently(
    spark: SparkSession, files: list[str], func: Callable[[FileSystem, str], Any]
) -> list:
    """Apply ``func`` to each file using a thread pool, since the calls are I/O-bound."""
    paths = list(map(unquote, files))
    with ThreadPoolExecutor(HEADER_THREADS) as pool:
        return (
            list(pool.map(partial(func, FileSystem(spark, paths[0])), paths))
            if paths
            else []
        )


def _get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's maximum input partition size in bytes."""
    number, unit = re.fullmatch(
        r"(\d+)([kmgt]?)b?", spark.conf.get(SPLIT_BYTES_KEY).strip().lower()
    ).groups()
    return int(number) * 1024 ** " kmgt".index(unit)


def _validate_scanned_records(records: DataFrame, file_column: str | None) -> DataFrame:
    """Skip blank lines and raise on the first malformed record, matching Spark's built-in reader."""
    records = records.filter("text IS DISTINCT FROM ''")
    malformed = records.filter(F.col("status") != OK).select(
        "status", "record_no", "file"
    )
    if first_malformed := malformed.orderBy("file", "record_no").first():
        raise ValueError("{} in record {} of {}".format(*first_malformed))
    return records.select(
        "values.*", *([F.col("file").alias(file_column)] if file_column else [])
    )


def profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """Profile the columns of CSV files without a schema, reporting counts and types inferred from all rows."""
    return profile_text_columns(read_csv(spark, path))
