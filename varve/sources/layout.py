"""Sort rows within and across files, and measure how sort order affects table size."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.operators.sets import union_labelled
from varve.operators.skew import deterministic_salt
from varve.scratch import intermediates, stage
from varve.session import (
    run_concurrently,
    get_shuffle_partitions,
    with_session_settings,
)
from varve.sources.tables import TableLayout, replace_table

# Spark pads part-file numbers to five digits; beyond that, file name order no longer matches task order.
MAX_ORDERED_FILES = 100_000

# At 400 bytes per row, sorting one file takes 200 MB of memory.
ROWS_PER_FILE = 500_000

# Concurrent file writers let a task write to partition directories without sorting its rows first.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# The file open cost equals the max partition size, so a scan neither splits nor combines files.
TASK_PER_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "64g",
    "spark.sql.files.openCostInBytes": "64g",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


def cluster_sort(
    df: DataFrame,
    num_partitions: int,
    cluster_by: Sequence[str],
    sort_by: Sequence[str],
) -> DataFrame:
    """Range-partition the rows by ``cluster_by`` and sort each partition by ``sort_by``.

    Salting spreads a skewed key over several adjacent partitions instead of producing one oversized partition.
    """
    partitioned_df = df.withColumn(
        "_spread", deterministic_salt(df)
    ).repartitionByRange(num_partitions, *cluster_by, "_spread")
    return partitioned_df.drop("_spread").sortWithinPartitions(*sort_by)


def export_sorted(df: DataFrame, path: str, sort_by: Sequence[str]) -> None:
    """Write a new Parquet directory that is globally sorted (ascending, nulls first) when read in file name order."""
    num_files = min(get_shuffle_partitions(df.sparkSession), MAX_ORDERED_FILES)
    cluster_sort(df, num_files, sort_by, sort_by).write.option(
        "maxRecordsPerFile", 0
    ).parquet(path)


def add_row_numbers(scan_df: DataFrame, output_column: str = "row_no") -> DataFrame:
    """Number the rows of a Parquet scan from 1, ordered by file name and then by row index within the file.

    Only one count per file is shuffled, not the rows themselves.
    """
    indexed_df = scan_df.select(
        "*", F.col("_metadata.file_name").alias("_file"), "_metadata.row_index"
    )
    preceding_files = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    counts_df = indexed_df.groupBy("_file").count()
    offsets_df = counts_df.select(
        "_file", F.zeroifnull(F.sum("count").over(preceding_files)).alias("_offset")
    )
    if len(scan_df.inputFiles()) <= MAX_ORDERED_FILES:
        offsets_df = F.broadcast(offsets_df)
    row_number = F.col("_offset") + F.col("row_index") + 1
    return indexed_df.join(offsets_df, "_file").select(
        row_number.alias(output_column), *scan_df.columns
    )


def get_file_stats(scan_df: DataFrame) -> DataFrame:
    """Return one row with the ``num_files`` and ``size_bytes`` of a scan's input files, using only the file listing."""
    files_df = scan_df.sparkSession.read.format("binaryFile").load(scan_df.inputFiles())
    return files_df.agg(
        F.count("*").alias("num_files"),
        F.zeroifnull(F.sum("length")).alias("size_bytes"),
    )


@intermediates()
def compare_layouts(
    df: DataFrame,
    table_prefix: str,
    orders: Mapping[str, Sequence[str]],
    checks: Sequence[Column] = (),
    partition_by: tuple[str, ...] = (),
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write the same rows once per sort order, as ``<table_prefix>_<layout>``, and measure each copy.

    The input is computed once and staged in files of at most ``rows_per_file`` rows. Each copy rewrites
    those files one by one, so all copies share the same file boundaries and no sort grows with the table.
    The report contains ``layout``, ``num_rows``, the ``checks`` aggregates (to verify that the copies match),
    ``num_files`` and ``size_bytes``.
    """
    spark = df.sparkSession
    settings = (
        CONCURRENT_WRITER_SETTINGS
        | TASK_PER_FILE_SETTINGS
        | {"spark.sql.files.maxRecordsPerFile": str(rows_per_file)}
    )
    staged_df = stage(with_session_settings(df, settings), partition_by=partition_by)

    def write_and_measure(layout_name: str, sort_by: Sequence[str]) -> DataFrame:
        table_name = f"{table_prefix}_{layout_name}"
        sorted_df = (
            staged_df.sortWithinPartitions(*partition_by, *sort_by)
            if sort_by
            else staged_df
        )
        replace_table(sorted_df, table_name, TableLayout(partition_by))
        table_df = spark.table(table_name)
        file_stats = get_file_stats(table_df).first().asDict()
        summary_df = table_df.agg(F.count("*").alias("num_rows"), *checks)
        return summary_df.withColumns(
            {
                metric: F.lit(value).cast("bigint")
                for metric, value in file_stats.items()
            }
        )

    reports = run_concurrently(
        spark, *[partial(write_and_measure, *entry) for entry in orders.items()]
    )
    return union_labelled("layout", dict(zip(orders, reports)))
