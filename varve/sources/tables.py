"""Write catalog tables by full replacement, partition overwrite or periodic snapshot.

Tables are plain Parquet, so each supports only one writer at a time. A fully replaced table is a view over its
current version (or "edition"), ``<name>_edition_<time>_<run>``. Repointing a view is atomic in the catalog, so readers
always see either all the old rows or all the new ones. Previous versions are retained for in-flight readers and for
rollback until their owner drops them. The functions here take the published name and act on its current version.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.functions.times import ONE_DAY
from varve.session import with_session_settings

Period = int | date
Partition = Mapping[str, Period | str | None]

# The catalog's placeholder for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

VERSION_SUFFIX_PATTERN = r"_edition_\d{20}_[0-9a-f]{6}"
VERSION_VIEW_TEMPLATE = "SELECT * FROM {edition}"

# Opening files dominates the cost of a small write, so avoid coalescing its tasks while cores are available.
ADAPTIVE_WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}


@dataclass(frozen=True)
class TableLayout:
    """Partitioning and bucketing spec for a table. The table is bucketed only if ``buckets`` is set."""

    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    buckets: int | None = None

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for ``df`` configured with this layout."""
        writer = df.write.format("parquet")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        if self.buckets:
            writer = writer.bucketBy(self.buckets, *self.bucket_by).sortBy(
                *self.bucket_by
            )
        return writer

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance so each bucket of each partition is written by one task (several if large), avoiding small files.

        Spark sizes the write tasks from this shuffle's own statistics, so ``df`` is computed only once.
        """
        bucket_id = (
            F.pmod(F.hash(*self.bucket_by), F.lit(self.buckets))
            if self.buckets
            else F.lit(0)
        )
        # Apply the settings first: Spark ignores the hint when AQE is disabled, as in a streaming micro-batch.
        bucketed_df = with_session_settings(
            df.withColumn("_bucket", bucket_id), ADAPTIVE_WRITE_SETTINGS
        )
        return bucketed_df.hint("rebalance", *self.partition_by, "_bucket").drop(
            "_bucket"
        )

    def clauses(self) -> str:
        """Render this layout as CREATE TABLE clauses."""
        partition_columns, bucket_columns = (
            ", ".join(f"`{name}`" for name in columns)
            for columns in (self.partition_by, self.bucket_by)
        )
        partition_clause = (
            f" PARTITIONED BY ({partition_columns})" if partition_columns else ""
        )
        bucket_clause = f" CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {self.buckets} BUCKETS"
        return (
            "USING parquet" + partition_clause + (bucket_clause if self.buckets else "")
        )


class MissingSnapshotError(LookupError):
    """Raised when a job requires a snapshot that was never written."""


def ensure_database(spark: SparkSession, table: str) -> None:
    """Create the database of a qualified table name if it does not exist."""
    database = table.rpartition(".")[0]
    if database and not spark.catalog.databaseExists(database):
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    layout: TableLayout = TableLayout(),
) -> None:
    """Create an empty table and its database if they do not exist."""
    ensure_database(spark, name)
    columns_ddl = schema.toNullable().toDDL()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns_ddl}) {layout.clauses()}",
        {"name": name},
    )


def quoted(*names: str) -> str:
    """Format names as a comma-separated list of backtick-quoted SQL identifiers."""
    return ", ".join("`" + name.replace("`", "``") + "`" for name in names)


def get_view_definition(spark: SparkSession, name: str) -> str | None:
    """Return a view's SQL text, or ``None`` if the name is a plain table or does not exist."""
    return (
        _describe_extended(spark, name).get("View Text")
        if spark.catalog.tableExists(name)
        else None
    )


def get_current_version_table(spark: SparkSession, name: str) -> str:
    """Return the version table currently published under ``name``, or ``name`` itself for a plain table."""
    suffixes = re.findall(
        VERSION_SUFFIX_PATTERN, get_view_definition(spark, name) or ""
    )
    return name + suffixes[-1] if suffixes else name


def list_editions(spark: SparkSession, table: str) -> DataFrame:
    """List a table's versions, oldest first. An unpublished version can be dropped once it has no readers."""
    database, _, base_name = table.rpartition(".")
    tables_df = spark.sql(
        "SHOW TABLES IN IDENTIFIER(:name)",
        {"name": database or spark.catalog.currentDatabase()},
    )
    versions_df = tables_df.filter(
        F.col("tableName").rlike(
            f"(?i)^{re.escape(base_name)}{VERSION_SUFFIX_PATTERN}$"
        )
    )
    is_published = (
        F.col("tableName")
        == get_current_version_table(spark, table).rpartition(".")[2].lower()
    )
    qualified_df = versions_df.select(
        F.concat_ws(".", "namespace", "tableName"), is_published
    )
    return qualified_df.toDF("edition", "is_published").orderBy("edition")


def publish(
    spark: SparkSession, name: str, edition: str, query: str = VERSION_VIEW_TEMPLATE
) -> None:
    """Atomically point the view ``name`` at a version table. Spark's CREATE OR REPLACE would take two steps."""
    command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    view, table = (
        ".".join(map(quoted, qualified_name.split(".")))
        for qualified_name in (name, edition)
    )
    spark.sql(f"{command} VIEW {view} AS {query.replace('{edition}', table)}")


@contextmanager
def replacing(
    spark: SparkSession, *names: str, queries: Mapping[str, str] | None = None
) -> Iterator[list[str]]:
    """Yield a new version name for each table for the caller to write and validate, then publish them in order.

    Published data is unchanged until the block succeeds, and a failure during publishing is rolled back.
    ``queries`` maps a table name to a view query over its ``{edition}``; the default selects everything. An existing
    plain table is first renamed to a version, which is the only case where its name is briefly unavailable.
    """

    def rename_table(old_name: str, new_name: str) -> None:
        spark.sql(
            "ALTER TABLE IDENTIFIER(:old) RENAME TO IDENTIFIER(:new)",
            {"old": old_name, "new": new_name},
        )
        # Not every catalog updates partition locations when the table directory moves.
        if "# Partition Information" in _describe_extended(spark, new_name):
            spark.sql(
                "REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", {"name": new_name}
            )

    backup_suffix, new_suffix = (
        f"_edition_{datetime.now(UTC):%Y%m%d%H%M%S%f}_{uuid4().hex[:6]}"
        for _ in range(2)
    )
    with ExitStack() as rollback:
        for name in names:
            rollback.callback(
                spark.sql,
                "DROP TABLE IF EXISTS IDENTIFIER(:name)",
                {"name": name + new_suffix},
            )
        yield [name + new_suffix for name in names]
        for name in names:
            if (previous_query := get_view_definition(spark, name)) is not None:
                rollback.callback(publish, spark, name, name, previous_query)
            else:
                if spark.catalog.tableExists(name):
                    rename_table(name, name + backup_suffix)
                    rollback.callback(rename_table, name + backup_suffix, name)
                rollback.callback(
                    spark.sql, "DROP VIEW IF EXISTS IDENTIFIER(:name)", {"name": name}
                )
            publish(
                spark,
                name,
                name + new_suffix,
                (queries or {}).get(name, VERSION_VIEW_TEMPLATE),
            )
        rollback.pop_all()


def replace_table(
    df: DataFrame, name: str, layout: TableLayout = TableLayout()
) -> None:
    """Write ``df`` as table ``name``. An existing table is replaced only after all rows are written."""
    with replacing(df.sparkSession, name) as (version_table,):
        _append(df, version_table, layout)


def append_table(df: DataFrame, name: str, layout: TableLayout = TableLayout()) -> None:
    """Append rows to a table, creating it if it does not exist."""
    _append(df, resolve_backing_table(df.sparkSession, name), layout)


def _append(df: DataFrame, table: str, layout: TableLayout) -> None:
    ensure_database(df.sparkSession, table)
    layout.writer(df).saveAsTable(table, mode="append")


def resolve_backing_table(spark: SparkSession, name: str) -> str:
    """Return the table to write to or stream from. Views other than pass-throughs are left for Spark to reject."""
    passthrough_match = re.fullmatch(
        rf"SELECT \* FROM \S+({VERSION_SUFFIX_PATTERN})`?",
        get_view_definition(spark, name) or "",
    )
    return name + passthrough_match[1] if passthrough_match else name


def overwrite_rows(
    df: DataFrame, name: str, layout: TableLayout = TableLayout()
) -> None:
    """Dynamically overwrite the partitions present in ``df``, or the whole table if it is unpartitioned.

    An existing table keeps its definition; ``layout`` is only used to create a missing one. Spark stages
    new partitions and commits them after every task has finished, so ``df`` may read the partitions it
    replaces, and a failed task leaves them unchanged.
    """
    _overwrite(df, resolve_backing_table(df.sparkSession, name), layout)


def _overwrite(df: DataFrame, table: str, layout: TableLayout) -> None:
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        # Create the table before inserting so that an interrupted first write can simply be retried.
        create_table(spark, table, df.schema, layout)
    spark.sql(
        """INSERT OVERWRITE IDENTIFIER(:name) WITH ('partitionOverwriteMode' = 'dynamic')
           BY NAME SELECT * FROM {rows}""",
        {"name": table},
        rows=df,
    )


def read_partition(
    spark: SparkSession, name: str, partition: Partition
) -> DataFrame | None:
    """Read one partition, or return ``None`` if the table does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    df = spark.table(name)
    for column, value in partition.items():
        df = df.filter(F.isnull(column) if value is None else F.col(column) == value)
    return df


def overwrite_partition(
    df: DataFrame, name: str, partition: Partition, layout: TableLayout | None = None
) -> None:
    """Overwrite one partition with ``df``. The partition exists afterwards even if ``df`` is empty."""
    spark, name = df.sparkSession, resolve_backing_table(df.sparkSession, name)

    def list_partition_files() -> set[str]:
        existing_df = read_partition(spark, name, partition)
        return set() if existing_df is None else set(existing_df.inputFiles())

    previous_files = list_partition_files()
    partition_df = df.withColumns(
        {column: F.lit(value) for column, value in partition.items()}
    )
    _overwrite(partition_df, name, layout or TableLayout(tuple(partition)))

    if not previous_files:
        add_partition(spark, name, partition)
        return
    spark.catalog.refreshTable(name)
    if list_partition_files() == previous_files:
        # Dynamic overwrite only replaces partitions that receive rows, so an empty result left the old files in place.
        spec, sql_args = _build_partition_spec(name, partition)
        statement = f"INSERT OVERWRITE IDENTIFIER(:name) PARTITION ({spec}) BY NAME SELECT * FROM {{rows}}"
        spark.sql(
            statement,
            sql_args,
            rows=spark.createDataFrame([], partition_df.drop(*partition).schema),
        )


def add_partition(spark: SparkSession, name: str, partition: Partition) -> None:
    """Register a partition in the catalog, so an empty partition can be distinguished from one never written."""
    spec, sql_args = _build_partition_spec(
        resolve_backing_table(spark, name), partition
    )
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS PARTITION ({spec})", sql_args
    )


def _build_partition_spec(name: str, partition: Partition) -> tuple[str, dict]:
    spec = ", ".join(
        f"`{column}` = :value{index}" for index, column in enumerate(partition)
    )
    return spec, {"name": name} | {
        f"value{index}": value for index, value in enumerate(partition.values())
    }


def describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    """Return the DESCRIBE EXTENDED output for a table's current version as a dict."""
    return _describe_extended(spark, get_current_version_table(spark, name))


def _describe_extended(spark: SparkSession, name: str) -> dict[str, str]:
    return dict(
        row[:2]
        for row in spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": name}
        ).collect()
    )


def get_table_layout(spark: SparkSession, name: str) -> TableLayout:
    """Return the partitioning and bucketing of an existing table."""
    metadata = describe_table(spark, name)
    columns = (
        spark.catalog.listColumns(get_current_version_table(spark, name))
        if "# Partition Information" in metadata
        else []
    )
    return TableLayout(
        tuple(column.name for column in columns if column.isPartition),
        tuple(re.findall("`([^`]+)`", metadata.get("Bucket Columns", ""))),
        int(metadata.get("Num Buckets", 0)) or None,
    )


def list_partition_values(spark: SparkSession, name: str) -> set[str]:
    """Return the partition values of a table with a single partition column, as raw catalog strings."""
    partitions = spark.sql(
        "SHOW PARTITIONS IDENTIFIER(:name)",
        {"name": get_current_version_table(spark, name)},
    ).collect()
    return {row.partition.rpartition("=")[2] for row in partitions}


def get_table_property(spark: SparkSession, name: str, key: str) -> str | None:
    """Return a table property, or ``None`` if the table or property does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    properties_df = spark.sql(
        "SHOW TBLPROPERTIES IDENTIFIER(:name)",
        {"name": get_current_version_table(spark, name)},
    )
    return dict(properties_df.collect()).get(key)


def set_table_property(spark: SparkSession, name: str, key: str, value: object) -> None:
    """Set a table property, for example to record a job's progress."""
    sql_args = {
        "name": get_current_version_table(spark, name),
        "key": key,
        "value": str(value),
    }
    spark.sql(
        "ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES (:key = :value)", sql_args
    )


@dataclass(frozen=True)
class SnapshotTable:
    """A table with one partition per day or year, each holding the full state as of that period.

    If the table is created with ``buckets`` on its ``keys``, later steps join to the previous snapshot
    without shuffling it.
    """

    spark: SparkSession
    name: str
    period_column: str = "snapshot_date"
    keys: tuple[str, ...] = ()
    buckets: int | None = None

    def write(self, snapshot_df: DataFrame, period: Period) -> None:
        """Write or overwrite the snapshot for ``period``, leaving other periods unchanged."""
        layout = TableLayout((self.period_column,), self.keys, self.buckets)
        overwrite_partition(
            snapshot_df, self.name, {self.period_column: period}, layout
        )

    def read(self, period: Period) -> DataFrame:
        """Read the snapshot for ``period``, raising ``MissingSnapshotError`` if it was never written."""
        return self._read(period, self.periods(like=period))

    def before(self, period: Period) -> DataFrame | None:
        """Return the previous period's snapshot, or ``None`` if there are no snapshots before ``period``.

        A skipped period is an error, since starting from scratch after a gap would silently lose all history.
        """
        existing_periods = self.periods(like=period)
        if not any(existing < period for existing in existing_periods):
            return None
        return self._read(
            period - (ONE_DAY if isinstance(period, date) else 1), existing_periods
        )

    def _read(self, period: Period, existing_periods: set[Period]) -> DataFrame:
        if period not in existing_periods:
            raise MissingSnapshotError(
                f"{self.name} has no snapshot for {self.period_column} = {period}"
            )
        return self.spark.table(self.name).filter(F.col(self.period_column) == period)

    def periods(self, like: Period) -> set[Period]:
        """Return all periods that have a snapshot, parsed as dates or years to match the type of ``like``."""
        if not self.spark.catalog.tableExists(self.name):
            return set()
        parse = date.fromisoformat if isinstance(like, date) else int
        return {
            parse(value)
            for value in list_partition_values(self.spark, self.name) - {NULL_PARTITION}
        }
