"""Sinks that write each micro-batch to a catalog table idempotently."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from varve.operators.geo import geolocate
from varve.operators.joins import CURRENT_COL, PREVIOUS_COL, full_outer_join
from varve.scratch import intermediates, materialize
from varve.sources.tables import (
    TableLayout,
    append_table,
    create_table,
    get_current_version_table,
    overwrite_rows,
    get_table_property,
    set_table_property,
)
from varve.streaming.runner import CheckpointMismatchError, StreamOutput, StreamConfig

# Table properties: the ID of the query that owns a table, and the version of an IP range table.
OWNER_PROPERTY = "varve.stream"
VERSION_PROPERTY = "varve.edition"

ACTIVITY_SCHEMA = "host string, num_hits bigint, unique_visitors bigint, last_batch bigint, event_date date"
ARRIVAL_DATE_LAYOUT = TableLayout(("arrival_date",))


@dataclass(frozen=True)
class HostActivitySink:
    """Upserts the updated counts from ``track_host_activity`` into a table partitioned by day.

    Each row records the last batch applied to it, so a retried batch does not double-count visitors.
    """

    name: str

    def start(self, output: StreamOutput, config: StreamConfig) -> StreamingQuery:
        create_table(
            output.rows.sparkSession,
            self.name,
            StructType.fromDDL(ACTIVITY_SCHEMA),
            TableLayout(("event_date",)),
        )
        return (
            _build_table_writer(output, config, self.name, self._merge)
            .outputMode("update")
            .start()
        )

    def _merge(self, counts_df: DataFrame, batch_id: int) -> None:
        spark = counts_df.sparkSession
        keys = ["host", "event_date"]
        is_total = F.isnull("visitor")
        total_hits = F.max(F.when(is_total, F.col("hits")))
        new_visitors = F.count_if(~is_total & F.col("is_new"))
        changes_df = materialize(
            counts_df.groupBy(*keys).agg(
                total_hits.alias("hits"), new_visitors.alias("new")
            )
        )
        event_dates = changes_df.agg(F.collect_set("event_date")).first()[0]
        affected_df = spark.table(self.name).filter(
            F.col("event_date").isin(event_dates)
        )

        existing = F.col(PREVIOUS_COL)
        change = F.col(CURRENT_COL)
        updated_row = F.struct(
            change["hits"].alias("num_hits"),
            (F.zeroifnull(existing["unique_visitors"]) + change["new"]).alias(
                "unique_visitors"
            ),
            F.lit(batch_id).cast("bigint").alias("last_batch"),
        )
        merged_row = F.when(
            change.isNull() | (existing["last_batch"] >= batch_id), existing
        ).otherwise(updated_row)
        merged_df = (
            full_outer_join(affected_df, changes_df, keys)
            .withColumn("row", merged_row)
            .select(*keys, "row.*")
        )
        overwrite_rows(
            merged_df.repartition(spark.sparkContext.defaultParallelism, "event_date"),
            self.name,
        )


@dataclass(frozen=True)
class GeolocatedHitsSink:
    """Geolocates and appends hits, using the version of the ``ranges`` table that is current when each batch runs."""

    name: str
    ranges: str

    def start(self, output: StreamOutput, config: StreamConfig) -> StreamingQuery:
        batch_counter = count()

        def append_batch(hits_df: DataFrame, batch_id: int) -> None:
            # Only the first batch of a run can have been fully or partially written by a previous run.
            if next(batch_counter) == 0:
                arrival_dates = hits_df.agg(F.collect_set("arrival_date")).first()[0]
                existing_df = hits_df.sparkSession.table(self.name).filter(
                    F.col("arrival_date").isin(arrival_dates)
                )
                hits_df = hits_df.join(existing_df, list(output.key), "anti")
            append_table(self._locate(hits_df), self.name, ARRIVAL_DATE_LAYOUT)

        spark = output.rows.sparkSession
        create_table(
            spark,
            self.name,
            self._locate(spark.createDataFrame([], output.rows.schema)).schema,
            ARRIVAL_DATE_LAYOUT,
        )
        return _build_table_writer(output, config, self.name, append_batch).start()

    def _locate(self, hits_df: DataFrame) -> DataFrame:
        """Geolocate hits, pinning one table version so its ranges and version number match despite concurrent writes."""
        spark = hits_df.sparkSession
        ranges_table = get_current_version_table(spark, self.ranges)
        spark.catalog.refreshTable(ranges_table)
        version = F.lit(get_table_property(spark, ranges_table, VERSION_PROPERTY)).cast(
            "int"
        )
        return geolocate(hits_df, spark.table(ranges_table)).withColumn(
            "edition", version
        )


def _build_table_writer(
    output: StreamOutput,
    config: StreamConfig,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that passes each batch to ``write_batch``, failing if another stream owns the table."""

    @intermediates()
    def write_if_owner(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        owner_id = get_table_property(spark, name, OWNER_PROPERTY)
        if owner_id is None:
            set_table_property(spark, name, OWNER_PROPERTY, query_id)
        elif owner_id != query_id:
            raise CheckpointMismatchError(
                f"{name} belongs to another checkpoint: use that one, or a new table"
            )
        write_batch(batch_df, batch_id)
        # Batches run in a separate session, so the job's session would otherwise keep a stale file listing.
        output.rows.sparkSession.catalog.refreshTable(name)

    return config.writer(output.rows).foreachBatch(write_if_owner)
