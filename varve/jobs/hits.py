"""Jobs that load, restate and aggregate the site's page hits."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.nulls import all_not_null
from varve.functions.text import upper_unicode
from varve.operators.days import filter_date_range
from varve.operators.joins import join_dimension
from varve.operators.rollups import collect_paginated, aggregate_grouping_sets
from varve.operators.sketches import build_distinct_sketches
from varve.operators.skew import repartition_salted
from varve.operators.typed import FieldSpec, split_rejects
from varve.scratch import intermediates, stage
from varve.session import run_concurrently
from varve.sources.csv import read_csv
from varve.sources.layout import compare_layouts, export_sorted
from varve.sources.raw import SCHEMAS
from varve.sources.tables import (
    TableLayout,
    SnapshotTable,
    overwrite_partition,
    overwrite_rows,
    read_partition,
    replace_table,
)

SORT_COLUMNS = ("event_date", "host")
DAILY_LAYOUT = TableLayout(("event_date",))
YEARLY_LAYOUT = TableLayout(("event_year",))

DEVICE_TYPE_COLUMNS = ("os_type", "device_type", "browser_type")
FAMILY_COLUMNS = {
    "browser_type": "browser_family",
    "os_type": "os_family",
    "device_type": "device_family",
}
DASHBOARD_GROUPING_SETS = {"os_type__device_type__browser": DEVICE_TYPE_COLUMNS} | {
    name: (name,) for name in DEVICE_TYPE_COLUMNS
}

HIT_FIELDS = (
    FieldSpec("user_id", "bigint"),
    FieldSpec("device_id", "bigint"),
    FieldSpec("referrer", "string"),
    FieldSpec("host", "string", required=True),
    FieldSpec("url", "string", required=True),
    FieldSpec("event_time", "timestamp_ntz", required=True),
)
DEVICE_FIELDS = (
    FieldSpec("device_id", "bigint", required=True),
    *[FieldSpec(name, "string", required=True) for name in DEVICE_TYPE_COLUMNS],
)

IDS_PER_PAGE = 100_000


def with_event_date(hits: DataFrame) -> DataFrame:
    """Add ``event_date``, which is null when ``event_time`` is null."""
    return hits.withColumn("event_date", F.to_date("event_time"))


@intermediates()
def load_hits_from_csv(
    spark: SparkSession, hits_folder: str, devices_folder: str, target: str
) -> None:
    """Replace ``target`` with hits from CSV, enriched with device families and partitioned by year.

    Each file is sorted by date and host to improve compression and data skipping. The sort is within
    partitions, so the hits are not shuffled as long as the devices are small enough to broadcast.
    """
    hits = with_event_date(read_csv(spark, hits_folder, SCHEMAS["web_events"]))
    devices = stage(
        read_csv(spark, devices_folder, SCHEMAS["devices"]).select(
            "device_id", *FAMILY_COLUMNS
        )
    )
    joined = join_dimension(
        hits, devices.withColumnsRenamed(FAMILY_COLUMNS), ["device_id"], "left"
    )
    enriched = joined.select(
        "url", "referrer", *FAMILY_COLUMNS.values(), "host", "event_time", "event_date"
    )
    enriched = enriched.withColumn("event_year", F.year("event_date"))
    replace_table(
        enriched.sortWithinPartitions("event_year", *SORT_COLUMNS),
        target,
        YEARLY_LAYOUT,
    )


def read_typed_hits(
    spark: SparkSession, hits_folder: str, devices_folder: str, quarantine: str
) -> DataFrame:
    """Read and validate hit and device CSV files, then join devices to hits that have user and device IDs.

    Rows with a missing required field or a value of the wrong type are written, with their rejection
    reasons, to the tables ``<quarantine>_hits`` and ``<quarantine>_devices``.
    """

    def read_and_validate(
        folder: str, fields: tuple[FieldSpec, ...], rejects_table: str
    ) -> DataFrame:
        accepted, rejected = split_rejects(stage(read_csv(spark, folder)), fields)
        replace_table(rejected, rejects_table)
        return accepted.select(*[field.name for field in fields])

    hits, devices = run_concurrently(
        spark,
        partial(read_and_validate, hits_folder, HIT_FIELDS, f"{quarantine}_hits"),
        partial(
            read_and_validate, devices_folder, DEVICE_FIELDS, f"{quarantine}_devices"
        ),
    )
    identified_hits = hits.filter(all_not_null("user_id", "device_id")).fillna(
        {"referrer": "unknown"}
    )
    devices = devices.withColumn("browser_type", upper_unicode("browser_type"))
    return join_dimension(identified_hits, devices, ["device_id"]).select(
        "user_id", "device_id", *FAMILY_COLUMNS, "referrer", "host", "url", "event_time"
    )


def compare_hit_layouts(
    hits: DataFrame, devices: DataFrame, table_prefix: str
) -> DataFrame:
    """Write sorted and unsorted copies of the hits joined to devices, and report the size of each table."""
    enriched = with_event_date(join_dimension(hits, devices, ["device_id"], "left"))
    return compare_layouts(
        enriched.withColumn("event_year", F.year("event_date")),
        table_prefix,
        orders={"sorted": SORT_COLUMNS, "unsorted": ()},
        checks=[F.count_distinct("event_date").alias("num_days")],
        partition_by=YEARLY_LAYOUT.partition_by,
    )


def export_hits(hits: DataFrame, folder: str) -> None:
    """Export all hits to a new folder, globally sorted by date and host."""
    export_sorted(with_event_date(hits), folder, SORT_COLUMNS)


@intermediates()
def store_hits_by_day(hits: DataFrame, target: str) -> None:
    """Replace ``target`` with all hits, partitioned by day. Skewed days are salted across several files."""
    replace_table(
        repartition_salted(with_event_date(hits), DAILY_LAYOUT.partition_by),
        target,
        DAILY_LAYOUT,
    )


def restate_day(spark: SparkSession, table: str, day: date) -> None:
    """Deduplicate one day's partition of the hits table, leaving other partitions unchanged."""
    deduplicated = spark.table(table).filter(F.col("event_date") == day).distinct()
    overwrite_rows(deduplicated, table)


def rebuild_device_dashboard(hits: DataFrame, devices: DataFrame, target: str) -> None:
    """Rebuild the dashboard table of hit counts by OS, device and browser, both combined and individually.

    Both sides are pre-aggregated per device, so hot keys and duplicate device rows do not inflate the join.
    """
    hit_counts = hits.groupBy("device_id").agg(F.count("*").alias("hits"))
    filled_devices = devices.fillna("unknown")
    device_counts = filled_devices.groupBy("device_id", *DEVICE_TYPE_COLUMNS).agg(
        F.count("*").alias("listings")
    )
    total_hits = F.sum(F.col("hits") * F.col("listings")).alias("number_of_hits")
    joined = hit_counts.join(device_counts, "device_id")
    replace_table(
        aggregate_grouping_sets(
            joined, DASHBOARD_GROUPING_SETS, [total_hits], overall="(overall)"
        ),
        target,
    )


def count_hits_per_user_and_device(hits: DataFrame) -> DataFrame:
    """Count hits and collect distinct hosts per non-null user and device. Null devices form their own group."""
    grouped = hits.filter(all_not_null("user_id")).groupBy("user_id", "device_id")
    return grouped.agg(
        F.count("*").alias("event_counts"),
        F.sort_array(F.collect_set("host")).alias("hosts"),
    )


@intermediates()
def stage_user_devices(
    hits: DataFrame,
    devices: DataFrame,
    staging: str,
    user_table: str,
    device_table: str,
    day: date,
) -> None:
    """Aggregate hits per user and device into a staging table, then derive per-user and per-device rollups.

    Each table gets a ``ds`` partition for the day. The rollups read the staged partition instead of a
    cache, so no memory is held and the aggregate survives executor loss. ID lists are paginated because
    a shared device can have unbounded users and a crawler unbounded devices. Hit counts are stored
    separately in ``<user_table>_totals``, one row per user, so they can be summed without double counting.
    """
    spark = hits.sparkSession
    staging_table = SnapshotTable(spark, staging, "ds")
    staging_table.write(count_hits_per_user_and_device(hits), day)
    user_devices = staging_table.read(day)
    run_concurrently(
        spark,
        lambda: overwrite_partition(
            _collect_devices_per_user(user_devices), user_table, {"ds": day}
        ),
        lambda: overwrite_partition(
            _aggregate_hits_per_user(user_devices), f"{user_table}_totals", {"ds": day}
        ),
        lambda: overwrite_partition(
            _collect_users_per_device(user_devices, devices), device_table, {"ds": day}
        ),
    )


def _collect_devices_per_user(user_devices: DataFrame) -> DataFrame:
    return collect_paginated(
        user_devices, ["user_id"], "device_id", "devices", IDS_PER_PAGE
    )


def _aggregate_hits_per_user(user_devices: DataFrame) -> DataFrame:
    return user_devices.groupBy("user_id").agg(
        F.max("event_counts").alias("max_device_hits"),
        F.sum("event_counts").alias("total_hits"),
    )


def _collect_users_per_device(user_devices: DataFrame, devices: DataFrame) -> DataFrame:
    pages = collect_paginated(
        user_devices.filter(all_not_null("device_id")),
        ["device_id"],
        "user_id",
        "users",
        IDS_PER_PAGE,
    )
    return (
        devices.select("device_id", "device_type").distinct().join(pages, "device_id")
    )


def store_visitor_sketches(
    hits: DataFrame, target: str, day: date | None = None
) -> None:
    """Write mergeable distinct-visitor sketches per host and day, for ``day`` or for all days if it is omitted.

    The sketches are small, so the table is partitioned by month and a single day is merged into its month.
    """
    visits = hits if day is None else filter_date_range(hits, day, day)
    visits = with_event_date(
        visits.filter(all_not_null("host", "user_id", "event_time"))
    )
    sketches = build_distinct_sketches(visits, ["host", "event_date"], "user_id")
    sketches = sketches.withColumn("month_start", F.trunc("event_date", "month"))
    if day is None:
        replace_table(sketches, target, TableLayout(("month_start",)))
        return
    partition = {"month_start": day.replace(day=1)}
    if (existing := read_partition(hits.sparkSession, target, partition)) is not None:
        sketches = sketches.unionByName(existing.filter(F.col("event_date") != day))
    overwrite_partition(sketches, target, partition)
