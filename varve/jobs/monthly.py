"""Jobs for the reduced fact tables, which store a month of daily metrics per user or host as arrays.

Each ``load_*`` job is incremental and reads only its target table and one day's hits. With ``rebuild``,
it backfills the state as of that day from all hits, to initialize or repair a table. A skipped day would
look like a day without traffic, so it raises an error unless the caller passes ``allow_gaps``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.arrays import first_non_null_position
from varve.functions.times import ONE_DAY
from varve.operators.days import filter_date_range
from varve.operators.reduced import (
    MONTH_START_COL,
    ReducedFactSpec,
    get_common_array_length,
    pivot_first_days,
    reduce_backfill,
    reduce_step,
)
from varve.sources.tables import (
    TableLayout,
    MissingSnapshotError,
    SnapshotTable,
    overwrite_partition,
    overwrite_rows,
    get_table_property,
    read_partition,
    set_table_property,
)

PARTITION_COLUMN = "date_partition"
FIRST_DAYS_COLUMNS = ("num_hits_first_day", "num_hits_second_day", "num_hits_third_day")

# Table property holding the latest loaded day. In multi-metric tables, the key is suffixed with the metric name.
LOADED_THROUGH_PROPERTY = "varve.loaded_through"

USER_HITS = ReducedFactSpec(("user_id",), {"hit_array": "count(*)"}, fill=None)
HOST_ACTIVITY = ReducedFactSpec(
    ("host",), {"hit_array": "count(*)", "unique_visitors": "count(DISTINCT user_id)"}
)
USER_METRICS = {
    "site_hits": ReducedFactSpec(("user_id",), {"metric_array": "count(*)"}),
    "pages_seen": ReducedFactSpec(
        ("user_id",), {"metric_array": "count(DISTINCT url)"}
    ),
}


def load_user_hit_arrays(
    hits: DataFrame, target: str, day: date, rebuild: bool = False
) -> None:
    """Write one day's snapshot of each user's month-to-date daily hit counts. The arrays reset each month."""
    table = SnapshotTable(hits.sparkSession, target, PARTITION_COLUMN)
    if rebuild or day.day == 1:
        hit_arrays = reduce_backfill(
            filter_date_range(hits, day.replace(day=1), day), USER_HITS, day
        )
    else:
        hit_arrays = reduce_step(table.before(day), hits, USER_HITS, day)
    first_hit_date = F.date_add(
        MONTH_START_COL, first_non_null_position("hit_array") - 1
    )
    table.write(
        hit_arrays.select(
            "user_id",
            "hit_array",
            MONTH_START_COL,
            first_hit_date.alias("first_found_date"),
        ),
        day,
    )


def total_first_days(spark: SparkSession, source: str, target: str, day: date) -> None:
    """Write total hits for each of the month's first three days, using one snapshot of the user hit arrays."""
    snapshot = SnapshotTable(spark, source, PARTITION_COLUMN).read(day)
    SnapshotTable(spark, target, PARTITION_COLUMN).write(
        pivot_first_days(snapshot, "hit_array", FIRST_DAYS_COLUMNS), day
    )


def load_user_metric(
    hits: DataFrame,
    target: str,
    day: date,
    metric: str = "site_hits",
    rebuild: bool = False,
    allow_gaps: bool = False,
) -> None:
    """Upsert one day of one metric into the table that holds an array per user, month and metric."""
    if metric not in USER_METRICS:
        raise ValueError(f"unknown metric {metric}: choose from {sorted(USER_METRICS)}")
    _overwrite_month_partition(
        hits,
        USER_METRICS[metric],
        target,
        day,
        {"metric_name": metric},
        rebuild,
        allow_gaps,
    )


def load_host_activity(
    hits: DataFrame,
    target: str,
    day: date,
    rebuild: bool = False,
    allow_gaps: bool = False,
) -> None:
    """Upsert one day into the table that holds each host's monthly arrays of hits and unique visitors."""
    _overwrite_month_partition(
        hits, HOST_ACTIVITY, target, day, {}, rebuild, allow_gaps
    )


def _overwrite_month_partition(
    hits: DataFrame,
    spec: ReducedFactSpec,
    target: str,
    day: date,
    subpartition: dict[str, str],
    rebuild: bool,
    allow_gaps: bool,
) -> None:
    """Overwrite the partition for the day's month and ``subpartition``, after checking its array lengths match."""
    spark = hits.sparkSession
    partition = {MONTH_START_COL: day.replace(day=1)} | subpartition
    property_key = ".".join([LOADED_THROUGH_PROPERTY, *subpartition.values()])
    if rebuild:
        backfilled = reduce_backfill(hits, spec, day)
        output = backfilled.withColumns(
            {column: F.lit(value) for column, value in subpartition.items()}
        )
        overwrite_rows(output, target, TableLayout(tuple(partition)))
        set_table_property(spark, target, property_key, day)
        return
    loaded_through = date.fromisoformat(
        get_table_property(spark, target, property_key) or day.isoformat()
    )
    if day > loaded_through + ONE_DAY and not allow_gaps:
        raise MissingSnapshotError(
            f"{target} is loaded through {loaded_through}, so the days before {day} are missing"
        )
    existing = read_partition(spark, target, partition)
    days_loaded = 0 if existing is None else get_common_array_length(existing, spec)
    overwrite_partition(
        reduce_step(existing, hits, spec, day, days_loaded), target, partition
    )
    set_table_property(spark, target, property_key, max(loaded_through, day))
