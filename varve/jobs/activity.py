"""Daily activity snapshots: date lists, bitmaps and growth states.

Each ``load_*`` job builds one daily partition from the previous partition and that day's hits. With ``rebuild``,
it computes the partition from all hits instead, to initialise or repair a table. Creating a table with
``buckets`` avoids shuffling the previous snapshot in later loads.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.nulls import all_not_null
from varve.functions.times import ONE_DAY
from varve.operators.datelists import (
    ACTIVE_DATES_COL,
    FORMER_DATES_COL,
    SNAPSHOT_DATE_COL,
    DateListSpec,
    datelist_backfill,
    datelist_step,
    datelist_to_bits,
    merge_late_dates,
)
from varve.operators.days import filter_date_range
from varve.operators.growth import DAILY, count_growth_states, with_growth_states
from varve.operators.joins import join_dimension
from varve.scratch import intermediates, materialize, stage
from varve.session import run_concurrently
from varve.sources.tables import (
    TableLayout,
    SnapshotTable,
    add_partition,
    overwrite_rows,
    get_table_property,
    replace_table,
    set_table_property,
)

USERS = DateListSpec(("user_id",))
USER_BROWSERS = DateListSpec(("user_id", "browser_type"), "device_activity_datelist")
HOSTS = DateListSpec(("host",), "host_activity_datelist")

# Table property that stores the last day completed by the catch-up job.
COMPLETE_THROUGH = "varve.complete_through"


def get_browser_activity_dates(hits: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the dates on which each user was active in each browser. Hits with no matching device are dropped."""
    browsers = materialize(
        devices.select("device_id", "browser_type").fillna("unknown").distinct()
    )
    valid_hits = hits.filter(all_not_null("user_id", "device_id", "event_time"))
    device_dates = valid_hits.select(
        "user_id", "device_id", F.to_date("event_time").alias("event_time")
    )
    return join_dimension(
        device_dates.distinct(), browsers, ["device_id"], skewed_like=device_dates
    )


def load_user_datelists(
    hits: DataFrame,
    target: str,
    day: date,
    rebuild: bool = False,
    buckets: int | None = None,
) -> None:
    """Load the daily snapshot of each user's active dates."""
    table = SnapshotTable(
        hits.sparkSession, target, SNAPSHOT_DATE_COL, USERS.keys, buckets
    )
    table.write(_build_next_snapshot(table, hits, USERS, day, rebuild), day)


@intermediates()
def load_browser_datelists(
    hits: DataFrame,
    devices: DataFrame,
    target: str,
    day: date,
    rebuild: bool = False,
    buckets: int | None = None,
) -> None:
    """Load the daily snapshot of each user's active dates per browser."""
    table = SnapshotTable(
        hits.sparkSession, target, SNAPSHOT_DATE_COL, USER_BROWSERS.keys, buckets
    )
    activity = get_browser_activity_dates(
        filter_date_range(hits, None if rebuild else day, day), devices
    )
    table.write(_build_next_snapshot(table, activity, USER_BROWSERS, day, rebuild), day)


def load_host_datelists(
    hits: DataFrame, target: str, day: date, rebuild: bool = False
) -> None:
    """Load the daily snapshot of the dates on which each host had traffic, including anonymous hits."""
    table = SnapshotTable(hits.sparkSession, target)
    table.write(_build_next_snapshot(table, hits, HOSTS, day, rebuild), day)


def load_growth_states(
    hits: DataFrame,
    target: str,
    day: date,
    rebuild: bool = False,
    buckets: int | None = None,
) -> None:
    """Load one day's snapshot of each user's daily and weekly growth state."""
    table = SnapshotTable(
        hits.sparkSession, target, SNAPSHOT_DATE_COL, USERS.keys, buckets
    )
    table.write(
        with_growth_states(
            _build_next_snapshot(
                table, _cast_user_id_to_string(hits), USERS, day, rebuild
            )
        ),
        day,
    )


def backfill_growth_states(
    hits: DataFrame, target: str, first_day: date, last_day: date
) -> None:
    """Backfill growth states for a date range, with a single shuffle instead of one per day."""
    snapshots = datelist_backfill(hits, USERS, last_day, first_day)
    overwrite_rows(
        with_growth_states(_cast_user_id_to_string(snapshots)),
        target,
        TableLayout((SNAPSHOT_DATE_COL,)),
    )
    for offset in range((last_day - first_day).days + 1):
        add_partition(
            hits.sparkSession, target, {SNAPSHOT_DATE_COL: first_day + offset * ONE_DAY}
        )


def repair_growth_states(late_hits: DataFrame, table: str) -> DataFrame:
    """Merge late-arriving hits into the stored growth states and return the rows whose active dates changed.

    Reads only the late hits and the snapshots from the earliest late hit onwards, and rewrites only the
    snapshots that change. The result matches a full rebuild, so a rerun changes nothing and returns no rows.
    """
    spark = late_hits.sparkSession
    stored_days = SnapshotTable(spark, table).periods(like=date.min)
    late_df = materialize(
        datelist_backfill(
            _cast_user_id_to_string(late_hits),
            USERS,
            max(stored_days, default=date.min),
        )
    )
    earliest_late_day = (
        late_df.agg(F.min(F.array_min(ACTIVE_DATES_COL))).first()[0] or date.max
    )
    candidate_days = sorted(day for day in stored_days if day >= earliest_late_day)

    merged_df = stage(
        merge_late_dates(spark.table(table), late_df, USERS, candidate_days)
    )
    changed_df = merged_df.filter(F.col(ACTIVE_DATES_COL) != F.col(FORMER_DATES_COL))
    changed_days = [
        day for (day,) in changed_df.select(SNAPSHOT_DATE_COL).distinct().collect()
    ]
    overwrite_rows(
        with_growth_states(
            merged_df.filter(F.col(SNAPSHOT_DATE_COL).isin(changed_days)).drop(
                FORMER_DATES_COL
            )
        ),
        table,
    )
    return changed_df.select(
        *USERS.keys,
        SNAPSHOT_DATE_COL,
        F.size(FORMER_DATES_COL).alias("old_active_days"),
        F.size(ACTIVE_DATES_COL).alias("new_active_days"),
        F.when(F.size(FORMER_DATES_COL) > 0, DAILY.state(FORMER_DATES_COL)).alias(
            "old_state"
        ),
        DAILY.state(ACTIVE_DATES_COL).alias("new_state"),
    )


def _cast_user_id_to_string(df: DataFrame) -> DataFrame:
    return df.withColumn("user_id", F.col("user_id").cast("string"))


def _build_next_snapshot(
    table: SnapshotTable, hits: DataFrame, model: DateListSpec, day: date, rebuild: bool
) -> DataFrame:
    if rebuild:
        return datelist_backfill(hits, model, day)
    return datelist_step(table.before(day), hits, model, day)


def load_user_bitmaps(datelists: DataFrame, target: str, day: date) -> None:
    """Load one day's 32-bit activity bitmaps from that day's snapshot of the user date lists."""
    bitmaps = datelist_to_bits(datelists.filter(F.col(SNAPSHOT_DATE_COL) == day), USERS)
    SnapshotTable(datelists.sparkSession, target).write(bitmaps, day)


def rebuild_growth_report(datelists: DataFrame, target: str, day: date) -> None:
    """Rebuild the report of user counts by growth state and day from one snapshot of the user date lists."""
    replace_table(
        count_growth_states(datelists.filter(F.col(SNAPSHOT_DATE_COL) == day)), target
    )


@intermediates()
def catch_up_user_tables(
    hits: DataFrame,
    datelist_table: str,
    growth_table: str,
    first_day: date,
    last_day: date,
) -> None:
    """Load user date lists and growth states day by day, resuming after the last completed day.

    A day is marked complete only after both of its partitions are written. If a run fails partway through
    a day, the next run reprocesses that day, so no snapshot is built on a partial write.
    ``first_day`` is the start date when no progress has been recorded yet.
    """
    spark = hits.sparkSession
    last_completed = get_table_property(spark, growth_table, COMPLETE_THROUGH)
    day = (
        first_day
        if last_completed is None
        else date.fromisoformat(last_completed) + ONE_DAY
    )
    if day > last_day:
        return
    pending_hits = filter_date_range(hits, day, last_day)
    user_dates = materialize(
        pending_hits.select(
            "user_id", F.to_date("event_time").alias("event_time")
        ).distinct()
    )
    while day <= last_day:
        run_concurrently(
            spark,
            partial(load_user_datelists, user_dates, datelist_table, day),
            partial(load_growth_states, user_dates, growth_table, day),
        )
        set_table_property(spark, growth_table, COMPLETE_THROUGH, day)
        day += ONE_DAY
