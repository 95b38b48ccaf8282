"""Date lists: one row per key and snapshot date, with every date on which the key has been active so far.

Each list is sorted in ascending order and has at most one entry per day, regardless of the key's event count.
Events with a null key or timestamp are ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.arrays import extend
from varve.functions.bitmaps import count_active_days, dates_to_bitmap
from varve.functions.nulls import all_not_null
from varve.functions.times import period_spine
from varve.operators.days import filter_date_range
from varve.operators.joins import CURRENT_COL, PREVIOUS_COL, full_outer_join

SNAPSHOT_DATE_COL = "snapshot_date"
ACTIVE_DATES_COL = "dates_active"
FORMER_DATES_COL = "former_dates"
BITMAP_COL = "datelist_int"


@dataclass(frozen=True)
class DateListSpec:
    """Column names for a date list table. ``time`` is the timestamp column of the source events."""

    keys: tuple[str, ...]
    dates: str = ACTIVE_DATES_COL
    time: str = "event_time"


def datelist_backfill(
    events: DataFrame, spec: DateListSpec, day: date, first_day: date | None = None
) -> DataFrame:
    """Build the snapshot for ``day`` from all events, or every snapshot from ``first_day`` through ``day``."""
    datelists = (
        filter_date_range(events, None, day, spec.time)
        .filter(all_not_null(*spec.keys))
        .groupBy(*spec.keys)
        .agg(F.sort_array(F.collect_set(F.to_date(spec.time))).alias(spec.dates))
    )
    if first_day is None:
        return datelists.withColumn(SNAPSHOT_DATE_COL, F.lit(day))
    start = F.greatest(F.lit(first_day), F.col(spec.dates)[0])
    dates_as_of = F.filter(
        spec.dates, lambda active_date: active_date <= F.col(SNAPSHOT_DATE_COL)
    )
    return datelists.withColumn(
        SNAPSHOT_DATE_COL, period_spine(start, F.lit(day))
    ).withColumn(spec.dates, dates_as_of)


def datelist_step(
    previous: DataFrame | None, events: DataFrame, spec: DateListSpec, day: date
) -> DataFrame:
    """Build the snapshot for ``day`` from the previous snapshot, if any, and that day's events."""
    daily_events = filter_date_range(events, day, day, spec.time).filter(
        all_not_null(*spec.keys)
    )
    datelists = (
        daily_events.select(*spec.keys)
        .distinct()
        .withColumn(spec.dates, F.array(F.lit(day)))
    )
    if previous is not None:
        dates = extend(F.col(PREVIOUS_COL)[spec.dates], F.col(CURRENT_COL)[spec.dates])
        joined = full_outer_join(
            previous.select(*spec.keys, spec.dates), datelists, spec.keys
        )
        datelists = joined.select(*spec.keys, dates.alias(spec.dates))
    return datelists.withColumn(SNAPSHOT_DATE_COL, F.lit(day))


def merge_late_dates(
    snapshots: DataFrame,
    late_datelists: DataFrame,
    spec: DateListSpec,
    days: Sequence[date],
) -> DataFrame:
    """Merge late-arriving dates into the snapshots for ``days``, adding only dates up to each snapshot date.

    ``former_dates`` holds each row's dates before the merge, and is empty for keys that are new to the snapshot.
    """
    empty_dates = F.array().cast("array<date>")
    existing = snapshots.filter(F.col(SNAPSHOT_DATE_COL).isin(list(days))).select(
        *spec.keys, SNAPSHOT_DATE_COL, spec.dates
    )
    updates = (
        late_datelists.withColumn(
            SNAPSHOT_DATE_COL, F.explode(F.lit(list(days)).cast("array<date>"))
        )
        .withColumn(
            spec.dates,
            F.filter(
                spec.dates, lambda active_date: active_date <= F.col(SNAPSHOT_DATE_COL)
            ),
        )
        .filter(F.size(spec.dates) > 0)
    )
    former_dates, late_dates = (
        F.coalesce(F.col(side)[spec.dates], empty_dates)
        for side in (PREVIOUS_COL, CURRENT_COL)
    )
    dates = F.sort_array(F.array_union(former_dates, late_dates))
    joined = full_outer_join(existing, updates, [*spec.keys, SNAPSHOT_DATE_COL])
    return joined.select(
        *spec.keys,
        SNAPSHOT_DATE_COL,
        dates.alias(spec.dates),
        former_dates.alias(FORMER_DATES_COL),
    )


def datelist_to_bits(
    snapshots: DataFrame, spec: DateListSpec, include_as_of: bool = False
) -> DataFrame:
    """Replace each date list with a ``datelist_int`` bitmap covering the month before its snapshot date."""
    bits = dates_to_bitmap(spec.dates, SNAPSHOT_DATE_COL, include_as_of)
    return snapshots.select(*spec.keys, bits.alias(BITMAP_COL), SNAPSHOT_DATE_COL)


def compute_activity_metrics(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute active-day counts and activity flags for the month and week, plus a flag for the previous week."""
    bits = F.col(BITMAP_COL)
    monthly_count = count_active_days(bits)
    weekly_count = count_active_days(bits, days=7)
    return bitmaps.select(
        *keys,
        monthly_count.alias("l32"),
        (monthly_count > 0).alias("monthly_active"),
        weekly_count.alias("l7"),
        (weekly_count > 0).alias("weekly_active"),
        (count_active_days(bits, days=7, skip=7) > 0).alias(
            "weekly_active_previous_week"
        ),
    )


def datelists_to_map(snapshots: DataFrame, spec: DateListSpec) -> DataFrame:
    """Aggregate date lists into a map keyed by the last key column, e.g. one row per user with dates by browser."""
    *group_keys, map_key = spec.keys
    entries = F.sort_array(F.collect_list(F.struct(map_key, spec.dates)))
    return snapshots.groupBy(*group_keys, SNAPSHOT_DATE_COL).agg(
        F.map_from_entries(entries).alias(spec.dates)
    )


def datelist_map_to_bits(
    datelist_maps: DataFrame, spec: DateListSpec, include_as_of: bool = False
) -> DataFrame:
    """Add ``datelist_int``, a map with one bitmap per date list, to the output of ``datelists_to_map``."""
    bits = F.transform_values(
        spec.dates,
        lambda _, dates: dates_to_bitmap(dates, SNAPSHOT_DATE_COL, include_as_of),
    )
    return datelist_maps.withColumn(BITMAP_COL, bits)
