"""Reduced fact tables: one row per key and month, with arrays indexed by day of month.

This stores daily metrics in twelve rows per key per year. Events with a null key or timestamp are ignored.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.arrays import map_to_dense_array, set_array_element
from varve.functions.nulls import all_not_null
from varve.operators.days import filter_date_range
from varve.operators.joins import CURRENT_COL, PREVIOUS_COL, full_outer_join
from varve.operators.quality import ConstraintError

MONTH_START_COL = "month_start"


@dataclass(frozen=True)
class ReducedFactSpec:
    """Column specification for a reduced fact table.

    ``measures`` maps each array column to the SQL aggregate that computes its daily value. ``fill`` is
    the value used for days without events.
    """

    keys: tuple[str, ...]
    measures: Mapping[str, str]
    fill: int | None = 0
    time: str = "event_time"


def reduce_backfill(events: DataFrame, spec: ReducedFactSpec, day: date) -> DataFrame:
    """Backfill the arrays for every month through ``day``. The arrays for the month of ``day`` end on that day."""
    daily = _aggregate_daily(filter_date_range(events, None, day, spec.time), spec)
    length = F.dayofmonth(F.least(F.last_day(MONTH_START_COL), F.lit(day)))
    day_maps = [
        F.map_from_entries(F.collect_list(F.struct(F.dayofmonth("_day"), name))).alias(
            name
        )
        for name in spec.measures
    ]
    monthly = daily.groupBy(
        *spec.keys, F.trunc("_day", "month").alias(MONTH_START_COL)
    ).agg(*day_maps)
    return monthly.withColumns(
        {
            name: map_to_dense_array(F.col(name), length, spec.fill)
            for name in spec.measures
        }
    )


def reduce_step(
    month_df: DataFrame | None,
    events: DataFrame,
    spec: ReducedFactSpec,
    day: date,
    days_loaded: int = 0,
) -> DataFrame:
    """Upsert one day's metrics into the arrays of ``month_df`` and return the updated month.

    New keys are inserted, and keys without events get the fill value. Reloading a day overwrites its
    element. If later days are already loaded, ``days_loaded`` must be the current array length.
    """
    events = filter_date_range(events, day, day, spec.time)
    if month_df is None:
        return reduce_backfill(events, spec, day)
    old = F.col(PREVIOUS_COL)
    new = F.col(CURRENT_COL)
    length = max(day.day, days_loaded)
    arrays = [
        set_array_element(old[name], day.day, new[name], length, spec.fill).alias(name)
        for name in spec.measures
    ]
    joined = full_outer_join(
        month_df.select(*spec.keys, *spec.measures),
        _aggregate_daily(events, spec),
        spec.keys,
    )
    return joined.select(
        *spec.keys, F.lit(day.replace(day=1)).alias(MONTH_START_COL), *arrays
    )


def _aggregate_daily(events: DataFrame, spec: ReducedFactSpec) -> DataFrame:
    return (
        events.filter(all_not_null(*spec.keys))
        .groupBy(*spec.keys, F.to_date(spec.time).alias("_day"))
        .agg(
            *[F.expr(agg_expr).alias(name) for name, agg_expr in spec.measures.items()]
        )
    )


def get_common_array_length(month_df: DataFrame, spec: ReducedFactSpec) -> int:
    """Return the length of a month's arrays, or 0 if there are none. Raise ``ConstraintError`` if lengths differ."""
    sizes = month_df.select(
        F.explode(F.array(*[F.array_size(name) for name in spec.measures])).alias(
            "size"
        )
    )
    min_length, max_length = sizes.agg(F.min("size"), F.max("size")).first()
    if min_length != max_length:
        raise ConstraintError(
            f"one month's arrays have from {min_length} to {max_length} entries"
        )
    return max_length or 0


def sum_arrays_by_position(
    df: DataFrame, keys: Sequence[str], array_col: str
) -> DataFrame:
    """Sum arrays element-wise, returning ``day_index`` (1-based), ``total`` and ``num_entries``.

    Null elements are not counted, and a position with only nulls has a null total.
    """
    exploded = df.select(*keys, F.posexplode(array_col).alias("_index", "_entry"))
    return exploded.groupBy(*keys, (F.col("_index") + 1).alias("day_index")).agg(
        F.sum("_entry").alias("total"), F.count("_entry").alias("num_entries")
    )


def compute_daily_totals(
    monthly: DataFrame, keys: Sequence[str], array_col: str
) -> DataFrame:
    """Aggregate monthly arrays by ``keys`` and explode them into one ``total`` per ``adjusted_date``."""
    sums = sum_arrays_by_position(monthly, [*keys, MONTH_START_COL], array_col)
    adjusted_date = F.date_add(MONTH_START_COL, F.col("day_index") - 1).alias(
        "adjusted_date"
    )
    return sums.select(*keys, MONTH_START_COL, "day_index", adjusted_date, "total")


def pivot_first_days(
    monthly: DataFrame, array_col: str, output_cols: Sequence[str]
) -> DataFrame:
    """Pivot the totals for each month's first days into one column per day. Null and missing elements count as 0."""
    totals = [
        F.zeroifnull(F.sum(F.get(array_col, index))).alias(name)
        for index, name in enumerate(output_cols)
    ]
    return monthly.groupBy(MONTH_START_COL).agg(*totals)
