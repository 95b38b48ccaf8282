"""Daily time series operators: rolling sums, period shares and date gap filling.

The input must have one row per series and day, so window sizes are bounded by the date range.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.times import period_spine
from varve.scratch import materialize


def with_rolling_sums(
    daily: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    frames: Mapping[str, tuple[int, int]],
    calendar: bool = False,
) -> DataFrame:
    """Add a rolling sum per window frame, given as inclusive offsets such as ``(-6, 0)``. Empty frames yield null.

    Offsets are in rows, or in days if ``calendar`` is true. The two differ when a series has gaps.
    """
    window = Window.partitionBy(*keys).orderBy("_day_number")
    frame_between = window.rangeBetween if calendar else window.rowsBetween
    sums = {
        name: F.sum(value_col).over(frame_between(*frame))
        for name, frame in frames.items()
    }
    return (
        daily.withColumn("_day_number", F.unix_date(date_col))
        .withColumns(sums)
        .drop("_day_number")
    )


def with_period_shares(
    daily: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Add ``series_total`` and each day's share of the monthly and series totals."""
    with_total = daily.withColumn(
        "series_total", F.sum(value_col).over(Window.partitionBy(*keys))
    )
    month_total = F.sum(value_col).over(
        Window.partitionBy(*keys, F.trunc(date_col, "month"))
    )
    return with_total.select(
        "*",
        F.try_divide(value_col, month_total).alias("pct_of_month"),
        F.try_divide(value_col, "series_total").alias("pct_of_total"),
    )


def fill_missing_dates(
    daily: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Expand every series to one row per day over the table's full date range, filling missing days with 0.

    ``days_idle`` is the number of days since the series' most recent input row, and is null before its first.
    """
    daily = materialize(daily)
    min_date, max_date = (
        F.lit(bound).cast("date")
        for bound in daily.agg(F.min(date_col), F.max(date_col)).first()
    )
    window = Window.partitionBy(*keys).orderBy(date_col)
    date_ranges = daily.select(
        *keys,
        value_col,
        F.col(date_col).alias("_seen"),
        F.when(F.lag(date_col).over(window).isNull(), min_date)
        .otherwise(F.col(date_col))
        .alias("_from"),
        F.coalesce(F.date_sub(F.lead(date_col).over(window), 1), max_date).alias(
            "_through"
        ),
    )
    days_idle = F.datediff(date_col, "_seen")
    return date_ranges.withColumn(
        date_col, period_spine(F.col("_from"), F.col("_through"))
    ).select(
        *keys,
        date_col,
        F.when(days_idle == 0, F.col(value_col)).otherwise(0).alias(value_col),
        F.when(days_idle >= 0, days_idle).alias("days_idle"),
    )
