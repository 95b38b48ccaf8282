"""Date range filtering with partition pruning, so that daily jobs scan only the data they need."""

from datetime import date

from pyspark.sql import DataFrame

from varve.functions.times import in_date_range


def filter_date_range(
    events: DataFrame,
    start_date: date | None,
    end_date: date,
    time_col: str = "event_time",
) -> DataFrame:
    """Return events from ``start_date`` (unbounded if ``None``) through ``end_date``, inclusive.

    When filtering on ``event_time``, any ``event_date`` column is assumed to be its date and is filtered too.
    This enables partition pruning on tables partitioned by ``event_date``.
    """
    filtered = events.filter(in_date_range(time_col, start_date, end_date))
    if time_col == "event_time" and "event_date" in events.columns:
        return filtered.filter(in_date_range("event_date", start_date, end_date))
    return filtered
