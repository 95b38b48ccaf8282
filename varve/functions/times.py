"""Column expressions for dates and UTC timestamps."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)
MICROS_PER_DAY = 86_400_000_000

# Timestamp format used in messages, e.g. 2023-03-31T08:05:09.123Z.
UTC_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"


def in_date_range(time_col: str, start_date: date | None, end_date: date) -> Column:
    """Check whether a timestamp or date falls between ``start_date`` (if given) and ``end_date``, inclusive.

    The column is compared without truncation so that the predicate can be pushed down to the source.
    """
    upper_bound = F.col(time_col) < F.lit(end_date + ONE_DAY)
    return (
        upper_bound
        if start_date is None
        else upper_bound & (F.col(time_col) >= F.lit(start_date))
    )


def micros_of_day(time_col: str) -> Column:
    """Return the wall-clock time as microseconds since midnight."""
    since_midnight = F.col(time_col).cast("timestamp_ntz") - F.to_date(time_col).cast(
        "timestamp_ntz"
    )
    return (since_midnight * 1_000_000).cast("bigint")


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.date_sub(day, F.weekday(day))


def period_spine(start: Column, end: Column, step: int = 1) -> Column:
    """Generate one row per integer or date from ``start`` to ``end``, or no rows if ``start`` is after ``end``.

    Each input row explodes its own range, which avoids a join to a calendar table.
    """
    periods = F.when(start <= end, F.sequence(start, end))
    return F.explode(
        periods if step == 1 else F.filter(periods, lambda _, index: index % step == 0)
    )


def parse_utc(text: Column) -> Column:
    """Parse a timestamp matching ``UTC_TIMESTAMP_PATTERN``. Other formats and invalid dates give null."""
    return F.when(text.rlike(UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp to match ``UTC_TIMESTAMP_PATTERN``. ``date_format`` would use the session time zone."""
    text = to_utc_ntz(timestamp).cast("string")
    milliseconds = F.rpad(text.substr(21, 3), 3, "0")
    return F.concat(
        text.substr(1, 10),
        F.lit("T"),
        text.substr(12, 8),
        F.lit("."),
        milliseconds,
        F.lit("Z"),
    )


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC, regardless of the session time zone."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.unix_micros(timestamp) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


def ntz_to_unix_micros(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to Unix epoch microseconds, regardless of the session time zone."""
    since_epoch = timestamp_ntz - F.expr("TIMESTAMP_NTZ '1970-01-01'")
    return (since_epoch.cast("decimal(18,6)") * 1_000_000).cast("bigint")
