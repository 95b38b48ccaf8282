"""Activity bitmaps: about a month of daily activity in 32 bits, with the latest day in the most significant bit.

Bitmaps are stored as ``bigint`` so that the most significant bit is not a sign bit.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BITMAP_WIDTH = 32


def dates_to_bitmap(
    dates: Column | str, as_of: Column | str, include_as_of: bool = False
) -> Column:
    """Encode the dates up to 31 days before ``as_of`` as a bitmap.

    By default ``as_of`` is excluded: the most significant bit is the previous day and the least significant
    bit stays unset. With ``include_as_of``, the most significant bit is ``as_of``.
    """
    min_days_ago = 0 if include_as_of else 1

    def set_date_bit(bitmap: Column, day: Column) -> Column:
        days_ago = F.datediff(as_of, day)
        bit = F.call_function(
            "shiftright", F.lit(1 << (BITMAP_WIDTH - 1)), days_ago - min_days_ago
        )
        return F.when(
            days_ago.between(min_days_ago, BITMAP_WIDTH - 1), bitmap.bitwiseOR(bit)
        ).otherwise(bitmap)

    return F.aggregate(dates, F.lit(0).cast("bigint"), set_date_bit)


def count_active_days(
    bitmap: Column, days: int = BITMAP_WIDTH, skip: int = 0
) -> Column:
    """Count the active days in a window of ``days`` days, after skipping the most recent ``skip`` days."""
    mask = ((1 << days) - 1) << (BITMAP_WIDTH - days - skip)
    return F.bit_count(bitmap.bitwiseAND(mask))


def format_bitmap(bitmap: Column | str) -> Column:
    """Format a bitmap as 32 binary digits, most recent day first."""
    return F.lpad(F.bin(bitmap), BITMAP_WIDTH, "0")
