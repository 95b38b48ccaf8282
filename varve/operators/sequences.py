"""Running totals, rolling sums and streaks over arbitrarily long sequences.

A plain window function processes all rows for a key in one task. These operators split long sequences
into consecutive chunks that run in parallel, and propagate only one summary row per chunk.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.scratch import materialize

# Number of consecutive rows of a key that go in one window partition when computing rolling sums.
STRETCH_BLOCK_ROWS = 10_000


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running ``sums`` and ``maxima`` per key, or over the whole table if there are no keys.

    Rows that tie on ``order`` get the same value, and nulls count as 0 in sums. Each chunk is one range
    partition. Only keys that span a partition boundary need a carry-over from earlier chunks, so there
    are fewer carry-over rows than partitions and they can be broadcast.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_fns = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    values = df.withColumns(
        {name: F.zeroifnull(value) for name, value in sums.items()} | dict(maxima)
    )
    partitioned = values.repartitionByRange(*keys, *order)
    chunks = materialize(partitioned.withColumn("_chunk", F.spark_partition_id()))
    chunk_keys = ["_chunk", *keys]

    chunk_window = Window.partitionBy(*chunk_keys).orderBy(*order)
    local_totals = chunks.withColumns(
        {name: agg_fn(name).over(chunk_window) for name, agg_fn in agg_fns.items()}
    )

    carry_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = chunks.groupBy(*chunk_keys).agg(
        *[agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()]
    )
    carries = summaries.select(
        F.struct(*chunk_keys).alias("_place"),
        F.struct(
            *[
                agg_fn(name).over(carry_window).alias(name)
                for name, agg_fn in agg_fns.items()
            ]
        ).alias("_carry"),
        F.count("*").over(carry_window).alias("_earlier_chunks"),
    ).filter("_earlier_chunks > 0")

    carry = F.col("_carry")
    return local_totals.join(
        F.broadcast(carries), F.struct(*chunk_keys) == F.col("_place"), "left"
    ).select(
        *df.drop(*agg_fns).columns,
        *[(F.col(name) + F.zeroifnull(carry[name])).alias(name) for name in sums],
        *[F.greatest(name, carry[name]).alias(name) for name in maxima],
    )


def find_max_rolling_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, length: int
) -> DataFrame:
    """Find each key's maximum rolling sum over ``length`` consecutive rows, including partial windows.

    ``order`` must be unique within a key. Returns ``num_rows``, ``total``, ``best`` and ``best_end``, a struct
    of the order columns for the first row at which the rolling sum reaches its maximum.
    """
    values = df.select(*keys, *order, value.alias("_sum"))
    running = with_running_totals(
        values, keys, order, sums={"_position": F.lit(1), "_sum": F.col("_sum")}
    )

    # The rolling sum is the running sum minus its value ``length`` rows earlier. Replicate the trailing
    # rows of each block into the next one so that the lag works across block boundaries.
    block_rows = max(STRETCH_BLOCK_ROWS, length)
    own_block = F.expr(f"_position div {block_rows}")
    last_block = F.expr(f"(_position + {length}) div {block_rows}")
    block_window = Window.partitionBy(*keys, "_block").orderBy("_position")
    rolling_sums = (
        running.withColumn("_block", F.explode(F.sequence(own_block, last_block)))
        .withColumn(
            "_stretch", F.col("_sum") - F.lag("_sum", length, 0).over(block_window)
        )
        .filter(F.col("_block") == own_block)
    )
    return rolling_sums.groupBy(*keys).agg(
        F.count("*").alias("num_rows"),
        F.max_by("_sum", "_position").alias("total"),
        F.max("_stretch").alias("best"),
        F.max_by(F.struct(*order), F.struct("_stretch", -F.col("_position"))).alias(
            "best_end"
        ),
    )


def longest_streak(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], condition: Column
) -> DataFrame:
    """Find each key's longest streak of consecutive rows that satisfy ``condition``, taking the earliest on ties.

    A null condition ends a streak. ``order`` must be unique within a key. Returns ``num_rows``, ``longest_streak``,
    and ``streak_start`` and ``streak_end``, structs of the order columns that are null if there is no streak.
    """
    flagged = df.select(
        *keys, *order, F.coalesce(condition, F.lit(False)).alias("_holds")
    )
    numbered = with_running_totals(
        flagged, keys, order, sums={"_breaks": (~F.col("_holds")).cast("int")}
    )
    streak_row = F.when(F.col("_holds"), F.struct(*order))
    streaks = numbered.groupBy(*keys, "_breaks").agg(
        F.count("*").alias("num_rows"),
        F.struct(
            F.count(streak_row).alias("longest_streak"),
            F.min(streak_row).alias("streak_start"),
            F.max(streak_row).alias("streak_end"),
        ).alias("_run"),
    )
    longest = F.max_by("_run", F.struct("_run.longest_streak", -F.col("_breaks")))
    return (
        streaks.groupBy(*keys)
        .agg(F.sum("num_rows").alias("num_rows"), longest.alias("_run"))
        .select(*keys, "num_rows", "_run.*")
    )


def with_calendar_totals(
    df: DataFrame, keys: Sequence[str], day: str, value: str
) -> DataFrame:
    """Add each key's ``running_total`` through the row's day, its ``month_total`` and its ``overall_total``.

    Keys and days must be non-null, and null values count as 0. The windows run over one row per key and
    day, so their size is bounded by the date range.
    """
    key_window = Window.partitionBy(*keys)
    daily = df.groupBy(*keys, day).agg(F.zeroifnull(F.sum(value)).alias("_sum"))
    totals = daily.withColumns(
        {
            "running_total": F.sum("_sum").over(key_window.orderBy(day)),
            "overall_total": F.sum("_sum").over(key_window),
        }
    ).withColumn(
        "month_total",
        F.sum("_sum").over(Window.partitionBy(*keys, F.trunc(day, "month"))),
    )
    return df.join(totals.drop("_sum"), [*keys, day])
