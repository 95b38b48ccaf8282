"""Mergeable, bounded-size sketches for approximate distinct counts and percentiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_COL = "sketch"

# 2^14 HyperLogLog registers take about 16 KB and have a standard error of 0.8%.
REGISTER_BITS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def build_distinct_sketches(
    df: DataFrame, keys: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of each key's distinct values. Unlike distinct counts, sketches can be merged."""
    return df.groupBy(*keys).agg(
        F.hll_sketch_agg(value_col, REGISTER_BITS).alias(SKETCH_COL)
    )


def estimate_distinct_by_period(
    daily: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Merge daily sketches into an ``estimate`` per ``grain`` (day, month, all) and ``period_start``.

    For the ``all`` grain, ``period_start`` is the key's earliest date.
    """
    period_starts = F.create_map(
        F.lit("day"),
        date_col,
        F.lit("month"),
        F.trunc(date_col, "month"),
        F.lit("all"),
        F.lit(None).cast("date"),
    )
    merged = (
        daily.select(
            *keys,
            date_col,
            SKETCH_COL,
            F.explode(period_starts).alias("grain", "_period"),
        )
        .groupBy(*keys, "grain", "_period")
        .agg(
            F.coalesce("_period", F.min(date_col)).alias("period_start"),
            F.hll_sketch_estimate(F.hll_union_agg(SKETCH_COL)).alias("estimate"),
        )
    )
    return merged.drop("_period")


def estimate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Approximate each measure per key and ``percentile``, without interpolation. ``num_rows`` is exact."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = df.groupBy(*keys).agg(
        F.count("*").alias("num_rows"),
        *[
            F.percentile_approx(name, fractions, PERCENTILE_ACCURACY).alias(name)
            for name in measures
        ],
    )
    exploded = summaries.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("_index", "percentile")
    )
    estimates = [F.get(name, F.col("_index")).alias(name) for name in measures]
    return exploded.select(*keys, "percentile", "num_rows", *estimates)
