"""Cumulative dimensions: one row per entity and period, with the entity's full history in an array.

Historical queries then read a single snapshot and need no shuffle. Raw rows are first aggregated into
*observations*, one per entity and active period, by ``aggregate_best_per_period`` or ``aggregate_items_per_period``.
From these, ``cumulate_backfill`` builds many snapshots at once and ``cumulate_step`` builds the next incrementally.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.arrays import extend
from varve.functions.classify import classify_tiers
from varve.functions.nulls import all_not_null
from varve.functions.times import period_spine
from varve.operators.joins import CURRENT_COL, PREVIOUS_COL, full_outer_join

StaticRule = Literal["first", "greatest"]


@dataclass(frozen=True)
class CumulativeDimension:
    """Column names and tier thresholds for a cumulative dimension.

    ``period`` and ``snapshot`` are the integer period columns of raw rows and snapshots. ``static`` lists
    attribute columns with one value per entity. ``tier`` classifies the latest active period's score
    using the ``cuts`` thresholds, and ``idle`` counts the periods since then.
    """

    keys: tuple[str, ...]
    period: str
    snapshot: str
    static: tuple[str, ...]
    history: str
    tier: str
    cuts: tuple[float, ...]
    idle: str = "years_since_last_active"


def aggregate_best_per_period(
    df: DataFrame, dimension: CumulativeDimension, measures: Sequence[str]
) -> DataFrame:
    """Keep one entry per entity and period: the row with the highest ``measures``, scored by the first measure."""
    best = F.max(F.struct(dimension.period, *measures))
    return _aggregate_per_period(df, dimension, F.array(best), F.max(measures[0]))


def aggregate_items_per_period(
    df: DataFrame,
    dimension: CumulativeDimension,
    fields: Sequence[str],
    order: str,
    score: Column,
) -> DataFrame:
    """Collect one entry per row, sorted by ``order``, and score each period with the aggregate ``score``."""
    items = F.sort_array(
        F.collect_list(F.struct(order, F.struct(*fields).alias("_item")))
    )
    return _aggregate_per_period(df, dimension, items["_item"], score)


def _aggregate_per_period(
    df: DataFrame, dimension: CumulativeDimension, entries: Column, score: Column
) -> DataFrame:
    grain = [*dimension.keys, dimension.period]
    return (
        df.filter(all_not_null(*grain))
        .groupBy(*grain)
        .agg(
            *[F.max(name).alias(name) for name in dimension.static],
            entries.alias(dimension.history),
            classify_tiers(score, dimension.cuts).alias(dimension.tier),
        )
    )


def cumulate_backfill(
    observations: DataFrame,
    dimension: CumulativeDimension,
    last: int,
    first: int | None = None,
    static_rule: StaticRule = "first",
) -> DataFrame:
    """Backfill each entity's snapshots from its first active period, or from ``first``, through ``last``.

    With ``static_rule="first"``, a static column holds the earliest non-null value as of each snapshot, matching
    incremental runs. With ``"greatest"``, every snapshot holds the maximum across all periods.
    Each history is shuffled once, before it is exploded into snapshots.
    """
    period = F.col(dimension.period)
    snapshot = F.col(dimension.snapshot)

    def with_period(name: str) -> Column:
        return F.struct(period.alias("period"), F.col(name).alias("value"))

    if static_rule == "first":
        static_aggs = [
            F.min(F.when(F.isnotnull(name), with_period(name))).alias(name)
            for name in dimension.static
        ]
        static_cols = [
            F.when(F.col(name)["period"] <= snapshot, F.col(name)["value"]).alias(name)
            for name in dimension.static
        ]
    elif static_rule == "greatest":
        static_aggs = [F.max(name).alias(name) for name in dimension.static]
        static_cols = dimension.static
    else:
        raise ValueError(f"unknown rule for static columns: {static_rule}")

    entities = (
        observations.filter(period <= last)
        .groupBy(*dimension.keys)
        .agg(
            F.sort_array(F.collect_list(with_period(dimension.tier))).alias("_tiers"),
            F.sort_array(F.collect_list(with_period(dimension.history)))["value"].alias(
                "_entries"
            ),
            *static_aggs,
        )
    )
    intervals = entities.select("*", F.posexplode("_tiers").alias("_index", "_latest"))
    latest = F.col("_latest")
    num_active_periods = F.col("_index") + 1
    valid_through = F.coalesce(
        F.get("_tiers", num_active_periods)["period"] - 1, F.lit(last)
    )
    periods = period_spine(F.greatest(latest["period"], F.lit(first)), valid_through)
    return intervals.withColumn(dimension.snapshot, periods).select(
        *dimension.keys,
        *static_cols,
        F.flatten(F.slice("_entries", 1, num_active_periods)).alias(dimension.history),
        latest["value"].alias(dimension.tier),
        (snapshot - latest["period"]).alias(dimension.idle),
        (snapshot == latest["period"]).alias("is_active"),
        snapshot,
    )


def cumulate_step(
    previous: DataFrame | None,
    observations: DataFrame,
    dimension: CumulativeDimension,
    period: int,
) -> DataFrame:
    """Build the snapshot for ``period`` from the previous snapshot, if any, and that period's observations.

    Active entities append to their history and get a new tier; inactive entities carry both forward.
    """
    current = observations.filter(F.col(dimension.period) == period)
    if previous is None:
        return cumulate_backfill(current, dimension, period)
    old, new = F.col(PREVIOUS_COL), F.col(CURRENT_COL)
    return full_outer_join(previous, current, dimension.keys).select(
        *dimension.keys,
        *[F.coalesce(old[name], new[name]).alias(name) for name in dimension.static],
        extend(old[dimension.history], new[dimension.history]).alias(dimension.history),
        F.coalesce(new[dimension.tier], old[dimension.tier]).alias(dimension.tier),
        F.when(new.isNull(), old[dimension.idle] + 1)
        .otherwise(0)
        .alias(dimension.idle),
        new.isNotNull().alias("is_active"),
        F.lit(period).alias(dimension.snapshot),
    )


def explode_history(snapshot: DataFrame, dimension: CumulativeDimension) -> DataFrame:
    """Explode a snapshot into one row per history entry, with a 1-based ``entry_no``."""
    entries = snapshot.select(
        *dimension.keys, F.posexplode(dimension.history).alias("_index", "_entry")
    )
    return entries.select(
        *dimension.keys, (F.col("_index") + 1).alias("entry_no"), "_entry.*"
    )


def latest_to_first_ratio(
    snapshot: DataFrame, dimension: CumulativeDimension, field: str
) -> DataFrame:
    """Compute the ratio of ``field`` in the last history entry to the first, treating a zero denominator as 1."""
    first, latest = (
        F.try_element_at(dimension.history, F.lit(index))[field] for index in (1, -1)
    )
    return snapshot.select(
        *dimension.keys,
        first.alias(f"first_{field}"),
        latest.alias(f"latest_{field}"),
        (latest / F.when(first == 0, 1).otherwise(first)).alias(
            "ratio_most_recent_to_first"
        ),
    )
