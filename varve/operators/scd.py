"""Type 2 slowly changing dimensions (SCD2): one row per range of periods with unchanged entity attributes.

The input must have one row per non-null key and integer period, so the number of periods bounds the
rows per key. A version's start and end are both inclusive, and attribute comparisons are null-safe.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.operators.joins import (
    CURRENT_COL,
    PREVIOUS_COL,
    full_outer_join,
    join_dimension,
)

# Maps (active in the previous period, active in the current period) to an entity's state.
CAREER_STATES = {
    (True, True): "Continued Playing",
    (True, False): "Retired",
    (False, True): "Returned from Retirement",
    (False, False): "Stayed Retired",
}


@dataclass(frozen=True)
class Scd2Spec:
    """Column specification for an SCD2 table. A change in any ``tracked`` column starts a new version."""

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    period: str
    start: str = "start_date"
    end: str = "end_date"

    @property
    def columns(self) -> list[str]:
        return [*self.keys, *self.tracked, self.start, self.end]


def scd2_backfill(snapshots: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Build versions from all snapshots. Values A, B, A yield three versions; a missing period does not split one."""
    key_window = Window.partitionBy(*spec.keys)
    ordered_window = key_window.orderBy(spec.period)
    attributes = F.struct(*spec.tracked)
    changes = snapshots.select(
        *spec.keys,
        *spec.tracked,
        spec.period,
        attributes.eqNullSafe(F.lag(attributes).over(ordered_window)).alias(
            "_unchanged"
        ),
        F.lag(spec.period).over(ordered_window).alias("_period_before"),
        F.max(spec.period).over(key_window).alias("_last_period"),
    ).filter("NOT _unchanged")
    end = F.coalesce(F.lead("_period_before").over(ordered_window), "_last_period")
    versions = changes.withColumns({spec.start: F.col(spec.period), spec.end: end})
    return versions.select(*spec.columns)


def scd2_step(
    versions: DataFrame | None, snapshots: DataFrame, spec: Scd2Spec, period: int
) -> DataFrame:
    """Incrementally merge the snapshot for ``period`` into the versions as of the previous period, if any.

    An open version is either extended or superseded. Entities missing from the snapshot keep their
    versions unchanged. Closed versions, which make up most of the table, bypass the join and are not shuffled.
    """
    incoming = (
        snapshots.filter(F.col(spec.period) == period)
        .withColumns({spec.start: F.col(spec.period), spec.end: F.col(spec.period)})
        .select(*spec.columns)
    )
    if versions is None:
        return incoming
    versions = versions.select(*spec.columns)
    is_open = F.col(spec.end) == period - 1
    old, new = F.col(PREVIOUS_COL), F.col(CURRENT_COL)

    def drop_bounds(version: Column) -> Column:
        return version.dropFields(spec.start, spec.end)

    extended = F.array(old.withField(spec.end, new[spec.end]))
    upserts = F.when(drop_bounds(old) == drop_bounds(new), extended).otherwise(
        F.array_compact(F.array(old, new))
    )
    merged = full_outer_join(versions.filter(is_open), incoming, spec.keys).select(
        *spec.keys, F.inline(upserts)
    )
    return versions.filter(~is_open).unionByName(merged)


def join_point_in_time(
    facts: DataFrame,
    versions: DataFrame,
    spec: Scd2Spec,
    at: Column,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add the tracked columns as of each fact's period ``at``, or nulls if no version was valid then.

    Uses ``join_dimension``, so the facts for a hot key are spread across tasks.
    """
    bound_aliases = {name: f"_version_{name}" for name in (spec.start, spec.end)}
    lookup = versions.select(*spec.columns).withColumnsRenamed(bound_aliases)
    is_valid = at.between(
        F.col(bound_aliases[spec.start]), F.col(bound_aliases[spec.end])
    )
    return join_dimension(facts, lookup, spec.keys, "left", is_valid, skewed_like).drop(
        *bound_aliases.values()
    )


def with_state_changes(
    snapshots: DataFrame,
    keys: Sequence[str],
    period_col: str,
    active_col: str = "is_active",
) -> DataFrame:
    """Label each snapshot with a ``state``: ``New`` in an entity's first period, then one of ``CAREER_STATES``."""
    was_active = F.lag(active_col).over(Window.partitionBy(*keys).orderBy(period_col))
    transitions = [
        F.when(
            (F.col("_was_active") == previous) & (F.col(active_col) == current), state
        )
        for (previous, current), state in CAREER_STATES.items()
    ]
    return snapshots.withColumn("_was_active", was_active).select(
        *keys,
        period_col,
        active_col,
        F.coalesce(*transitions, F.lit("New")).alias("state"),
    )
