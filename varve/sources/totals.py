"""Incremental per-key aggregate tables whose daily update cost is proportional to that day's changes.

A day's keys are spread across the whole table, so rewriting the affected files would rewrite most of it. Sum, min
and max can be combined in any order, so each day is instead stored as its own delta partition next to the compacted
("settled") totals, and the table's view merges them on read. All partitions share the same bucketing by key, so
readers avoid a shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.session import get_shuffle_partitions
from varve.sources.tables import (
    TableLayout,
    append_table,
    get_current_version_table,
    get_table_layout,
    overwrite_partition,
    list_partition_values,
    quoted,
    replacing,
)

PART, SETTLED = "totals_part", "settled"


@dataclass(frozen=True)
class IncrementalAggregateTable:
    """A table with one row per key, where ``totals`` maps each non-key column to its aggregate function.

    Each day is applied exactly once. It becomes visible atomically when its partition is registered in the catalog,
    and that entry also records that it was merged. Days already compacted are tracked in ``<name>_days``.
    """

    spark: SparkSession
    name: str
    keys: tuple[str, ...]
    totals: Mapping[str, Literal["sum", "min", "max"]]

    def rebuild(
        self, df: DataFrame, days_df: DataFrame, num_buckets: int | None = None
    ) -> None:
        """Replace the table with ``df``, covering each ``day`` in ``days_df``. Defaults to one bucket per shuffle task."""
        layout = TableLayout(
            (PART,), self.keys, num_buckets or get_shuffle_partitions(self.spark)
        )
        aggregates = ", ".join(
            f"{function}({quoted(name)}) AS {quoted(name)}"
            for name, function in self.totals.items()
        )
        view_query = f"SELECT {quoted(*self.keys)}, {aggregates} FROM {{edition}} GROUP BY {quoted(*self.keys)}"
        with replacing(
            self.spark, f"{self.name}_days", self.name, queries={self.name: view_query}
        ) as (days_table, version_table):
            append_table(days_df.select("day").distinct(), days_table)
            append_table(
                layout.arrange(self._as_part(df, SETTLED)), version_table, layout
            )

    def has(self, day: date) -> bool:
        """Return whether ``day`` is included in the totals, without scanning the aggregate table."""
        if not self.spark.catalog.tableExists(self.name):
            return False
        return (
            day in self.unsettled_days()
            or not self._settled_days().filter(F.col("day") == day).isEmpty()
        )

    def unsettled_days(self) -> set[date]:
        """Return the days merged since the last ``rebuild`` or ``settle``."""
        return {
            date.fromisoformat(value)
            for value in list_partition_values(self.spark, self.name) - {SETTLED}
        }

    def merge(self, changes_df: DataFrame, day: date) -> None:
        """Add a day's changes unless already merged. Days may arrive out of order and be retried after a failure."""
        if not self.spark.catalog.tableExists(self.name):
            self.rebuild(changes_df.limit(0), self._listed(set()))
        if not self.has(day):
            version_table = get_current_version_table(self.spark, self.name)
            delta_df = get_table_layout(self.spark, version_table).arrange(
                self._as_part(changes_df, day.isoformat())
            )
            overwrite_partition(delta_df, version_table, {PART: day.isoformat()})
            self.spark.catalog.refreshTable(version_table)

    def settle(self, num_buckets: int | None = None) -> None:
        """Compact all merged days into a new table version with one row per key, reducing the file count."""
        days_df = self._settled_days().union(self._listed(self.unsettled_days()))
        self.rebuild(
            self.spark.table(self.name),
            days_df,
            num_buckets or get_table_layout(self.spark, self.name).buckets,
        )

    def _as_part(self, df: DataFrame, partition_value: str) -> DataFrame:
        return df.select(*self.keys, *self.totals, F.lit(partition_value).alias(PART))

    def _listed(self, days: set[date]) -> DataFrame:
        return self.spark.range(1).select(
            F.explode(F.lit(sorted(days)).cast("array<date>")).alias("day")
        )

    def _settled_days(self) -> DataFrame:
        """Read the days table version matching the published totals, even if a run failed between publishing the two."""
        return self.spark.table(
            f"{self.name}_days"
            + get_current_version_table(self.spark, self.name).removeprefix(self.name)
        )
