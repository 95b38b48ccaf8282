"""Joins to a bucketed table, using a bucket join where possible and a pre-filtered shuffle join otherwise.

A bucket join avoids a shuffle but runs only one task per bucket, so it works well when those tasks take about
the same time. A bucket with a hot key is too large for a single task, as is every bucket of a table with far
fewer buckets than the cluster has cores.
"""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.operators.bloom import build_bloom_predicate
from varve.operators.joins import fits_broadcast, join_skewed
from varve.operators.sets import union_all
from varve.operators.skew import DEFAULT_MIN_HOT_ROWS, MIN_HOT_ROWS_KEY
from varve.scratch import stage
from varve.session import get_shuffle_partitions
from varve.sources.tables import (
    TableLayout,
    get_current_version_table,
    get_table_layout,
)

# A bucket is overloaded if its row count exceeds both HOT_KEY_FRACTION_DIVISOR times the rows per core and
# HOT_KEYS_PER_BUCKET times the minimum row count for a hot key.
HOT_KEY_FRACTION_DIVISOR = 2
HOT_KEYS_PER_BUCKET = 200


@dataclass(frozen=True)
class BucketedTable:
    """A stored table's DataFrame (``rows``) and its bucketing ``layout``."""

    rows: DataFrame
    layout: TableLayout

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> Self:
        version_table = get_current_version_table(spark, name)
        if not (layout := get_table_layout(spark, version_table)).buckets:
            raise ValueError(f"{name} is not bucketed")
        return cls(spark.table(version_table), layout)

    def overloaded(self) -> set[int]:
        """Return the buckets that would be stragglers in a join. Counts rows per file without reading any column."""
        spark = self.rows.sparkSession
        file_counts = self.rows.groupBy("_metadata.file_name").count()
        bucket_counts = dict(
            file_counts.groupBy(_parse_bucket_id(F.col("file_name")))
            .sum("count")
            .collect()
        )
        rows_per_core = sum(bucket_counts.values()) / min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        min_rows = HOT_KEYS_PER_BUCKET * int(
            spark.conf.get(MIN_HOT_ROWS_KEY, str(DEFAULT_MIN_HOT_ROWS))
        )
        return {
            bucket
            for bucket, count in bucket_counts.items()
            if count > max(HOT_KEY_FRACTION_DIVISOR * rows_per_core, min_rows)
        }

    def read(self, bucket_ids: Collection[int]) -> DataFrame:
        """Read the given buckets, pruning the files of all others."""
        if len(bucket_ids) == self.layout.buckets:
            return self.rows
        return self.rows.filter(
            _parse_bucket_id(F.col("_metadata.file_name")).isin(*bucket_ids)
        )


def join_bucketed(table: str, dimension: DataFrame) -> DataFrame:
    """Inner join a bucketed table to a selective dimension on the table's bucket columns.

    The dimension is broadcast if its measured size is small enough. Otherwise a Bloom filter on its keys drops
    non-matching fact rows during the scan. Most buckets then use a bucket join, which needs no shuffle if the
    dimension is bucketed the same way. Overloaded buckets are shuffled at full parallelism, with hot keys salted.
    """
    facts = BucketedTable.named(dimension.sparkSession, table)
    join_keys = list(facts.layout.bucket_by)
    num_buckets = facts.layout.buckets
    if fits_broadcast(dimension):
        return facts.rows.join(F.broadcast(dimension), join_keys)

    bloom_predicate = build_bloom_predicate(dimension, join_keys)
    overloaded_buckets = facts.overloaded()
    joined_dfs = []
    if normal_buckets := set(range(num_buckets)) - overloaded_buckets:
        joined_dfs.append(
            facts.read(normal_buckets)
            .filter(bloom_predicate)
            .join(dimension, join_keys)
        )
    if overloaded_buckets:
        cast_keys = [
            F.col(key).try_cast(facts.rows.schema[key].dataType) for key in join_keys
        ]
        dimension_subset = dimension.filter(
            F.pmod(F.hash(*cast_keys), F.lit(num_buckets)).isin(*overloaded_buckets)
        )
        # Staging drops the bucketing on both sides and lets hot key detection scan only the filtered rows.
        joined_dfs.append(
            join_skewed(
                stage(facts.read(overloaded_buckets).filter(bloom_predicate)),
                stage(dimension_subset),
                join_keys,
            )
        )
    return union_all(joined_dfs)


def _parse_bucket_id(file_name: Column) -> Column:
    """Extract the bucket ID from a Spark bucket file name of the form ``<task>_<bucket>.<extension>``."""
    return F.substring_index(F.substring_index(file_name, "_", -1), ".", 1).cast("int")
