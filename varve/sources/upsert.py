"""Keyed upserts into Parquet tables, which do not support MERGE.

A keyed table is hash-partitioned into shards by key, so an upsert rewrites only the affected shards.
Each shard is double-buffered: it has two sides, and the table's view exposes the active one. An upsert writes to the
inactive sides and then repoints the view, so it is atomic and never writes to files that a new reader would open.
The table is resharded as it grows, which keeps the cost of updating a single key bounded.
"""

import re
from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.operators.bloom import build_bloom_predicate
from varve.operators.joins import (
    CURRENT_COL,
    PREVIOUS_COL,
    full_outer_join,
    join_dimension,
)
from varve.operators.quality import require_key
from varve.scratch import intermediates, materialize
from varve.session import get_shuffle_partitions
from varve.sources.layout import get_file_stats
from varve.sources.tables import (
    TableLayout,
    append_table,
    get_current_version_table,
    get_table_layout,
    overwrite_rows,
    publish,
    quoted,
    get_table_property,
    replacing,
    get_view_definition,
    set_table_property,
)

SHARD, SIDE = "key_shard", "shard_side"
BY_SHARD = TableLayout((SHARD, SIDE))
MIN_SHARDS, MAX_SHARDS = 16, 100_000

# Session config for the target size of a shard. The table is resharded once shards exceed twice this size.
SHARD_BYTES = "spark.varve.shardBytes"
DEFAULT_SHARD_BYTES = 512 * 1024 * 1024

# Table property that lists the shard key columns.
SHARDED_BY = "varve.sharded_by"


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    replace: Sequence[str],
    version: str | None = None,
) -> DataFrame:
    """Insert rows with new keys; for existing keys, update only the ``replace`` columns, even with nulls.

    An update is skipped if its value in the ``version`` column is lower than the existing row's.
    """
    if invalid_columns := set(replace) - (set(target.columns) - set(keys)):
        raise ValueError(
            f"cannot replace {sorted(invalid_columns)}: not among the target's non-key columns"
        )
    existing, update = F.col(PREVIOUS_COL), F.col(CURRENT_COL)
    if version is not None:
        update = F.when(update[version] < existing[version], None).otherwise(update)

    def merge_column(name: str) -> Column:
        preferred, fallback = (
            (update, existing) if name in replace else (existing, update)
        )
        return (
            F.when(preferred.isNotNull(), preferred[name])
            .otherwise(fallback[name])
            .alias(name)
        )

    joined_df = full_outer_join(target, updates.select(*target.columns), keys)
    return joined_df.select(
        *[name if name in keys else merge_column(name) for name in target.columns]
    )


def replace_keyed_table(
    df: DataFrame, name: str, keys: Sequence[str], shards: int | None = None
) -> None:
    """Create or replace a table sharded by ``keys`` for later upserts, by default with one shard per shuffle partition.

    A shard is the smallest unit that an upsert rewrites. If shards are too large, the next upsert reshards the table.
    """
    spark = df.sparkSession
    sides = "0" * (shards or max(MIN_SHARDS, get_shuffle_partitions(spark)))
    with replacing(spark, name, queries={name: _build_view_sql(df.columns, sides)}) as (
        version_table,
    ):
        append_table(_assign_shard_sides(df, keys, sides), version_table, BY_SHARD)
        set_table_property(spark, version_table, SHARDED_BY, quoted(*sorted(keys)))


@intermediates()
def upsert_table(
    updates: DataFrame,
    name: str,
    keys: Sequence[str],
    replace: Sequence[str],
    version: str | None = None,
) -> None:
    """Upsert into a catalog table, rejecting updates with null or duplicate keys.

    Only the affected shards are read and written, and a failed upsert is safe to retry. A missing or unpartitioned
    table becomes a keyed table. A table partitioned by a subset of its keys keeps its layout, and the affected
    partitions are overwritten. If shards exceed twice ``SHARD_BYTES``, the upsert writes a new, resharded table
    version instead; the table must double in size before that happens again.
    """
    spark = updates.sparkSession
    existing_df = spark.table(name) if spark.catalog.tableExists(name) else None
    # Cast to the table's schema, since a key of a different type could hash to the wrong shard.
    updates = materialize(
        updates
        if existing_df is None
        else updates.select(*existing_df.columns).to(existing_df.schema)
    )
    require_key(updates, keys, f"the updates to {name}")
    if existing_df is None:
        replace_keyed_table(updates, name, keys)
    elif get_table_property(spark, name, SHARDED_BY) == quoted(*sorted(keys)):
        _upsert_shards(updates, name, keys, replace, version)
    elif (partition_by := get_table_layout(spark, name).partition_by) in (
        (),
        BY_SHARD.partition_by,
    ):
        replace_keyed_table(
            upsert(existing_df, updates, keys, replace, version), name, keys
        )
    elif set(partition_by) <= set(keys):
        affected_df = _read_affected_partitions(
            existing_df, updates, list(partition_by)
        )
        overwrite_rows(upsert(affected_df, updates, keys, replace, version), name)
    else:
        raise ValueError(
            f"the keys must include {name}'s partition columns {list(partition_by)}"
        )


def _upsert_shards(
    updates: DataFrame,
    name: str,
    keys: Sequence[str],
    replace: Sequence[str],
    version: str | None,
) -> None:
    spark = updates.sparkSession
    version_table = get_current_version_table(spark, name)
    sides = re.findall("'([01]+)'", get_view_definition(spark, name))[-1]
    if not (
        affected_shards := set(
            updates.agg(F.collect_set(_compute_shard_id(keys, len(sides)))).first()[0]
        )
    ):
        return
    existing_df = (
        spark.table(version_table)
        .filter(_build_active_side_filter(sides))
        .filter(F.col(SHARD).isin(affected_shards))
        .drop(SHARD, SIDE)
    )
    may_have_update = build_bloom_predicate(updates, keys)

    def apply_updates(rows: DataFrame) -> DataFrame:
        """Upsert into ``rows``. Rows ruled out by the Bloom filter bypass the join, avoiding its shuffle and sort."""
        return upsert(
            rows.filter(may_have_update), updates, keys, replace, version
        ).unionByName(rows.filter(~may_have_update))

    # Shards are similar in size, so check the affected ones before listing the files of the whole table.
    is_oversized = _estimate_shard_count(existing_df) > 2 * len(affected_shards)
    if is_oversized and (
        target_shard_count := min(_estimate_shard_count(spark.table(name)), MAX_SHARDS)
    ) > 2 * len(sides):
        replace_keyed_table(
            apply_updates(spark.table(name)), name, keys, target_shard_count
        )
    else:
        new_sides = "".join(
            str(int(side) ^ (shard in affected_shards))
            for shard, side in enumerate(sides)
        )
        overwrite_rows(
            _assign_shard_sides(apply_updates(existing_df), keys, new_sides),
            version_table,
        )
        spark.catalog.refreshTable(version_table)
        publish(
            spark, name, version_table, _build_view_sql(existing_df.columns, new_sides)
        )


def _estimate_shard_count(df: DataFrame) -> int:
    """Estimate the number of shards needed from the size of the input files, without opening them."""
    shard_bytes = int(df.sparkSession.conf.get(SHARD_BYTES, str(DEFAULT_SHARD_BYTES)))
    return ceil(get_file_stats(df).first().size_bytes / shard_bytes)


def _compute_shard_id(keys: Sequence[str], shards: int) -> Column:
    return F.pmod(F.xxhash64(*sorted(keys)), F.lit(shards)).cast("int")


def _assign_shard_sides(rows: DataFrame, keys: Sequence[str], sides: str) -> DataFrame:
    """Add the shard and side columns and arrange the rows for writing. ``sides`` has one digit per shard."""
    sharded_df = rows.withColumn(SHARD, _compute_shard_id(keys, len(sides)))
    return BY_SHARD.arrange(
        sharded_df.withColumn(SIDE, F.expr(_build_side_expr(sides)))
    )


def _build_side_expr(sides: str) -> str:
    return f"split('{sides}', '')[{SHARD}]"


def _build_active_side_filter(sides: str) -> str:
    return f"{SIDE} = {_build_side_expr(sides)}"


def _build_view_sql(columns: Sequence[str], sides: str) -> str:
    return f"SELECT {quoted(*columns)} FROM {{edition}} WHERE {_build_active_side_filter(sides)}"


def _read_affected_partitions(
    table: DataFrame, updates: DataFrame, partition_by: list[str]
) -> DataFrame:
    """Return the rows of the partitions affected by the updates. Literal filters enable partition pruning."""
    partition_values = updates.agg(
        *[F.collect_set(column) for column in partition_by]
    ).first()
    for column, values in zip(partition_by, partition_values):
        table = table.filter(F.col(column).isin(values))
    if len(partition_by) == 1:
        return table
    return join_dimension(
        table, updates.select(*partition_by).distinct(), partition_by, "semi"
    )
