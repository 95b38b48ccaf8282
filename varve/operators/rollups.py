"""Multi-grain aggregation with grouping sets, and per-group member lists."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.arrays import array_to_csv
from varve.operators.joins import NUM_SPLITS_COL, with_split_counts

AGGREGATION_LEVEL_COL = "aggregation_level"


def aggregate_grouping_sets(
    df: DataFrame,
    levels: Mapping[str, Sequence[str]],
    measures: Sequence[Column],
    overall: str | None = None,
) -> DataFrame:
    """Aggregate at every named level in a single scan, recording each row's level in ``aggregation_level``.

    Columns that a level does not group by are set to ``overall`` to distinguish them from nulls in the data.
    """
    group_cols = list(
        dict.fromkeys(name for level in levels.values() for name in level)
    )

    def is_level(level: Sequence[str]) -> Column:
        return F.col("_level") == sum(
            1 << bit for bit, name in enumerate(group_cols[::-1]) if name not in level
        )

    def fill_rolled_up(name: str) -> Column:
        level_names = [label for label, level in levels.items() if name in level]
        return F.when(
            F.col(AGGREGATION_LEVEL_COL).isin(level_names), F.col(name)
        ).otherwise(overall)

    grouping_sets = df.groupingSets(
        [list(level) for level in levels.values()], *group_cols
    )
    aggregated = grouping_sets.agg(F.grouping_id().alias("_level"), *measures)
    label = F.coalesce(
        *[F.when(is_level(level), name) for name, level in levels.items()]
    )
    labelled = aggregated.select(
        label.alias(AGGREGATION_LEVEL_COL), *aggregated.drop("_level").columns
    )
    return labelled.withColumns({name: fill_rolled_up(name) for name in group_cols})


def collect_paginated(
    df: DataFrame, keys: Sequence[str], member_col: str, alias: str, page_size: int
) -> DataFrame:
    """Collect each key's members into sorted arrays named ``alias``, of up to roughly ``page_size`` elements.

    ``df`` must have one row per non-null key and member. Larger groups are split across rows identified
    by ``page``, so no single row or task has to hold all of a key's members.
    """
    page = (
        F.pmod(F.xxhash64(member_col), F.col(NUM_SPLITS_COL)).cast("int").alias("page")
    )
    pages = with_split_counts(df, keys, page_size).groupBy(*keys, page)
    return pages.agg(F.sort_array(F.collect_list(member_col)).alias(alias))


def aggregate_member_lists(
    df: DataFrame,
    keys: Sequence[str],
    member_col: str,
    alias: str,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each key's members into an ascending comma-separated list ``alias`` and a count ``num_<alias>``.

    ``df`` must have one row per key and member; null members are omitted. The ``sums`` and ``maxima`` columns
    are aggregated as well. Long lists are range-partitioned, then sorted and serialized in parallel, so the
    final aggregation only concatenates a few partial strings per key.
    """
    count_col = f"num_{alias}"
    aggs = [F.max(column).alias(column) for column in maxima]
    aggs += [F.sum(column).alias(column) for column in sums]
    partitioned = df.repartitionByRange(*keys, member_col).withColumn(
        "_range", F.spark_partition_id()
    )
    csv = F.nullif(array_to_csv(F.sort_array(F.collect_list(member_col))), F.lit(""))
    partials = partitioned.groupBy(*keys, "_range").agg(
        *aggs, csv.alias("_text"), F.count(member_col).alias(count_col)
    )
    merged_csv = F.array_join(
        F.sort_array(F.collect_list(F.struct("_range", "_text")))["_text"], ","
    )
    return partials.groupBy(*keys).agg(
        *aggs, merged_csv.alias(alias), F.sum(count_col).alias(count_col)
    )
