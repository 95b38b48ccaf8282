"""Union and deduplication operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending a ``label_col`` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def deduplicate(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key by ``order``, with all its columns. Null keys are treated as equal.

    Spark applies the rank limit before the shuffle, so each task shuffles one row per key regardless
    of the number of duplicates.
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_num).filter("_place = 1").drop("_place")


def deduplicate_with_counts(
    df: DataFrame, keys: Sequence[str], priority: Sequence[Column | str]
) -> DataFrame:
    """Keep the row with the highest ``priority`` per key, nulls last, and add the key's row count as ``num_copies``.

    Ties are broken by comparing whole rows, so the result is deterministic. A window count would shuffle
    all of a key's duplicates to one task, whereas this aggregate combines them map-side first.
    """
    top_row = F.max(F.struct(*priority, F.struct(*df.columns).alias("_row")))["_row"]
    deduped = df.groupBy(*keys).agg(
        top_row.alias("_row"), F.count("*").alias("num_copies")
    )
    return deduped.select("_row.*", "num_copies")
