"""Ranking operators: top-k selection and top-score flags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.operators.joins import join_dimension
from varve.scratch import materialize


def top_k(
    df: DataFrame, order: Sequence[Column | str], k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows by ``order``, overall or ``per`` group, with a 1-based rank in ``place``.

    In both cases each task emits at most ``k`` rows per group.
    """
    candidates = df if per else df.orderBy(*order).limit(k)
    row_num = F.row_number().over(Window.partitionBy(*per).orderBy(*order))
    return candidates.select(
        *per, row_num.alias("place"), *df.drop(*per).columns
    ).filter(F.col("place") <= k)


def flag_top_scores(
    df: DataFrame, score: Column, flag_col: str = "is_top", per: Sequence[str] = ()
) -> DataFrame:
    """Flag every row with the maximum score, overall or ``per`` group. Null scores are never flagged.

    The maximum is aggregated and joined back, because a window would shuffle a whole group to one task.
    """
    rows = materialize(df)
    if not per:
        return rows.withColumn(
            flag_col, F.coalesce(score == rows.agg(F.max(score)).scalar(), F.lit(False))
        )
    rows = rows.withColumn("_group", F.struct(*per))
    max_scores = rows.groupBy("_group").agg(F.max(score).alias("_best"))
    is_top = F.coalesce(score == F.col("_best"), F.lit(False))
    return join_dimension(rows, max_scores, ["_group"]).select(
        *df.columns, is_top.alias(flag_col)
    )
