"""Data skew handling: detect hot keys and salt them to spread their rows across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, FractionalType, VariantType

from varve.scratch import materialize
from varve.session import get_shuffle_partitions

SALT_BUCKETS_COL = "_slices"

# Session config: a key that produces at most this many rows is never salted.
MIN_HOT_ROWS_KEY = "spark.varve.minHotRows"
DEFAULT_MIN_HOT_ROWS = 10_000

# Salt buckets are hashed to tasks and can collide, so each is kept well below the target load per task.
SALT_BUCKETS_PER_TASK = 4


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], exponent: int = 1
) -> DataFrame | None:
    """Return the keys that exceed the target load per task, with their bucket counts in ``SALT_BUCKETS_COL``.

    A key's load is its row count raised to ``exponent``: 1 for a join, 2 for generating pairs of its rows.
    The target is at least the average load per shuffle partition, so there are fewer hot keys than shuffle
    partitions regardless of input size. Returns ``None`` if no key is hot.
    """
    return find_hot_keys_from_counts(
        df.groupBy(*keys).agg(F.count("*").alias("_rows")), keys, "_rows", exponent
    )


def find_hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], count_col: str, exponent: int = 1
) -> DataFrame | None:
    """Find hot keys as ``find_hot_keys`` does, using precomputed row counts in ``count_col``."""
    spark = counts.sparkSession
    min_hot_rows = int(spark.conf.get(MIN_HOT_ROWS_KEY, str(DEFAULT_MIN_HOT_ROWS)))
    key_loads = counts.select(*keys, F.pow(count_col, exponent).alias("_work"))
    target_load = key_loads.agg(
        F.greatest(F.sum("_work") / get_shuffle_partitions(spark), F.lit(min_hot_rows))
    ).scalar()
    load_ratios = key_loads.select(
        *keys, (F.col("_work") / target_load).alias("_shares")
    ).filter("_shares > 1")
    num_buckets = F.ceil(
        F.pow(F.col("_shares") * SALT_BUCKETS_PER_TASK, 1 / exponent)
    ).cast("int")
    hot_keys = materialize(
        load_ratios.select(*keys, num_buckets.alias(SALT_BUCKETS_COL))
    )
    return None if hot_keys.isEmpty() else hot_keys


def with_salt_bucket_counts(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame | None
) -> DataFrame:
    """Add ``SALT_BUCKETS_COL`` from a ``find_hot_keys`` result, defaulting to 1. Null keys can also be hot."""
    if hot_keys is None:
        return df.withColumn(SALT_BUCKETS_COL, F.lit(1))
    lookup = hot_keys.select(
        *[F.col(key).alias(f"_hot_{key}") for key in keys], SALT_BUCKETS_COL
    )
    join_condition = [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in keys]
    joined = df.join(F.broadcast(lookup), join_condition, "left")
    return joined.select(
        *df.columns, F.coalesce(SALT_BUCKETS_COL, F.lit(1)).alias(SALT_BUCKETS_COL)
    )


def explode_salts() -> Column:
    """Return a generator expression that replicates a row once per salt, from 0 to ``SALT_BUCKETS_COL`` - 1."""
    return F.explode(F.sequence(F.lit(0), F.col(SALT_BUCKETS_COL) - 1))


def repartition_salted(
    df: DataFrame, keys: Sequence[str], skewed_like: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys``, salting hot keys across as many tasks as they need.

    Before a partitioned write, this yields one file per small partition without bottlenecking a large one
    on a single writer. Pass ``skewed_like`` to detect hot keys on a DataFrame that is cheaper to read than ``df``.
    """
    with_buckets = with_salt_bucket_counts(
        df, keys, find_hot_keys(df if skewed_like is None else skewed_like, keys)
    )
    salted = with_buckets.withColumn(
        "_slice", F.pmod(deterministic_salt(df), F.col(SALT_BUCKETS_COL))
    )
    return salted.repartition(
        get_shuffle_partitions(df.sparkSession), *keys, "_slice"
    ).select(*df.columns)


def deterministic_salt(df: DataFrame) -> Column:
    """Return a hash that distributes the rows of a key and is stable across task retries.

    A random salt could route a recomputed row to another partition, dropping or duplicating it. The input
    partition ID separates exact duplicates. Fractional columns are excluded because their sums depend on row order.
    """
    stable_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, FractionalType | VariantType)
    ]
    return F.xxhash64(F.spark_partition_id(), *stable_cols)
