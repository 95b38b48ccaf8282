"""Join helpers that handle skewed keys and dimensions too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from varve.operators.skew import (
    SALT_BUCKETS_COL,
    explode_salts,
    find_hot_keys,
    deterministic_salt,
    with_salt_bucket_counts,
)
from varve.scratch import materialize
from varve.session import get_shuffle_partitions

PREVIOUS_COL = "_previous"
CURRENT_COL = "_current"
NUM_SPLITS_COL = "_pieces"

# Session config key for the broadcast threshold: the maximum measured size of a dimension, in bytes.
BROADCAST_BYTES_KEY = "spark.varve.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# A dimension with more input files than this is assumed too large to broadcast and is not scanned for its size.
MAX_MEASURED_FILES = 2_000

# Hot keys cannot be detected up front in a stream, so every key is salted into this many buckets.
STREAM_SALT_BUCKETS = 16

ROW_OVERHEAD_BYTES = 48
FIXED_WIDTH_TYPES = (
    NumericType | BooleanType | DateType | TimestampType | TimestampNTZType
)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's measured uncompressed size is within the broadcast threshold.

    Spark's own estimate is based on file sizes, which are unreliable for encoded or derived data.
    """
    if len(df.inputFiles()) > MAX_MEASURED_FILES:
        return False
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = F.lit(ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("bigint")
    for field in df.schema:
        if not isinstance(field.dataType, FIXED_WIDTH_TYPES):
            row_bytes += F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension, broadcasting it if it is small enough and using ``join_skewed`` otherwise.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. ``condition`` is an additional join predicate.
    """
    if fits_broadcast(dimension):
        return _join(facts, F.broadcast(dimension), on, how, condition)
    return join_skewed(facts, dimension, on, how, condition, skewed_like)


def join_skewed(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting hot keys to spread their fact rows across partitions.

    Only the dimension rows of hot keys are replicated, once per salt bucket. Detecting hot keys scans the
    facts. If they are expensive to compute, pass their source rows as ``skewed_like``: only its key
    columns are read, and it affects partition balance but never the join result.
    """
    if facts.isStreaming:
        facts, dimension = (
            side.withColumn(SALT_BUCKETS_COL, F.lit(STREAM_SALT_BUCKETS))
            for side in (facts, dimension)
        )
    elif (
        hot_keys_df := find_hot_keys(facts if skewed_like is None else skewed_like, on)
    ) is not None:
        facts, dimension = (
            with_salt_bucket_counts(side, on, hot_keys_df)
            for side in (facts, dimension)
        )
    else:
        return _join(facts, dimension, on, how, condition)
    facts = facts.withColumn(
        "_slice", F.pmod(deterministic_salt(facts), F.col(SALT_BUCKETS_COL)).cast("int")
    )
    dimension = dimension.withColumn("_slice", explode_salts())
    return _join(
        facts.drop(SALT_BUCKETS_COL),
        dimension.drop(SALT_BUCKETS_COL),
        [*on, "_slice"],
        how,
        condition,
    ).drop("_slice")


def self_join_pairs(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    both_ways: bool = False,
    in_place: bool = False,
) -> DataFrame:
    """Self-join rows within each group, returning the group columns and the structs ``left`` and ``right``.

    Use this only when the output itself consists of pairs. ``df`` should already be deduplicated, and is
    scanned several times. Each pair appears once, with the greater ``id_col`` on the left; ``both_ways``
    returns both orders as well as self-pairs. Hot groups are salted and each pair of salt buckets is
    joined separately, so no single task processes a whole hot group. If whole groups are already evenly
    distributed across partitions, set ``in_place`` to join within the existing partitions.
    """
    row_struct = F.struct(*df.drop(*group_cols).columns)
    if in_place:
        left, right = (
            df.select(*group_cols, row_struct.alias(name)) for name in ("left", "right")
        )
        pairs_df = left.join(right.hint("merge"), list(group_cols))
    else:
        pairs_df = _join_pairs_by_tile(df, group_cols, id_col, row_struct)
    if not both_ways:
        pairs_df = pairs_df.filter(F.col("left")[id_col] > F.col("right")[id_col])
    return pairs_df.select(*group_cols, "left", "right")


def _join_pairs_by_tile(
    df: DataFrame, group_cols: Sequence[str], id_col: str, row_struct: Column
) -> DataFrame:
    salted_df = with_salt_bucket_counts(
        df, group_cols, find_hot_keys(df, group_cols, exponent=2)
    ).select(
        *group_cols,
        row_struct.alias("_member"),
        F.pmod(F.xxhash64(id_col), F.col(SALT_BUCKETS_COL)).cast("int").alias("_own"),
        explode_salts().alias("_other"),
    )
    tile_keys = [*group_cols, "_left_slice", "_right_slice"]

    def build_join_side(side: str, other_side: str) -> DataFrame:
        renames = {
            "_member": side,
            "_own": f"_{side}_slice",
            "_other": f"_{other_side}_slice",
        }
        # An explicit partition count stops AQE from coalescing tiles with small input but large join output.
        return salted_df.withColumnsRenamed(renames).repartition(
            get_shuffle_partitions(df.sparkSession), *tile_keys
        )

    return build_join_side("left", "right").join(
        build_join_side("right", "left").hint("merge"), tile_keys
    )


def with_split_counts(
    df: DataFrame,
    keys: Sequence[str],
    rows_per_split: int,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add ``NUM_SPLITS_COL``, the number of splits each non-null key needs before its rows are aggregated.

    Pass precomputed per-key row counts (in a ``_rows`` column) as ``counts`` to avoid an extra scan.
    """
    counts = (
        df.groupBy(*keys).agg(F.count("*").alias("_rows")) if counts is None else counts
    )
    split_counts_df = counts.select(
        *keys, F.ceil(F.col("_rows") / rows_per_split).cast("int").alias(NUM_SPLITS_COL)
    )
    oversized_keys_df = materialize(split_counts_df.filter(F.col(NUM_SPLITS_COL) > 1))
    return join_dimension(df, oversized_keys_df, keys, "left").fillna(
        {NUM_SPLITS_COL: 1}
    )


def full_outer_join(
    previous: DataFrame, current: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two DataFrames with unique, non-null keys, returning one row per key.

    Non-key columns are packed into the structs ``PREVIOUS_COL`` and ``CURRENT_COL``. A struct is null if its
    input lacks the key, which distinguishes a missing row from one whose values are null.
    """

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.struct(*df.drop(*keys).columns).alias(name))

    return pack_values(previous, PREVIOUS_COL).join(
        pack_values(current, CURRENT_COL), list(keys), "full"
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join cannot be broadcast or sliced from the right")
    if condition is None:
        return left.join(right, list(on), how)
    renames = {key: f"_right_{key}" for key in on}
    key_conditions = [
        F.col(key) == F.col(right_key) for key, right_key in renames.items()
    ]
    return left.join(
        right.withColumnsRenamed(renames), [*key_conditions, condition], how
    ).drop(*renames.values())
