"""Hilbert curve sharding, so that a filter on any of several columns reads only a few shards.

Each dimension is quantised into equal-depth cells, each row's cells are mapped to a Hilbert index, and the
rows are split into contiguous ranges of that index. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.operators.sequences import with_running_totals
from varve.scratch import stage
from varve.session import run_concurrently


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    ties: Sequence[str] = (),
    weight: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard`` and ``slot``, the consecutive position within the shard.

    Existing columns with those names are replaced. Shard row counts differ by at most one. If ``weight`` is
    given (e.g. size in bytes), each shard's weight instead deviates from an even split by less than the largest
    row weight; weights that are null or below 1 count as 1. Rows in the same cell are ordered by ``ties`` and
    can be split at any point, so a hot key simply spans several shards. Nulls sort first in every dimension,
    duplicate rows each get their own slot, and empty input produces empty output.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "there must be a shard, and the curve index must have 1 to 63 bits"
        )
    # Pack the input columns into a struct to avoid name collisions with the temporary columns.
    row_weight = F.lit(1) if weight is None else F.greatest(weight, F.lit(1))
    rows = df.select(
        F.struct("*"), row_weight.cast("bigint"), F.monotonically_increasing_id()
    )
    rows = stage(rows.toDF("row", "load", "serial"))
    row_count, total_weight = rows.agg(
        F.count("*"), F.coalesce(F.sum("load"), F.lit(1))
    ).first()

    binning_jobs = [
        partial(equal_depth_cell, rows, F.col("row")[name], row_count, bits)
        for name in dimensions
    ]
    curve_index = hilbert_index(run_concurrently(df.sparkSession, *binning_jobs), bits)
    sort_keys = {"curve_index": curve_index} | {
        f"tie_{i}": F.col("row")[name] for i, name in enumerate(ties)
    }
    running_totals = {"position": F.lit(1), "through": F.col("load")}
    ranked_df = with_running_totals(
        rows.withColumns(sort_keys), [], [*sort_keys, "serial"], running_totals
    )
    sharded_df = ranked_df.withColumn(
        "shard", F.expr(f"int(((through - load) * {num_shards}BD) div {total_weight})")
    )

    if weight is None:
        sharded_df = sharded_df.withColumn(
            "first",
            F.expr(
                f"(shard * {total_weight}BD + {num_shards - 1}) div {num_shards} + 1"
            ),
        )
    else:
        shard_starts_df = sharded_df.groupBy("shard").agg(
            F.min("position").alias("first")
        )
        sharded_df = sharded_df.join(F.broadcast(shard_starts_df), "shard")
    input_cols = [
        F.col("row")[name].alias(name)
        for name in df.drop("curve_index", "shard", "slot").columns
    ]
    return sharded_df.select(
        *input_cols,
        "curve_index",
        "shard",
        (F.col("position") - F.col("first")).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_hilbert_shards`` to a new Parquet directory, partitioned by shard.

    Each file holds a contiguous range of the curve, which keeps its min/max statistics tight in all dimensions.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def compute_shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return a manifest for shard pruning, with ``num_rows`` and a ``min_`` and ``max_`` column per dimension."""
    bounds = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    return sharded_df.groupBy("shard").agg(F.count("*").alias("num_rows"), *bounds)


def equal_depth_cell(rows: DataFrame, value: Column, count: int, bits: int) -> Column:
    """Bin ``value`` into ``2 ** bits`` order-preserving cells by its midrank among all ``count`` rows.

    Only each cell's lower bound is collected to the driver. Rows are assigned by binary search over the bounds.
    """
    value_counts_df = rows.groupBy(value.alias("value")).count()
    ranked_df = with_running_totals(
        value_counts_df, [], ["value"], {"through": F.col("count")}
    ).filter("value IS NOT NULL")
    cell = F.expr(f"((2 * through - count) * {2**bits}BD) div {2 * max(count, 1)}")
    cell_bounds = sorted(ranked_df.groupBy(cell).agg(F.min("value")).collect())
    if not cell_bounds:
        return F.lit(0)
    cells, lower_bounds = (F.lit(list(column)) for column in zip(*cell_bounds))
    steps = F.lit([1 << bit for bit in reversed(range(len(cell_bounds).bit_length()))])

    def binary_search_step(index: Column, step: Column) -> Column:
        return index + F.when(
            F.get(lower_bounds, index + step) <= value, step
        ).otherwise(0)

    return F.when(value.isNull(), 0).otherwise(
        F.get(cells, F.aggregate(steps, F.lit(0), binary_search_step))
    )


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a point whose coordinates have ``bits`` bits each.

    Starting from the most significant bit, the lower bits are reflected or swapped to match the orientation of
    their sub-cube. Interleaving them then gives the Gray code of the index. See Skilling, "Programming the
    Hilbert curve" (2004). Both passes use ``F.aggregate`` so the expression doesn't double in size at each level.
    """
    num_axes = len(cells)

    def reflect_or_swap(point: Column, step: Column) -> Column:
        level_bit = F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            (bits - 1 - F.floor(step / num_axes)).cast("int"),
        )
        axis, low_mask = step % num_axes, level_bit - 1
        is_bit_set = point[axis].bitwiseAND(level_bit) != 0
        swap_mask = F.when(is_bit_set, 0).otherwise(
            point[0].bitwiseXOR(point[axis]).bitwiseAND(low_mask)
        )
        first_coord = point[0].bitwiseXOR(
            F.when(is_bit_set, low_mask).otherwise(swap_mask)
        )
        other_coords = [
            point[i].bitwiseXOR(F.when(axis == i, swap_mask).otherwise(0))
            for i in range(1, num_axes)
        ]
        return F.array(first_coord, *other_coords)

    def decode_gray_code(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            bit = F.bit_get(
                point[step % num_axes],
                (bits - 1 - F.floor(step / num_axes)).cast("int"),
            )
            return 2 * index + (index + bit) % 2

        return F.aggregate(steps, F.lit(0).cast("bigint"), append_bit)

    steps = F.sequence(F.lit(0), F.lit(bits * num_axes - 1))
    return F.aggregate(
        steps, F.array(*cells).cast("array<bigint>"), reflect_or_swap, decode_gray_code
    )
