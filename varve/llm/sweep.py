"""Top-k search over a materialized index, in place, for any number of queries.

Queries are broadcast in size-bounded blocks. Each task scans its index partition shard by shard and keeps one
top-k buffer per query throughout, so every shard is pruned with the cost limits from the earlier shards.

If each task emitted ``k`` hits per query, merging them would still shuffle O(queries * tasks) rows. Instead, the
index is scanned in geometrically growing waves, and a task emits only the hits that beat the query's
*threshold*: its ``k``-th best hit from the earlier waves. Rows are assigned to waves by id hash, so fewer than
``k * growth`` rows per wave are expected to beat a threshold, even if a third of the index is the same vector.
Shuffle size therefore grows linearly with the number of queries but only logarithmically with the index size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.runtime import collect_bounded_blocks, prepare_workers, task_memory
from varve.operators.joins import ROW_OVERHEAD_BYTES
from varve.operators.ranking import top_k
from varve.operators.sets import union_all
from varve.scratch import intermediates, stage

# Number of queries processed per vectorized operation.
QUERY_BATCH_SIZE = 128

# The first wave has no thresholds to prune hits with, so its few rows are repartitioned into this many tasks.
FIRST_WAVE_TASKS = 8

BYTES_PER_HIT = 16
MAX_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SearchConfig:
    """Size settings for query blocks (including their top-k buffers), index shards and waves.

    A task holds one block and one shard in memory. Larger blocks mean fewer index scans, and a higher
    ``growth`` means fewer waves with more hits each.
    """

    block_bytes: int = 32 << 20
    shard_bytes: int = 16 << 20
    first_rows: int = 4_096
    growth: int = 16

    def __post_init__(self) -> None:
        if (
            min(self.block_bytes, self.shard_bytes, self.first_rows) < 1
            or self.growth < 2
        ):
            raise ValueError("sizes must be positive, and waves must at least double")

    def waves(self, index: DataFrame) -> list[DataFrame]:
        """Split the index into geometrically growing waves, starting with about ``first_rows`` rows."""
        num_buckets = max(1, ceil(index.count() / self.first_rows))
        bucket = F.pmod(F.xxhash64("id"), F.lit(num_buckets))
        waves = [index.filter(bucket == 0).repartition(FIRST_WAVE_TASKS, "id")]
        next_bucket = 1
        while next_bucket < num_buckets:
            waves.append(
                index.filter(bucket.between(next_bucket, next_bucket * self.growth - 1))
            )
            next_bucket *= self.growth
        return waves


class TopKBuffer:
    """Track the ``k`` lowest-cost rows that beat each query's threshold, breaking ties by smaller id.

    ``queries`` has ``id`` and the threshold columns ``bar_cost`` and ``bar_id``. Empty slots hold the threshold.
    """

    def __init__(self, queries: pa.RecordBatch, k: int):
        self.queries = queries
        self.query_ids = queries["id"].to_numpy()
        self.bar_costs, self.bar_ids = (
            queries[name].to_numpy()[:, None] for name in ("bar_cost", "bar_id")
        )
        self.costs, self.ids = self.bar_costs.repeat(k, axis=1), self.bar_ids.repeat(
            k, axis=1
        )
        self.stride = k

    @property
    def limits(self) -> np.ndarray:
        """The cost above which a row can no longer enter each query's top k."""
        return self.costs[:, -1]

    def takes_ties(self, min_id: int) -> np.ndarray:
        """Return, per query, whether a row with an id of at least ``min_id`` could win a tie at the cost limit."""
        return min_id < self.ids[:, -1]

    def windows(self, num_rows: int, max_size: int) -> Iterator[slice]:
        """Split a shard into windows. A task starts with small ones because cost limits tighten fastest early on."""
        start = 0
        while start < num_rows:
            yield slice(start, min(start + self.stride, num_rows))
            start, self.stride = start + self.stride, min(2 * self.stride, max_size)

    def offer(self, queries: np.ndarray, ids: np.ndarray, costs: np.ndarray) -> None:
        """Merge candidate rows into the top k of the queries at the given positions, excluding self-matches."""
        num_queries, k = self.costs.shape
        is_not_self = ids != self.query_ids[queries]
        queries = np.concatenate(
            [np.repeat(np.arange(num_queries), k), queries[is_not_self]]
        )
        ids = np.append(self.ids, ids[is_not_self])
        costs = np.append(self.costs, costs[is_not_self])
        order = np.lexsort((ids, costs, queries))
        top_indices = order[
            np.searchsorted(queries[order], np.arange(num_queries))[:, None]
            + np.arange(k)
        ]
        self.ids, self.costs = ids[top_indices], costs[top_indices]

    def hits(self) -> pa.RecordBatch:
        """Return the buffered hits as a batch of ``query_id``, ``id`` and ``cost``."""
        filled_slots = np.nonzero(
            (self.costs != self.bar_costs) | (self.ids != self.bar_ids)
        )
        columns = [
            self.query_ids[filled_slots[0]],
            self.ids[filled_slots],
            self.costs[filled_slots],
        ]
        return pa.record_batch(columns, ["query_id", "id", "cost"])


@dataclass(frozen=True)
class SearchMethod:
    """A search strategy whose ``scan`` feeds the rows of a shard, sorted by id, into a list of top-k buffers.

    ``worst`` is an upper bound on cost and determines the cost type. ``query_bytes`` gives the size of a query.
    """

    scan: Callable[[pa.Table, list[TopKBuffer]], None]
    worst: float | int
    query_bytes: Column

    @property
    def hit_schema(self) -> str:
        return f"query_id bigint, id bigint, cost {'double' if isinstance(self.worst, float) else 'bigint'}"


def search_index(
    index: DataFrame,
    queries: DataFrame,
    method: SearchMethod,
    k: int,
    config: SearchConfig,
) -> DataFrame:
    """Return each query's ``k`` lowest-cost rows as materialized ``query_id``, ``place``, ``id`` and ``cost``.

    Both inputs need a unique bigint ``id``. The index is read once per block and wave, so materialize it first.
    """
    if k < 1:
        raise ValueError("a search must ask for at least one row")
    prepare_workers(index.sparkSession)
    waves = config.waves(index)
    bytes_per_query = method.query_bytes + ROW_OVERHEAD_BYTES + k * BYTES_PER_HIT
    with intermediates() as scope:
        blocks = collect_bounded_blocks(
            stage(queries), [F.col("id")], bytes_per_query, config.block_bytes
        )
        results = [
            _search_block(waves, block, method, k, config.shard_bytes)
            for block in blocks
        ]
        return scope.keep(
            results[0] if len(results) == 1 else stage(union_all(results))
        )


def with_thresholds(
    block: pa.Table, max_cost: float | int, kth_hits: pa.Table | None = None
) -> pa.Table:
    """Add the cost and id of each query's ``k``-th hit as its threshold. Queries without one accept every row."""
    costs = np.full(len(block), max_cost)
    ids = np.full(len(block), MAX_ID)
    if kth_hits:
        query_indices = pc.index_in(kth_hits["query_id"], block["id"]).to_numpy()
        costs[query_indices], ids[query_indices] = kth_hits["cost"], kth_hits["id"]
    return (
        block.append_column("bar_cost", [costs])
        .append_column("bar_id", [ids])
        .combine_chunks()
    )


def create_top_k_buffers(block: pa.Table, k: int) -> list[TopKBuffer]:
    """Create empty top-k buffers for a query block returned by ``with_thresholds``."""
    return [
        TopKBuffer(batch, k)
        for batch in block.to_batches(QUERY_BATCH_SIZE)
        if len(batch)
    ]


def _search_block(
    waves: list[DataFrame],
    block: pa.Table,
    method: SearchMethod,
    k: int,
    shard_bytes: int,
) -> DataFrame:
    """Search all waves for one block. Hits are materialized after each wave, so a lost task redoes only its own."""
    spark = waves[0].sparkSession
    with intermediates() as scope:
        top_k_df = None
        for wave in waves:
            kth_hits = (
                None
                if top_k_df is None
                else top_k_df.filter(F.col("place") == k).toArrow()
            )
            broadcast_block = spark.sparkContext.broadcast(
                with_thresholds(block, method.worst, kth_hits)
            )
            try:
                search_fn = partial(
                    _search_partition,
                    block=broadcast_block,
                    scan=method.scan,
                    k=k,
                    shard_bytes=shard_bytes,
                )
                hits_df = wave.mapInArrow(search_fn, method.hit_schema)
                if top_k_df is not None:
                    hits_df = hits_df.unionByName(top_k_df.drop("place"))
                top_k_df = stage(top_k(hits_df, ["cost", "id"], k, per=["query_id"]))
            finally:
                broadcast_block.destroy()
        return scope.keep(top_k_df)


def _search_partition(
    batches: Iterator[pa.RecordBatch],
    block: Broadcast,
    scan: Callable,
    k: int,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    with task_memory():
        buffers = create_top_k_buffers(block.value, k)
        for shard in _iter_shards(batches, shard_bytes):
            scan(shard.sort_by("id"), buffers)
        yield from (buffer.hits() for buffer in buffers)


def _iter_shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= size:
            yield pa.Table.from_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)
