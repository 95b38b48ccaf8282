"""Approximate nearest neighbour search using randomly rotated one-bit codes.

Each vector is centred, randomly rotated and quantized to the signs of its components. Those bits and two
scalars give an unbiased estimate of its distance to any query, along with an error bound. Exact distances are
computed only for vectors whose lower bound could still beat the current k-th nearest. See Gao and Long,
"RaBitQ" (SIGMOD 2024).

Each vector is stored alongside its code and reranked in the task that reads it, which avoids shuffling
either the vectors or each query's large candidate set.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm.runtime import prepare_workers
from varve.llm.storage import load_arrays, save_arrays
from varve.llm.sweep import SearchMethod, TopKBuffer, SearchConfig, search_index
from varve.scratch import intermediates, stage

CODE_SCHEMA = (
    "id bigint, vector array<double>, code binary, radius double, alignment double"
)

# Batch sizes: codes per batch of distance estimates, and vector components per batch of exact distances.
WINDOW_ROWS = 2_048
MAX_EXACT_BATCH_VALUES = 1 << 20

# Lookup table from a code byte to the eight signs it encodes.
BYTE_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1.0


@dataclass(frozen=True)
class Quantizer:
    """The centroid of the indexed vectors and a rotation matrix with one output dimension per code bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @property
    def bits(self) -> int:
        return self.rotation.shape[1]

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's normalised, rotated residual and its distance from the centroid."""
        dim = len(self.centre)
        residuals = vectors - np.pad(self.centre, (0, vectors.shape[1] - dim))
        radii = np.linalg.norm(residuals, axis=1)
        return (
            residuals[:, :dim] @ self.rotation / np.where(radii > 0, radii, 1)[:, None],
            radii,
        )

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append ``code`` (packed sign bits), ``radius`` and ``alignment`` (cosine between signs and direction)."""
        for batch in batches:
            directions, radii = self.directions(
                _to_matrix(batch["vector"], len(self.centre))
            )
            codes = pa.array(
                map(bytes, np.packbits(directions > 0, axis=1)), pa.binary()
            )
            alignments = np.where(
                radii > 0, np.abs(directions).sum(axis=1) / np.sqrt(self.bits), 1
            )
            column_names = [*batch.schema.names, "code", "radius", "alignment"]
            yield pa.record_batch(
                [*batch.columns, codes, radii, alignments], column_names
            )


@dataclass(frozen=True)
class RaBitQIndex:
    """A quantizer and the materialised table of the vectors it encoded, with ``CODE_SCHEMA``."""

    quantizer: Quantizer
    codes: DataFrame

    def save(self, path: str) -> None:
        """Save the index to a new directory. The quantizer is written last, so a partial write fails to load."""
        self.codes.write.parquet(f"{path}/codes")
        save_arrays(
            self.codes.sparkSession, f"{path}/quantizer", **vars(self.quantizer)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        quantizer = Quantizer(**load_arrays(spark, f"{path}/quantizer"))
        return cls(quantizer, spark.read.schema(CODE_SCHEMA).parquet(f"{path}/codes"))


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_bits: int = 128,
    seed: int = 0,
) -> RaBitQIndex:
    """Build an index that encodes each vector with one bit per dimension, using at least ``min_bits`` bits.

    Rows are dropped if the ID is null, or if the vector is null, empty, all zeros or has a null or non-finite
    component. Duplicate IDs keep the lexicographically smallest vector. Shorter vectors are zero-padded.
    """
    prepare_workers(vectors.sparkSession)
    with intermediates() as scope:
        valid_df = stage(_clean_vectors(vectors, id_col, vector_col))
        sums = (
            valid_df.select(F.posexplode("vector"))
            .groupBy("pos")
            .agg(F.sum("col"), F.count("*"))
            .collect()
        )
        totals = np.array(sorted(sums) or [(0, 0.0, 1)])
        centroid = totals[:, 1] / totals[0, 2]
        num_bits = -(-max(len(centroid), min_bits) // 8) * 8
        rotation = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((num_bits, len(centroid)))
        ).Q.T
        quantizer = Quantizer(centroid, rotation)
        return RaBitQIndex(
            quantizer,
            scope.keep(stage(valid_df.mapInArrow(quantizer.encode, CODE_SCHEMA))),
        )


def find_nearest_neighbours(
    index: RaBitQIndex,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    confidence: float = 2.5,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id``, 1-based ``rank``, ``id_col`` and ``score``.

    The score is the exact Euclidean distance, ties are broken by smaller ID, and a query never matches its own
    ID. Queries are filtered and deduplicated like indexed rows; the result is empty if either side is empty.
    ``confidence`` is the width of the error bound in standard deviations: at 2.5, a true neighbour is
    missed with probability below 1%. Other columns are ignored regardless of their names.
    """
    search_fn = partial(search_shard, quantizer=index.quantizer, confidence=confidence)
    method = SearchMethod(
        search_fn, worst=np.inf, query_bytes=8 * F.size("vector").cast("bigint")
    )
    neighbours_df = search_index(
        index.codes, _clean_vectors(queries, id_col, vector_col), method, k, config
    )
    return neighbours_df.toDF("query_id", "rank", id_col, "score")


def search_shard(
    shard: pa.Table, lists: list[TopKBuffer], quantizer: Quantizer, confidence: float
) -> None:
    """Scan a shard's codes for the queries in each top-k buffer, and rerank the rows the error bounds cannot prune."""
    query_dims = [
        pc.max(pc.list_value_length(top_k.queries["vector"])).as_py() for top_k in lists
    ]
    dim = max([len(quantizer.centre), *query_dims])
    vectors = _to_matrix(shard["vector"], dim)
    ids, radii, alignments = (
        shard[name].to_numpy() for name in ("id", "radius", "alignment")
    )
    codes = np.frombuffer(b"".join(shard["code"].to_pylist()), np.uint8).reshape(
        len(ids), -1
    )

    for top_k in lists:
        queries = _to_matrix(top_k.queries["vector"], dim)
        estimator = DistanceEstimator(quantizer, queries, confidence)
        for window in top_k.windows(len(ids), WINDOW_ROWS):
            sq_distances, error_bounds = estimator.estimate(
                codes[window], radii[window], alignments[window]
            )
            row_idx, query_idx = np.nonzero(
                sq_distances - error_bounds <= top_k.limits**2
            )
            top_k.offer(
                query_idx,
                ids[window][row_idx],
                _compute_exact_distances(vectors[window], row_idx, queries, query_idx),
            )


class DistanceEstimator:
    """Estimates squared distances between a batch of queries and codes, using one table lookup per code byte."""

    def __init__(self, quantizer: Quantizer, queries: np.ndarray, confidence: float):
        directions, self.radii = quantizer.directions(queries)
        self.tables = (
            BYTE_SIGNS
            @ directions.T.reshape(-1, 8, len(queries))
            / np.sqrt(quantizer.bits)
        )
        self.spread = confidence / np.sqrt(quantizer.bits - 1)

    def estimate(
        self, codes: np.ndarray, radii: np.ndarray, alignments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated squared distances and their error bounds, with a row per code and a column per query."""
        cosines = (
            sum(table[column] for table, column in zip(self.tables, codes.T))
            / alignments[:, None]
        )
        cosine_errors = (
            self.spread * np.sqrt(np.maximum(1 - alignments**2, 0)) / alignments
        )
        norm_products = 2 * np.outer(radii, self.radii)
        sq_norm_sums = np.add.outer(radii**2, self.radii**2)
        rounding_tolerance = 1e-12 * sq_norm_sums
        return (
            sq_norm_sums - norm_products * cosines,
            norm_products * cosine_errors[:, None] + rounding_tolerance,
        )


def _compute_exact_distances(
    vectors: np.ndarray, row_idx: np.ndarray, queries: np.ndarray, query_idx: np.ndarray
) -> np.ndarray:
    batches = np.array_split(
        np.arange(len(row_idx)),
        len(row_idx) * vectors.shape[1] // MAX_EXACT_BATCH_VALUES + 1,
    )
    return np.concatenate(
        [
            np.linalg.norm(vectors[row_idx[batch]] - queries[query_idx[batch]], axis=1)
            for batch in batches
        ]
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim))
    has_value = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _clean_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = vectors.select(
        F.col(id_col).cast("bigint"), F.col(vector_col).cast("array<double>")
    ).toDF("id", "vector")
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    is_zero = (F.array_min("vector") == 0) & (F.array_max("vector") == 0)
    valid_df = df.filter(F.col("id").isNotNull() & is_finite & ~is_zero)
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
