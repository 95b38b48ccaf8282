"""Exact top-k search by integer inner product, with MaxScore pruning.

Each query term has an upper bound on its score contribution. Terms whose combined bounds cannot exceed the
current k-th best score are non-essential: no row can enter the top k on those terms alone. Only the posting
lists of essential terms are traversed. Non-essential terms are probed in descending bound order for rows that
are still competitive. See Turtle and Flood, "Query evaluation: strategies and optimizations" (1995).

Rows are processed one window at a time for a batch of queries, so that each step is vectorized.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.runtime import lengths_to_offsets
from varve.llm.sweep import SearchMethod, TopKBuffer, SearchConfig, search_index
from varve.scratch import intermediates, stage

WINDOW_ROWS = 1_024
SCORE_LIMIT = 2**62


def dense_to_terms(vector: str, scale: int) -> Column:
    """Convert a dense vector to a map of position to ``floor(scale * component)``, or null unless all are finite."""
    values = F.col(vector).cast("array<double>")
    entries = F.transform(
        values, lambda value, position: F.struct(position, F.floor(value * scale))
    )
    return F.when(
        F.forall(values, lambda value: F.abs(value) < float("inf")),
        F.map_from_entries(entries),
    )


def top_inner_products(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    terms: str = "terms",
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the top ``k`` rows per query: ``query_id``, 1-based ``rank``, the id and the inner product ``score``.

    ``terms`` maps terms of any atomic type to signed integer weights. Null weights count as 0, and a row
    that shares no term with a query scores 0. Ties are broken by the smaller id, and a query never matches
    its own id. Rows with a null id or map are dropped; duplicate ids keep the row whose terms sort first.
    The result is empty if either input is empty. Scores that might exceed 62 bits raise ``OverflowError``.
    Other columns are ignored regardless of their names.
    """
    query_bytes = 16 * F.size("terms").cast("bigint") + F.octet_length(
        F.col("terms").cast("string")
    )
    method = SearchMethod(search_shard, SCORE_LIMIT, query_bytes)
    index, query_vectors = (
        _get_valid_vectors(df, id_column, terms) for df in (corpus, queries)
    )
    with intermediates() as scope:
        hits = scope.keep(search_index(stage(index), query_vectors, method, k, config))
    return hits.withColumn("cost", -F.col("cost")).toDF(
        "query_id", "rank", id_column, "score"
    )


class Postings:
    """A shard's posting lists with each term's min and max impact, plus a trailing empty list for unknown terms."""

    def __init__(self, shard: pa.Table):
        self.rows = shard.num_rows
        dict_encoded = (
            pc.list_flatten(shard["terms"]).combine_chunks().dictionary_encode()
        )
        self.vocabulary = dict_encoded.dictionary
        terms = dict_encoded.indices.to_numpy().astype(np.int64)
        impacts = pc.list_flatten(shard["weights"]).to_numpy()

        # A missing term has an impact of 0, so the max and min are both initialized to 0.
        self.highest, self.lowest = np.zeros((2, len(self.vocabulary) + 1), np.int64)
        np.maximum.at(self.highest, terms, impacts)
        np.minimum.at(self.lowest, terms, impacts)

        keys = terms * self.rows + pc.list_parent_indices(shard["terms"]).to_numpy()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.impacts = impacts[order]

    def decode(
        self, terms: np.ndarray, start: int, stop: int, dtype: type
    ) -> np.ndarray:
        """Decode the postings for rows ``start`` to ``stop`` into a dense term-by-row impact matrix."""
        lo, hi = (
            np.searchsorted(self.keys, terms * self.rows + row) for row in (start, stop)
        )
        offsets = lengths_to_offsets(hi - lo)
        term_idx = np.repeat(np.arange(len(terms)), hi - lo)
        entries = np.arange(offsets[-1]) + (lo - offsets[:-1])[term_idx]
        window = np.zeros((len(terms), stop - start), dtype)
        window[term_idx, self.keys[entries] - (terms * self.rows + start)[term_idx]] = (
            self.impacts[entries]
        )
        return window


class QueryBatch:
    """Queries stored as matrices with one row per query and one column per term, sorted by descending upper bound.

    ``lists`` indexes into ``terms``. ``remaining`` is the maximum total contribution of a term and all later terms.
    """

    def __init__(self, queries: pa.RecordBatch, postings: Postings):
        lengths = pc.list_value_length(queries["terms"]).to_numpy()
        has_term = np.arange(lengths.max() + 1) < lengths[:, None]
        unknown_id = len(postings.vocabulary)
        terms = np.full(has_term.shape, unknown_id)
        weights = np.zeros(has_term.shape, np.int64)
        terms[has_term] = pc.index_in(
            queries["terms"].flatten(), postings.vocabulary
        ).fill_null(unknown_id)
        weights[has_term] = queries["weights"].flatten()

        max_impacts = postings.highest[terms]
        min_impacts = postings.lowest[terms]
        score_range = (
            (
                np.abs(weights.astype(float))
                * (max_impacts.astype(float) - min_impacts + 1)
            )
            .sum(axis=1)
            .max()
        )
        if score_range >= SCORE_LIMIT:
            raise OverflowError("the weights are too large for exact 64-bit scores")
        self.dtype = np.int32 if score_range < 2**30 else np.int64
        # Float matrix multiplication is much faster, and is exact as long as every partial sum fits in the mantissa.
        self.product_dtype = (
            np.float32
            if score_range < 2**24
            else np.float64 if score_range < 2**52 else np.int64
        )

        bounds = np.maximum(weights * max_impacts, weights * min_impacts)
        order = np.arange(len(bounds))[:, None], np.argsort(
            -bounds, axis=1, kind="stable"
        )
        self.terms, self.lists = np.unique(terms[order], return_inverse=True)
        self.weights = weights[order].astype(self.dtype)
        self.remaining = np.ascontiguousarray(
            np.cumsum(bounds[order][:, ::-1], axis=1)[:, ::-1]
        )
        self.lengths = lengths

    def essential_counts(self, thresholds: np.ndarray) -> np.ndarray:
        """Count each query's essential terms: the shortest prefix after which the rest cannot exceed its threshold."""
        return np.minimum(
            (self.remaining > thresholds[:, None]).sum(axis=1), self.lengths
        )

    def traverse(self, num_essential: np.ndarray, window: np.ndarray) -> np.ndarray:
        """Compute partial scores for the rows of a decoded window using only each query's essential terms."""
        queries, positions = np.nonzero(
            np.arange(self.lists.shape[1]) < num_essential[:, None]
        )
        essential_lists, columns = np.unique(
            self.lists[queries, positions], return_inverse=True
        )
        weights = np.zeros(
            (len(num_essential), len(essential_lists)), self.product_dtype
        )
        weights[queries, columns] = self.weights[queries, positions]
        return (weights @ window[essential_lists].astype(self.product_dtype)).astype(
            self.dtype
        )

    def score_above(
        self, thresholds: np.ndarray, window: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return query indices, row indices and scores for all pairs in a decoded window above the query's threshold."""
        num_essential = self.essential_counts(thresholds)
        partial_scores = self.traverse(num_essential, window)

        # Each (query, row) pair has a cursor: the index of its next term to probe in the flattened matrices.
        width = self.lists.shape[1]
        cutoffs = thresholds[:, None] - self.remaining
        is_end = np.arange(width) >= self.lengths[:, None]
        first_probes = np.arange(len(thresholds)) * width + num_essential
        queries, rows = np.nonzero(partial_scores > cutoffs.take(first_probes)[:, None])
        cursors = first_probes[queries]
        scores = partial_scores[queries, rows]
        while not (is_exhausted := is_end.take(cursors)).all():
            scores += (
                self.weights.take(cursors) * window[self.lists.take(cursors), rows]
            )
            cursors += ~is_exhausted
            competitive = np.flatnonzero(scores > cutoffs.take(cursors))
            cursors = cursors[competitive]
            rows = rows[competitive]
            scores = scores[competitive]
        return cursors // width, rows, scores


def search_shard(shard: pa.Table, lists: list[TopKBuffer]) -> None:
    """Update each top-k buffer with the competitive rows of one shard, using the negated score as the cost."""
    postings = Postings(shard)
    ids = shard["id"].to_numpy()
    for top_k in lists:
        batch = QueryBatch(top_k.queries, postings)
        for window in top_k.windows(len(ids), WINDOW_ROWS):
            impacts = postings.decode(
                batch.terms, window.start, window.stop, batch.dtype
            )
            # Scores are integers, so lower the threshold by 1 where a row could still win the tie-break.
            query_idx, rows, scores = batch.score_above(
                -top_k.limits - top_k.takes_ties(ids[window.start]), impacts
            )
            top_k.offer(query_idx, ids[window][rows], -scores)


def _get_valid_vectors(df: DataFrame, id_column: str, terms: str) -> DataFrame:
    nonzero_terms = F.map_filter(terms, lambda _, weight: weight != 0)
    vectors = (
        df.select(F.col(id_column).cast("bigint"), nonzero_terms)
        .toDF("id", "vector")
        .dropna()
    )
    vector = F.struct(
        F.map_keys("vector").alias("terms"),
        F.map_values("vector").cast("array<bigint>").alias("weights"),
    )
    return (
        vectors.groupBy("id")
        .agg(F.min(vector).alias("vector"))
        .select("id", "vector.*")
    )
