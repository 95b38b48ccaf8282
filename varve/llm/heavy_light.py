"""Size-aware heavy-light join for finding Jaccard-similar sets and their connected components.

The join uses prefix filtering: with elements sorted by ascending frequency, two similar sets share an element in
their prefixes, and two elements if each prefix is extended by one. Overlaps are found in two ways, following Deng,
Tao and Li, "Overlap set similarity joins with theoretical guarantees" (SIGMOD 2018):

- A *light* set enumerates the two-element subsets of its prefix and joins on them. This produces many rows,
  but stays selective even when every individual element is frequent.
- A *heavy* set scans the posting list of each element in its prefix.

The size boundary between light and heavy sets is chosen to minimize the estimated cost. Subsets and elements are
both called signatures below, and the sets that share a signature form its posting list.

When only components are needed, sets that are already connected are never compared. The members of each posting
list are first compared with one leader, which connects a cluster of near-duplicates in a linear number of
comparisons. The exhaustive scan that follows only has to pair sets that are still in different components.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.operators.components import label_components
from varve.scratch import intermediates, stage

# Number of 64-bit words in each set's parity bitmap, which gives a lower bound on the symmetric difference.
PARITY_WORDS = 8
PARITIES = [f"parity_{word}" for word in range(PARITY_WORDS)]

# Shuffling one row costs about as much as scanning this many posting list entries.
ROW_COST = 50

# Posting lists are split into slices of about this many sets, so that a long list can be spread across tasks.
SLICE_SETS = 256


@dataclass(frozen=True)
class JaccardThreshold:
    """The minimum Jaccard similarity for a match, as an integer percentage so that comparisons are exact."""

    percent: int

    def __post_init__(self) -> None:
        if not 50 < self.percent <= 100:
            raise ValueError("the similarity must be above 50 and at most 100 percent")

    def slack(self, size: Column) -> Column:
        """Return the maximum number of a set's elements that can be missing from a matching set."""
        return F.floor(size * (100 - self.percent) / 100)

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)


def find_similar_pairs(
    sets: DataFrame, threshold: JaccardThreshold, min_heavy_size: int | None = None
) -> DataFrame:
    """Return each matching pair once, as ``set_id``, ``other_id`` and ``similarity``. See ``link_sets``."""
    prefixes = stage(build_prefixes(sets, threshold))
    boundary = (
        choose_size_boundary(prefixes, threshold)
        if min_heavy_size is None
        else min_heavy_size
    )
    entries = _build_inverted_index(
        prefixes.withColumn("label", F.col("set_id")), threshold, boundary
    )
    candidates = stage(
        _scan_posting_lists(
            entries, stage(_find_multi_component_lists(entries)), threshold
        )
    )
    return _verify(candidates, sets, threshold).select(
        "set_id", "other_id", "similarity"
    )


def link_sets(
    sets: DataFrame, threshold: JaccardThreshold, min_heavy_size: int | None = None
) -> DataFrame:
    """Assign each set the ``label`` of its connected component. Sets without a match may be omitted.

    ``sets`` must be materialized and have a unique ``set_id``, a ``size`` and distinct ``shingles``.
    ``min_heavy_size`` overrides the size boundary, which affects the cost of the join but never its result.
    The caller must deduplicate identical single-element sets.
    """
    prefixes = stage(build_prefixes(sets, threshold))
    boundary = (
        choose_size_boundary(prefixes, threshold)
        if min_heavy_size is None
        else min_heavy_size
    )
    set_count = prefixes.count()

    def merge_components(
        labels: DataFrame, find_pairs: Callable[[], DataFrame], max_pairs: int
    ) -> DataFrame:
        with intermediates() as scope:
            pairs = stage(find_pairs(), max_pairs)
            if not (pair_count := pairs.count()):
                return labels
            edges = _verify(pairs, sets, threshold).select("label", "other_label")
            merged = labels.join(
                label_components(edges, pair_count).toDF("label", "merged"),
                "label",
                "left",
            )
            return scope.keep(
                stage(
                    merged.selectExpr("set_id", "coalesce(merged, label) AS label"),
                    set_count,
                )
            )

    labels = prefixes.select("set_id", F.col("set_id").alias("label"))
    entries = _build_inverted_index(
        prefixes.withColumn("label", F.col("set_id")), threshold, boundary
    )
    prev_scan_cost = float("inf")
    for attempt in count():
        labels = merge_components(
            labels, partial(_pair_with_leaders, entries, threshold, attempt), set_count
        )
        entries = _build_inverted_index(
            stage(prefixes.join(labels, "set_id")), threshold, boundary
        )
        lists = stage(_find_multi_component_lists(entries))
        length = F.col("length").cast("double")
        row_count, scan_cost = lists.agg(
            F.sum(length), F.sum(length * F.col("outsiders"))
        ).first()
        if row_count is None:
            return labels
        # Retry with new leaders while that is cheaper than the full scan and the last round reduced the scan cost.
        if (
            scan_cost <= row_count * ROW_COST * SLICE_SETS
            or scan_cost > 0.9 * prev_scan_cost
        ):
            return merge_components(
                labels,
                partial(_scan_posting_lists, entries, lists, threshold),
                int(scan_cost),
            )
        prev_scan_cost = scan_cost


def build_prefixes(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Reduce each set that could have a match to a prefix of its rarest ``elements`` and their ``frequencies``.

    Elements unique to one set would sort first. They are left out of the prefix and only counted, in ``lone``.
    """
    postings = sets.select("set_id", "size", F.explode("shingles").alias("element"))
    shared_elements = stage(
        postings.groupBy("element")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    word = F.pmod(F.shiftright("element", 6), F.lit(PARITY_WORDS))
    bit = F.expr("1L << int(element & 63)")
    aggregated = (
        postings.join(shared_elements, "element")
        .groupBy("set_id", "size")
        .agg(
            (F.col("size") - F.count("*")).alias("lone"),
            F.collect_list(F.struct("frequency", "element")).alias("prefix"),
            *[
                F.bit_xor(F.when(word == n, bit).otherwise(0)).alias(name)
                for n, name in enumerate(PARITIES)
            ],
        )
    )
    prefix = F.slice(F.sort_array("prefix"), 1, _probe_prefix_length(threshold) + 1)
    matchable = aggregated.filter(_probe_prefix_length(threshold) > 0).withColumn(
        "prefix", prefix
    )
    return matchable.selectExpr(
        "* EXCEPT (prefix)",
        "prefix.element AS elements",
        "prefix.frequency AS frequencies",
    )


def choose_size_boundary(prefixes: DataFrame, threshold: JaccardThreshold) -> int:
    """Return the minimum size of a heavy set, chosen to minimize the estimated total cost of the join.

    Each signature costs one shuffled row plus a scan of its posting list. An element's list length is bounded by
    its frequency; a subset's is estimated as the number of sets that start with the same two elements. Sizes are
    grouped into four buckets per power of two, so at most 128 rows are collected to the driver.
    """
    length = F.size("elements").cast("double")
    probe_frequencies = F.slice("frequencies", 1, _probe_prefix_length(threshold))
    group_costs = prefixes.groupBy(
        F.floor(4 * F.log2("size")).alias("size_class"),
        F.xxhash64(F.slice("elements", 1, 2)),
    ).agg(
        F.max("size").alias("size"),
        (F.sum(length * (length - 1) / 2) * (ROW_COST + F.count("*"))).alias("light"),
        F.sum(
            F.aggregate(
                probe_frequencies, F.lit(0.0), lambda acc, freq: acc + ROW_COST + freq
            )
        ).alias("heavy"),
    )
    buckets = (
        group_costs.groupBy("size_class")
        .agg(F.max("size"), F.sum("light") - F.sum("heavy"))
        .collect()
    )
    _, max_sizes, cost_deltas = zip((-1, 0, 0.0), *sorted(buckets))
    return max_sizes[np.argmin(np.cumsum(cost_deltas))] + 1


def _probe_prefix_length(threshold: JaccardThreshold) -> Column:
    """Return how many of a set's leading non-unique elements must be probed to find all of its matches."""
    return (threshold.slack(F.col("size")) + 1 - F.col("lone")).cast("int")


def _build_inverted_index(
    prefixes: DataFrame, threshold: JaccardThreshold, boundary: int
) -> DataFrame:
    """Build an inverted index with one row per set and ``signature``.

    For the first signature that two sets share, ``reach`` is an upper bound on their overlap, and their preceding
    elements (``before``) differ. Light sets large enough to match a heavy set are also indexed by single element.
    """
    size, elements, first, second = map(F.col, ["size", "elements", "first", "second"])
    exploded = prefixes.select(
        "*",
        F.posexplode(F.slice(elements, 1, _probe_prefix_length(threshold))).alias(
            "first", "element"
        ),
    )

    def select_entries(
        df: DataFrame, signature: Column, num_skipped: Column
    ) -> DataFrame:
        return df.select(
            signature.alias("signature"),
            (size - F.col("lone") - num_skipped).alias("reach"),
            F.get(elements, first - 1).alias("before"),
            *["set_id", "label", "size", "lone", *PARITIES],
        )

    element_rows = exploded.filter(100 * size >= threshold.percent * boundary)
    subset_rows = exploded.filter(size < boundary).select(
        "*", F.posexplode(elements).alias("second", "partner")
    )
    return select_entries(element_rows, F.col("element"), first).unionByName(
        select_entries(
            subset_rows.filter(second > first),
            F.xxhash64("element", "partner"),
            second - 1,
        )
    )


def _is_candidate_pair(threshold: JaccardThreshold) -> Column:
    """Return a predicate that is false only if the sets aliased ``a`` and ``b`` are already connected or cannot match.

    Each unique (``lone``) element and each differing parity bit implies an element in the symmetric difference.
    """
    size = F.col("a.size")
    other_size = F.col("b.size")
    hamming_distance = sum(
        F.bit_count(F.col(f"a.{name}").bitwiseXOR(F.col(f"b.{name}")))
        for name in PARITIES
    )
    shared = size - F.col("a.lone")
    other_shared = other_size - F.col("b.lone")
    return (
        (F.col("a.label") != F.col("b.label"))
        & threshold.is_reached(F.least(shared, other_shared), size, other_size)
        & threshold.is_reached(
            F.shiftright(shared + other_shared - hamming_distance, 1), size, other_size
        )
    )


def _pair_with_leaders(
    entries: DataFrame, threshold: JaccardThreshold, seed: int
) -> DataFrame:
    """Sample one leader per posting list and pair each set with its lowest-id candidate leader."""
    sample_key = F.xxhash64(F.lit(seed), "signature", "set_id")
    leader_columns = entries.drop("signature", "reach", "before").columns
    sampled = entries.groupBy("signature").agg(
        *[F.min_by(name, sample_key).alias(name) for name in leader_columns],
        (F.min("label") < F.max("label")).alias("is_mixed"),
    )
    leaders = stage(sampled.filter("is_mixed"))
    return (
        entries.alias("a")
        .join(leaders.alias("b"), "signature")
        .filter(_is_candidate_pair(threshold))
        .groupBy("a.set_id", "a.label")
        .agg(
            F.min("b.set_id").alias("other_id"),
            F.min_by("b.label", "b.set_id").alias("other_label"),
        )
    )


def _find_multi_component_lists(entries: DataFrame) -> DataFrame:
    """Return the posting lists that span multiple components.

    Each has its ``length``, its largest component (``main``) and the number of sets outside it (``outsiders``).
    A list is skipped if all its sets have the same element before the signature, as an earlier list covers them.
    """
    prev_element = F.coalesce("before", F.xxhash64("set_id"))
    component_stats = entries.groupBy("signature", "label").agg(
        F.count("*").alias("length"),
        F.min(prev_element).alias("low"),
        F.max(prev_element).alias("high"),
    )
    lists = component_stats.groupBy("signature").agg(
        F.sum("length").alias("length"),
        F.max_by("label", "length").alias("main"),
        (F.sum("length") - F.max("length")).alias("outsiders"),
        (F.min("low") < F.max("high")).alias("is_new"),
    )
    return lists.filter("outsiders > 0 AND is_new").drop("is_new")


def _scan_posting_lists(
    entries: DataFrame, lists: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Pair each set outside a posting list's largest component with every candidate match in that list."""
    num_slices = F.ceil(F.col("length") / SLICE_SETS)
    members = stage(
        entries.join(
            lists.select("signature", "main", num_slices.alias("slices")), "signature"
        )
    )
    probes = members.filter("label != main").withColumn(
        "slice", F.expr("explode(sequence(0, slices - 1))")
    )
    salted_members = members.withColumn("slice", F.pmod(F.xxhash64("set_id"), "slices"))
    endpoints = [F.struct(f"{side}.set_id", f"{side}.label") for side in "ab"]
    return (
        probes.alias("a")
        .join(salted_members.alias("b").hint("merge"), ["signature", "slice"])
        .filter(
            "(b.label = b.main OR a.set_id > b.set_id) AND (a.before = b.before) IS NOT TRUE"
        )
        .filter(
            threshold.is_reached(
                F.least("a.reach", "b.reach"), F.col("a.size"), F.col("b.size")
            )
        )
        .filter(_is_candidate_pair(threshold))
        .select(F.greatest(*endpoints).alias("own"), F.least(*endpoints).alias("other"))
        .selectExpr("own.*", "other.set_id AS other_id", "other.label AS other_label")
        .distinct()
    )


def _verify(
    pairs: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the pairs whose full sets meet the threshold, with their exact ``similarity``.

    The leader's shingles are joined last, so their copies are never shuffled and AQE can split skewed partitions.
    """
    shingles = sets.select("set_id", "shingles")
    joined = pairs.join(shingles, "set_id").join(
        shingles.toDF("other_id", "others"), "other_id"
    )
    overlap, size, other_size = (
        F.size(elements).cast("bigint")
        for elements in (F.array_intersect("shingles", "others"), "shingles", "others")
    )
    matches = joined.filter(threshold.is_reached(overlap, size, other_size))
    return matches.select(
        *pairs.columns, (overlap / (size + other_size - overlap)).alias("similarity")
    )
