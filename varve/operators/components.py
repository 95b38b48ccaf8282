"""Connected components by randomised contraction.

In each iteration, every vertex merges into the member of its neighbourhood with the lowest hash. This
removes a constant fraction of the vertices in expectation, so the iteration count is logarithmic, even
on a long chain, and each iteration runs on a smaller graph than the last. See Bögeholz, Brand and Todor,
"In-database connected component analysis" (ICDE 2020).
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.nulls import all_not_null
from varve.operators.joins import join_dimension
from varve.scratch import intermediates, materialize, stage

EDGE_COLS = ("vertex", "neighbour")

# With a fixed hash ranking, a star of any size contracts in two iterations, so each ranking is reused for several.
PASSES_PER_RANKING = 3


def label_components(edges: DataFrame, max_edges: int | None = None) -> DataFrame:
    """Assign each ``vertex`` of a two-column edge list a ``label`` that is unique to its component.

    The label is one of the component's vertices. Vertices with only self-loops are omitted.
    ``max_edges`` is an optional upper bound on the row count of ``edges``, so that a small graph uses few tasks.
    """
    with intermediates() as scope:
        edges, mappings = _deduplicate_edges(edges.toDF(*EDGE_COLS), max_edges), []
        num_edges = edges.count()
        max_vertices = 2 * num_edges
        while num_edges or not mappings:
            mapping, remaining_edges = _contract_graph(edges, num_edges, len(mappings))
            scope.release(edges)
            edges, num_edges = remaining_edges, remaining_edges.count()
            mappings.append(mapping)
        labels = reduce(
            lambda later, earlier: _relabel(earlier, later), reversed(mappings)
        )
        return scope.keep(stage(labels, max_vertices) if len(mappings) > 1 else labels)


def find_components_by_group(
    memberships: DataFrame, member_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Find the members that are transitively connected through shared groups.

    Returns each member with ``component_id``, the minimum member of its component, and ``component_size``.
    A row with a null in ``group_cols`` creates no edge. Members are linked to one representative per group
    instead of pairwise, so a group produces at most one edge per row.
    """
    with intermediates() as scope:
        memberships = materialize(
            memberships.select(F.col(member_col).alias("vertex"), *group_cols)
        )
        valid_memberships = memberships.filter(all_not_null(*group_cols))
        representatives = materialize(
            valid_memberships.groupBy(*group_cols).agg(
                F.min("vertex").alias("neighbour")
            )
        )
        edges = join_dimension(valid_memberships, representatives, group_cols).select(
            *EDGE_COLS
        )

        initial_labels = memberships.select(
            "vertex", F.col("vertex").alias("label")
        ).distinct()
        labels = materialize(_relabel(initial_labels, label_components(edges)))
        components = labels.groupBy("label").agg(
            F.min("vertex").alias("component_id"), F.count("*").alias("component_size")
        )
        joined = join_dimension(labels, materialize(components), ["label"])
        return scope.keep(
            stage(
                joined.select(
                    F.col("vertex").alias(member_col), "component_id", "component_size"
                )
            )
        )


def _contract_graph(
    edges: DataFrame, num_edges: int, iteration: int
) -> tuple[DataFrame, DataFrame]:
    """Run one contraction, returning the ``label`` that each vertex merges into and the remaining edges.

    Every iteration is staged to shared storage, so losing an executor recomputes only part of one iteration.
    The joins read directly from those files, which lets adaptive query execution split the skewed edges of a hub.
    """

    def rank(name: str) -> Column:
        return F.xxhash64(F.lit(iteration // PASSES_PER_RANKING), name)

    min_endpoint = F.when(
        rank("vertex") < rank("neighbour"), F.col("vertex")
    ).otherwise(F.col("neighbour"))
    candidates = edges.select(F.explode(F.array(*EDGE_COLS)), min_endpoint).toDF(
        "vertex", "label"
    )
    mapping = stage(
        candidates.groupBy("vertex").agg(
            F.min_by("label", rank("label")).alias("label")
        ),
        2 * num_edges,
    )
    for endpoint in EDGE_COLS:
        edges = (
            edges.join(mapping.toDF(endpoint, "label"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    return mapping, _deduplicate_edges(edges, num_edges)


def _deduplicate_edges(edges: DataFrame, max_edges: int | None) -> DataFrame:
    """Drop self-loops, deduplicate the undirected edges and stage the result."""
    non_loop_edges = edges.filter("vertex != neighbour")
    return stage(
        non_loop_edges.select(F.least(*EDGE_COLS), F.greatest(*EDGE_COLS))
        .toDF(*EDGE_COLS)
        .distinct(),
        max_edges,
    )


def _relabel(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    """Apply a later ``mapping`` to each label. Unmatched labels are already final and stay unchanged."""
    joined = labels.join(mapping.toDF("label", "_later"), "label", "left")
    return joined.select("vertex", F.coalesce("_later", "label").alias("label"))
