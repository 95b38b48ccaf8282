"""Property graphs stored as a vertex table and an edge table, with a type and properties on each row."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.objects import to_json_object, to_string_map
from varve.operators.joins import self_join_pairs
from varve.operators.sets import union_labelled

VERTEX_KEY = ("identifier", "type")
EDGE_KEY = (
    "subject_identifier",
    "subject_type",
    "object_identifier",
    "object_type",
    "edge_type",
)


class VertexSpec(NamedTuple):
    """A vertex type and the name of its identifier column."""

    type: str
    column: str


def build_json_vertices(
    entities: DataFrame, vertex: VertexSpec, properties: Sequence[str]
) -> DataFrame:
    """Build one vertex per entity row, with a string identifier and JSON properties.

    All vertex types share the same schema, so they can be stored in one table.
    """
    return entities.select(
        F.col(vertex.column).cast("string").alias("identifier"),
        F.lit(vertex.type).alias("type"),
        to_json_object(*properties).alias("properties"),
    )


def build_map_vertices(
    entities: DataFrame, vertex: VertexSpec, properties: Sequence[str]
) -> DataFrame:
    """Build one vertex per entity row, preserving the identifier's data type and storing properties as a string map."""
    return entities.select(
        F.col(vertex.column).alias("identifier"),
        F.lit(vertex.type).alias("type"),
        to_string_map(*properties).alias("properties"),
    )


def build_edges(
    facts: DataFrame,
    subject: VertexSpec,
    edge_type: Column,
    target: VertexSpec,
    properties: Sequence[str],
) -> DataFrame:
    """Build one edge from ``subject`` to ``target`` per fact row, with JSON properties."""
    return facts.select(
        F.col(subject.column).cast("string").alias("subject_identifier"),
        F.lit(subject.type).alias("subject_type"),
        F.col(target.column).cast("string").alias("object_identifier"),
        F.lit(target.type).alias("object_type"),
        edge_type.alias("edge_type"),
        to_json_object(*properties).alias("properties"),
    )


def compute_cooccurrences(
    facts: DataFrame, entity_col: str, group_col: str, side_col: str, measure_col: str
) -> DataFrame:
    """Count the groups in which each entity pair co-occurs, split by whether they were on the same side.

    ``facts`` must have one row per group and entity. Returns ``left_id`` (the greater ID), ``right_id``,
    ``same_side`` (false if either side is null), ``num_groups``, and each entity's sum of ``measure_col``
    over those groups as ``left_total`` and ``right_total``.
    """
    left, right = F.col("left"), F.col("right")
    pairs_df = self_join_pairs(
        facts.select(group_col, entity_col, side_col, measure_col),
        [group_col],
        entity_col,
    )
    return pairs_df.groupBy(
        left[entity_col].alias("left_id"),
        right[entity_col].alias("right_id"),
        F.coalesce(left[side_col] == right[side_col], F.lit(False)).alias("same_side"),
    ).agg(
        F.count("*").alias("num_groups"),
        F.sum(left[measure_col]).alias("left_total"),
        F.sum(right[measure_col]).alias("right_total"),
    )


def summarize_graph(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Count vertices and edges by type, reporting edges with a missing target vertex as ``num_dangling``."""
    join_keys = ["object_identifier", "object_type"]
    vertex_keys_df = (
        vertices.select(*VERTEX_KEY).toDF(*join_keys).withColumn("_known", F.lit(True))
    )
    targets_df = (
        edges.groupBy("edge_type", *join_keys)
        .count()
        .join(vertex_keys_df, join_keys, "left")
    )
    edge_counts_df = targets_df.groupBy(F.col("edge_type").alias("type")).agg(
        F.sum("count").alias("num_rows"),
        F.sum(F.when(F.col("_known"), 0).otherwise(F.col("count"))).alias(
            "num_dangling"
        ),
    )
    vertex_counts_df = vertices.groupBy("type").agg(
        F.count("*").alias("num_rows"), F.lit(0).cast("bigint").alias("num_dangling")
    )
    return union_labelled(
        "table_name", {"vertices": vertex_counts_df, "edges": edge_counts_df}
    )
