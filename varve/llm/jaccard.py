"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

Two lossless steps reduce the corpus before the heavy-light join. First, documents with identical shingle sets
are deduplicated. Second, sets with more unique shingles (found in no other document) than the threshold allows
are pruned, since they cannot match. Counting shingles in a fraction of the hash range is enough to rule out
most documents this way.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.heavy_light import JaccardThreshold, find_similar_pairs, link_sets
from varve.llm.shingles import shingle_set
from varve.operators.joins import join_dimension
from varve.scratch import RELEASE_SHUFFLES, intermediates, stage
from varve.session import session_settings

# Fraction of the hash range to sample, as a multiple of the fraction of a set that a matching set may be missing.
COUNTED_SLACK_FACTOR = 1.5


class JaccardJoinResult(NamedTuple):
    """``members`` maps each row to ``class_id``, the minimum id with the same set. ``links`` pairs similar classes."""

    members: DataFrame
    links: DataFrame


class _ReducedSets(NamedTuple):
    """Sampled shingle profiles per row, the deduplicated sets, and the full shingle sets of match candidates."""

    profiles: DataFrame
    distinct: DataFrame
    sets: DataFrame
    row_count: int


def jaccard_join(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text: str = "text",
) -> JaccardJoinResult:
    """Find all similar pairs of distinct sets, as ``class_id``, ``other_id`` (the larger id) and ``similarity``.

    Edge cases are handled as in ``jaccard_components``. Prefer that function if only the clusters are needed:
    the number of pairs is quadratic in the size of a near-duplicate cluster, while the component output is not.
    """
    threshold = JaccardThreshold(percent)
    with session_settings(
        docs.sparkSession, RELEASE_SHUFFLES
    ), intermediates() as scope:
        profiles, distinct_sets, sets, _ = _reduce_to_candidate_sets(
            docs, words, threshold, id_column, text
        )
        sets = stage(sets.dropDuplicates(["digest"]))
        pairs = stage(find_similar_pairs(sets, threshold))
        ids = sets.select("set_id", "row.id")
        doc_pairs = pairs.join(ids, "set_id").join(
            ids.toDF("other_id", "other"), "other_id"
        )
        links = doc_pairs.select(
            F.least("id", "other"), F.greatest("id", "other"), "similarity"
        )
        members = _with_first_rows(profiles, distinct_sets).select(
            "row.id", "first_row.id"
        )
        results = members.toDF(id_column, "class_id"), links.toDF(
            "class_id", "other_id", "similarity"
        )
        return JaccardJoinResult(*[scope.keep(stage(result)) for result in results])


def jaccard_components(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Two documents are connected if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent``. A text that is null or has no words forms a singleton component. Duplicate rows and ids are
    evaluated independently and each produce an output row. Rows with a null id are matched normally, but
    ``component_id`` is null only if the component has no other id. Texts are never truncated. Other columns
    are ignored, and empty input returns an empty result.
    """
    return _assign_components(
        docs, words, JaccardThreshold(percent), id_column, text
    ).select(
        F.col("row.id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.col("first_row.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row with the minimum id per component of ``jaccard_components``, preserving all columns.

    If that row has exact duplicates, only one copy is kept. Rows without words are never dropped.
    """
    components = _assign_components(
        docs, words, JaccardThreshold(percent), id_column, text
    ).filter("size > 0")
    key_counts = components.groupBy(
        "row", F.expr("row = first_row").alias("stays")
    ).count()
    duplicate_keys = stage(key_counts.filter("NOT stays OR count > 1"))

    keyed = docs.select(
        _build_row_key(id_column, text).alias("row"), F.struct("*").alias("document")
    )
    deduped = join_dimension(keyed, duplicate_keys.select("row"), ["row"], "anti")
    if not (retained_keys := duplicate_keys.filter("stays").select("row")).isEmpty():
        deduped = deduped.unionByName(
            join_dimension(keyed, retained_keys, ["row"], "semi").dropDuplicates(
                ["row"]
            )
        )
    return deduped.select("document.*")


def _build_row_key(id_column: str, text: str) -> Column:
    """Build a key that distinguishes rows with null or duplicate ids and sorts by id, nulls last."""
    row_id = F.col(id_column)
    return F.struct(
        row_id.isNull().alias("lacks_id"),
        row_id.alias("id"),
        F.xxhash64(text).alias("text"),
    )


def _reduce_to_candidate_sets(
    docs: DataFrame, words: int, threshold: JaccardThreshold, id_column: str, text: str
) -> _ReducedSets:
    texts = docs.select(
        _build_row_key(id_column, text).alias("row"), F.col(text).alias("text")
    )
    profiles = _materialize_shingle_sets(
        texts, words, share=COUNTED_SLACK_FACTOR * (100 - threshold.percent) / 100
    )
    row_count = profiles.count()
    distinct_sets = stage(_deduplicate_sets(profiles), row_count)
    candidates = distinct_sets.filter(
        F.col("lone") <= threshold.slack(F.col("size"))
    ).selectExpr("first_row AS row")
    sets = _materialize_shingle_sets(
        join_dimension(texts, candidates, ["row"], "semi", skewed_like=profiles),
        words,
        share=1,
    )
    return _ReducedSets(profiles, distinct_sets, sets, row_count)


def _assign_components(
    docs: DataFrame, words: int, threshold: JaccardThreshold, id_column: str, text: str
) -> DataFrame:
    """Return each ``row`` key with the ``size`` of its set and the ``first_row`` of its component."""
    with session_settings(
        docs.sparkSession, RELEASE_SHUFFLES
    ), intermediates() as scope:
        profiles, distinct_sets, sets, row_count = _reduce_to_candidate_sets(
            docs, words, threshold, id_column, text
        )
        by_digest = sets.join(link_sets(sets, threshold), "set_id").groupBy("digest")
        labels = stage(
            by_digest.agg(F.min("row").alias("row"), F.min("label").alias("label")),
            row_count,
        )

        # Materialize both sides of the joins on label and digest so that AQE can split skewed partitions.
        representatives = stage(
            labels.groupBy("label").agg(F.min("row").alias("leader")), row_count
        )
        labeled_sets = distinct_sets.join(
            stage(labels.join(representatives, "label"), row_count), "digest", "left"
        )
        first_rows = labeled_sets.select(
            "digest", F.coalesce("leader", "first_row").alias("first_row")
        )
        return scope.keep(
            stage(_with_first_rows(profiles, stage(first_rows, row_count)), row_count)
        )


def _with_first_rows(profiles: DataFrame, first_rows: DataFrame) -> DataFrame:
    """Look up each row's ``first_row`` by digest. Rows without words fall back to their own key."""
    joined = profiles.join(first_rows.select("digest", "first_row"), "digest", "left")
    return joined.select(
        "row", "size", F.coalesce("first_row", "row").alias("first_row")
    )


def _materialize_shingle_sets(texts: DataFrame, words: int, share: float) -> DataFrame:
    shingled = texts.select(
        "row", shingle_set(texts.sparkSession, "text", words, share).alias("set")
    )
    return stage(
        shingled.select(F.monotonically_increasing_id().alias("set_id"), "row", "set.*")
    )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return the distinct non-empty sets with ``lone``, a lower bound on their shingles found in no other document."""
    unique_shingle_counts = (
        profiles.select("set_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.count("*").alias("frequency"))
        .filter("frequency = 1")
        .groupBy("set_id")
        .agg(F.count("*").alias("lone"))
    )
    return (
        profiles.filter("size > 0")
        .join(unique_shingle_counts, "set_id", "left")
        .groupBy("digest", "size")
        .agg(F.min("row").alias("first_row"), F.zeroifnull(F.max("lone")).alias("lone"))
    )
