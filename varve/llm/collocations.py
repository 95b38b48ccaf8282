"""Mine collocations: phrases whose parts co-occur far more often than expected by chance."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.prefix_free import (
    ChunkingConfig,
    build_chunk_dictionary,
    find_frequent_ngrams,
    count_words_by_group,
)
from varve.llm.runtime import sanitize_text
from varve.operators.joins import join_dimension
from varve.operators.sequences import with_running_totals
from varve.scratch import RELEASE_SHUFFLES, intermediates, stage
from varve.session import rebind_to_session, with_session_settings

UNKNOWN_GROUP = "und"
SCORE_SCALE = 1_000


@dataclass(frozen=True)
class CollocationConfig:
    """Collocation mining settings. Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times.

    A candidate is dropped if a longer candidate containing it has at least ``covered_percent`` of its count. The
    ``top`` highest-ranked phrases of each group are returned.
    """

    max_words: int = 5
    min_count: int = 100
    covered_percent: int = 100
    top: int = 2_000


def mine_collocations(
    docs: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    group: str = "lang",
    text: str = "text",
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Return the top collocations for each ``group`` of texts, with exact counts.

    A-Z is lower-cased, words are delimited by spaces and tabs, and no phrase spans a line break or any of ``.,;:!?``.
    Each two-way split of a phrase scores 1000 * ``count`` * ``total`` / (``left_count`` * ``right_count``), rounded
    down, where ``total`` is the group's word count. The lowest-scoring split is used, with ties going to the first.
    The result has those metrics plus ``phrase``, ``score`` and ``rank``. Phrases are ranked by score, then count,
    then byte order, so ranks are unique.

    A null or empty text has no words, a null group becomes ``und`` and duplicate rows are all counted. Texts are
    never truncated. Other columns are ignored regardless of their names, and empty input returns no rows.
    """
    sanitized = docs.select(
        F.when(F.isnull(group), UNKNOWN_GROUP).otherwise(sanitize_text(group)),
        sanitize_text(text),
    )
    texts = with_session_settings(sanitized.toDF("group", "text"), RELEASE_SHUFFLES)
    with intermediates() as scope:
        dictionary = stage(
            build_chunk_dictionary(
                texts,
                replace(chunking, window=max(chunking.window, config.max_words - 1)),
            )
        )
        counts = find_frequent_ngrams(dictionary, config.max_words, config.min_count)
        totals = stage(count_words_by_group(dictionary))
        scope.release(dictionary)

        scored = stage(
            _score_weakest_splits(
                _drop_subsumed_candidates(counts, config.covered_percent),
                counts,
                totals,
            )
        )
        ranked = scope.keep(stage(_best(scored, config.top)))
    metric_cols = "count", "left_count", "right_count", "total", "score"
    report = ranked.select("group", "place", "phrase", *metric_cols)
    return rebind_to_session(docs.sparkSession, report).toDF(
        group, "rank", "phrase", *metric_cols
    )


def _slice_phrase(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def _drop_subsumed_candidates(counts: DataFrame, covered_percent: int) -> DataFrame:
    """Drop candidates subsumed by a longer one. It is sufficient to check phrases that are one word longer."""
    ngrams = counts.withColumn("words", F.size(F.split("phrase", " ")))
    subphrase = F.explode(
        F.array(*[_slice_phrase(F.lit(start), F.col("words") - 1) for start in (1, 2)])
    )
    parent_counts = ngrams.filter("words > 2").select(
        "group", subphrase.alias("inner"), "count"
    )
    max_parent_counts = parent_counts.groupBy(
        "group", F.col("inner").alias("phrase")
    ).agg(F.max("count").alias("covered"))
    candidates = ngrams.filter("words > 1").join(
        max_parent_counts, ["group", "phrase"], "left"
    )
    return candidates.filter(
        100 * F.coalesce("covered", F.lit(-1)) < covered_percent * F.col("count")
    ).drop("covered")


def _score_weakest_splits(
    candidates: DataFrame, counts: DataFrame, totals: DataFrame
) -> DataFrame:
    """Score every split of each phrase and keep the lowest. Common words are hot keys, so the joins handle skew."""
    split_point = F.col("cut")
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    )
    splits = splits.withColumns(
        {
            "left": _slice_phrase(F.lit(1), split_point),
            "right": _slice_phrase(split_point + 1, F.col("words")),
        }
    )
    for side in ("left", "right"):
        splits = join_dimension(
            stage(splits), counts.toDF("group", side, f"{side}_count"), ["group", side]
        )
    # The products can overflow 64 bits; 38-digit decimals are enough for up to 3e17 words.
    score = F.expr(
        f"({SCORE_SCALE} * count::decimal(19) * total) div (left_count::decimal(19) * right_count)"
    )
    weakest = F.min(
        F.struct(score.alias("score"), split_point, "left_count", "right_count")
    ).alias("weakest")
    by_phrase = join_dimension(stage(splits), totals, ["group"]).groupBy(
        "group", "phrase", "count", "total"
    )
    return by_phrase.agg(weakest).select("*", "weakest.*").drop("weakest", "cut")


def _best(scored: DataFrame, top_n: int) -> DataFrame:
    """Keep each group's ``top_n`` phrases, ranked by a range-partitioned running count so no task sorts a whole group."""
    with_sort_keys = scored.withColumns(
        {"by_score": -F.col("score"), "by_count": -F.col("count")}
    )
    ranked = with_running_totals(
        with_sort_keys,
        ["group"],
        ["by_score", "by_count", "phrase"],
        {"place": F.lit(1)},
    )
    return ranked.filter(F.col("place") <= top_n)
