"""Same-day funnel analysis: conversion to a goal page and ordered page pairs.

A hit is a distinct (user, time, page) tuple. Ordering is strict, so hits with the same timestamp do not
follow each other. Neither operator self-joins hits, which would be quadratic for heavy users like crawlers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.nulls import all_not_null
from varve.functions.times import MICROS_PER_DAY, micros_of_day, period_spine
from varve.operators.joins import (
    NUM_SPLITS_COL,
    join_dimension,
    self_join_pairs,
    with_split_counts,
)
from varve.operators.sets import union_all
from varve.operators.skew import (
    SALT_BUCKETS_COL,
    explode_salts,
    find_hot_keys_from_counts,
    deterministic_salt,
    with_salt_bucket_counts,
)
from varve.scratch import materialize
from varve.session import (
    rebind_to_session,
    session_settings,
    get_shuffle_partitions,
    with_session_settings,
)

# Each user-day is split into equal time slots, one per this many hits. More hits mean narrower slots with
# fewer distinct timestamps, so a timeline holds at most 21 million hits even during a burst.
HITS_PER_SLOT = 5_000

# Checkpointing an adaptive (AQE) plan loses its output partitioning, and hash aggregation loses the sort order.
_KEEP_LAYOUT = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.execution.useObjectHashAggregateExec": "false",
}

# Allow rows that are already partitioned by user to be joined on user and day without a shuffle.
_JOIN_IN_PLACE = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def compute_page_conversion(
    events: DataFrame,
    goal: str,
    min_hits: int = 100,
    count_exits: bool = False,
    user: str = "user_id",
    time: str = "event_time",
    page: str = "url",
) -> DataFrame:
    """Compute the fraction of each page's hits after which the user visits the ``goal`` page that day.

    Exit hits, those at the user's last timestamp of the day, cannot convert and are excluded unless
    ``count_exits`` is set. Only pages with more than ``min_hits`` hits and at least one conversion are returned.
    """
    hits = events.filter(all_not_null(user, time)).select(
        user, time, page, F.to_date(time).alias("_day")
    )
    keys = [user, "_day"]
    last_goal_at = F.max(F.when(F.col(page) == goal, F.col(time)))
    agg_exprs = (
        F.max(time).alias("_last_hit"),
        last_goal_at.alias("_last_goal"),
        F.count("*").alias("_rows"),
    )
    user_days_df = materialize(hits.groupBy(*keys).agg(*agg_exprs))
    # Duplicate hits get the same salt, so one shuffle covers both the deduplication and the join.
    hot_keys_df = find_hot_keys_from_counts(user_days_df, keys, "_rows")
    salt = F.pmod(F.xxhash64(time, page), F.col(SALT_BUCKETS_COL)).cast("int")
    salted_df = (
        with_salt_bucket_counts(hits, keys, hot_keys_df)
        .withColumn("_slice", salt)
        .drop(SALT_BUCKETS_COL)
    )
    user_days_df = with_salt_bucket_counts(user_days_df, keys, hot_keys_df).withColumn(
        "_slice", explode_salts()
    )
    join_keys = keys if hot_keys_df is None else [*keys, "_slice"]
    joined_df = (
        salted_df.repartition(*join_keys).distinct().join(user_days_df, join_keys)
    )
    if not count_exits:
        joined_df = joined_df.filter(F.col(time) < F.col("_last_hit"))
    page_counts_df = joined_df.groupBy(page).agg(
        F.count("*").alias("num_hits"),
        F.count_if(F.col(time) < F.col("_last_goal")).alias("num_converted"),
    )
    return page_counts_df.filter(
        (F.col("num_hits") > min_hits) & (F.col("num_converted") > 0)
    ).withColumn("conversion_rate", F.col("num_converted") / F.col("num_hits"))


def count_ordered_page_pairs(
    events: DataFrame,
    user: str = "user_id",
    time: str = "event_time",
    page: str = "url",
) -> DataFrame:
    """For each page pair, count how often a user's hit on the first precedes a hit on the second that day.

    Returns the page, ``later_<page>``, ``num_pairs`` and ``num_users``. Hit pairs are counted without
    being generated: a user's hits on a page are collected into a timeline (an array of timestamps), and
    two timelines are compared in a single merge. The self-join therefore runs on distinct pages, not hits.
    High-volume user-days are split into time slots that are processed independently, each needing only
    the per-page hit counts from earlier slots.

    Hits are partitioned by user, so most users' pages are paired and counted without another shuffle. Only
    skewed users are spread across tasks, and only their pairs are reshuffled to count each user once.
    """
    hits = events.filter(all_not_null(user, time, page)).select(
        user, page, F.to_date(time).alias("_day"), micros_of_day(time).alias("_tick")
    )
    hits = with_session_settings(hits, _JOIN_IN_PLACE)
    user_days_df = materialize(
        hits.groupBy(user, "_day").agg(F.count("*").alias("_rows"))
    )
    hot_keys_df = find_hot_keys_from_counts(
        user_days_df.groupBy(user).agg(F.sum("_rows").alias("_rows")), [user], "_rows"
    )
    sized_df = with_salt_bucket_counts(
        with_split_counts(hits, [user, "_day"], HITS_PER_SLOT, user_days_df),
        [user],
        hot_keys_df,
    )
    salted_df = sized_df.withColumn(
        "_salt", F.pmod(deterministic_salt(hits), F.col(SALT_BUCKETS_COL))
    )
    # Double the partition count because each task holds both the partial and final aggregates for its users.
    partitioned_df = salted_df.repartition(
        2 * get_shuffle_partitions(hits.sparkSession), user, "_salt"
    )
    slot = F.floor(F.col("_tick") / MICROS_PER_DAY * F.col(NUM_SPLITS_COL)).cast("int")
    keys = ["_day", NUM_SPLITS_COL, "_slot", page]
    with session_settings(hits.sparkSession, _KEEP_LAYOUT):
        timelines = materialize(
            _timelines(partitioned_df.withColumn("_slot", slot), [user, "_salt", *keys])
        )

    skewed_users_df = _find_skewed_users(timelines, user_days_df, hot_keys_df, user)
    regular_df = join_dimension(
        timelines.drop(NUM_SPLITS_COL, "_slot"), skewed_users_df, [user], "anti"
    )
    regular_pairs_df = self_join_pairs(
        regular_df, [user, "_salt", "_day"], page, both_ways=True, in_place=True
    )

    # Salting spreads a hot user's timeline across buckets, so re-aggregate the partial timelines.
    skewed_hits_df = join_dimension(
        timelines, skewed_users_df, [user], "semi"
    ).withColumn("_tick", F.explode("ticks"))
    skewed_df = materialize(_timelines(skewed_hits_df, [user, *keys]))
    slot_timelines_df = union_all(
        [
            skewed_df.drop(NUM_SPLITS_COL),
            _build_prior_slot_timelines(skewed_df, [user, "_day", page]),
        ]
    )
    skewed_pairs_df = self_join_pairs(
        slot_timelines_df, [user, "_day", "_slot"], page, both_ways=True
    )

    user_counts_df = union_all(
        [
            _sum_pair_counts(regular_pairs_df, [user, "_salt"], page),
            _sum_pair_counts(skewed_pairs_df, [user], page),
        ]
    )
    totals_df = user_counts_df.groupBy(page, f"later_{page}").agg(
        F.sum("num_pairs").alias("num_pairs"), F.count("*").alias("num_users")
    )
    return rebind_to_session(events.sparkSession, materialize(totals_df))


def _timelines(hits: DataFrame, keys: list[str]) -> DataFrame:
    timestamps = F.collect_set("_tick")
    return hits.groupBy(*keys).agg(
        timestamps.alias("ticks"),
        F.size(timestamps).cast("bigint").alias("hits"),
        F.array_min(timestamps).alias("first"),
        F.array_max(timestamps).alias("last"),
    )


def _find_skewed_users(
    timelines: DataFrame, days: DataFrame, hot: DataFrame | None, user: str
) -> DataFrame:
    """Return users with a day split into slots, or with more than one task's share of the hits or merge cost."""
    merge_costs_df = timelines.groupBy(user, "_salt", "_day", "_slot").agg(
        (F.count("*") * F.sum("hits")).alias("_work")
    )
    high_cost_users_df = find_hot_keys_from_counts(
        merge_costs_df.groupBy(user, "_salt").agg(F.sum("_work").alias("_work")),
        [user],
        "_work",
    )
    skewed_dfs = days.filter(F.col("_rows") > HITS_PER_SLOT), hot, high_cost_users_df
    return materialize(
        union_all([df.select(user) for df in skewed_dfs if df is not None]).distinct()
    )


def _sum_pair_counts(
    timeline_pairs: DataFrame, keys: list[str], page: str
) -> DataFrame:
    """Sum ``num_pairs`` per key and page pair, omitting combinations with no ordered hit pairs."""
    earlier, later = F.col("left"), F.col("right")
    ordered_pairs_df = timeline_pairs.filter(
        later["ticks"].isNotNull() & (earlier["first"] < later["last"])
    )
    page_cols = earlier[page].alias(page), later[page].alias(f"later_{page}")
    return (
        ordered_pairs_df.groupBy(*keys, *page_cols)
        .agg(F.sum(_count_ordered_pairs(earlier, later)).alias("num_pairs"))
        .drop(*keys)
    )


def _build_prior_slot_timelines(timelines: DataFrame, keys: list[str]) -> DataFrame:
    """For each slot of a split day, summarize a page's earlier hits as one timeline ending before the day starts."""
    window_spec = Window.partitionBy(*keys).orderBy("_slot")
    cumulative_df = timelines.filter(F.col(NUM_SPLITS_COL) > 1).select(
        *keys,
        F.sum("hits").over(window_spec).alias("hits"),
        (F.col("_slot") + 1).alias("_from"),
        F.coalesce(F.lead("_slot").over(window_spec), F.col(NUM_SPLITS_COL) - 1).alias(
            "_through"
        ),
    )
    slots = period_spine(F.col("_from"), F.col("_through")).alias("_slot")
    return cumulative_df.select(
        *keys, slots, "hits", F.lit(-1).alias("first"), F.lit(-1).alias("last")
    )


def _count_ordered_pairs(earlier: Column, later: Column) -> Column:
    """Count the pairs in which a hit in ``earlier`` strictly precedes a hit in ``later``.

    Overlapping timelines use the Mann-Whitney rank sum. In merged order, the index of a ``later`` hit
    counts the preceding hits from both timelines. The contribution of ``later`` itself is n(n-1)/2 in
    total and is subtracted.
    """
    # The lowest bit tags the source timeline and sorts ``later`` first on ties, so ties are not counted.
    tagged_earlier = F.transform(earlier["ticks"], lambda ts: ts * 2 + 1)
    tagged_later = F.transform(later["ticks"], lambda ts: ts * 2)
    later_ranks = F.transform(
        F.sort_array(F.concat(tagged_earlier, tagged_later)),
        lambda tagged_ts, index: index * (1 - tagged_ts % 2),
    )
    rank_sum = F.aggregate(
        later_ranks, F.lit(0).cast("bigint"), lambda acc, rank: acc + rank
    )
    u_statistic = rank_sum - F.shiftright(later["hits"] * (later["hits"] - 1), 1)
    return F.when(
        earlier["last"] < later["first"], earlier["hits"] * later["hits"]
    ).otherwise(u_statistic)
