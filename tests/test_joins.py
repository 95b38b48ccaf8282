from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, sorted_rows, get_physical_plan, rows
from varve.operators.joins import (
    BROADCAST_BYTES_KEY,
    fits_broadcast,
    join_dimension,
    self_join_pairs,
)
from varve.operators.ranking import flag_top_scores, top_k
from varve.operators.rollups import (
    collect_paginated,
    aggregate_grouping_sets,
    aggregate_member_lists,
)
from varve.operators.scd import Scd2Spec, join_point_in_time
from varve.operators.sets import deduplicate, deduplicate_with_counts
from varve.operators.skew import repartition_salted, find_hot_keys, deterministic_salt
from varve.session import session_settings


@pytest.fixture
def facts(spark):
    """Return 3,000 skewed fact rows: one third have key 0 and one third have a null key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    return spark.range(0, 3000, numPartitions=4).select(key.alias("key"), "id")


@pytest.fixture
def dimension(spark):
    labels = [
        (0, "hot"),
        (0, "hot again"),
        (None, "keyless"),
        *[(key, "cold") for key in range(1, 2000, 3)],
    ]
    return create_df(spark, "key bigint, label string", labels)


def largest_task_share(df):
    partition_sizes = [
        size for _, size in rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_find_hot_keys_returns_keys_above_per_task_row_share(facts, as_if_large):
    assert rows(find_hot_keys(facts, ["key"]), "key") == [(0,), (None,)]
    assert find_hot_keys(facts, ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(facts, dimension, as_if_large, how):
    assert rows(join_dimension(facts, dimension, ["key"], how)) == rows(
        facts.join(dimension, "key", how)
    )


def test_salted_join_spreads_hot_keys_across_partitions(facts, dimension, as_if_large):
    assert largest_task_share(facts.join(dimension, "key", "left")) >= 0.5
    assert largest_task_share(join_dimension(facts, dimension, ["key"], "left")) < 0.3


def test_point_in_time_join_spreads_hot_keys_and_matches_effective_version(
    spark, facts, as_if_large
):
    spec = Scd2Spec(keys=("key",), tracked=("grade",), period="year")
    version_rows = [(0, "a", 1, 3), (0, "b", 4, 4), (0, "a", 7, 8)]
    versions = create_df(
        spark, "key bigint, grade string, start_date int, end_date int", version_rows
    )
    joined = join_point_in_time(facts, versions, spec, at=F.col("id") % 11)

    def lookup_grade(key, year):
        return next(
            (
                grade
                for version_key, grade, start, end in version_rows
                if version_key == key and start <= year <= end
            ),
            None,
        )

    assert joined.columns == [*facts.columns, "grade"]
    assert rows(joined, "id", "grade") == [
        (fact_id, lookup_grade(key, fact_id % 11))
        for fact_id, key in rows(facts, "id", "key")
    ]
    assert largest_task_share(joined) < 0.3


def test_salt_is_independent_of_row_order_within_partition(facts):
    reordered = facts.sortWithinPartitions(F.desc("id"))
    assert rows(reordered, "id", deterministic_salt(reordered)) == rows(
        facts, "id", deterministic_salt(facts)
    )


def test_incorrect_skew_hint_does_not_change_join_result(facts, dimension, as_if_large):
    incorrect_hint = facts.withColumn("key", F.lit(1).cast("bigint"))
    joined = join_dimension(
        facts, dimension, ["key"], "left", skewed_like=incorrect_hint
    )
    assert rows(joined) == rows(facts.join(dimension, "key", "left"))


def test_repartition_salted_splits_only_hot_keys(facts, as_if_large):
    repartitioned = repartition_salted(facts, ["key"])
    partitions_per_key = (
        repartitioned.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    assert rows(repartitioned) == rows(facts)
    assert rows(partitions_per_key.filter("count > 1"), "key") == [(0,), (None,)]


def test_dimension_is_broadcast_only_when_measured_size_fits_threshold(
    spark, facts, dimension
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "SortMergeJoin" not in get_physical_plan(
            join_dimension(facts, dimension, ["key"])
        )
        with session_settings(spark, {BROADCAST_BYTES_KEY: "10000"}):
            assert "SortMergeJoin" in get_physical_plan(
                join_dimension(facts, dimension, ["key"])
            )
            assert fits_broadcast(create_df(spark, "text string", [("short",)]))
            assert not fits_broadcast(
                create_df(spark, "texts array<string>", [(["long" * 5000],)])
            )


def test_join_dimension_rejects_full_outer_join(facts, dimension):
    with pytest.raises(ValueError):
        join_dimension(facts, dimension, ["key"], "full")


@pytest.mark.parametrize("both_ways", [False, True])
def test_self_join_emits_each_pair_once_and_spreads_hot_groups(
    spark, as_if_large, both_ways
):
    members = [("hot", member_id) for member_id in range(120)] + [
        ("pair", 1),
        ("pair", 2),
        ("alone", 1),
    ]
    pairs = self_join_pairs(
        create_df(spark, "club string, id int", members), ["club"], "id", both_ways
    )
    expected = [
        (a, x, y)
        for (a, x), (b, y) in product(members, members)
        if a == b and (both_ways or x > y)
    ]
    assert rows(pairs, "club", "left.id", "right.id") == sorted_rows(expected)
    assert largest_task_share(pairs) < 0.3


def test_deduplicate_keeps_whole_rows_and_prunes_duplicates_before_shuffle(spark):
    df = create_df(
        spark,
        "id int, line int, name string",
        [(1, 2, "b"), (1, 1, None), (None, 3, "c")] * 2,
    )
    deduplicated = deduplicate(df, ["id"], ["line"])
    assert rows(deduplicated) == [(1, 1, None), (None, 3, "c")]
    assert "Partial" in get_physical_plan(deduplicated).split("Exchange")[1]
    assert rows(deduplicate_with_counts(df, ["id"], ["name"])) == [
        (1, 2, "b", 4),
        (None, 3, "c", 2),
    ]


def test_top_scores_include_ties_and_exclude_null_scores(spark):
    scores = create_df(
        spark,
        "league string, score int",
        [("a", 3), ("a", 3), ("a", 1), (None, 2), ("b", None)],
    )
    assert rows(flag_top_scores(scores, F.col("score")).filter("is_top"), "league") == [
        ("a",),
        ("a",),
    ]
    assert rows(flag_top_scores(scores, F.col("score"), per=["league"])) == [
        ("a", 1, False),
        ("a", 3, True),
        ("a", 3, True),
        ("b", None, False),
        (None, 2, True),
    ]


def test_global_top_k_avoids_full_sort(facts):
    top_rows = top_k(facts, [F.desc("id")], 2)
    assert rows(top_rows, "place", "id") == [(1, 2999), (2, 2998)]
    assert "TakeOrderedAndProject" in get_physical_plan(
        top_rows
    ) and "Exchange" not in get_physical_plan(top_rows)


def test_grouping_sets_distinguish_rolled_up_columns_from_null_values(spark):
    hits = create_df(spark, "os string, browser string", [("x", None), ("x", "b")])
    grouping_sets = {"both": ["os", "browser"], "os": ["os"]}
    assert rows(
        aggregate_grouping_sets(
            hits, grouping_sets, [F.count("*").alias("n")], overall="(all)"
        )
    ) == [
        ("both", "x", "b", 1),
        ("both", "x", None, 1),
        ("os", "x", "(all)", 2),
    ]


def test_collect_paginated_includes_each_member_once_and_stays_near_page_size(facts):
    pages = collect_paginated(facts.dropna(), ["key"], "id", "ids", page_size=100)
    assert rows(pages, "key", F.explode("ids")) == rows(facts.dropna())
    assert max(rows(pages, F.size("ids"))) < (150,)
    assert rows(pages.filter("key != 0").select("page").distinct()) == [(0,)]


def test_member_list_spanning_multiple_ranges_preserves_numeric_order(
    spark, facts, as_if_large
):
    null_members = create_df(spark, "key bigint, id bigint", [(0, None), (-1, None)])
    members = facts.union(null_members).withColumn("rows", F.lit(1))
    member_lists = aggregate_member_lists(
        members, ["key"], "id", "ids", sums=["rows"]
    ).filter("key < 2 OR key IS NULL")
    assert rows(member_lists) == [
        (-1, 1, "", 0),
        (0, 1001, ",".join(map(str, range(0, 3000, 3))), 1000),
        (1, 1, "1", 1),
        (None, 1000, ",".join(map(str, range(2, 3000, 3))), 1000),
    ]
