import random
import re
from collections import defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    day,
    create_df,
    make_hit,
    sorted_rows,
    get_physical_plan,
    create_raw_df,
    rows,
    collect_stage_metrics,
)
from varve.operators import funnels
from varve.operators.funnels import count_ordered_page_pairs, compute_page_conversion
from varve.operators.skew import MIN_HOT_ROWS_KEY
from varve.operators.trends import fill_missing_dates, with_rolling_sums
from varve.session import session_settings
from varve.sources.raw import read_raw


def test_page_conversion_scans_and_shuffles_hits_once_after_daily_aggregation(
    spark, rough_dir, as_if_large
):
    plan = get_physical_plan(
        compute_page_conversion(read_raw(spark, rough_dir, "web_events"), "/goal")
    )
    shuffles = re.findall(r"Exchange hashpartitioning\((\w+).*?\), ([A-Z_]+)", plan)
    assert plan.count("FileScan") == 1 and "_slice" in plan
    assert shuffles == [
        ("url", "ENSURE_REQUIREMENTS"),
        ("user_id", "REPARTITION_BY_COL"),
        ("user_id", "ENSURE_REQUIREMENTS"),
    ]


def test_conversion_requires_strictly_later_goal_on_same_day(spark):
    hits = create_raw_df(
        spark,
        "web_events",
        [
            *[make_hit(1, 1, 10, host=host) for host in ("a", "a", "b")],
            make_hit(1, 1, 20, url="/goal"),
            make_hit(2, 1, 10),
            make_hit(2, 1, 10, url="/goal"),
            make_hit(2, 1, 11, url="/other"),
            make_hit(3, 1, 86399),
            make_hit(3, 2, 0, url="/goal"),
            make_hit(4, 1, 5, url=None),
            make_hit(4, 1, 6, url="/goal"),
            make_hit(None, 1, 1),
            make_hit(None, 1, 2, url="/goal"),
        ],
    )
    assert rows(compute_page_conversion(hits, "/goal", min_hits=0)) == [
        ("/", 2, 1, 1 / 2),
        (None, 1, 1, 1),
    ]
    assert rows(
        compute_page_conversion(hits, "/goal", min_hits=1, count_exits=True)
    ) == [("/", 3, 1, 1 / 3)]


@pytest.mark.parametrize("hits_per_slot", [7, 10_000])
def test_page_pair_counts_match_brute_force_reference(
    spark, as_if_large, monkeypatch, hits_per_slot
):
    monkeypatch.setattr(funnels, "HITS_PER_SLOT", hits_per_slot)
    rng = random.Random(8)
    # Skewed input: one crawler generates most hits, and many hits share a second or an exact timestamp.
    visits = [
        make_hit(
            rng.choice([1, 1, 1, 1, 2, 3]),
            rng.choice([1, 2]),
            rng.choice([0, 59, 60, 3600, 43200, 86399])
            + rng.choice([0, 0.000001, 0.5, 0.999999]),
            url=f"/{rng.randrange(12)}",
        )
        for _ in range(500)
    ]
    distinct_visits = {
        (visit["user_id"], visit["event_time"], visit["url"]) for visit in visits
    }
    users_by_pair = defaultdict(list)
    for (user, time, url), (other_user, later_time, later_url) in product(
        distinct_visits, distinct_visits
    ):
        if (
            user == other_user
            and time < later_time
            and time.date() == later_time.date()
        ):
            users_by_pair[url, later_url].append(user)
    hits = create_raw_df(
        spark,
        "web_events",
        [
            *visits,
            make_hit(None, 1),
            make_hit(1, 1, url=None),
            {"user_id": 1, "url": "/0"},
        ],
    )
    assert rows(count_ordered_page_pairs(hits)) == sorted_rows(
        (*pair, len(users), len(set(users))) for pair, users in users_by_pair.items()
    )


@pytest.mark.parametrize("crawled", [0, 100])
def test_low_volume_users_shuffle_hits_once_without_shuffling_pairs(
    spark, monkeypatch, crawled
):
    monkeypatch.setattr(funnels, "HITS_PER_SLOT", 50)
    visits = [
        make_hit(user, 1, second, url=f"/{second}")
        for user in range(1, 601)
        for second in range(6)
    ]
    hits = create_raw_df(
        spark,
        "web_events",
        [*visits, *[make_hit(0, 1, 800 * n, url="/feed") for n in range(crawled)]],
    )
    actual = []
    stages = collect_stage_metrics(
        spark, lambda: actual.extend(rows(count_ordered_page_pairs(hits)))
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2 * len(visits)
    crawler_pairs = [("/feed", "/feed", 4_950, 1)] if crawled else []
    assert actual == sorted_rows(
        [
            *[(f"/{a}", f"/{b}", 600, 600) for a, b in combinations(range(6), 2)],
            *crawler_pairs,
        ]
    )


def test_user_with_many_low_volume_days_is_spread_across_partitions_and_counted_once(
    spark, monkeypatch
):
    captured_dfs = []
    original_timelines = funnels._timelines
    monkeypatch.setattr(
        funnels,
        "_timelines",
        lambda hits, keys: captured_dfs.append(hits) or original_timelines(hits, keys),
    )
    user_days = [*[(1, day_number) for day_number in range(1, 29)], (2, 1)]
    hits = create_raw_df(
        spark,
        "web_events",
        [
            make_hit(user, day_number, second)
            for user, day_number in user_days
            for second in range(5)
        ]
        * 2,
    )
    with session_settings(spark, {MIN_HOT_ROWS_KEY: "1"}):
        assert rows(count_ordered_page_pairs(hits)) == [("/", "/", 290, 2)]
    partition_ids = captured_dfs[0].select(F.spark_partition_id().alias("task"))
    partition_sizes = [
        count for _, count in rows(partition_ids.groupBy("task").count())
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_page_pair_counts_skip_nulls_duplicates_and_ties_and_reuse_spark_session(spark):
    valid_hits = [
        make_hit(1, 1, 0, url=""),
        make_hit(1, 1, 5, url="/a"),
        make_hit(1, 1, 5, url="/b"),
    ]
    incomplete_hits = [
        make_hit(None, 1, 1),
        make_hit(None, 1, 2),
        make_hit(1, 1, 3, url=None),
        {"user_id": 1, "url": "/a"},
    ]
    counts = count_ordered_page_pairs(
        create_raw_df(spark, "web_events", [*valid_hits, *valid_hits, *incomplete_hits])
    )
    assert rows(counts) == [("", "/a", 1, 1), ("", "/b", 1, 1)]
    assert counts.sparkSession is spark
    assert (
        rows(
            count_ordered_page_pairs(
                create_raw_df(spark, "web_events", incomplete_hits)
            )
        )
        == []
    )


def test_funnels_accept_custom_column_names(spark):
    steps = create_df(
        spark,
        "who string, ts timestamp, step string",
        [("a", at(0), "cart"), ("a", at(1), "pay")],
    )
    column_names = {"user": "who", "time": "ts", "page": "step"}
    assert rows(compute_page_conversion(steps, "pay", min_hits=0, **column_names)) == [
        ("cart", 1, 1, 1)
    ]
    assert rows(
        count_ordered_page_pairs(steps, **column_names),
        "step",
        "later_step",
        "num_pairs",
    ) == [("cart", "pay", 1)]


def test_row_and_calendar_window_frames_differ_on_series_with_gaps(spark):
    daily = create_df(
        spark,
        "url string, day date, hits bigint",
        [(None, day(n), n) for n in (1, 2, 10)],
    )
    frames = {"last_two": (-1, 0), "before": (-2, -1)}
    row_sums = with_rolling_sums(daily, ["url"], "day", "hits", frames)
    calendar_sums = with_rolling_sums(
        daily, ["url"], "day", "hits", frames, calendar=True
    )
    assert rows(row_sums, "hits", *frames) == [(1, 1, None), (2, 3, 1), (10, 12, 3)]
    assert rows(calendar_sums, "hits", *frames) == [
        (1, 1, None),
        (2, 3, 1),
        (10, 10, None),
    ]


def test_fill_missing_dates_fills_leading_interior_and_trailing_gaps(spark):
    records = [("a", day(1), 5), ("a", day(3), 6), ("b", day(2), 7)]
    daily = create_df(spark, "host string, day date, hits int", records)
    filled = rows(fill_missing_dates(daily, ["host"], "day", "hits"))
    assert [metrics for _, _, *metrics in filled] == [
        [5, 0],
        [0, 1],
        [6, 0],
        [0, None],
        [7, 0],
        [0, 1],
    ]
    assert rows(fill_missing_dates(daily.limit(0), ["host"], "day", "hits")) == []
