from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_SCALE_CONF,
    list_data_files,
    get_physical_plan,
    create_raw_df,
    rows,
    collect_shuffle_row_counts,
    write_raw,
)
from varve.jobs import matches as jobs
from varve.jobs.deliveries import load_inferred_csv
from varve.operators.skew import MIN_HOT_ROWS_KEY
from varve.plans.matches import match_dashboard_extract, match_details_by_day
from varve.session import session_settings
from varve.sources.buckets import BucketedTable, join_bucketed
from varve.sources.csv import write_csv
from varve.sources.tables import TableLayout, replace_table

FIRST, SECOND = date(2016, 1, 1), date(2016, 1, 2)
MATCHES = [
    {
        "match_id": "early",
        "mapid": "m",
        "playlist_id": "p",
        "completion_date": datetime(2016, 1, 1),
    },
    {
        "match_id": "unplayed",
        "completion_date": datetime(2016, 1, 1, 23, 59, 59, 999_999),
    },
    {
        "match_id": "late",
        "mapid": "m",
        "playlist_id": "p",
        "completion_date": datetime(2016, 1, 2),
    },
    {"match_id": "undated"},
]
RESULTS = [
    ("early", "ann", 5, 1),
    ("early", "bo", None, 2),
    ("late", "ann", 7, None),
    ("undated", "ann", None, None),
    ("unlisted", "cy", 9, 9),
]


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plans of DataFrames the match jobs stage or write, with no broadcasts or hot keys."""
    captured_plans = []

    def with_plan_capture(write):
        return lambda df, *args: captured_plans.append(get_physical_plan(df)) or write(
            df, *args
        )

    for name in ("stage", "replace_table"):
        monkeypatch.setattr(jobs, name, with_plan_capture(getattr(jobs, name)))
    with session_settings(
        spark,
        LARGE_SCALE_CONF
        | {MIN_HOT_ROWS_KEY: "1000", "spark.sql.shuffle.partitions": "200"},
    ):
        yield captured_plans


def test_daily_results_use_bucketed_join_and_partition_pruning(
    spark, database, tmp_path, plans
):
    write_csv(create_raw_df(spark, "arena_matches", MATCHES), f"{tmp_path}/matches")
    write_csv(create_raw_df(spark, "match_details", RESULTS), f"{tmp_path}/results")
    for _ in range(2):
        jobs.load_bucketed_matches(
            spark, f"{tmp_path}/matches", f"{tmp_path}/results", database
        )
    assert rows(spark.table(f"{database}.match_details_bucketed")) == RESULTS
    for file in list_data_files(spark.table(f"{database}.matches_bucketed")):
        if str(FIRST) not in file.parent.name:
            file.write_text("made-up damage that would fail any read")
    assert (
        rows(jobs.results_of_day(spark, database, FIRST), *jobs.RESULT_COLUMNS)
        == RESULTS[:2]
    )
    assert "SortMergeJoin" in plans[-1] and "Exchange" not in plans[-1]


def test_analysis_joins_three_grains_without_shuffle(spark, database, plans):
    inputs = create_raw_df(spark, "arena_matches", MATCHES), create_raw_df(
        spark, "match_details", RESULTS
    )
    jobs.analyse_matches(
        *inputs,
        create_raw_df(spark, "match_medals", [("early", "ann", 1)]),
        database,
        f"{database}.analysis",
    )
    assert plans[3].count("SortMergeJoin") == 2 and "Exchange" not in plans[3]


@pytest.mark.parametrize("width", [8, 24])
def test_analysis_uses_shuffle_partition_count_and_splits_hot_key(
    spark, database, as_if_large, width
):
    results_df = spark.range(0, 6_000, numPartitions=20).selectExpr(
        "string(if(id % 3 = 0, 0, id % 500)) AS match_id",
        "string(id) AS player_gamertag",
        "1 AS player_total_kills",
        "1 AS player_total_deaths",
    )
    matches_df = create_raw_df(
        spark, "arena_matches", [(str(match_id),) for match_id in range(500)]
    )
    medals_df = create_raw_df(spark, "match_medals", [("0", "0", 1)])
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(width),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        jobs.analyse_matches(
            matches_df, results_df, medals_df, database, f"{database}.analysis"
        )
    analysis_df = spark.table(f"{database}.analysis")
    file_col = F.input_file_name()
    hot_row_counts = [
        count
        for _, count in rows(
            analysis_df.filter("match_id = '0'").groupBy(file_col).count()
        )
    ]
    assert (
        analysis_df.count() == 6_000
        and len(list_data_files(analysis_df)) == width
        and max(hot_row_counts) < sum(hot_row_counts) / 2
    )
    bucket_files = list_data_files(spark.table(f"{database}.match_details_bucketed"))
    assert (
        len({file.name.split("_")[-1][:5] for file in bucket_files}) == 16
        and len(bucket_files) <= 16 + 4 * width
    )


@pytest.mark.parametrize(
    ("buckets", "overloaded", "most_shuffled"), [(16, 1, 3_000), (2, 2, 5_000)]
)
def test_daily_results_filter_before_shuffle_and_split_hot_key(
    spark,
    database,
    as_if_large,
    tmp_path,
    monkeypatch,
    leftovers,
    buckets,
    overloaded,
    most_shuffled,
):
    # One match in twenty falls on the first day. Match 1 (second day) has a third of all results; match 0 has 2,000.
    matches = [
        {"match_id": str(n), "completion_date": datetime(2016, 1, 1 + (n % 20 > 0))}
        for n in range(2_000)
    ]
    match_id_expr = "string(CASE WHEN id < 2000 THEN 0 WHEN id % 3 = 0 THEN 1 ELSE id % 2000 END) AS match_id"
    results_df = (
        spark.range(60_000)
        .selectExpr(match_id_expr, "string(id)", "1", "2")
        .toDF(*jobs.RESULT_COLUMNS)
    )
    write_csv(create_raw_df(spark, "arena_matches", matches), f"{tmp_path}/matches")
    write_csv(results_df, f"{tmp_path}/results")
    jobs.load_bucketed_matches(
        spark, f"{tmp_path}/matches", f"{tmp_path}/results", database, buckets
    )
    expected = rows(results_df.filter("match_id % 20 = 0"))
    original_stage = jobs.stage
    captured = []

    def spy_stage(joined_df):
        captured.extend(
            [
                get_physical_plan(joined_df),
                sum(collect_shuffle_row_counts(joined_df)),
                spark.conf.getAll,
            ]
        )
        return original_stage(joined_df)

    monkeypatch.setattr(jobs, "stage", spy_stage)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    }
    with session_settings(spark, shuffle_conf):
        conf_before = spark.conf.getAll
        assert (
            len(
                BucketedTable.named(
                    spark, f"{database}.match_details_bucketed"
                ).overloaded()
            )
            == overloaded
        )
        daily_df = jobs.results_of_day(spark, database, FIRST)
    plan, shuffled_rows, conf_during_stage = captured
    assert rows(daily_df, *jobs.RESULT_COLUMNS) == expected
    # The day has 3,934 of the 60,000 results. Its matches are also shuffled, with the hot key replicated per slice.
    assert ", 200)" in plan and 0 < shuffled_rows < most_shuffled
    assert conf_during_stage == conf_before and len(leftovers()) == 1
    if overloaded == buckets:
        assert max(
            rows(
                daily_df.filter("match_id = '0'").groupBy(F.input_file_name()).count(),
                "count",
            )
        ) < (700,)


def test_bucketed_join_splits_hot_key_without_shuffling_other_buckets(
    spark, database, as_if_large
):
    layout = TableLayout((), ("key",), 8)
    keys_df = spark.range(300).toDF("key")
    facts_df = spark.range(9_000).selectExpr("if(id % 3 = 0, 0, id % 301) AS key", "id")
    for name, df in {"facts": facts_df, "keys": keys_df}.items():
        replace_table(layout.arrange(df), f"{database}.{name}", layout)
    joined_df = join_bucketed(f"{database}.facts", spark.table(f"{database}.keys"))
    assert (
        rows(joined_df) == rows(facts_df.filter("key < 300"))
        and sum(collect_shuffle_row_counts(joined_df)) < 4_500
    )
    task_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .filter("key = 0")
        .groupBy("task")
        .count()
    )
    assert max(rows(task_counts_df, "count")) < (1_500,)


def test_bucketed_write_evaluates_input_once_and_splits_skewed_bucket(spark, database):
    row_counter = spark.sparkContext.accumulator(0)
    layout = TableLayout(("day",), ("key",), 4)
    source_df = spark.range(0, 48_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "key % 4 AS day", "id"
    )
    counted_df = source_df.mapInArrow(
        lambda batches: (row_counter.add(len(batch)) or batch for batch in batches),
        source_df.schema,
    )
    shuffle_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.shuffle.partitions": "200",
    }
    with session_settings(spark, shuffle_conf):
        replace_table(layout.arrange(counted_df), f"{database}.facts", layout)
    stored_df = spark.table(f"{database}.facts")
    assert row_counter.value == stored_df.count() == 48_000
    assert (
        stored_df.filter("key = 0").select(F.input_file_name()).distinct().count() > 1
        and len(list_data_files(stored_df)) < 24
    )


def test_write_produces_one_file_per_partition_with_aqe_disabled(spark, database):
    layout = TableLayout(("day",))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        source_df = spark.range(0, 100, numPartitions=10).selectExpr(
            "id", "id % 2 AS day"
        )
        replace_table(layout.arrange(source_df), f"{database}.facts", layout)
    assert len(list_data_files(spark.table(f"{database}.facts"))) == 2


def test_join_keys_with_different_inferred_types_are_compared_as_strings(
    spark, database, tmp_path
):
    csv_by_table = {
        "matches": "match_id,is_team_game,completion_date\n1,true,2016-01-01\n2,false,2016-01-02\n",
        "results": "match_id,player_gamertag,player_total_kills\n1,ann,9\n01,bo,10\nx9,cy,11\n",
    }
    for name, content in csv_by_table.items():
        (tmp_path / name).write_text(content)
        load_inferred_csv(spark, str(tmp_path / name), f"{database}.{name}")
    kills_df = jobs.aggregate_kills_by_game_mode(
        *[spark.table(f"{database}.{name}") for name in csv_by_table]
    )
    assert rows(kills_df) == [
        ("ann", True, 1, 9, 9, datetime(2016, 1, 1), datetime(2016, 1, 1))
    ]


def test_days_load_in_any_order_without_rewriting_other_partitions(spark, database):
    matches_df = create_raw_df(spark, "arena_matches", MATCHES)
    results_df = create_raw_df(spark, "match_details", RESULTS)

    def list_daily_files() -> set:
        return {
            file
            for name in jobs.DAILY_TABLES
            for file in list_data_files(spark.table(f"{database}.{name}"))
        }

    for day in (None, SECOND):
        jobs.load_match_day(matches_df, results_df, database, day)
    other_day_files = list_daily_files()
    for _ in range(2):
        jobs.load_match_day(matches_df, results_df, database, FIRST)
    assert other_day_files < list_daily_files()
    assert rows(spark.table(f"{database}.match_day_summary")) == [
        (1, 1, 1, 1, 0, 0, None),
        (1, 1, 1, 1, 7, 0, SECOND),
        (2, 1, 2, 2, 5, 3, FIRST),
    ]
    jobs.load_match_day(matches_df, results_df.limit(0), database, FIRST)
    assert rows(spark.table(f"{database}.match_day_summary"))[-1] == (
        2,
        0,
        0,
        0,
        0,
        0,
        FIRST,
    )


def test_dashboard_counts_distinct_players_and_avoids_join_fanout(spark, tmp_path):
    medals = [
        ("early", "ann", 1, "x", 2),
        ("early", "ann", 2, "y", 3),
        ("late", "ann", 1),
        ("late", "cy", 1, "x", 9),
    ]
    data_dir = write_raw(
        spark,
        tmp_path,
        arena_matches=MATCHES,
        match_details=RESULTS,
        match_medals=medals,
    )
    dashboard_df = match_dashboard_extract(spark, data_dir).filter(
        "NOT by_day AND NOT by_playlist"
    )
    assert rows(
        dashboard_df.drop("by_day", "by_playlist", "completion_day", "playlist_id")
    ) == [
        (False, None, 3, 2, 12, 3, 5),
        (True, "m", 2, 2, 12, 3, 5),
        (True, None, 1, 1, 0, 0, 0),
    ]


def test_match_details_by_day_keeps_null_dates_and_drops_orphans(spark, tmp_path):
    details_df = match_details_by_day(
        spark, write_raw(spark, tmp_path, arena_matches=MATCHES, match_details=RESULTS)
    )
    days = ["2016-01-01", "2016-01-01", "2016-01-02", None]
    assert rows(details_df, *jobs.RESULT_COLUMNS, "ds") == [
        (*result, day) for result, day in zip(RESULTS, days)
    ]
