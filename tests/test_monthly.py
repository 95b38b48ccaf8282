import pytest

from tests.support import day, create_df, make_hit, create_raw_df, rows
from varve.jobs.monthly import (
    load_host_activity,
    load_user_hit_arrays,
    load_user_metric,
    total_first_days,
)
from varve.operators.quality import ConstraintError
from varve.sources.tables import TableLayout, MissingSnapshotError, replace_table


@pytest.fixture
def hits(spark):
    records = [
        make_hit(1, 0),
        make_hit(1, 2),
        make_hit(1, 2),
        make_hit(2, 3, url="/a"),
        make_hit(2, 3, url="/b"),
        make_hit(None, 3),
    ]
    return create_raw_df(spark, "web_events", records)


def test_hit_arrays_reset_each_month_and_leave_inactive_days_null(
    spark, database, hits
):
    table = f"{database}.arrays"
    for day_number in (0, 1, 2, 3, 3):
        load_user_hit_arrays(hits, table, day(day_number))
    assert rows(
        spark.table(table), "date_partition", "user_id", "hit_array", "first_found_date"
    ) == [
        (day(0), 1, [None] * 27 + [1], day(0)),
        (day(2), 1, [None, 2], day(2)),
        (day(3), 1, [None, 2, None], day(2)),
        (day(3), 2, [None, None, 2], day(3)),
    ]


def test_metric_days_load_in_any_order_without_rewriting_other_partitions(
    spark, database, hits
):
    table = f"{database}.metrics"
    load_user_metric(hits, table, day(0))
    load_user_metric(hits, table, day(2), metric="pages_seen")
    existing_files = set(spark.table(table).inputFiles())
    for day_number in (3, 2, 3):
        load_user_metric(hits, table, day(day_number), allow_gaps=True)
    assert rows(
        spark.table(table), "metric_name", "month_start", "user_id", "metric_array"
    ) == [
        ("pages_seen", day(1), 1, [0, 1]),
        ("site_hits", day(-27), 1, [0] * 27 + [1]),
        ("site_hits", day(1), 1, [0, 2, 0]),
        ("site_hits", day(1), 2, [0, 0, 2]),
    ]
    assert existing_files < set(spark.table(table).inputFiles())


def test_host_activity_counts_anonymous_hits_but_not_as_visitors(spark, database, hits):
    table = f"{database}.hosts"
    for day_number in (1, 2, 3):
        load_host_activity(hits, table, day(day_number))
    assert rows(spark.table(table)) == [("a.example", [0, 2, 3], [0, 1, 1], day(1))]


def test_skipped_day_raises_across_month_boundary(spark, database, hits):
    table = f"{database}.hosts"
    load_host_activity(hits, table, day(-1), rebuild=True)
    with pytest.raises(MissingSnapshotError, match="2023-02-27"):
        load_host_activity(hits, table, day(1))
    for day_number in (0, -1, 1):
        load_host_activity(hits, table, day(day_number))


def test_rejects_month_with_mismatched_array_lengths(spark, database, hits):
    schema = "user_id bigint, metric_array array<bigint>, month_start date, metric_name string"
    mismatched_df = create_df(
        spark, schema, [(1, [1], day(1), "site_hits"), (2, [1, 1], day(1), "site_hits")]
    )
    replace_table(
        mismatched_df,
        f"{database}.metrics",
        TableLayout(("month_start", "metric_name")),
    )
    with pytest.raises(ConstraintError):
        load_user_metric(hits, f"{database}.metrics", day(3))


def test_total_first_days_reads_one_partition_and_treats_missing_entries_as_zero(
    spark, database
):
    arrays_df = create_df(
        spark,
        "month_start date, hit_array array<bigint>, date_partition date",
        [
            (day(1), [0, 1, 3], day(1)),
            (day(1), [1, 2, 3], day(1)),
            (day(1), [None], day(1)),
            (day(32), [], day(1)),
            (day(32), [5, 5, 5], day(2)),
            (day(32), [5, 5, 5], None),
        ],
    )
    source = f"{database}.arrays"
    target = f"{database}.totals"
    replace_table(arrays_df, source, TableLayout(("date_partition",)))
    for _ in range(2):
        total_first_days(spark, source, target, day(1))
    assert rows(spark.table(target)) == [
        (day(1), 1, 3, 6, day(1)),
        (day(32), 0, 0, 0, day(1)),
    ]
