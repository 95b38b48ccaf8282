import random
from collections import Counter

import pytest

from tests.support import (
    at,
    list_data_files,
    day,
    create_df,
    make_hit,
    sorted_rows,
    get_physical_plan,
    create_raw_df,
    rows,
)
from varve.jobs import activity
from varve.jobs.activity import (
    USER_BROWSERS,
    USERS,
    get_browser_activity_dates,
    catch_up_user_tables,
    load_user_datelists,
)
from varve.jobs.hits import store_hits_by_day
from varve.operators.datelists import (
    DateListSpec,
    datelist_backfill,
    datelist_map_to_bits,
    datelist_step,
    datelists_to_map,
)
from varve.operators.growth import (
    Cadence,
    active_users,
    count_growth_states,
    with_growth_states,
    compute_retention_by_age,
)
from varve.sources.tables import SnapshotTable


@pytest.fixture
def hits(spark):
    records = [
        make_hit(1, 1),
        make_hit(1, 1),
        make_hit(1, 3, 86399.999999),
        make_hit(2, 3),
        make_hit(2, 4),
        make_hit(None, 2),
        make_hit(3, 9),
    ]
    return create_raw_df(spark, "web_events", [*records, {"user_id": 4}])


def test_incremental_loads_match_backfill_and_are_idempotent(spark, database, hits):
    table = f"{database}.users"
    for day_number in (0, 1, 2, 3, 3, 4):
        load_user_datelists(hits, table, day(day_number))
    assert rows(spark.table(table)) == rows(
        datelist_backfill(hits, USERS, day(4), first_day=day(0))
    )
    assert rows(
        SnapshotTable(spark, table).read(day(4)), "user_id", "dates_active"
    ) == [
        (1, [day(1), day(3)]),
        (2, [day(3), day(4)]),
    ]


def test_incremental_load_does_not_shuffle_bucketed_snapshot(
    spark, database, hits, as_if_large
):
    table = SnapshotTable(spark, f"{database}.users")
    load_user_datelists(hits, table.name, day(2), rebuild=True, buckets=8)
    load_user_datelists(hits, table.name, day(3))
    incremental_df = datelist_step(table.before(day(4)), hits, USERS, day(4))
    assert get_physical_plan(incremental_df).count("Exchange") == 1
    assert rows(incremental_df) == rows(datelist_backfill(hits, USERS, day(4)))


def test_incremental_load_prunes_other_date_partitions(spark, database, hits):
    store_hits_by_day(hits, f"{database}.hits")
    partitioned_df = spark.table(f"{database}.hits")
    table = f"{database}.users"
    load_user_datelists(partitioned_df, table, day(3), rebuild=True)
    for file in list_data_files(partitioned_df):
        if file.parent.name != f"event_date={day(4)}":
            file.write_text("made-up damage that would fail any read")
    load_user_datelists(partitioned_df, table, day(4))
    assert rows(SnapshotTable(spark, table).read(day(4))) == rows(
        datelist_backfill(hits, USERS, day(4))
    )


def test_catch_up_reloads_partial_day_and_skips_complete_days(
    spark, database, hits, monkeypatch
):
    datelists_table = f"{database}.lists"
    states_table = f"{database}.states"
    original_load_states = activity.load_growth_states

    def fail_on_third_day(df, table, run_date):
        original_load_states(df.limit(0) if run_date == day(3) else df, table, run_date)
        if run_date == day(3):
            raise OSError("made-up crash that leaves a wrong partition behind")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(activity, "load_growth_states", fail_on_third_day)
        catch_up_user_tables(hits, datelists_table, states_table, day(1), day(4))
    complete_files = {
        path
        for path in spark.table(states_table).inputFiles()
        if str(day(3)) not in path
    }
    catch_up_user_tables(hits, datelists_table, states_table, day(1), day(4))

    expected_df = datelist_backfill(hits, USERS, day(4), first_day=day(1))
    assert rows(spark.table(datelists_table)) == rows(expected_df)
    string_ids_df = expected_df.withColumn(
        "user_id", expected_df.user_id.cast("string")
    )
    assert rows(spark.table(states_table)) == rows(with_growth_states(string_ids_df))
    assert complete_files < set(spark.table(states_table).inputFiles())


def test_datelists_support_custom_keys_and_timestamp_columns(spark):
    orders_df = create_df(
        spark,
        "customer_id string, ordered_at timestamp",
        [("a", at(0)), ("a", at(-86400 * 9))],
    )
    snapshot_df = datelist_backfill(
        orders_df, DateListSpec(keys=("customer_id",), time="ordered_at"), day(31)
    )
    assert rows(
        with_growth_states(snapshot_df), "customer_id", "weekly_active_state"
    ) == [("a", "Resurrected")]


def test_browser_datelists_aggregate_into_one_map_per_user(spark):
    devices_df = create_raw_df(
        spark,
        "devices",
        [{"device_id": 7, "browser_type": "Fox"}] * 2 + [{"device_id": 8}],
    )
    hits_df = create_raw_df(
        spark, "web_events", [make_hit(1, n, device_id=7 + n) for n in (0, 1, 2)]
    )
    datelists_df = datelist_backfill(
        get_browser_activity_dates(hits_df, devices_df), USER_BROWSERS, day(2)
    )
    (user,) = datelist_map_to_bits(
        datelists_to_map(datelists_df, USER_BROWSERS), USER_BROWSERS
    ).collect()
    assert user.device_activity_datelist == {"Fox": [day(0)], "unknown": [day(1)]}
    assert user.datelist_int == {"Fox": 2**30, "unknown": 2**31}


def test_growth_states_at_daily_and_weekly_boundaries(spark):
    # Each case is (days since the previous visit, active today, daily state, weekly state).
    cases = [
        (None, True, "New", "New"),
        (1, True, "Retained", "Retained"),
        (2, True, "Resurrected", "Retained"),
        (7, True, "Resurrected", "Retained"),
        (8, True, "Resurrected", "Resurrected"),
        (1, False, "Churned", "Retained"),
        (2, False, "Stale", "Retained"),
        (7, False, "Stale", "Retained"),
        (8, False, "Stale", "Churned"),
        (9, False, "Stale", "Stale"),
    ]
    records = [make_hit(user, 20 - gap) for user, (gap, *_) in enumerate(cases) if gap]
    records += [
        make_hit(user, 20) for user, (_, active, *_) in enumerate(cases) if active
    ]
    states_df = with_growth_states(
        datelist_backfill(create_raw_df(spark, "web_events", records), USERS, day(20))
    )
    assert rows(states_df, "user_id", "daily_active_state", "weekly_active_state") == [
        (user, daily, weekly) for user, (_, _, daily, weekly) in enumerate(cases)
    ]


def test_growth_state_counts_match_counts_over_daily_snapshots(spark):
    rng = random.Random(2)
    cadences = [Cadence("fortnightly", return_within=14, churn_on=15)]
    hits_df = create_raw_df(
        spark,
        "web_events",
        [make_hit(rng.randrange(25), rng.randrange(70)) for _ in range(90)],
    )
    snapshots_df = with_growth_states(
        datelist_backfill(hits_df, USERS, day(60), first_day=day(0)), cadences
    )
    expected = Counter(rows(snapshots_df, "snapshot_date", "fortnightly_active_state"))
    counts_df = count_growth_states(
        datelist_backfill(hits_df, USERS, day(60)), cadences=cadences
    )
    assert rows(counts_df.drop("cadence")) == sorted_rows(
        (*key, user_count) for key, user_count in expected.items()
    )
    assert len({state for _, state in expected}) == 5


def test_reports_include_days_with_no_activity(spark):
    snapshot_df = datelist_backfill(
        create_raw_df(spark, "web_events", [make_hit(1, 1), make_hit(2, 4)]),
        USERS,
        day(5),
    )
    engagement_df = active_users(snapshot_df, spans={"today": 1, "two_days": 2})
    assert [counts for _, *counts in rows(engagement_df)] == [
        [1, 1],
        [0, 1],
        [0, 0],
        [1, 1],
        [0, 1],
    ]
    assert rows(compute_retention_by_age(snapshot_df).drop("pct_active")) == [
        (0, 2, 2),
        (1, 2, 0),
        (2, 1, 0),
        (3, 1, 0),
        (4, 1, 0),
    ]
