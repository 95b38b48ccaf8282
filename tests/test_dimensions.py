import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, sorted_rows, get_physical_plan, create_raw_df, rows
from varve.jobs.dimensions import (
    ACTORS_DIM,
    PLAYERS_DIM,
    backfill_actor_history,
    backfill_actors,
    load_actor_history,
    load_career_spans,
    load_players,
    build_film_observations,
    build_season_observations,
    store_typed_seasons,
)
from varve.operators.cumulative import cumulate_backfill, latest_to_first_ratio
from varve.operators.scd import Scd2Spec, scd2_backfill, scd2_step, with_state_changes
from varve.sources.tables import MissingSnapshotError

GRADES_SCD = Scd2Spec(keys=("name",), tracked=("grade",), period="year")


@pytest.fixture
def seasons(spark):
    records = [
        ("Ada", 2000, 0.0, None),
        ("Ada", 2001, 12.0, "North"),
        ("Ada", 2001, 21.0, "East"),
        ("Ada", 2004, 15.0, "West"),
        ("Bo", 2002, 30.0, None),
        ("Bo", 2003, None, None),
    ]
    columns = ("player_name", "season", "pts", "college")
    return create_raw_df(
        spark, "player_seasons", [dict(zip(columns, record)) for record in records]
    )


@pytest.fixture
def films(spark):
    records = [
        ("a", "f3", 2000, 7.9),
        ("a", "f1", 2000, 8.1),
        ("a", "f2", 2000, None),
        ("a", "f0", 2002, 8.1),
        ("b", "f4", 2001, None),
        ("c", "f5", None, 9.0),
    ]
    columns = ("actorid", "filmid", "film_year", "rating")
    return create_raw_df(
        spark, "actor_films", [dict(zip(columns, record)) for record in records]
    )


def create_grades_df(spark, records):
    return create_df(spark, "name string, year int, grade string", records)


def test_inactive_player_carries_forward_scoring_class_and_history(seasons):
    snapshots_df = cumulate_backfill(
        build_season_observations(seasons), PLAYERS_DIM, 2004
    ).filter("player_name = 'Ada'")
    columns = (
        "current_season",
        "seasons.pts",
        "scoring_class",
        "years_since_last_active",
        "college",
    )
    assert rows(snapshots_df, *columns) == [
        (2000, [0], "bad", 0, None),
        (2001, [0, 21], "star", 0, "North"),
        (2002, [0, 21], "star", 1, "North"),
        (2003, [0, 21], "star", 2, "North"),
        (2004, [0, 21, 15], "average", 0, "North"),
    ]


def test_incremental_loads_from_scratch_match_backfill_and_are_idempotent(
    spark, database, seasons
):
    table = f"{database}.players"
    for season in (1999, 2000, 2001, 2002, 2003, 2004, 2004, 2002):
        load_players(seasons, table, season)
    expected_df = cumulate_backfill(
        build_season_observations(seasons), PLAYERS_DIM, 2004
    )
    assert rows(spark.table(table), "current_season", "*") == rows(
        expected_df, "current_season", "*"
    )


def test_skipped_season_raises_missing_snapshot_error(database, seasons):
    load_players(seasons, f"{database}.players", 2000)
    with pytest.raises(MissingSnapshotError):
        load_players(seasons, f"{database}.players", 2002)


def test_career_span_upserts_match_full_rebuild(spark, database, seasons):
    for season in (2000, 2001, 2002, 2003, 2003):
        load_career_spans(seasons, f"{database}.stepped", season)
    load_career_spans(seasons, f"{database}.rebuilt", 2003, rebuild=True)
    expected = [("Ada", 2000, 2001, 21), ("Bo", 2002, 2003, None)]
    assert (
        rows(spark.table(f"{database}.stepped"))
        == rows(spark.table(f"{database}.rebuilt"))
        == expected
    )


def test_valid_and_rejected_seasons_are_written_to_separate_tables(spark, database):
    records = [
        {"height": "6-1", "pts": 1.0, "draft_year": year}
        for year in ("007", None, "Undrafted", " 1")
    ]
    store_typed_seasons(
        create_raw_df(spark, "player_seasons", records),
        f"{database}.typed",
        f"{database}.rejected",
    )
    assert rows(spark.table(f"{database}.typed"), "draft_year") == [(7,), (None,)]
    assert rows(spark.table(f"{database}.rejected"), "draft_year", "reasons") == [
        (raw_value, ["draft_year is not a valid int"])
        for raw_value in (" 1", "Undrafted")
    ]


def test_latest_to_first_ratio_treats_zero_denominator_as_one(seasons):
    snapshot_df = cumulate_backfill(
        build_season_observations(seasons), PLAYERS_DIM, last=2004, first=2004
    )
    ratios_df = latest_to_first_ratio(snapshot_df, PLAYERS_DIM, "pts")
    assert rows(ratios_df) == [("Ada", 0, 15, 15), ("Bo", 30, None, None)]


def test_state_changes_cover_all_career_states(seasons):
    snapshots_df = cumulate_backfill(
        build_season_observations(seasons), PLAYERS_DIM, 2004
    ).filter("player_name = 'Ada'")
    states = rows(
        with_state_changes(snapshots_df, PLAYERS_DIM.keys, PLAYERS_DIM.snapshot),
        "current_season",
        "state",
    )
    assert [state for _, state in states] == [
        "New",
        "Continued Playing",
        "Retired",
        "Stayed Retired",
        "Returned from Retirement",
    ]


def test_actor_quality_class_uses_exact_mean_rating_of_latest_active_year(films):
    snapshots_df = cumulate_backfill(build_film_observations(films), ACTORS_DIM, 2002)
    assert rows(
        snapshots_df,
        "actorid",
        "current_year",
        "films.filmid",
        "quality_class",
        "is_active",
    ) == [
        ("a", 2000, ["f1", "f2", "f3"], "good", True),
        ("a", 2001, ["f1", "f2", "f3"], "good", False),
        ("a", 2002, ["f1", "f2", "f3", "f0"], "star", True),
        ("b", 2001, ["f4"], "bad", True),
        ("b", 2002, ["f4"], "bad", False),
    ]


def test_films_aggregation_is_pruned_when_column_is_not_selected(films):
    assert "filmid" not in get_physical_plan(
        cumulate_backfill(build_film_observations(films), ACTORS_DIM, 2002).drop(
            "films"
        )
    )


def test_backfilled_history_supports_incremental_loads(spark, database, films):
    actors_table = f"{database}.actors"
    history_table = f"{database}.history"
    backfill_actors(films, actors_table, 2002)
    backfill_actor_history(spark.table(actors_table), history_table, 2001)
    for _ in range(2):
        load_actor_history(spark.table(actors_table), history_table, 2002)
    assert rows(spark.table(history_table).filter("actorid = 'b'")) == [
        ("b", "bad", False, 2002, 2002, 2002),
        ("b", "bad", True, 2001, 2001, 2001),
        ("b", "bad", True, 2001, 2001, 2002),
    ]


def test_scd2_backfill_merges_unchanged_periods_and_starts_new_version_on_change(spark):
    records = [
        ("A", 2001, "Good"),
        ("A", 2002, "Good"),
        ("A", 2003, "Bad"),
        ("B", 2003, "Bad"),
    ]
    assert rows(scd2_backfill(create_grades_df(spark, records), GRADES_SCD)) == [
        ("A", "Bad", 2003, 2003),
        ("A", "Good", 2001, 2002),
        ("B", "Bad", 2003, 2003),
    ]


def test_scd2_backfill_groups_consecutive_equal_values_with_gaps_and_nulls(spark):
    rng = random.Random(5)
    records = [
        (f"p{player}", year, rng.choice(["x", "y", None]))
        for player in range(20)
        for year in sorted(rng.sample(range(12), 8))
    ]
    expected = []
    for (name, grade), group in groupby(
        records, key=lambda record: (record[0], record[2])
    ):
        years = [year for _, year, _ in group]
        expected.append((name, grade, years[0], years[-1]))
    assert rows(
        scd2_backfill(create_grades_df(spark, records), GRADES_SCD)
    ) == sorted_rows(expected)


def test_scd2_step_handles_unchanged_changed_new_and_missing_keys(spark):
    snapshots_df = create_grades_df(
        spark,
        [
            *[("same", year, "x") for year in (1, 2)],
            *[("stays null", year, None) for year in (1, 2)],
            ("turns null", 1, "x"),
            ("turns null", 2, None),
            ("vanishes", 1, None),
            ("appears", 2, None),
        ],
    )
    incremental_df = scd2_step(
        scd2_step(None, snapshots_df, GRADES_SCD, 1), snapshots_df, GRADES_SCD, 2
    )
    assert rows(incremental_df) == rows(scd2_backfill(snapshots_df, GRADES_SCD))
    assert rows(incremental_df.filter(F.col("name") == "vanishes")) == [
        ("vanishes", None, 1, 1)
    ]
