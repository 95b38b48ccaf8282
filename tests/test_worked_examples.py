"""Test reports on small edge-case inputs against hand-computed expected results."""

from datetime import date
from functools import partial
from hashlib import md5
from itertools import count

import pytest

from tests.support import NOON, day, make_hit, payload, create_raw_df, rows, write_raw
from varve.jobs.activity import backfill_growth_states, repair_growth_states
from varve.plans import (
    constraints,
    experiments,
    games,
    graph,
    growth,
    messages,
    monthly,
    players,
)


@pytest.fixture
def tables(spark, tmp_path):
    return partial(write_raw, spark, tmp_path)


def score(game_id, player_id, pts, team_id=None, **columns) -> dict:
    return {
        "game_id": game_id,
        "player_id": player_id,
        "pts": pts,
        "team_id": team_id,
    } | columns


def find_user_in_buckets(buckets: range) -> int:
    digests = (
        (user_id, md5(f"button_color_v3:{user_id}".encode()).hexdigest())
        for user_id in count()
    )
    return next(
        user_id
        for user_id, digest in digests
        if int(digest[:8], 16) % 10_000 in buckets
    )


def test_scoring_leaders_keeps_ties_and_null_groups_and_counts_wins_once(spark, tables):
    team_ids = {"home_team_id": 10, "visitor_team_id": 20}
    game_records = [(1, 2020, 1), (1, 2021, None), (2, None, 0)]
    data_dir = tables(
        games=[
            team_ids | dict(zip(("game_id", "season", "home_team_wins"), record))
            for record in game_records
        ],
        game_details=[
            *[
                score(1, 1, 8, 10),
                score(1, 1, 8, 20),
                score(1, 1, 3, 5),
                score(1, 2, None, 10),
            ],
            *[
                score(2, 2, 8, 20),
                score(2, 3, 1),
                score(2, None, 50, 20),
                score(9, 1, 50, 10),
            ],
        ],
    )
    assert rows(games.scoring_leaders(spark, data_dir)) == [
        ("player_season", 1, None, 2021, 8, 1, 1, True),
        ("player_season", 2, None, 2021, 0, 1, 1, False),
        ("player_season", 2, None, None, 8, 1, 1, True),
        ("player_season", 3, None, None, 1, 1, 0, False),
        ("player_team", 1, 10, None, 8, 1, 1, True),
        ("player_team", 2, 10, None, 0, 1, 1, False),
        ("player_team", 2, 20, None, 8, 1, 1, True),
        ("player_team", 3, None, None, 1, 1, 0, False),
        ("team", None, 10, None, 8, 1, 1, True),
        ("team", None, 20, None, 8, 1, 1, True),
        ("team", None, None, None, 1, 1, 0, False),
    ]


def test_appearance_uses_prior_season_class_or_defaults_to_unrated(spark, tables):
    seasons = [
        ("a", 2018, 20),
        ("a", 2018, None),
        ("a", 2020, 30),
        ("b", 2020, 30),
        ("c", 1995, 30),
    ]
    appearances = [
        (1, "a", 4),
        (1, "a", 10),
        (2, "a", 20),
        (1, "b", 6),
        (1, "c", 2),
        (2, "b", None),
        (3, "a", 9),
    ]
    data_dir = tables(
        player_seasons=[
            dict(zip(("player_name", "season", "pts"), record)) for record in seasons
        ],
        games=[
            {"game_id": game_id, "season": season}
            for game_id, season in [(1, 2019), (1, 2020), (2, 2020), (3, 2023)]
        ],
        game_details=[
            score(game_id, None, pts, player_name=name)
            for game_id, name, pts in appearances
        ],
    )
    assert rows(players.points_by_prior_class(spark, data_dir)) == [
        (2020, "good", 2, 1, 15),
        (2020, "unrated", 2, 2, 4),
    ]


def test_games_on_same_date_have_equal_running_points(spark, tables):
    game_dates = [
        (1, date(2022, 3, 5)),
        (2, day(2)),
        (2, day(9)),
        (3, day(2)),
        (4, day(31)),
        (5, None),
    ]
    data_dir = tables(
        games=[
            {"game_id": game_id, "game_date_est": game_date}
            for game_id, game_date in game_dates
        ],
        game_details=[
            score(game_id, 7, pts)
            for game_id, pts in [(1, 1), (2, 2), (2, 0), (3, 4), (4, None), (5, 8)]
        ],
    )
    assert rows(games.player_running_points(spark, data_dir).drop("player_id")) == [
        (1, date(2022, 3, 5), 1, 1, 1, 7),
        (2, day(2), 2, 7, 6, 7),
        (3, day(2), 4, 7, 6, 7),
        (4, day(31), None, 7, 6, 7),
    ]


def test_orphan_references_ignores_null_foreign_and_parent_keys(spark, tables):
    data_dir = tables(
        web_events=[{"device_id": device_id} for device_id in (1, 2, 2, None)],
        devices=[(1,), (1,), (None,)],
        game_details=[score(1, 1, 0, 5), score(3, 1, 0)],
        games=[{"game_id": 1}],
        teams=[(1, None)],
        match_details=[("m", "ann"), ("M", "ann")],
        arena_matches=[("m",)],
    )
    assert rows(constraints.orphan_references(spark, data_dir)) == [
        ("game_details", "game_id", "3", 1),
        ("game_details", "team_id", "5", 1),
        ("match_details", "match_id", "M", 1),
        ("web_events", "device_id", "2", 2),
    ]


def test_cohorts_start_on_monday_and_include_inactive_weeks(spark, tables):
    data_dir = tables(
        web_events=[
            make_hit(1, 13),
            make_hit(2, 19),
            make_hit(2, 27),
            make_hit(2, 31),
            make_hit(3, 20),
            make_hit(3, 32),
            make_hit(None, 1),
        ]
    )
    assert rows(growth.cohort_retention(spark, data_dir)) == [
        (day(13), 0, 2, 2, 1),
        (day(13), 1, 2, 0, 0),
        (day(13), 2, 2, 1, 0.5),
        (day(20), 0, 1, 1, 1),
        (day(20), 1, 1, 0, 0),
    ]


def test_experiment_variant_parameters_override_defaults(spark, tables):
    user_ids = [
        find_user_in_buckets(range(start, start + 2_500))
        for start in range(0, 10_000, 2_500)
    ]
    hits = [
        make_hit(user_id, 1, url="/tasks") for user_id in [*user_ids, *user_ids, None]
    ] + [make_hit(-1, 1, url="/Tasks")]
    assert rows(
        experiments.experiment_content(spark, tables(web_events=hits)).drop("user_id")
    ) == [
        ("a", "blue", "Welcome", 1),
        ("b", "Green", "Welcome", 1),
        ("c", "Red", "Start today", 2),
        ("d", "Orange", "Welcome", 2),
    ]


def test_experiment_growth_starts_on_first_active_day_per_variant(spark, tables):
    control_user = find_user_in_buckets(range(5_000))
    test_user = find_user_in_buckets(range(5_000, 10_000))
    data_dir = tables(
        web_events=[
            make_hit(control_user, 27),
            make_hit(control_user, 28),
            make_hit(control_user, 31),
            make_hit(test_user, 30),
            make_hit(test_user, 32),
        ]
    )
    assert rows(experiments.experiment_daily_growth(spark, data_dir)) == [
        ("control", day(27), 1, 0, 0, 0, 1),
        ("control", day(28), 0, 1, 0, 0, 0),
        ("control", day(29), 0, 0, 0, 1, -1),
        ("control", day(30), 0, 0, 0, 0, 0),
        ("control", day(31), 0, 0, 1, 0, 1),
        ("test", day(30), 1, 0, 0, 0, 1),
        ("test", day(31), 0, 0, 0, 1, -1),
    ]


def test_host_family_aggregates_only_domain_and_subdomain_sessions(spark, tables):
    hosts = ["a.tavrino.example", "A.Tavrino.example", "xtavrino.example", None]
    payloads = [
        payload(second, host="tavrino.example") for second in (0, 0, 300, 600.001)
    ]
    payloads += [payload(0, host=host) for host in hosts]
    data_dir = tables(
        web_traffic=[
            (message_id, NOON, body) for message_id, body in enumerate(payloads)
        ]
    )
    assert rows(messages.session_stats_by_host(spark, data_dir)) == [
        ("family", "tavrino.example", 3, 5, 5 / 3),
        ("host", "A.Tavrino.example", 1, 1, 1),
        ("host", "a.tavrino.example", 1, 1, 1),
        ("host", "tavrino.example", 2, 4, 2),
        ("host", "xtavrino.example", 1, 1, 1),
    ]


def test_day_without_hits_is_null_in_position_sums_and_zero_in_daily_metrics(
    spark, tables
):
    data_dir = tables(
        web_events=[
            make_hit(1, -26),
            make_hit(1, -26),
            make_hit(2, -26),
            make_hit(None, -25),
            make_hit(3, 32),
        ]
    )
    february, remaining_days = day(-27), range(3, 29)
    assert rows(monthly.hit_array_position_sums(spark, data_dir)) == [
        (february, 1, None, 0),
        (february, 2, 3, 2),
        *[(february, index, None, 0) for index in remaining_days],
    ]
    assert rows(monthly.array_metrics_daily(spark, data_dir)) == [
        ("site_hits", february, index, date(2023, 2, index), 3 if index == 2 else 0)
        for index in (1, 2, *remaining_days)
    ]


def test_player_history_keeps_whole_rows_and_numbers_them_consecutively_across_gaps(
    spark, tables
):
    records = [
        (1995, 9, 9, 9),
        (2000, 5, None, 9),
        (2000, 5, 1, 2),
        (2000, None, 9, 9),
        (2004, None, None, None),
    ]
    seasons = [
        {"player_name": "a"} | dict(zip(("season", "pts", "ast", "reb"), record))
        for record in records
    ]
    assert rows(
        players.player_history_unnest(spark, tables(player_seasons=seasons))
    ) == [
        ("a", 1, 2000, 5, 1, 2, None),
        ("a", 2, 2004, None, None, None, None),
    ]


def test_edges_to_missing_games_and_teams_are_stored_and_counted_as_dangling(
    spark, tables
):
    lineup = [(1, 1, 10, "X"), (1, 2, 10, "X"), (2, 1, 10, None), (2, 2, 1, None)]
    data_dir = tables(
        teams=[(1, 10)],
        games=[{"game_id": 1}],
        game_details=[
            score(game_id, player_id, 0, team_id, team_abbreviation=abbreviation)
            for game_id, player_id, team_id, abbreviation in lineup
        ],
    )
    assert rows(graph.property_graph_load(spark, data_dir)) == [
        ("edges", "plays_against", 1, 0),
        ("edges", "plays_in", 4, 2),
        ("edges", "plays_on", 3, 1),
        ("edges", "shares_team", 1, 0),
        ("vertices", "game", 1, 0),
        ("vertices", "player", 2, 0),
        ("vertices", "team", 1, 0),
    ]


def test_late_hit_repair_matches_full_rebuild_and_is_idempotent(spark, database):
    table = f"{database}.states"
    rebuilt_table = f"{database}.rebuilt"
    on_time_hits = [make_hit(1, 1), make_hit(1, 3)]
    late_hits = [
        make_hit(1, 2),
        make_hit(1, 3),
        make_hit(2, 3),
        make_hit(2, 4),
        make_hit(None, 1),
    ]
    backfill_growth_states(
        create_raw_df(spark, "web_events", on_time_hits), table, day(1), day(3)
    )
    backfill_growth_states(
        create_raw_df(spark, "web_events", on_time_hits + late_hits),
        rebuilt_table,
        day(1),
        day(3),
    )
    first_day_files = {
        file for file in spark.table(table).inputFiles() if str(day(1)) in file
    }
    assert rows(
        repair_growth_states(create_raw_df(spark, "web_events", late_hits), table)
    ) == [
        ("1", day(2), 1, 2, "Churned", "Retained"),
        ("1", day(3), 2, 3, "Resurrected", "Retained"),
        ("2", day(3), 0, 1, None, "New"),
    ]
    files_after_repair = set(spark.table(table).inputFiles())
    assert (
        rows(spark.table(table)) == rows(spark.table(rebuilt_table))
        and first_day_files < files_after_repair
    )
    for rerun_hits in (late_hits, []):
        assert (
            rows(
                repair_growth_states(
                    create_raw_df(spark, "web_events", rerun_hits), table
                )
            )
            == []
        )
    assert set(spark.table(table).inputFiles()) == files_after_repair
