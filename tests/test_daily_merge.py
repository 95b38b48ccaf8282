import pytest

from tests.support import list_data_files, day, get_physical_plan, create_raw_df, rows
from varve.jobs.graph import merge_pair_edges, rebuild_pair_edges, settle_pair_edges
from varve.sources.tables import get_current_version_table

# Game 2 was rescheduled to day 3, game 4 has a null date and game 5 is missing from the games table.
GAMES = [(day(1), 1), (day(2), 2), (day(3), 2), (day(4), 3), (None, 4), (day(5), 6)]
SCORES = [
    *[
        (game, player, "A", pts)
        for game in (1, 2, 4, 5)
        for player, pts in ((1, None), (2, game))
    ],
    *[(3, 1, "A", 7), (3, 3, None, 8)],
]
EXPECTED_PAIR_TOTALS = [
    (2, 1, "shares_team", 4, 12, None, 1, day(3)),
    (3, 1, "plays_against", 1, 8, 7, 1, day(4)),
]


@pytest.fixture
def sources(spark):
    scores = [
        dict(zip(("game_id", "player_id", "team_abbreviation", "pts"), score))
        for score in SCORES
    ]
    return create_raw_df(spark, "games", GAMES), create_raw_df(
        spark, "game_details", scores
    )


def test_daily_merge_is_idempotent_in_any_order_and_after_compaction(
    spark, database, sources
):
    table = f"{database}.pairs"
    rebuild_pair_edges(*sources, table, before=day(2))
    assert rows(spark.table(table)) == [(2, 1, "shares_team", 3, 10, None, 0, None)]
    for day_number in (4, 3, 5, 1, 3):
        merge_pair_edges(*sources, table, day(day_number))
    assert rows(
        spark.table(table)
    ) == EXPECTED_PAIR_TOTALS and "Exchange" not in get_physical_plan(
        spark.table(table)
    )

    settle_pair_edges(spark, table)
    for day_number in (1, 3):
        merge_pair_edges(*sources, table, day(day_number))
    assert (
        rows(spark.table(table)) == EXPECTED_PAIR_TOTALS
        and spark.table(get_current_version_table(spark, table)).count() == 2
    )


def test_merge_does_not_read_existing_files_and_recovers_on_rerun(
    spark, database, sources
):
    table = f"{database}.pairs"
    merge_pair_edges(*sources, table, day(1))
    (existing_file,) = list_data_files(spark.table(table))
    original_bytes = existing_file.read_bytes()
    existing_file.write_text("made-up damage that would fail any read")
    merge_pair_edges(*sources, table, day(3))
    existing_file.write_bytes(original_bytes)

    # Simulate a crash that wrote some of the day's files but did not register the partition in the catalog.
    (new_file,) = set(list_data_files(spark.table(table))) - {existing_file}
    spark.sql(
        f"ALTER TABLE {get_current_version_table(spark, table)} DROP PARTITION (totals_part = '{day(3)}')"
    )
    new_file.parent.mkdir()
    new_file.write_bytes(original_bytes)
    assert rows(spark.table(table), "num_games") == [(1,)]
    merge_pair_edges(*sources, table, day(3))
    assert rows(spark.table(table)) == [(2, 1, "shares_team", 2, 3, None, 2, day(3))]
