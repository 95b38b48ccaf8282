"""Basketball player plans: the cumulative players table, its SCD Type 2 tables and derived reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.arrays import array_to_csv
from varve.functions.nulls import all_not_null
from varve.jobs.dimensions import (
    PLAYER_CLASS_SCD,
    PLAYERS_DIM,
    backfill_players,
    load_player_history,
    load_players,
    build_season_observations,
    rebuild_player_classes,
)
from varve.operators.cumulative import (
    cumulate_backfill,
    latest_to_first_ratio,
    explode_history,
)
from varve.operators.joins import join_dimension
from varve.operators.scd import join_point_in_time, scd2_backfill, with_state_changes
from varve.scratch import materialize, create_scratch_database
from varve.sources.raw import read_raw
from varve.sources.tables import SnapshotTable

FIRST_SEASON, LAST_SEASON = 1996, 2022

# Shared by the DuckDB statements below.
CAREERS_CTE = """
    lines AS (SELECT * FROM player_seasons WHERE season BETWEEN 1996 AND 2022),
    seasons AS (SELECT player_name, season, max(pts) AS pts FROM lines GROUP BY ALL),
    careers AS (
        SELECT player_name, string_agg(season, ',' ORDER BY season) AS seasons,
            last(pts ORDER BY season) AS latest_pts,
            CASE WHEN latest_pts > 20 THEN 'star' WHEN latest_pts > 15 THEN 'good'
                 WHEN latest_pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
            (year - max(season))::INT AS years_since_last_active, year = max(season) AS is_active,
            year::INT AS current_season
        FROM seasons JOIN range(1996, 2023) years(year) ON season <= year
        GROUP BY player_name, year)
"""


def _read_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    player_seasons = read_raw(spark, data_dir, "player_seasons")
    return player_seasons.filter(F.col("season").between(FIRST_SEASON, LAST_SEASON))


def _build_snapshots(
    spark: SparkSession, data_dir: str, first: int = FIRST_SEASON
) -> DataFrame:
    return cumulate_backfill(
        build_season_observations(_read_seasons(spark, data_dir)),
        PLAYERS_DIM,
        LAST_SEASON,
        first,
    )


def _flatten_players(players: DataFrame) -> DataFrame:
    return players.select(
        "player_name",
        *PLAYERS_DIM.static,
        array_to_csv("seasons.season").alias("seasons"),
        F.element_at("seasons", -1)["pts"].alias("latest_pts"),
        "scoring_class",
        "years_since_last_active",
        "is_active",
        "current_season",
    )


def players_cumulative_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all yearly snapshots of the players table, each with the player's seasons to date."""
    table = f"{create_scratch_database(spark)}.players"
    backfill_players(
        read_raw(spark, data_dir, "player_seasons"), table, FIRST_SEASON, LAST_SEASON
    )
    return _flatten_players(spark.table(table))


PLAYERS_CUMULATIVE_BACKFILL_SQL = f"""
    WITH {CAREERS_CTE},
    profiles AS (
        SELECT player_name, max(COLUMNS('^(height|college|country|draft_.*)$')) FROM lines GROUP BY 1)
    SELECT * FROM profiles JOIN careers USING (player_name)
"""


def players_cumulative_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the last season's players snapshot incrementally from the previous stored snapshot."""
    table = f"{create_scratch_database(spark)}.players"
    seasons = _read_seasons(spark, data_dir)
    load_players(seasons, table, LAST_SEASON - 1, rebuild=True)
    load_players(seasons, table, LAST_SEASON)
    return _flatten_players(
        SnapshotTable(spark, table, PLAYERS_DIM.snapshot).read(LAST_SEASON)
    )


PLAYERS_CUMULATIVE_STEP_SQL = f"""
    WITH {CAREERS_CTE},
    yearly AS (
        SELECT player_name, season, max(COLUMNS('^(height|college|country|draft_.*)$'))
        FROM lines GROUP BY 1, 2),
    profiles AS (
        SELECT player_name, arg_min(COLUMNS(* EXCLUDE (player_name, season)), season) FROM yearly GROUP BY 1)
    SELECT * FROM profiles JOIN careers USING (player_name) WHERE current_season = 2022
"""


def players_scd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the SCD Type 2 history of each player's scoring class from the stored players table."""
    database = create_scratch_database(spark)
    players_table = f"{database}.players"
    scd_table = f"{database}.players_scd"
    backfill_players(
        read_raw(spark, data_dir, "player_seasons"),
        players_table,
        FIRST_SEASON,
        LAST_SEASON,
    )
    rebuild_player_classes(spark, players_table, scd_table)
    return spark.table(scd_table)


PLAYERS_SCD_JOB_SQL = f"""
    WITH {CAREERS_CTE},
    runs AS (
        SELECT *, current_season - row_number() OVER (
            PARTITION BY player_name, scoring_class ORDER BY current_season) AS run
        FROM careers)
    SELECT player_name, scoring_class, min(current_season) AS start_date, max(current_season) AS end_date
    FROM runs GROUP BY player_name, scoring_class, run
"""


def players_scd_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last season into the stored SCD Type 2 history of scoring class and active status."""
    table = f"{create_scratch_database(spark)}.players_scd"
    players = materialize(
        _build_snapshots(spark, data_dir).drop(*PLAYERS_DIM.static, PLAYERS_DIM.history)
    )
    load_player_history(players, table, LAST_SEASON - 1, rebuild=True)
    load_player_history(players, table, LAST_SEASON)
    return SnapshotTable(spark, table, PLAYERS_DIM.snapshot).read(LAST_SEASON)


PLAYERS_SCD_INCREMENTAL_SQL = f"""
    WITH {CAREERS_CTE},
    runs AS (
        SELECT player_name, scoring_class, is_active, current_season AS year, current_season - row_number()
            OVER (PARTITION BY player_name, scoring_class, is_active ORDER BY current_season) AS run
        FROM careers)
    SELECT player_name, scoring_class, is_active, min(year) AS start_season, max(year) AS end_season,
        2022 AS current_season
    FROM runs GROUP BY player_name, scoring_class, is_active, run
"""


def player_history_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the latest snapshot's history arrays into one row per player and season."""
    return explode_history(
        _build_snapshots(spark, data_dir, first=LAST_SEASON), PLAYERS_DIM
    )


PLAYER_HISTORY_UNNEST_SQL = f"""
    WITH {CAREERS_CTE},
    kept AS (
        SELECT * FROM lines QUALIFY row_number() OVER (
            PARTITION BY player_name, season ORDER BY pts DESC, ast DESC, reb DESC, weight DESC) = 1)
    SELECT player_name, row_number() OVER (PARTITION BY player_name ORDER BY season)::INT AS entry_no,
        season, pts, ast, reb, weight
    FROM kept
"""


def player_scoring_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's improvement as the ratio of latest-season points to first-season points."""
    return latest_to_first_ratio(
        _build_snapshots(spark, data_dir, first=LAST_SEASON), PLAYERS_DIM, "pts"
    )


PLAYER_SCORING_RATIO_SQL = f"""
    WITH {CAREERS_CTE}
    SELECT player_name, first(pts ORDER BY season) AS first_pts, last(pts ORDER BY season) AS latest_pts,
        latest_pts::DOUBLE / if(first_pts = 0, 1, first_pts) AS ratio_most_recent_to_first
    FROM seasons GROUP BY player_name
"""


def player_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each player's state change per season: new, continued, retired, stayed retired or returned."""
    snapshots = _build_snapshots(spark, data_dir).withColumnRenamed(
        "current_season", "season"
    )
    return with_state_changes(snapshots, PLAYERS_DIM.keys, "season")


PLAYER_STATE_CHANGES_SQL = f"""
    WITH {CAREERS_CTE}
    SELECT cur.player_name, cur.current_season AS season, cur.is_active,
        CASE WHEN prev.player_name IS NULL THEN 'New'
             WHEN cur.is_active THEN if(prev.is_active, 'Continued Playing', 'Returned from Retirement')
             ELSE if(prev.is_active, 'Retired', 'Stayed Retired') END AS state
    FROM careers cur LEFT JOIN careers prev
        ON prev.player_name = cur.player_name AND prev.current_season = cur.current_season - 1
"""


def points_by_prior_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each season's scoring by the players' scoring class in the previous season.

    Box scores are pre-aggregated per player and season, so the point-in-time join to the SCD table
    processes one row per player and season regardless of the number of games played.
    """
    games = (
        read_raw(spark, data_dir, "games")
        .groupBy("game_id")
        .agg(F.max("season").alias("season"))
    )
    games = materialize(
        games.filter(F.col("season").between(FIRST_SEASON, LAST_SEASON))
    )
    box_scores = read_raw(spark, data_dir, "game_details").filter(
        all_not_null("game_id", "player_name", "pts")
    )
    appearances = box_scores.groupBy("game_id", "player_name").agg(
        F.max("pts").alias("pts")
    )
    season_totals = (
        join_dimension(appearances, games, ["game_id"], skewed_like=box_scores)
        .groupBy("player_name", "season")
        .agg(F.count("*").alias("games"), F.sum("pts").alias("pts"))
    )
    class_scd = materialize(
        scd2_backfill(_build_snapshots(spark, data_dir), PLAYER_CLASS_SCD)
    )
    joined = join_point_in_time(
        season_totals,
        class_scd,
        PLAYER_CLASS_SCD,
        at=F.col("season") - 1,
        skewed_like=box_scores,
    )
    return (
        joined.fillna({"scoring_class": "unrated"})
        .groupBy("season", "scoring_class")
        .agg(
            F.sum("games").alias("num_appearances"),
            F.count("*").alias("num_players"),
            (F.sum("pts") / F.sum("games")).alias("avg_pts"),
        )
    )


POINTS_BY_PRIOR_CLASS_SQL = f"""
    WITH {CAREERS_CTE},
    game_seasons AS (SELECT game_id, max(season) AS season FROM games GROUP BY 1),
    appearances AS (
        SELECT game_id, player_name, season, max(pts) AS pts
        FROM game_details JOIN game_seasons USING (game_id)
        WHERE player_name IS NOT NULL AND pts IS NOT NULL AND season BETWEEN 1996 AND 2022 GROUP BY ALL)
    SELECT season, coalesce(scoring_class, 'unrated') AS scoring_class, count(*) AS num_appearances,
        count(DISTINCT a.player_name) AS num_players, avg(pts) AS avg_pts
    FROM appearances a LEFT JOIN careers c ON c.player_name = a.player_name AND current_season = season - 1
    GROUP BY 1, 2
"""
