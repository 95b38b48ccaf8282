"""Basketball box score cleaning and analytics: leaders, rolling win counts, streaks and running totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.nulls import all_not_null
from varve.functions.text import parse_number_before, upper_unicode
from varve.jobs.graph import deduplicate_box_scores, deduplicate_teams
from varve.operators.joins import join_dimension
from varve.operators.ranking import flag_top_scores
from varve.operators.rollups import AGGREGATION_LEVEL_COL, aggregate_grouping_sets
from varve.operators.sequences import (
    find_max_rolling_sum,
    with_calendar_totals,
    longest_streak,
)
from varve.operators.sets import deduplicate_with_counts
from varve.scratch import materialize
from varve.sources.raw import read_raw

ROLLING_WINDOW_GAMES = 90
STREAK_POINTS_THRESHOLD = 10
GAME_ORDER = ("game_date", "game_id")

# SQL fragments shared by the DuckDB reference queries below.
BOX_SCORES_CTE = """
    scores AS (
        SELECT * FROM game_details WHERE game_id IS NOT NULL AND player_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY game_id, player_id
            ORDER BY pts DESC, team_id, team_abbreviation, start_position) = 1)
"""
DEDUPED_TEAMS_CTE = """
    listings AS (
        SELECT * FROM teams WHERE team_id IS NOT NULL
        QUALIFY line_no = min(line_no) OVER (PARTITION BY team_id))
"""
APPEARANCES_CTE = """
    appearances AS (
        SELECT player_id, game_id, min(game_date_est) AS game_date, max(pts) AS pts
        FROM game_details JOIN games USING (game_id)
        WHERE player_id IS NOT NULL AND game_date_est IS NOT NULL GROUP BY ALL)
"""


def _read_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per player and game with a known date, taking the maximum points across duplicates."""
    games = read_raw(spark, data_dir, "games").filter(all_not_null("game_date_est"))
    game_dates = materialize(
        games.groupBy("game_id").agg(F.min("game_date_est").alias("game_date"))
    )
    details = read_raw(spark, data_dir, "game_details").filter(
        all_not_null("game_id", "player_id")
    )
    points = details.groupBy("player_id", "game_id").agg(F.max("pts").alias("pts"))
    return join_dimension(points, game_dates, ["game_id"], skewed_like=details)


def game_details_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate box scores by game and player, keeping the highest-scoring row and the number of copies."""
    details = read_raw(spark, data_dir, "game_details")
    lowest_team_id_first = F.bitwise_not("team_id")
    return deduplicate_with_counts(
        details, ["game_id", "player_id"], ["pts", lowest_team_id_first]
    )


GAME_DETAILS_DEDUP_SQL = """
    WITH counted AS (
        SELECT *, count(*) OVER (PARTITION BY game_id, player_id) AS num_copies FROM game_details)
    SELECT DISTINCT ON (game_id, player_id) * FROM counted ORDER BY pts DESC, team_id, COLUMNS(*) DESC
"""


def box_scores_with_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each box score with its team label, numeric minutes played and points per minute."""
    team_label = F.concat(upper_unicode("city"), F.lit(" "), "nickname").alias(
        "team_label"
    )
    teams = materialize(
        deduplicate_teams(read_raw(spark, data_dir, "teams")).select(
            "team_id", team_label
        )
    )
    id_columns = ["game_id", "player_id", "team_id"]
    minutes = parse_number_before("minutes_played", ":").alias("minutes")
    scores = read_raw(spark, data_dir, "game_details").select(
        *id_columns, "pts", minutes
    )
    return join_dimension(scores, teams, ["team_id"], "left").select(
        *id_columns,
        "team_label",
        "pts",
        "minutes",
        F.try_divide("pts", "minutes").alias("pts_per_minute"),
    )


BOX_SCORES_WITH_TEAMS_SQL = rf"""
    WITH {DEDUPED_TEAMS_CTE}
    SELECT game_id, player_id, team_id,
        upper(replace(city, 'ß', 'SS')) || ' ' || t.nickname AS team_label, pts,
        try_cast(regexp_extract(minutes_played, '^(\d+(\.\d+)?)(:|$)', 1) AS DOUBLE) AS minutes,
        pts / nullif(minutes, 0) AS pts_per_minute
    FROM game_details LEFT JOIN listings t USING (team_id)
"""


def scoring_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate points, games and wins by player and team, player and season, and team, and flag the leaders."""
    games = read_raw(spark, data_dir, "games")
    seasons = materialize(games.groupBy("game_id").agg(F.max("season").alias("season")))
    winner = F.expr(
        "CASE home_team_wins WHEN 1 THEN home_team_id WHEN 0 THEN visitor_team_id END"
    )
    wins = materialize(
        games.select(
            "game_id", winner.alias("team_id"), F.lit(True).alias("won")
        ).distinct()
    )
    details = read_raw(spark, data_dir, "game_details")
    scores = deduplicate_box_scores(details).select(
        "game_id", "player_id", "team_id", "pts"
    )
    scores_with_season = join_dimension(
        scores, seasons, ["game_id"], skewed_like=details
    )
    results = join_dimension(
        scores_with_season, wins, ["game_id", "team_id"], "left", skewed_like=details
    )

    # A player has one row per game but a team has many, so the team level is aggregated by game first and
    # then rolled up. This counts each game and win once without a distinct count.
    grouping_sets = {
        "player_team": ["player_id", "team_id"],
        "player_season": ["player_id", "season"],
        "team": ["team_id", "game_id"],
    }
    measures = [
        F.sum("pts").alias("pts"),
        F.count("*").alias("games"),
        F.count("won").alias("wins"),
    ]
    is_team_level = F.col(AGGREGATION_LEVEL_COL) == "team"
    per_game_cap = F.when(is_team_level, 1)
    totals = (
        aggregate_grouping_sets(results, grouping_sets, measures)
        .groupBy(AGGREGATION_LEVEL_COL, "player_id", "team_id", "season")
        .agg(
            F.zeroifnull(F.sum("pts")).alias("total_pts"),
            F.sum(F.least("games", per_game_cap)).alias("num_games"),
            F.sum(F.least("wins", per_game_cap)).alias("num_wins"),
        )
    )
    ranking_metric = F.when(is_team_level, F.col("num_wins")).otherwise(
        F.col("total_pts")
    )
    return flag_top_scores(
        totals, ranking_metric, "is_leader", per=[AGGREGATION_LEVEL_COL]
    )


SCORING_LEADERS_SQL = f"""
    WITH {BOX_SCORES_CTE},
    results AS (
        SELECT game_id, player_id, team_id, pts, max(season) AS season,
            bool_or(home_team_wins = 1 AND team_id = home_team_id
                OR home_team_wins = 0 AND team_id = visitor_team_id) AS won
        FROM scores JOIN games USING (game_id) GROUP BY ALL),
    totals AS (
        SELECT CASE grouping(player_id, team_id) WHEN 0 THEN 'player_team' WHEN 1 THEN 'player_season'
                ELSE 'team' END AS aggregation_level,
            player_id, team_id, season, coalesce(sum(pts), 0) AS total_pts,
            count(DISTINCT game_id) AS num_games, count(DISTINCT game_id) FILTER (won) AS num_wins
        FROM results GROUP BY GROUPING SETS ((player_id, team_id), (player_id, season), (team_id)))
    SELECT *, rank() OVER (
        PARTITION BY aggregation_level ORDER BY if(aggregation_level = 'team', num_wins, total_pts) DESC
    ) = 1 AS is_leader
    FROM totals
"""


def team_best_stretch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's highest win count in a rolling 90-game window and the date it was first reached."""
    games = read_raw(spark, data_dir, "games").filter("home_team_wins IN (0, 1)")
    team_games = games.selectExpr(
        "game_id",
        "game_date_est",
        "stack(2, home_team_id, home_team_wins, visitor_team_id, 1 - home_team_wins) AS (team_id, won)",
    )
    results = (
        team_games.filter(all_not_null("team_id", "game_date_est"))
        .groupBy("team_id", "game_id")
        .agg(F.min("game_date_est").alias("game_date"), F.max("won").alias("won"))
    )
    best_windows = find_max_rolling_sum(
        results, ["team_id"], GAME_ORDER, F.col("won"), ROLLING_WINDOW_GAMES
    )
    return best_windows.select(
        "team_id", "num_rows", "total", "best", "best_end.game_date"
    ).toDF("team_id", "num_games", "total_wins", "best_wins", "best_end_date")


TEAM_BEST_STRETCH_SQL = """
    WITH sides AS (
        SELECT game_id, game_date_est, unnest([home_team_id, visitor_team_id]) AS team_id,
            unnest([home_team_wins, 1 - home_team_wins]) AS won
        FROM games WHERE game_date_est IS NOT NULL AND home_team_wins IN (0, 1)),
    results AS (
        SELECT team_id, game_id, min(game_date_est) AS day, max(won) AS won
        FROM sides WHERE team_id IS NOT NULL GROUP BY ALL),
    stretches AS (
        SELECT *, sum(won) OVER (PARTITION BY team_id ORDER BY day, game_id ROWS 89 PRECEDING) AS wins
        FROM results)
    SELECT team_id, count(*) AS num_games, sum(won)::BIGINT AS total_wins, max(wins)::BIGINT AS best_wins,
        first(day ORDER BY wins DESC, day) AS best_end_date
    FROM stretches GROUP BY team_id
"""


def player_scoring_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's longest streak of games with more than 10 points, with its start and end dates."""
    is_above_threshold = F.col("pts") > STREAK_POINTS_THRESHOLD
    return longest_streak(
        _read_appearances(spark, data_dir),
        ["player_id"],
        GAME_ORDER,
        is_above_threshold,
    ).select(
        "player_id",
        F.col("num_rows").alias("num_games"),
        "longest_streak",
        F.col("streak_start.game_date").alias("streak_start"),
        F.col("streak_end.game_date").alias("streak_end"),
    )


PLAYER_SCORING_STREAK_SQL = f"""
    WITH {APPEARANCES_CTE},
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY game_date, game_id) AS n
        FROM appearances),
    scored AS (
        SELECT *, n - row_number() OVER (PARTITION BY player_id ORDER BY n) AS run
        FROM numbered WHERE pts > 10),
    longest AS (
        SELECT player_id, count(*) AS length, min(game_date) AS streak_start, max(game_date) AS streak_end
        FROM scored GROUP BY player_id, run
        QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY length DESC, run) = 1)
    SELECT player_id, count(*) AS num_games, coalesce(length, 0) AS longest_streak, streak_start, streak_end
    FROM appearances LEFT JOIN longest USING (player_id) GROUP BY ALL
"""


def player_running_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's running points total at each game, along with their monthly and career totals."""
    totals = with_calendar_totals(
        _read_appearances(spark, data_dir), ["player_id"], "game_date", "pts"
    )
    column_renames = {
        "running_total": "running_pts",
        "month_total": "month_pts",
        "overall_total": "career_pts",
    }
    return totals.select(
        "player_id", "game_id", "game_date", "pts", *column_renames
    ).withColumnsRenamed(column_renames)


PLAYER_RUNNING_POINTS_SQL = f"""
    WITH {APPEARANCES_CTE}
    SELECT *, sum(coalesce(pts, 0)) OVER (PARTITION BY player_id ORDER BY game_date) AS running_pts,
        sum(coalesce(pts, 0)) OVER (PARTITION BY player_id, last_day(game_date)) AS month_pts,
        sum(coalesce(pts, 0)) OVER (PARTITION BY player_id) AS career_pts
    FROM appearances
"""
