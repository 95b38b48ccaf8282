"""Plans for video game match data: bucketed and partitioned loads, and leaderboards."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.nulls import all_not_null
from varve.jobs.matches import (
    DAY,
    FEATURED_MEDAL,
    RESULT_KEY,
    analyse_matches,
    backfill_match_days,
    compare_result_layouts,
    aggregate_kills_per_player,
    load_match_day,
    aggregate_plays_per_map,
    count_plays_per_playlist,
    rebuild_match_dashboard,
    store_results_by_day,
)
from varve.operators.joins import join_dimension
from varve.operators.ranking import flag_top_scores
from varve.scratch import create_scratch_database
from varve.sources.raw import read_raw

PEAK_DAY = date(2016, 1, 1)


def _read_matches_and_details(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_raw(spark, data_dir, "arena_matches"), read_raw(
        spark, data_dir, "match_details"
    )


def match_details_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join player results to their matches and write them partitioned by completion date."""
    table = f"{create_scratch_database(spark)}.match_details_by_day"
    store_results_by_day(*_read_matches_and_details(spark, data_dir), table)
    return spark.table(table)


MATCH_DETAILS_BY_DAY_SQL = """
    SELECT match_details.*, is_team_game, playlist_id, strftime(completion_date, '%Y-%m-%d') AS ds
    FROM match_details JOIN arena_matches USING (match_id)
"""


def match_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis table: one row per player and match, with match attributes and medal totals."""
    database = create_scratch_database(spark)
    table = f"{database}.match_analysis"
    medals = read_raw(spark, data_dir, "match_medals")
    analyse_matches(
        *_read_matches_and_details(spark, data_dir), medals, database, table
    )
    return spark.table(table)


MATCH_ANALYTICS_JOB_SQL = """
    SELECT match_id, player_gamertag, playlist_id, mapid, map_name, player_total_kills, player_total_deaths,
        count(medal_id) AS medal_types, coalesce(sum(medal_count), 0)::BIGINT AS total_medals,
        coalesce(sum(medal_count) FILTER (medal_name = 'Killing Spree'), 0)::BIGINT AS killing_sprees
    FROM match_details JOIN arena_matches USING (match_id)
        LEFT JOIN match_medals USING (match_id, player_gamertag)
    GROUP BY ALL
"""


def match_standing_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the match analysis and return the top player, playlist and maps, including ties."""
    database = create_scratch_database(spark)
    medals = read_raw(spark, data_dir, "match_medals")
    matches, results = _read_matches_and_details(spark, data_dir)
    return analyse_matches(
        matches, results, medals, database, f"{database}.match_analysis"
    )


MATCH_STANDING_LEADERS_SQL = f"""
    WITH analysis AS ({MATCH_ANALYTICS_JOB_SQL}),
    contests(question, leader, name, score) AS (
        SELECT 'most_kills_per_match', player_gamertag, player_gamertag, avg(player_total_kills)
            FROM analysis GROUP BY 2
        UNION ALL SELECT 'most_played_playlist', playlist_id, playlist_id, count(DISTINCT match_id)
            FROM analysis GROUP BY 2
        UNION ALL SELECT 'most_played_map', mapid, max(map_name), count(DISTINCT match_id)
            FROM analysis GROUP BY 2
        UNION ALL SELECT 'most_killing_sprees', mapid, max(map_name), nullif(sum(killing_sprees), 0)
            FROM analysis GROUP BY 2)
    SELECT * FROM contests WHERE leader IS NOT NULL QUALIFY score = max(score) OVER (PARTITION BY question)
"""


def matches_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily match summary after loading the missing peak day twice to check idempotency."""
    database, (matches, results) = create_scratch_database(
        spark
    ), _read_matches_and_details(spark, data_dir)
    backfill_match_days(
        matches.filter(~F.to_date("completion_date").eqNullSafe(PEAK_DAY)),
        results,
        database,
    )
    load_match_day(matches, results, database, PEAK_DAY)
    load_match_day(matches, results, database, PEAK_DAY)
    summary = spark.table(f"{database}.match_day_summary")
    return summary.select(DAY, *summary.drop(DAY).columns)


MATCHES_DAILY_LOAD_SQL = """
    SELECT completion_date::DATE AS completion_day, count(DISTINCT m.match_id) AS num_matches,
        count(DISTINCT r.match_id) AS played_matches, count(r.match_id) AS num_results,
        count(DISTINCT player_gamertag) AS num_players, coalesce(sum(player_total_kills), 0)::BIGINT AS total_kills,
        coalesce(sum(player_total_deaths), 0)::BIGINT AS total_deaths
    FROM arena_matches m LEFT JOIN match_details r USING (match_id) GROUP BY 1
"""


def match_dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of match, player, kill, death and medal counts over day, playlist and map."""
    table = f"{create_scratch_database(spark)}.match_dashboard"
    medals = read_raw(spark, data_dir, "match_medals")
    rebuild_match_dashboard(*_read_matches_and_details(spark, data_dir), medals, table)
    return spark.table(table)


MATCH_DASHBOARD_EXTRACT_SQL = f"""
    WITH analysis AS ({MATCH_ANALYTICS_JOB_SQL}),
    dated AS (SELECT match_id, completion_date::DATE AS completion_day FROM arena_matches)
    SELECT grouping(completion_day) = 0 AS by_day, grouping(playlist_id) = 0 AS by_playlist,
        grouping(mapid) = 0 AS by_map, completion_day, playlist_id, mapid,
        count(DISTINCT match_id) AS num_matches, count(DISTINCT player_gamertag) AS num_players,
        coalesce(sum(player_total_kills), 0)::BIGINT AS total_kills,
        coalesce(sum(player_total_deaths), 0)::BIGINT AS total_deaths, sum(total_medals)::BIGINT AS total_medals
    FROM analysis JOIN dated USING (match_id) GROUP BY CUBE (completion_day, playlist_id, mapid) HAVING count(*) > 0
"""


def match_layout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the storage size of the joined match results under four sort orders and flag the smallest."""
    table_prefix = f"{create_scratch_database(spark)}.results_by"
    return compare_result_layouts(
        *_read_matches_and_details(spark, data_dir), table_prefix
    )


def avg_kills_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's average kills per match, excluding orphaned results, and flag the highest."""
    matches, results = _read_matches_and_details(spark, data_dir)
    kills = results.select(*RESULT_KEY, "player_total_kills")
    matched_kills = join_dimension(
        kills, matches.select("match_id"), ["match_id"], "semi"
    )
    return flag_top_scores(
        aggregate_kills_per_player(matched_kills), F.col("avg_kills")
    )


AVG_KILLS_PER_PLAYER_SQL = """
    SELECT player_gamertag, count(*) AS num_matches, avg(player_total_kills) AS avg_kills,
        coalesce(avg_kills = max(avg_kills) OVER (), false) AS is_top
    FROM match_details JOIN arena_matches USING (match_id) GROUP BY player_gamertag
"""


def most_played_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count played matches and distinct players per playlist and flag the most played."""
    matches, results = _read_matches_and_details(spark, data_dir)
    playlists = matches.select("match_id", "playlist_id").filter(
        all_not_null("playlist_id")
    )
    playlist_results = join_dimension(
        results.select(*RESULT_KEY), playlists, ["match_id"]
    )
    return flag_top_scores(
        count_plays_per_playlist(playlist_results), F.col("num_matches")
    )


MOST_PLAYED_PLAYLIST_SQL = """
    SELECT playlist_id, count(DISTINCT match_id) AS num_matches,
        count(DISTINCT player_gamertag) AS num_players,
        num_matches = max(num_matches) OVER () AS is_top
    FROM match_details JOIN arena_matches USING (match_id) WHERE playlist_id IS NOT NULL GROUP BY playlist_id
"""


def most_played_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count played matches per map and flag the most played."""
    matches, results = _read_matches_and_details(spark, data_dir)
    played_matches = matches.join(results.select("match_id").distinct(), "match_id")
    return flag_top_scores(
        aggregate_plays_per_map(played_matches), F.col("num_matches")
    )


MOST_PLAYED_MAP_SQL = """
    SELECT mapid, max(map_name) AS map_name, count(DISTINCT match_id) AS num_matches,
        num_matches = max(num_matches) OVER () AS is_top
    FROM match_details JOIN arena_matches USING (match_id) WHERE mapid IS NOT NULL GROUP BY mapid
"""


def top_map_for_medal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count awards of the featured medal per map and flag the map with the most."""
    matches, results = _read_matches_and_details(spark, data_dir)
    medals = read_raw(spark, data_dir, "match_medals").filter(
        F.col("medal_name") == FEATURED_MEDAL
    )
    medals_per_match = (
        medals.join(results, RESULT_KEY, "semi")
        .groupBy("match_id")
        .agg(F.zeroifnull(F.sum("medal_count")).alias("total_medals"))
    )
    medals_per_map = aggregate_plays_per_map(
        matches.join(medals_per_match, "match_id"), totals=("total_medals",)
    )
    return flag_top_scores(medals_per_map, F.col("total_medals"))


TOP_MAP_FOR_MEDAL_SQL = """
    SELECT mapid, max(map_name) AS map_name, coalesce(sum(medal_count), 0)::BIGINT AS total_medals,
        count(DISTINCT match_id) AS num_matches, total_medals = max(total_medals) OVER () AS is_top
    FROM match_medals JOIN match_details USING (match_id, player_gamertag) JOIN arena_matches USING (match_id)
    WHERE medal_name = 'Killing Spree' AND mapid IS NOT NULL GROUP BY mapid
"""
