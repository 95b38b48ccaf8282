"""Primary key, allowed value and foreign key checks on the raw tables. Checks that pass return no rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.operators import quality
from varve.operators.sets import union_all, union_labelled
from varve.sources.raw import read_raw

PRIMARY_KEYS = {
    "game_details": ("game_id", "player_id"),
    "games": ("game_id",),
    "teams": ("team_id",),
    "devices": ("device_id",),
    "player_seasons": ("player_name", "season"),
    "actor_films": ("actorid", "filmid"),
}

ALLOWED_VALUES = {
    "game_details": {"start_position": ("F", "C", "G")},
    "games": {"game_status_text": ("Final", "Postponed"), "home_team_wins": (0, 1)},
    "player_seasons": {"draft_round": ("1", "2", "Undrafted")},
}

# (referencing table, key column, referenced table). The key column has the same name in both tables.
FOREIGN_KEYS = (
    ("web_events", "device_id", "devices"),
    ("game_details", "game_id", "games"),
    ("game_details", "team_id", "teams"),
    ("match_details", "match_id", "arena_matches"),
)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the raw tables."""
    violations = {
        table: quality.find_key_violations(read_raw(spark, data_dir, table), keys)
        for table, keys in PRIMARY_KEYS.items()
    }
    return union_labelled("table_name", violations)


KEY_VIOLATIONS_SQL = """
    WITH keyed(table_name, parts) AS (
        SELECT 'game_details', [game_id::VARCHAR, player_id::VARCHAR] FROM game_details
        UNION ALL SELECT 'games', [game_id::VARCHAR] FROM games
        UNION ALL SELECT 'teams', [team_id::VARCHAR] FROM teams
        UNION ALL SELECT 'devices', [device_id::VARCHAR] FROM devices
        UNION ALL SELECT 'player_seasons', [player_name, season::VARCHAR] FROM player_seasons
        UNION ALL SELECT 'actor_films', [actorid, filmid] FROM actor_films)
    SELECT table_name, array_to_string([coalesce(part, '<null>') FOR part IN parts], '|') AS key_value,
        if(list_count(parts) < len(parts), 'null_key', 'duplicate_key') AS violation, count(*) AS num_rows
    FROM keyed GROUP BY table_name, parts HAVING num_rows > 1 OR violation = 'null_key'
"""


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in the raw tables that are not allowed for their column, with a row count for each."""
    violations = {
        table: quality.find_domain_violations(read_raw(spark, data_dir, table), domains)
        for table, domains in ALLOWED_VALUES.items()
    }
    return union_labelled("table_name", violations)


DOMAIN_VIOLATIONS_SQL = """
    WITH outside(table_name, column_name, bad_value) AS (
        SELECT 'game_details', 'start_position', start_position FROM game_details
            WHERE start_position NOT IN ('F', 'C', 'G')
        UNION ALL SELECT 'games', 'game_status_text', game_status_text FROM games
            WHERE game_status_text NOT IN ('Final', 'Postponed')
        UNION ALL SELECT 'games', 'home_team_wins', home_team_wins::VARCHAR FROM games
            WHERE home_team_wins NOT IN (0, 1)
        UNION ALL SELECT 'player_seasons', 'draft_round', draft_round FROM player_seasons
            WHERE draft_round NOT IN ('1', '2', 'Undrafted'))
    SELECT *, count(*) AS num_rows FROM outside GROUP BY ALL
"""


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching dimension row, which an inner join would silently drop."""
    return union_all(
        quality.find_orphan_keys(
            read_raw(spark, data_dir, fact_table),
            read_raw(spark, data_dir, dim_table),
            key,
        ).select(
            F.lit(fact_table).alias("table_name"), F.lit(key).alias("column_name"), "*"
        )
        for fact_table, key, dim_table in FOREIGN_KEYS
    )


ORPHAN_REFERENCES_SQL = """
    WITH lost(table_name, column_name, missing_id) AS (
        SELECT 'web_events', 'device_id', device_id::VARCHAR
            FROM web_events ANTI JOIN devices USING (device_id)
        UNION ALL SELECT 'game_details', 'game_id', game_id::VARCHAR
            FROM game_details ANTI JOIN games USING (game_id)
        UNION ALL SELECT 'game_details', 'team_id', team_id::VARCHAR
            FROM game_details ANTI JOIN teams USING (team_id)
        UNION ALL SELECT 'match_details', 'match_id', match_id
            FROM match_details ANTI JOIN arena_matches USING (match_id))
    SELECT *, count(*) AS num_rows FROM lost WHERE missing_id IS NOT NULL GROUP BY ALL
"""
