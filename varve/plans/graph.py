"""Plans for the basketball property graph: vertices, edges and connected components of teammates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.jobs.graph import (
    deduplicate_box_scores,
    get_game_dates,
    load_game_edges,
    merge_pair_edges,
    player_pairs,
    rebuild_graph,
    rebuild_pair_edges,
    rebuild_team_vertices,
    rebuild_vertices,
)
from varve.operators.components import find_components_by_group
from varve.operators.enrich import explode_json_fields
from varve.operators.graph import EDGE_KEY, VERTEX_KEY
from varve.plans.games import BOX_SCORES_CTE, DEDUPED_TEAMS_CTE
from varve.scratch import materialize, create_scratch_database
from varve.sources.raw import read_raw
from varve.sources.tables import replace_table

INCREMENTAL_DAYS = 3

# Shared by the DuckDB statements below.
PLAYER_PAIRS_CTE = f"""
    {BOX_SCORES_CTE},
    pairs AS (
        SELECT a.player_id AS left_player_id, b.player_id AS right_player_id,
            if(a.team_abbreviation = b.team_abbreviation, 'shares_team', 'plays_against') AS edge_type,
            count(*) AS num_games, sum(a.pts) AS left_points, sum(b.pts) AS right_points
        FROM scores a JOIN scores b USING (game_id) WHERE a.player_id > b.player_id GROUP BY ALL)
"""


def _read_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_raw(spark, data_dir, name) for name in ("teams", "games", "game_details")
    ]


def team_vertex_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vertex from each team's first source record and return one row per property."""
    database = create_scratch_database(spark)
    teams_table = f"{database}.teams"
    vertices_table = f"{database}.team_vertex"
    replace_table(read_raw(spark, data_dir, "teams"), teams_table)
    rebuild_team_vertices(spark, teams_table, vertices_table)
    properties = F.explode("properties").alias("property", "property_value")
    return spark.table(vertices_table).select(*VERTEX_KEY, properties)


TEAM_VERTEX_JOB_SQL = f"""
    WITH {DEDUPED_TEAMS_CTE}
    SELECT team_id AS identifier, 'team' AS type,
        unnest(['abbreviation', 'nickname', 'city', 'arena', 'year_founded']) AS property,
        unnest([abbreviation, nickname, city, arena, yearfounded::VARCHAR]) AS property_value
    FROM listings
"""


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team, player and game vertices and return one row per property, with its JSON type."""
    table = f"{create_scratch_database(spark)}.vertices"
    rebuild_vertices(*_read_sources(spark, data_dir), table)
    return explode_json_fields(spark.table(table), "properties")


GRAPH_VERTICES_SQL = f"""
    WITH members AS (
        ({TEAM_VERTEX_JOB_SQL})
        UNION ALL SELECT player_id, 'player', 'player_name', max(player_name) FROM game_details GROUP BY 1
        UNION ALL SELECT game_id, 'game', 'season', max(season)::VARCHAR FROM games GROUP BY 1)
    SELECT identifier::VARCHAR AS identifier, type, property,
        CASE WHEN property_value IS NULL THEN 'null' WHEN property IN ('season', 'year_founded') THEN 'number'
             ELSE 'string' END AS value_kind,
        property_value
    FROM members WHERE identifier IS NOT NULL
"""


def player_game_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the player-to-game edges and return them with their JSON properties also parsed into columns."""
    table = f"{create_scratch_database(spark)}.edges"
    load_game_edges(read_raw(spark, data_dir, "game_details"), table)
    properties_schema = (
        "start_position string, pts float, team_id bigint, team_abbreviation string"
    )
    edges = spark.table(table).withColumn(
        "members", F.from_json("properties", properties_schema)
    )
    return edges.select(*EDGE_KEY, "properties", "members.*")


PLAYER_GAME_EDGES_SQL = f"""
    WITH {BOX_SCORES_CTE}
    SELECT player_id::VARCHAR AS subject_identifier, 'player' AS subject_type,
        game_id::VARCHAR AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
        to_json(struct_pack(start_position, pts, team_id, team_abbreviation))::VARCHAR AS properties,
        start_position, pts, team_id, team_abbreviation
    FROM scores
"""


def player_pair_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate game counts and each player's points per player pair, as teammates and as opponents."""
    box_scores = deduplicate_box_scores(read_raw(spark, data_dir, "game_details"))
    return player_pairs(
        materialize(
            box_scores.select("game_id", "player_id", "team_abbreviation", "pts")
        )
    )


PLAYER_PAIR_EDGES_SQL = f"WITH {PLAYER_PAIRS_CTE} SELECT * FROM pairs"


def graph_edges_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest three game days into the player-pair edges, replaying the first to check idempotency."""
    table, (_, games, details) = (
        f"{create_scratch_database(spark)}.player_pairs",
        _read_sources(spark, data_dir),
    )
    latest_rows = (
        get_game_dates(games)
        .select("day")
        .distinct()
        .orderBy(F.desc("day"))
        .take(INCREMENTAL_DAYS)
    )
    days = sorted(row.day for row in latest_rows)
    rebuild_pair_edges(games, details, table, before=min(days, default=None))
    for day in days + days[:1]:
        merge_pair_edges(games, details, table, day)
    return spark.table(table)


GRAPH_EDGES_DAILY_MERGE_SQL = f"""
    WITH {BOX_SCORES_CTE},
    new_games AS (
        SELECT game_id, max(game_date_est) AS day FROM games GROUP BY game_id HAVING day IS NOT NULL
        QUALIFY dense_rank() OVER (ORDER BY day DESC) <= {INCREMENTAL_DAYS})
    SELECT a.player_id AS left_player_id, b.player_id AS right_player_id,
        if(a.team_abbreviation = b.team_abbreviation, 'shares_team', 'plays_against') AS edge_type,
        count(*) AS num_games, sum(a.pts) AS left_points, sum(b.pts) AS right_points,
        count(day) AS merged_games, max(day) AS last_merged_day
    FROM scores a JOIN scores b USING (game_id) LEFT JOIN new_games USING (game_id)
    WHERE a.player_id > b.player_id GROUP BY ALL
"""


def property_graph_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a validated load of the full graph and return row counts and dangling edge counts per type."""
    database = create_scratch_database(spark)
    return rebuild_graph(
        *_read_sources(spark, data_dir), f"{database}.vertices", f"{database}.edges"
    )


PROPERTY_GRAPH_LOAD_SQL = f"""
    WITH {PLAYER_PAIRS_CTE},
    vertices(kind, id) AS (
        SELECT 'team', team_id FROM teams UNION SELECT 'game', game_id FROM games
        UNION SELECT 'player', player_id FROM game_details),
    edges(type, subject, kind, id) AS (
        SELECT 'plays_in', player_id, 'game', game_id FROM scores
        UNION SELECT 'plays_on', player_id, 'team', team_id FROM scores WHERE team_id IS NOT NULL
        UNION SELECT edge_type, left_player_id, 'player', right_player_id FROM pairs)
    SELECT 'vertices' AS table_name, kind AS type, count(*) AS num_rows, 0::BIGINT AS num_dangling
    FROM vertices WHERE id IS NOT NULL GROUP BY kind
    UNION ALL SELECT 'edges', type, count(*), count(*) - count(vertices.id)
    FROM edges LEFT JOIN vertices USING (kind, id) GROUP BY type
"""


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph, with no limit on path length."""
    box_scores = deduplicate_box_scores(read_raw(spark, data_dir, "game_details"))
    return find_components_by_group(
        box_scores, "player_id", ["game_id", "team_abbreviation"]
    )


TEAMMATE_COMPONENTS_SQL = f"""
    WITH RECURSIVE {BOX_SCORES_CTE},
    links AS MATERIALIZED (
        SELECT DISTINCT a.player_id, b.player_id AS mate
        FROM scores a JOIN scores b USING (game_id, team_abbreviation)),
    reached(player_id, origin) AS (
        SELECT player_id, player_id FROM scores
            WHERE player_id NOT IN (SELECT player_id FROM links WHERE mate < player_id)
        UNION SELECT mate, origin FROM reached JOIN links USING (player_id) WHERE mate > origin)
    SELECT player_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
    FROM reached GROUP BY player_id
"""
