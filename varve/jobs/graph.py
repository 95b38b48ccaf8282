"""Build the basketball property graph: team, player and game vertices and the edges between them."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.nulls import all_not_null
from varve.operators.graph import (
    EDGE_KEY,
    VERTEX_KEY,
    VertexSpec,
    compute_cooccurrences,
    build_edges,
    summarize_graph,
    build_json_vertices,
    build_map_vertices,
)
from varve.operators.joins import join_dimension
from varve.operators.quality import require_domains, require_key
from varve.operators.sets import deduplicate, union_all
from varve.scratch import intermediates, stage
from varve.session import run_concurrently
from varve.sources.tables import (
    TableLayout,
    append_table,
    overwrite_partition,
    replace_table,
    replacing,
)
from varve.sources.totals import IncrementalAggregateTable

# Allowed vertex and edge types.
VERTEX_TYPES = ("player", "team", "game")
EDGE_TYPES = ("plays_against", "shares_team", "plays_in", "plays_on")

PLAYER = VertexSpec("player", "player_id")
TEAM = VertexSpec("team", "team_id")
GAME = VertexSpec("game", "game_id")
TEAM_PROPERTIES = ("abbreviation", "nickname", "city", "arena", "year_founded")
APPEARANCE_PROPERTIES = ("start_position", "pts", "team_id", "team_abbreviation")

PAIR_KEY = ("left_player_id", "right_player_id", "edge_type")
PAIR_AGGREGATIONS = dict.fromkeys(
    ("num_games", "left_points", "right_points", "merged_games"), "sum"
) | {"last_merged_day": "max"}


def deduplicate_teams(teams: DataFrame) -> DataFrame:
    """Return one row per non-null ``team_id``, keeping the row with the lowest ``line_no``."""
    valid_teams = teams.filter(all_not_null("team_id")).withColumnRenamed(
        "yearfounded", "year_founded"
    )
    return deduplicate(valid_teams, ["team_id"], ["line_no"])


def deduplicate_box_scores(game_details: DataFrame) -> DataFrame:
    """Return one row per non-null game and player key, keeping the row with the most points."""
    tiebreakers = [
        F.asc_nulls_last(name)
        for name in ("team_id", "team_abbreviation", "start_position")
    ]
    key = ["game_id", "player_id"]
    return deduplicate(
        game_details.filter(all_not_null(*key)),
        key,
        [F.desc_nulls_last("pts"), *tiebreakers],
    )


def player_pairs(box_scores: DataFrame) -> DataFrame:
    """Aggregate deduplicated box scores into games and points per player pair, as teammates and as opponents."""
    return compute_cooccurrences(
        box_scores, "player_id", "game_id", "team_abbreviation", "pts"
    ).select(
        F.col("left_id").alias("left_player_id"),
        F.col("right_id").alias("right_player_id"),
        F.when(F.col("same_side"), "shares_team")
        .otherwise("plays_against")
        .alias("edge_type"),
        F.col("num_groups").alias("num_games"),
        F.col("left_total").alias("left_points"),
        F.col("right_total").alias("right_points"),
    )


def rebuild_team_vertices(spark: SparkSession, source: str, target: str) -> None:
    """Replace ``target`` with one vertex per team in ``source``, storing the properties as a map."""
    replace_table(
        build_map_vertices(
            deduplicate_teams(spark.table(source)), TEAM, TEAM_PROPERTIES
        ),
        target,
    )


def rebuild_vertices(
    teams: DataFrame, games: DataFrame, game_details: DataFrame, target: str
) -> None:
    """Replace the vertex table with all teams, players and games, each with JSON properties."""
    replace_table(
        _build_vertices(teams, games, game_details), target, TableLayout(("type",))
    )


def load_game_edges(game_details: DataFrame, target: str) -> None:
    """Overwrite the edge table's player-to-game (``plays_in``) partition, leaving other edge types unchanged."""
    overwrite_partition(
        _build_game_edges(deduplicate_box_scores(game_details)),
        target,
        {"edge_type": "plays_in"},
    )


@intermediates()
def rebuild_graph(
    teams: DataFrame,
    games: DataFrame,
    game_details: DataFrame,
    vertex_table: str,
    edge_table: str,
) -> DataFrame:
    """Rebuild all vertex and edge types and return a summary of the stored graph."""
    spark = game_details.sparkSession
    box_scores = stage(
        deduplicate_box_scores(game_details).select(
            "game_id", "player_id", *APPEARANCE_PROPERTIES
        )
    )
    edges = union_all(
        [
            _build_game_edges(box_scores),
            _build_team_edges(box_scores),
            _build_pair_edges(box_scores),
        ]
    )
    publish_graph(
        _build_vertices(teams, games, game_details), edges, vertex_table, edge_table
    )
    return summarize_graph(spark.table(vertex_table), spark.table(edge_table))


def publish_graph(
    vertices: DataFrame, edges: DataFrame, vertex_table: str, edge_table: str
) -> None:
    """Write the graph to staging tables and publish them only after their keys and types pass validation."""
    spark = vertices.sparkSession
    edge_domains = {
        "subject_type": VERTEX_TYPES,
        "object_type": VERTEX_TYPES,
        "edge_type": EDGE_TYPES,
    }
    with replacing(spark, vertex_table, edge_table) as (
        vertex_staging_table,
        edge_staging_table,
    ):
        run_concurrently(
            spark,
            partial(
                append_table, vertices, vertex_staging_table, TableLayout(("type",))
            ),
            partial(
                append_table, edges, edge_staging_table, TableLayout(("edge_type",))
            ),
        )
        vertices, edges = spark.table(vertex_staging_table), spark.table(
            edge_staging_table
        )
        run_concurrently(
            spark,
            partial(require_key, vertices, VERTEX_KEY, vertex_table),
            partial(require_domains, vertices, {"type": VERTEX_TYPES}, vertex_table),
            partial(require_key, edges, EDGE_KEY, edge_table),
            partial(require_domains, edges, edge_domains, edge_table),
        )


def get_game_dates(games: DataFrame) -> DataFrame:
    """Return each game's latest listed date as ``day``, dropping games without a date."""
    return (
        games.groupBy("game_id")
        .agg(F.max("game_date_est").alias("day"))
        .filter(all_not_null("day"))
    )


@intermediates()
def rebuild_pair_edges(
    games: DataFrame,
    game_details: DataFrame,
    target: str,
    before: date | None = None,
    buckets: int | None = None,
) -> None:
    """Rebuild the player pair totals, excluding games on or after ``before`` if it is given.

    Games with no date or no row in ``games`` are included. Use ``merge_pair_edges`` to add the excluded days.
    """
    game_dates = stage(get_game_dates(games))
    is_excluded = F.lit(False) if before is None else F.col("day") >= before
    details = join_dimension(
        game_details,
        game_dates.filter(is_excluded).select("game_id"),
        ["game_id"],
        "anti",
    )
    _get_pair_totals_table(games.sparkSession, target).rebuild(
        _compute_pair_totals(details, None), game_dates.filter(~is_excluded), buckets
    )


@intermediates()
def merge_pair_edges(
    games: DataFrame, game_details: DataFrame, target: str, day: date
) -> None:
    """Merge one day's games into the player pair table, skipping days that are already loaded.

    Only that day's pairs are computed: existing edges are not read and existing files are not modified.
    """
    table = _get_pair_totals_table(games.sparkSession, target)
    if not table.has(day):
        game_ids = stage(
            get_game_dates(games).filter(F.col("day") == day).select("game_id")
        )
        table.merge(
            _compute_pair_totals(
                join_dimension(game_details, game_ids, ["game_id"], "semi"), day
            ),
            day,
        )


def settle_pair_edges(
    spark: SparkSession, target: str, buckets: int | None = None
) -> None:
    """Compact the daily increments into one row per pair to speed up reads. Totals are unchanged."""
    _get_pair_totals_table(spark, target).settle(buckets)


def _get_pair_totals_table(
    spark: SparkSession, table_name: str
) -> IncrementalAggregateTable:
    return IncrementalAggregateTable(spark, table_name, PAIR_KEY, PAIR_AGGREGATIONS)


def _compute_pair_totals(game_details: DataFrame, merged_day: date | None) -> DataFrame:
    pairs = player_pairs(
        stage(
            deduplicate_box_scores(game_details).select(
                "game_id", "player_id", "team_abbreviation", "pts"
            )
        )
    )
    merged_games = F.col("num_games") * int(merged_day is not None)
    return pairs.withColumns(
        {
            "merged_games": merged_games,
            "last_merged_day": F.lit(merged_day).cast("date"),
        }
    )


def _build_vertices(
    teams: DataFrame, games: DataFrame, game_details: DataFrame
) -> DataFrame:
    def build_with_max_property(
        df: DataFrame, spec: VertexSpec, property_col: str
    ) -> DataFrame:
        entities = (
            df.filter(all_not_null(spec.column))
            .groupBy(spec.column)
            .agg(F.max(property_col).alias(property_col))
        )
        return build_json_vertices(entities, spec, [property_col])

    return union_all(
        [
            build_json_vertices(deduplicate_teams(teams), TEAM, TEAM_PROPERTIES),
            build_with_max_property(game_details, PLAYER, "player_name"),
            build_with_max_property(games, GAME, "season"),
        ]
    )


def _build_game_edges(box_scores: DataFrame) -> DataFrame:
    return build_edges(
        box_scores, PLAYER, F.lit("plays_in"), GAME, APPEARANCE_PROPERTIES
    )


def _build_team_edges(box_scores: DataFrame) -> DataFrame:
    by_player_team = box_scores.filter(all_not_null("team_id")).groupBy(
        "player_id", "team_id"
    )
    game_counts = by_player_team.agg(F.count("*").alias("num_games"))
    return build_edges(game_counts, PLAYER, F.lit("plays_on"), TEAM, ["num_games"])


def _build_pair_edges(box_scores: DataFrame) -> DataFrame:
    left = VertexSpec("player", "left_player_id")
    right = VertexSpec("player", "right_player_id")
    properties = ["num_games", "left_points", "right_points"]
    return build_edges(
        player_pairs(box_scores), left, F.col("edge_type"), right, properties
    )
