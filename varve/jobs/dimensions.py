"""Yearly dimensions: cumulative player and actor tables and their SCD Type 2 histories.

Each ``load_*`` job reads only its target table and one period of input. With ``rebuild``, it computes the state
as of that period from the full history instead, to initialise or repair a table. Creating a cumulative table
with ``buckets`` avoids shuffling its history in later loads.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.operators.cumulative import (
    CumulativeDimension,
    cumulate_backfill,
    cumulate_step,
    aggregate_best_per_period,
    aggregate_items_per_period,
)
from varve.operators.quality import require_key
from varve.operators.scd import Scd2Spec, scd2_backfill, scd2_step
from varve.operators.typed import FieldSpec, split_rejects
from varve.session import run_concurrently
from varve.sources.tables import (
    TableLayout,
    SnapshotTable,
    append_table,
    replace_table,
    replacing,
)
from varve.sources.upsert import replace_keyed_table, upsert_table

SEASON_FIELDS = (
    FieldSpec("height", "string", required=True),
    FieldSpec("pts", "float", required=True),
    *[
        FieldSpec(name, "int", pattern=r"\d{1,9}")
        for name in ("draft_year", "draft_round", "draft_number")
    ],
)

# ``cuts`` are the points-per-game thresholds a season must exceed for the star, good and average tiers.
PLAYERS_DIM = CumulativeDimension(
    keys=("player_name",),
    period="season",
    snapshot="current_season",
    static=(
        "height",
        "college",
        "country",
        "draft_year",
        "draft_round",
        "draft_number",
    ),
    history="seasons",
    tier="scoring_class",
    cuts=(20, 15, 10),
)
PLAYER_CLASS_SCD = Scd2Spec(PLAYERS_DIM.keys, (PLAYERS_DIM.tier,), PLAYERS_DIM.snapshot)
PLAYER_STATUS_SCD = Scd2Spec(
    PLAYERS_DIM.keys,
    (PLAYERS_DIM.tier, "is_active"),
    PLAYERS_DIM.snapshot,
    start="start_season",
    end="end_season",
)

# ``cuts`` are the mean rating thresholds a year must exceed for the star, good and average tiers.
ACTORS_DIM = CumulativeDimension(
    keys=("actorid",),
    period="film_year",
    snapshot="current_year",
    static=("actor",),
    history="films",
    tier="quality_class",
    cuts=(8, 7, 6),
)
ACTOR_STATUS_SCD = Scd2Spec(
    ACTORS_DIM.keys, (ACTORS_DIM.tier, "is_active"), ACTORS_DIM.snapshot
)


def build_season_observations(player_seasons: DataFrame) -> DataFrame:
    """Return one row per player and season, using the record with the most points for the stats and scoring class."""
    return aggregate_best_per_period(
        player_seasons, PLAYERS_DIM, ["pts", "ast", "reb", "weight"]
    )


def build_film_observations(actor_films: DataFrame) -> DataFrame:
    """Return one row per actor and year with that year's films, scored by their mean rating."""
    # Sum ratings as integer tenths so floating-point error cannot push a mean of exactly 8 above the threshold.
    rating_tenths = F.round(F.col("rating").cast("double") * 10).try_cast("bigint")
    fields = ["film", "votes", "rating", "filmid"]
    return aggregate_items_per_period(
        actor_films, ACTORS_DIM, fields, order="filmid", score=F.avg(rating_tenths) / 10
    )


def backfill_players(
    player_seasons: DataFrame, target: str, first_season: int, last_season: int
) -> None:
    """Replace the players table with a snapshot for every season, after validating the primary key."""
    observations = build_season_observations(
        player_seasons.filter(F.col("season") >= first_season)
    )
    snapshots = cumulate_backfill(
        observations, PLAYERS_DIM, last_season, static_rule="greatest"
    )
    _overwrite_snapshots(snapshots, PLAYERS_DIM, target)


def backfill_actors(actor_films: DataFrame, target: str, last_year: int) -> None:
    """Replace the actors table with a snapshot for every year, after validating the primary key."""
    _overwrite_snapshots(
        cumulate_backfill(build_film_observations(actor_films), ACTORS_DIM, last_year),
        ACTORS_DIM,
        target,
    )


def load_players(
    player_seasons: DataFrame,
    target: str,
    season: int,
    rebuild: bool = False,
    buckets: int | None = None,
) -> None:
    """Load one season's snapshot into the cumulative players table."""
    _load_snapshot(
        build_season_observations(player_seasons),
        PLAYERS_DIM,
        target,
        season,
        rebuild,
        buckets,
    )


def load_actors(
    actor_films: DataFrame,
    target: str,
    year: int,
    rebuild: bool = False,
    buckets: int | None = None,
) -> None:
    """Load one year's snapshot into the cumulative actors table."""
    _load_snapshot(
        build_film_observations(actor_films), ACTORS_DIM, target, year, rebuild, buckets
    )


def rebuild_player_classes(spark: SparkSession, source: str, target: str) -> None:
    """Rebuild the SCD Type 2 history of scoring classes from the stored players table."""
    replace_table(scd2_backfill(spark.table(source), PLAYER_CLASS_SCD), target)


def backfill_actor_history(actors: DataFrame, target: str, year: int) -> None:
    """Replace a table with the full SCD Type 2 actor history as of a year, as the base for incremental loads."""
    versions = _backfill_scd2_as_of(actors, ACTOR_STATUS_SCD, year)
    replace_table(
        versions.withColumn(ACTORS_DIM.snapshot, F.lit(year)),
        target,
        TableLayout((ACTORS_DIM.snapshot,)),
    )


def load_player_history(
    players: DataFrame, target: str, season: int, rebuild: bool = False
) -> None:
    """Merge one season's player snapshot into the SCD Type 2 history of scoring class and active status."""
    _load_scd2(players, PLAYER_STATUS_SCD, target, season, rebuild)


def load_actor_history(
    actors: DataFrame, target: str, year: int, rebuild: bool = False
) -> None:
    """Merge one year's actor snapshot into the SCD Type 2 history of quality class and active status."""
    _load_scd2(actors, ACTOR_STATUS_SCD, target, year, rebuild)


def load_career_spans(
    player_seasons: DataFrame, target: str, season: int, rebuild: bool = False
) -> None:
    """Upsert one season into the table of each player's first season, last season and latest points.

    Seasons older than a player's stored ``last_season`` are ignored.
    """
    seasons_df = player_seasons.filter(
        F.col("season") <= season if rebuild else F.col("season") == season
    )
    spans_df = seasons_df.groupBy("player_name").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.max(F.struct("season", "pts"))["pts"].alias("pts"),
    )
    if rebuild:
        replace_keyed_table(spans_df, target, PLAYERS_DIM.keys)
    else:
        upsert_table(
            spans_df,
            target,
            PLAYERS_DIM.keys,
            replace=["last_season", "pts"],
            version="last_season",
        )


def store_typed_seasons(
    player_seasons: DataFrame, target: str, quarantine: str
) -> None:
    """Write the season records that pass type validation, and quarantine the rest unchanged with reject reasons."""
    valid_df, rejected_df = split_rejects(player_seasons, SEASON_FIELDS)
    run_concurrently(
        player_seasons.sparkSession,
        partial(replace_table, valid_df, target),
        partial(replace_table, rejected_df, quarantine),
    )


def _overwrite_snapshots(
    snapshots: DataFrame, dimension: CumulativeDimension, target: str
) -> None:
    spark = snapshots.sparkSession
    with replacing(spark, target) as (staging_target,):
        append_table(snapshots, staging_target, TableLayout((dimension.snapshot,)))
        require_key(
            spark.table(staging_target), [*dimension.keys, dimension.snapshot], target
        )


def _load_snapshot(
    observations: DataFrame,
    dimension: CumulativeDimension,
    target: str,
    period: int,
    rebuild: bool,
    buckets: int | None,
) -> None:
    table = SnapshotTable(
        observations.sparkSession, target, dimension.snapshot, dimension.keys, buckets
    )
    if rebuild:
        table.write(
            cumulate_backfill(observations, dimension, last=period, first=period),
            period,
        )
    else:
        table.write(
            cumulate_step(table.before(period), observations, dimension, period), period
        )


def _load_scd2(
    snapshots: DataFrame, spec: Scd2Spec, target: str, period: int, rebuild: bool
) -> None:
    table = SnapshotTable(snapshots.sparkSession, target, spec.period)
    if rebuild:
        table.write(_backfill_scd2_as_of(snapshots, spec, period), period)
    else:
        table.write(scd2_step(table.before(period), snapshots, spec, period), period)


def _backfill_scd2_as_of(
    snapshots: DataFrame, spec: Scd2Spec, period: int
) -> DataFrame:
    return scd2_backfill(snapshots.filter(F.col(spec.period) <= period), spec)
