"""The cumulative actors table and its SCD Type 2 history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.arrays import array_to_csv
from varve.jobs.dimensions import (
    ACTORS_DIM,
    backfill_actor_history,
    load_actor_history,
    load_actors,
    build_film_observations,
)
from varve.operators.cumulative import cumulate_backfill
from varve.scratch import materialize, create_scratch_database
from varve.sources.raw import read_raw
from varve.sources.tables import SnapshotTable

LAST_YEAR = 2021

# SQL fragment shared by the DuckDB reference queries below.
VERSIONS_CTE = """
    years AS (
        SELECT actorid, film_year, sum(round(rating::DOUBLE, 1)::DECIMAL(9, 1)) AS total, count(rating) AS n,
            CASE WHEN total > 8 * n THEN 'star' WHEN total > 7 * n THEN 'good'
                 WHEN total > 6 * n THEN 'average' ELSE 'bad' END AS class
        FROM actor_films WHERE film_year <= 2021 GROUP BY actorid, film_year),
    calendar AS (SELECT unnest(range(min(film_year), 2022))::INT AS year FROM years),
    states AS (
        SELECT actorid, year, arg_max(class, film_year) AS quality_class, max(film_year) = year AS is_active
        FROM years JOIN calendar ON film_year <= year GROUP BY actorid, year),
    runs AS (
        SELECT *,
            year - row_number() OVER (PARTITION BY actorid, quality_class, is_active ORDER BY year) AS run
        FROM states),
    versions AS (
        SELECT actorid, quality_class, is_active, min(year) AS start_date, max(year) AS end_date
        FROM runs GROUP BY actorid, quality_class, is_active, run)
"""


def _build_yearly_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all yearly snapshots, dropping the films array so that Spark never computes it."""
    observations = build_film_observations(read_raw(spark, data_dir, "actor_films"))
    return cumulate_backfill(observations, ACTORS_DIM, LAST_YEAR).drop(
        ACTORS_DIM.history
    )


def actors_cumulative_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest snapshot of each actor's films and quality class incrementally from the previous year's."""
    table = f"{create_scratch_database(spark)}.actors"
    films = read_raw(spark, data_dir, "actor_films")
    load_actors(films, table, LAST_YEAR - 1, rebuild=True)
    load_actors(films, table, LAST_YEAR)
    snapshot = SnapshotTable(spark, table, ACTORS_DIM.snapshot).read(LAST_YEAR)
    return snapshot.select(
        "actorid",
        "actor",
        array_to_csv("films.filmid").alias("films"),
        F.size("films").alias("num_films"),
        "quality_class",
        "is_active",
        "current_year",
    )


ACTORS_CUMULATIVE_STEP_SQL = f"""
    WITH {VERSIONS_CTE},
    credits AS (
        SELECT actorid, first(actor ORDER BY film_year, actor DESC) FILTER (actor IS NOT NULL) AS actor,
            string_agg(filmid, ',' ORDER BY film_year, filmid) AS films, count(*)::INT AS num_films
        FROM actor_films WHERE film_year <= 2021 GROUP BY actorid)
    SELECT credits.*, quality_class, is_active, year AS current_year
    FROM credits JOIN states USING (actorid) WHERE year = 2021
"""


def actors_scd_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full SCD Type 2 history of each actor's quality class and active status in one run."""
    table = f"{create_scratch_database(spark)}.actors_history_scd"
    backfill_actor_history(_build_yearly_states(spark, data_dir), table, LAST_YEAR)
    return spark.table(table).drop(ACTORS_DIM.snapshot)


ACTORS_SCD_BACKFILL_SQL = f"WITH {VERSIONS_CTE} SELECT * FROM versions"


def actors_scd_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest year into the actors' stored SCD Type 2 history and return the result."""
    table = f"{create_scratch_database(spark)}.actors_history_scd"
    states = materialize(_build_yearly_states(spark, data_dir))
    load_actor_history(states, table, LAST_YEAR - 1, rebuild=True)
    load_actor_history(states, table, LAST_YEAR)
    return SnapshotTable(spark, table, ACTORS_DIM.snapshot).read(LAST_YEAR)


ACTORS_SCD_INCREMENTAL_SQL = (
    f"WITH {VERSIONS_CTE} SELECT *, 2021 AS current_year FROM versions"
)
