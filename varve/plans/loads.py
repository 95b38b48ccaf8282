"""Plans for warehouse ingestion and export: typed reads, storage layouts, restatements and upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.arrays import array_to_csv
from varve.jobs.audit import publish_audited_hits
from varve.jobs.dimensions import SEASON_FIELDS, load_career_spans, store_typed_seasons
from varve.jobs.hits import (
    compare_hit_layouts,
    export_hits,
    restate_day,
    store_hits_by_day,
)
from varve.operators.typed import FAILED_FIELDS_COL, validate_and_cast
from varve.plans.activity import LAST_DAY
from varve.plans.players import LAST_SEASON
from varve.scratch import create_scratch_database, new_scratch_path
from varve.sources.layout import add_row_numbers
from varve.sources.raw import read_raw


def typed_scan_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each player season record to the declared types and list any fields that fail validation."""
    database = create_scratch_database(spark)
    seasons = read_raw(spark, data_dir, "player_seasons")
    store_typed_seasons(
        seasons,
        f"{database}.player_seasons_typed",
        f"{database}.player_seasons_rejected",
    )
    return validate_and_cast(seasons, SEASON_FIELDS).select(
        "player_name",
        "season",
        *[field.name for field in SEASON_FIELDS],
        array_to_csv(FAILED_FIELDS_COL).alias(FAILED_FIELDS_COL),
        (F.size(FAILED_FIELDS_COL) == 0).alias("accepted"),
    )


TYPED_SCAN_REJECTS_SQL = """
    SELECT player_name, season, height, pts,
        if(regexp_full_match(s.draft_year, '[0-9]{1,9}'), s.draft_year::INT, NULL) AS draft_year,
        if(regexp_full_match(s.draft_round, '[0-9]{1,9}'), s.draft_round::INT, NULL) AS draft_round,
        if(regexp_full_match(s.draft_number, '[0-9]{1,9}'), s.draft_number::INT, NULL) AS draft_number,
        concat_ws(',', if(height IS NULL, 'height', NULL), if(pts IS NULL, 'pts', NULL),
            if(NOT regexp_full_match(s.draft_year, '[0-9]{1,9}'), 'draft_year', NULL),
            if(NOT regexp_full_match(s.draft_round, '[0-9]{1,9}'), 'draft_round', NULL),
            if(NOT regexp_full_match(s.draft_number, '[0-9]{1,9}'), 'draft_number', NULL)) AS failed_fields,
        failed_fields = '' AS accepted
    FROM player_seasons s
"""


def events_layout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the size and file count of sorted and unsorted layouts of the hits table."""
    hits = read_raw(spark, data_dir, "web_events")
    devices = read_raw(spark, data_dir, "devices")
    return compare_hit_layouts(
        hits, devices, f"{create_scratch_database(spark)}.events"
    )


def events_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all hits globally sorted by date and host, and read them back with their row numbers."""
    export_path = new_scratch_path(spark, "export")
    export_hits(read_raw(spark, data_dir, "web_events"), export_path)
    return add_row_numbers(spark.read.parquet(export_path)).select(
        "row_no",
        "event_date",
        "host",
        "url",
        "referrer",
        "user_id",
        "device_id",
        "event_time",
    )


def partition_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the last day's partition twice to check idempotency, then count total and distinct rows per day."""
    table = f"{create_scratch_database(spark)}.events_by_day"
    store_hits_by_day(read_raw(spark, data_dir, "web_events"), table)
    restate_day(spark, table, LAST_DAY)
    restate_day(spark, table, LAST_DAY)
    stored_hits = spark.table(table)
    grouped_by_date = (
        stored_hits.groupBy(*stored_hits.columns).count().groupBy("event_date")
    )
    return grouped_by_date.agg(
        F.sum("count").alias("num_rows"), F.count("*").alias("num_distinct_rows")
    )


PARTITION_RESTATEMENT_SQL = """
    SELECT event_time::DATE AS event_date,
        if(event_time::DATE = DATE '2023-03-31', count(DISTINCT hit), count(*)) AS num_rows,
        count(DISTINCT hit) AS num_distinct_rows
    FROM web_events hit GROUP BY event_time::DATE
"""


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last season into the career spans, preserving first seasons and updating the latest stats."""
    table = f"{create_scratch_database(spark)}.player_careers"
    seasons = read_raw(spark, data_dir, "player_seasons")
    load_career_spans(seasons, table, LAST_SEASON - 1, rebuild=True)
    load_career_spans(seasons, table, LAST_SEASON)
    return spark.table(table)


KEYED_UPSERT_SQL = """
    SELECT player_name, min(season) AS first_season, max(season) AS last_season,
        first(pts ORDER BY season DESC, pts DESC NULLS LAST) AS pts
    FROM player_seasons WHERE season <= 2022 GROUP BY player_name
"""


def hits_audit_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit and publish the hits, returning each day's failed data quality checks and published row count."""
    return publish_audited_hits(
        read_raw(spark, data_dir, "web_events"),
        f"{create_scratch_database(spark)}.audited_hits",
    )


HITS_AUDIT_PUBLISH_SQL = """
    WITH counted AS (
        SELECT event_time::DATE AS event_date, count(*) AS n, count(DISTINCT hit) AS different,
            count(*) FILTER (url IS NULL OR host IS NULL OR event_time IS NULL) AS incomplete
        FROM web_events hit GROUP BY 1),
    calendar AS (
        SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
        FROM counted),
    days AS (
        SELECT event_date, coalesce(n, 0) AS num_rows, coalesce(n - different, 0) AS num_repeats,
            coalesce(incomplete, 0) AS num_incomplete
        FROM calendar FULL JOIN counted USING (event_date)),
    compared AS (
        SELECT *, (SELECT coalesce(sum(n), 0)::BIGINT FROM counted c
                   WHERE days.event_date - c.event_date BETWEEN 1 AND 7) AS prior_rows
        FROM days)
    SELECT *, concat_ws(',', if(num_rows = 0 OR 14 * num_rows < prior_rows, 'volume', NULL),
            if(20 * num_repeats > num_rows, 'repeats', NULL),
            if(20 * num_incomplete > num_rows, 'incomplete', NULL)) AS failed_checks,
        if(failed_checks = '', num_rows - num_repeats, 0) AS published_rows
    FROM compared
"""
