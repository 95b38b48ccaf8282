"""Jobs that load and aggregate video game matches, player results and medals.

Each table has a different grain. Measures are aggregated at their own grain before joining, since a
direct join would fan out and count a player's kills once per medal.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from varve.functions.nulls import all_not_null
from varve.operators.joins import join_dimension
from varve.operators.ranking import flag_top_scores
from varve.operators.sets import union_all, union_labelled
from varve.operators.skew import repartition_salted
from varve.scratch import intermediates, stage
from varve.session import clone_session, run_concurrently
from varve.sources.buckets import BucketedTable, join_bucketed
from varve.sources.csv import read_csv
from varve.sources.layout import compare_layouts
from varve.sources.raw import SCHEMAS
from varve.sources.tables import (
    TableLayout,
    append_table,
    create_table,
    overwrite_partition,
    read_partition,
    replace_table,
    replacing,
)

BUCKETS = 16
RESULT_KEY = ["match_id", "player_gamertag"]
RESULT_COLUMNS = [*RESULT_KEY, "player_total_kills", "player_total_deaths"]
FEATURED_MEDAL = "Killing Spree"

DAY = "completion_day"
DAILY_TABLES = ("matches_by_day", "results_by_day", "match_day_summary")
TOTALS = {"total_kills": "player_total_kills", "total_deaths": "player_total_deaths"}
DASHBOARD_FILTERS = {"by_day": DAY, "by_playlist": "playlist_id", "by_map": "mapid"}


def aggregate_kills_per_player(results: DataFrame) -> DataFrame:
    """Return the match count and average kills for each player."""
    return results.groupBy("player_gamertag").agg(
        F.count("*").alias("num_matches"),
        F.avg("player_total_kills").alias("avg_kills"),
    )


def aggregate_kills_by_game_mode(matches: DataFrame, results: DataFrame) -> DataFrame:
    """Aggregate match count, kills and first and last completion date by player and ``is_team_game``.

    Separately inferred schemas may disagree on the type of ``match_id``, so the join keys are cast to
    strings unless both are numeric.
    """
    match_attrs = matches.select("match_id", "is_team_game", "completion_date")
    if not all(
        isinstance(df.schema["match_id"].dataType, NumericType)
        for df in (match_attrs, results)
    ):
        match_attrs, results = (
            df.withColumn("match_id", F.expr("string(match_id)"))
            for df in (match_attrs, results)
        )
    return (
        join_dimension(results, match_attrs, ["match_id"])
        .groupBy("player_gamertag", "is_team_game")
        .agg(
            F.count("*").alias("num_matches"),
            F.zeroifnull(F.sum("player_total_kills")).alias("total_kills"),
            F.max("player_total_kills").alias("max_kills"),
            F.min("completion_date").alias("first_completed"),
            F.max("completion_date").alias("last_completed"),
        )
    )


def count_plays_per_playlist(results: DataFrame) -> DataFrame:
    """Count distinct matches and players per non-null playlist."""
    by_playlist = results.filter(all_not_null("playlist_id")).groupBy("playlist_id")
    return by_playlist.agg(
        F.count_distinct("match_id").alias("num_matches"),
        F.count_distinct("player_gamertag").alias("num_players"),
    )


def aggregate_plays_per_map(
    matches: DataFrame, totals: tuple[str, ...] = ()
) -> DataFrame:
    """Return the name, ``totals`` column sums and match count per non-null map. Expects one row per match."""
    by_map = matches.filter(all_not_null("mapid")).groupBy("mapid")
    sums = [F.sum(name).alias(name) for name in totals]
    return by_map.agg(
        F.max("map_name").alias("map_name"), *sums, F.count("*").alias("num_matches")
    )


def load_bucketed_matches(
    spark: SparkSession,
    matches_folder: str,
    results_folder: str,
    database: str,
    buckets: int = BUCKETS,
) -> None:
    """Replace the bucketed match and player result tables in ``database`` with data from CSV files."""
    matches = read_csv(spark, matches_folder, SCHEMAS["arena_matches"])
    results = read_csv(spark, results_folder, SCHEMAS["match_details"])
    _write_bucketed_tables(database, buckets, matches, match_details=results)


def results_of_day(spark: SparkSession, database: str, day: date) -> DataFrame:
    """Join the bucketed results to the matches completed on ``day``, reading only that partition of matches.

    Results from other days are filtered out during the scan, so they are neither sorted nor shuffled.
    """
    matches = read_partition(spark, f"{database}.matches_bucketed", {DAY: day})
    match_attrs = matches.select(
        "match_id", "is_team_game", "playlist_id", "completion_date"
    )
    with intermediates() as scope:
        return scope.keep(
            stage(join_bucketed(f"{database}.match_details_bucketed", match_attrs))
        )


@intermediates()
def analyse_matches(
    matches: DataFrame,
    results: DataFrame,
    medals: DataFrame,
    database: str,
    target: str,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Rebuild the analysis table of results joined to matches and medals, and return the metric leaders.

    The inputs are first written to ``database`` with the same bucketing. A bucketed join is used unless
    a bucket is skewed enough to cause a straggler, in which case a shuffle join splits the hot match
    keys. The leaders are written to ``<target>_leaders``.
    """
    spark = matches.sparkSession
    tables = _write_bucketed_tables(
        database, buckets, matches, match_details=results, match_medals=medals
    )
    is_balanced = not any(
        BucketedTable.named(spark, table).overloaded() for table in tables[1:]
    )
    join_conf = {
        "spark.sql.sources.bucketing.enabled": str(is_balanced),
        # By default Spark would shuffle a join on match and player although both sides are bucketed by match.
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
    }
    matches, results, medals = map(clone_session(spark, join_conf).table, tables)
    featured_count = F.when(F.col("medal_name") == FEATURED_MEDAL, F.col("medal_count"))
    medals_per_result = medals.groupBy(*RESULT_KEY).agg(
        F.count("*").alias("medal_types"),
        F.sum("medal_count").alias("total_medals"),
        F.sum(featured_count).alias("killing_sprees"),
    )
    medal_cols = medals_per_result.drop(*RESULT_KEY).columns
    results_with_medals = results.join(medals_per_result, RESULT_KEY, "left").fillna(
        0, subset=medal_cols
    )
    analysis = join_dimension(
        results_with_medals, matches, ["match_id"], skewed_like=results
    ).select(
        *RESULT_KEY,
        "playlist_id",
        "mapid",
        "map_name",
        "player_total_kills",
        "player_total_deaths",
        *medal_cols,
    )
    replace_table(analysis, target)
    replace_table(get_metric_leaders(spark.table(target)), f"{target}_leaders")
    return spark.table(f"{target}_leaders")


def get_metric_leaders(analysis: DataFrame) -> DataFrame:
    """Return the top-scoring entities for each predefined metric, one row per ``question`` and ``leader``."""
    match_totals = analysis.groupBy("match_id", "mapid", "map_name").agg(
        F.sum("killing_sprees").alias("medals")
    )
    maps = aggregate_plays_per_map(match_totals, totals=("medals",))

    def select_scores(
        df: DataFrame, id_col: str, name_col: str, score_col: str
    ) -> DataFrame:
        return df.select(id_col, name_col, F.col(score_col).cast("double")).toDF(
            "leader", "name", "score"
        )

    players = aggregate_kills_per_player(analysis)
    playlists = count_plays_per_playlist(analysis)
    scores_by_metric = {
        "most_kills_per_match": select_scores(
            players, "player_gamertag", "player_gamertag", "avg_kills"
        ),
        "most_played_playlist": select_scores(
            playlists, "playlist_id", "playlist_id", "num_matches"
        ),
        "most_played_map": select_scores(maps, "mapid", "map_name", "num_matches"),
        "most_killing_sprees": select_scores(
            maps.filter("medals > 0"), "mapid", "map_name", "medals"
        ),
    }
    flagged = flag_top_scores(
        union_labelled("question", scores_by_metric), F.col("score"), per=["question"]
    )
    return flagged.filter("is_top").drop("is_top")


@intermediates()
def store_results_by_day(matches: DataFrame, results: DataFrame, target: str) -> None:
    """Replace ``target`` with player results joined to their matches, partitioned by completion day ``ds``."""
    ds_col = F.to_date("completion_date").cast("string").alias("ds")
    dated_matches = matches.select("match_id", "is_team_game", "playlist_id", ds_col)
    joined = join_dimension(results, dated_matches, ["match_id"])
    replace_table(
        repartition_salted(joined, ["ds"], skewed_like=dated_matches),
        target,
        TableLayout(("ds",)),
    )


def compare_result_layouts(
    matches: DataFrame, results: DataFrame, table_prefix: str
) -> DataFrame:
    """Write the results joined to their matches in four sort orders, and flag the smallest table."""
    sort_orders = {
        "match": ["match_id"],
        "playlist": ["playlist_id"],
        "map": ["mapid"],
        "playlist_map": ["playlist_id", "mapid"],
    }
    total_kills = F.zeroifnull(F.sum("player_total_kills")).alias("total_kills")
    joined = join_dimension(results, matches, ["match_id"])
    report = compare_layouts(joined, table_prefix, sort_orders, [total_kills])
    return flag_top_scores(report, -F.col("size_bytes"), "is_smallest")


@intermediates()
def rebuild_match_dashboard(
    matches: DataFrame, results: DataFrame, medals: DataFrame, target: str
) -> None:
    """Rebuild the dashboard table with exact metrics for every combination of day, playlist and map.

    Distinct player counts are not additive, so each grouping set has its own rows, identified by the
    ``by_`` flags. Facts are pre-aggregated per player at the finest grain, and match counts are carried on
    rows with a null player, so the cube needs only one distinct count over a small input.
    """
    dimensions = list(DASHBOARD_FILTERS.values())
    match_attrs = _with_completion_day(matches).select("match_id", *dimensions)
    medal_counts = medals.groupBy(*RESULT_KEY).agg(
        F.sum("medal_count").alias("medal_count")
    )
    facts = join_dimension(
        results.join(medal_counts, RESULT_KEY, "left"),
        match_attrs,
        ["match_id"],
        skewed_like=results,
    )
    measures = TOTALS | {"total_medals": "medal_count"}
    player_totals = facts.groupBy(*dimensions, "player_gamertag").agg(*_sums(measures))
    matches_with_results = match_attrs.join(
        results.select("match_id").distinct(), "match_id"
    )
    match_counts = matches_with_results.groupBy(*dimensions).agg(
        F.count("*").alias("num_matches")
    )

    cube = (
        union_all([player_totals, match_counts])
        .cube(*dimensions)
        .agg(
            *[
                (F.grouping(column) == 0).alias(flag)
                for flag, column in DASHBOARD_FILTERS.items()
            ],
            F.count_distinct("player_gamertag").alias("num_players"),
            *_sums({name: name for name in ("num_matches", *measures)}),
        )
    )
    replace_table(
        cube.select(
            *DASHBOARD_FILTERS, *dimensions, "num_matches", "num_players", *measures
        ),
        target,
    )


@intermediates()
def backfill_match_days(
    matches: DataFrame, results: DataFrame, database: str, buckets: int = BUCKETS
) -> None:
    """Replace the match, result and daily summary tables in ``database``, all partitioned by completion day."""
    spark = matches.sparkSession
    dated_matches = _with_completion_day(matches)
    with replacing(spark, *[f"{database}.{name}" for name in DAILY_TABLES]) as (
        *staging_tables,
        summary_staging_table,
    ):

        def write_staging_table(rows: DataFrame, staging_table: str) -> DataFrame:
            layout = _get_bucketed_layout(rows, buckets)
            append_table(layout.arrange(rows), staging_table, layout)
            return spark.table(staging_table)

        inputs = dated_matches, _join_match_dates(results, dated_matches)
        written = run_concurrently(
            spark,
            *[
                partial(write_staging_table, *args)
                for args in zip(inputs, staging_tables)
            ],
        )
        append_table(
            _build_daily_summary(*written), summary_staging_table, TableLayout((DAY,))
        )


@intermediates()
def load_match_day(
    matches: DataFrame,
    results: DataFrame,
    database: str,
    day: date | None = None,
    buckets: int = BUCKETS,
) -> None:
    """Load one completion day into the ``backfill_match_days`` tables, or undated matches if ``day`` is None.

    Only that day's partitions are written and read, so loads are idempotent and can run in any order.
    """
    spark = matches.sparkSession
    partition = {DAY: day}
    *tables, summary_table = (f"{database}.{name}" for name in DAILY_TABLES)
    day_matches = stage(
        _with_completion_day(matches).filter(F.col(DAY).eqNullSafe(day))
    )

    def write_partition(rows: DataFrame, table: str, layout: TableLayout) -> DataFrame:
        create_table(spark, table, rows.schema, layout)
        overwrite_partition(layout.arrange(rows), table, partition)
        spark.catalog.refreshTable(table)
        return read_partition(spark, table, partition)

    inputs = day_matches, _join_match_dates(results, day_matches)
    written = run_concurrently(
        spark,
        *[
            partial(write_partition, *args, _get_bucketed_layout(day_matches, buckets))
            for args in zip(inputs, tables)
        ],
    )
    write_partition(_build_daily_summary(*written), summary_table, TableLayout((DAY,)))


def _with_completion_day(matches: DataFrame) -> DataFrame:
    return matches.withColumn(DAY, F.to_date("completion_date"))


def _join_match_dates(results: DataFrame, dated_matches: DataFrame) -> DataFrame:
    return join_dimension(results, dated_matches.select("match_id", DAY), ["match_id"])


def _build_daily_summary(matches: DataFrame, results: DataFrame) -> DataFrame:
    result_totals = results.groupBy(DAY).agg(
        F.count_distinct("match_id").alias("played_matches"),
        F.count("*").alias("num_results"),
        F.count_distinct("player_gamertag").alias("num_players"),
        *_sums(TOTALS),
    )
    combined = union_all(
        [matches.groupBy(DAY).agg(F.count("*").alias("num_matches")), result_totals]
    )
    return combined.groupBy(DAY).agg(
        *_sums({name: name for name in combined.drop(DAY).columns})
    )


def _sums(columns_by_alias: Mapping[str, str]) -> list[Column]:
    return [
        F.zeroifnull(F.sum(column)).alias(alias)
        for alias, column in columns_by_alias.items()
    ]


def _write_bucketed_tables(
    database: str, buckets: int, matches: DataFrame, **other_dfs: DataFrame
) -> list[str]:
    """Write each input to ``<name>_bucketed``, partitioning the matches by day, and return the table names."""
    spark = matches.sparkSession

    def write_table(name: str, rows: DataFrame) -> str:
        table = f"{database}.{name}_bucketed"
        layout = _get_bucketed_layout(rows, buckets)
        replace_table(layout.arrange(rows), table, layout)
        return table

    inputs = {"matches": _with_completion_day(matches)} | other_dfs
    return run_concurrently(
        spark, *[partial(write_table, name, rows) for name, rows in inputs.items()]
    )


def _get_bucketed_layout(rows: DataFrame, buckets: int) -> TableLayout:
    return TableLayout((DAY,) if DAY in rows.columns else (), ("match_id",), buckets)
