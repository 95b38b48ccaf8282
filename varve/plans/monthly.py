"""Plans for reduced fact tables: monthly arrays of daily metrics per user or host, and their rollups."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.arrays import array_to_csv
from varve.functions.times import ONE_DAY
from varve.jobs.monthly import (
    HOST_ACTIVITY,
    PARTITION_COLUMN,
    USER_HITS,
    USER_METRICS,
    load_host_activity,
    load_user_hit_arrays,
    load_user_metric,
    total_first_days,
)
from varve.operators.reduced import (
    MONTH_START_COL,
    compute_daily_totals,
    sum_arrays_by_position,
    reduce_backfill,
)
from varve.plans.activity import LAST_DAY
from varve.scratch import create_scratch_database
from varve.sources.raw import read_raw

REPORT_DATES = (date(2023, 1, 1), date(2023, 3, 3))

# Shared by the DuckDB statements below: one row per user and day, for each month in which the user has a hit.
USER_MONTH_DAYS_CTE = """
    daily AS (
        SELECT user_id, event_time::DATE AS day, count(*) AS hits FROM web_events
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL),
    months AS (SELECT DISTINCT user_id, date_trunc('month', day)::DATE AS month_start FROM daily),
    spine AS (SELECT *, month_start + unnest(range(day(last_day(month_start))))::INT AS day FROM months),
    month_days AS (SELECT * FROM spine LEFT JOIN daily USING (user_id, day))
"""


def monthly_user_site_hits_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the user hit array snapshots for the two days on either side of a month boundary."""
    table = f"{create_scratch_database(spark)}.monthly_user_site_hits"
    hits = read_raw(spark, data_dir, "web_events")
    load_user_hit_arrays(hits, table, LAST_DAY - ONE_DAY, rebuild=True)
    load_user_hit_arrays(hits, table, LAST_DAY)
    load_user_hit_arrays(hits, table, LAST_DAY + ONE_DAY)
    snapshots = spark.table(table).filter(F.col(PARTITION_COLUMN) >= LAST_DAY)
    return snapshots.withColumn("hit_array", array_to_csv("hit_array"))


MONTHLY_USER_SITE_HITS_STEP_SQL = f"""
    WITH {USER_MONTH_DAYS_CTE}, runs(date_partition) AS (VALUES (DATE '2023-03-31'), (DATE '2023-04-01'))
    SELECT user_id, string_agg(coalesce(hits::VARCHAR, 'null'), ',' ORDER BY day) AS hit_array, month_start,
        min(day) FILTER (hits > 0) AS first_found_date, date_partition
    FROM month_days JOIN runs ON month_start = date_trunc('month', date_partition) AND day <= date_partition
    GROUP BY user_id, month_start, date_partition HAVING count(hits) > 0
"""


def monthly_site_hits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the hits for each of the month's first three days, from two stored hit array snapshots."""
    database = create_scratch_database(spark)
    hits = read_raw(spark, data_dir, "web_events")
    arrays_table = f"{database}.monthly_user_site_hits"
    totals_table = f"{database}.monthly_user_site_hits_agg"
    for day in REPORT_DATES:
        load_user_hit_arrays(hits, arrays_table, day, rebuild=True)
        total_first_days(spark, arrays_table, totals_table, day)
    totals = spark.table(totals_table)
    return totals.select(PARTITION_COLUMN, *totals.drop(PARTITION_COLUMN).columns)


MONTHLY_SITE_HITS_JOB_SQL = """
    WITH runs(date_partition) AS (VALUES (DATE '2023-01-01'), (DATE '2023-03-03'))
    SELECT date_partition, date_trunc('month', date_partition)::DATE AS month_start,
        count(*) FILTER (day(event_time) = 1) AS num_hits_first_day,
        count(*) FILTER (day(event_time) = 2) AS num_hits_second_day,
        count(*) FILTER (day(event_time) = 3) AS num_hits_third_day
    FROM runs JOIN web_events
        ON event_time::DATE BETWEEN date_trunc('month', date_partition) AND date_partition
    WHERE user_id IS NOT NULL GROUP BY date_partition
"""


def hit_array_position_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the users' month-end hit arrays element-wise; days with no hits remain null."""
    monthly_arrays = reduce_backfill(
        read_raw(spark, data_dir, "web_events"), USER_HITS, LAST_DAY
    )
    sums = sum_arrays_by_position(monthly_arrays, [MONTH_START_COL], "hit_array")
    return sums.withColumnsRenamed({"total": "num_hits", "num_entries": "num_users"})


HIT_ARRAY_POSITION_SUMS_SQL = f"""
    WITH {USER_MONTH_DAYS_CTE}
    SELECT month_start, day(day)::INT AS day_index, sum(hits)::BIGINT AS num_hits, count(hits) AS num_users
    FROM month_days WHERE day <= DATE '2023-03-31' GROUP BY 1, 2
"""


def array_metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-user monthly metric arrays after upserting the last day twice to check idempotency."""
    table = f"{create_scratch_database(spark)}.array_metrics"
    hits = read_raw(spark, data_dir, "web_events")
    load_user_metric(hits, table, LAST_DAY - ONE_DAY, rebuild=True)
    load_user_metric(hits, table, LAST_DAY)
    load_user_metric(hits, table, LAST_DAY)
    metric_csv_col = array_to_csv("metric_array").alias("metric_array")
    return spark.table(table).select(
        "user_id", MONTH_START_COL, "metric_name", metric_csv_col
    )


ARRAY_METRICS_UPSERT_SQL = f"""
    WITH {USER_MONTH_DAYS_CTE}
    SELECT user_id, month_start, 'site_hits' AS metric_name,
        string_agg(coalesce(hits, 0), ',' ORDER BY day) AS metric_array
    FROM month_days WHERE day <= DATE '2023-03-31' GROUP BY user_id, month_start
"""


def array_metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the per-user monthly arrays into site-wide daily hit totals."""
    monthly_arrays = reduce_backfill(
        read_raw(spark, data_dir, "web_events"), USER_METRICS["site_hits"], LAST_DAY
    )
    return compute_daily_totals(
        monthly_arrays.withColumn("metric_name", F.lit("site_hits")),
        ["metric_name"],
        "metric_array",
    )


ARRAY_METRICS_DAILY_SQL = f"""
    WITH {USER_MONTH_DAYS_CTE}
    SELECT 'site_hits' AS metric_name, month_start, day(day)::INT AS day_index, day AS adjusted_date,
        coalesce(sum(hits), 0)::BIGINT AS total
    FROM month_days WHERE day <= DATE '2023-03-31' GROUP BY month_start, day
"""


def host_activity_reduced_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the last day into each host's monthly arrays of hits and unique visitors."""
    table = f"{create_scratch_database(spark)}.host_activity_reduced"
    hits = read_raw(spark, data_dir, "web_events")
    load_host_activity(hits, table, LAST_DAY - ONE_DAY, rebuild=True)
    load_host_activity(hits, table, LAST_DAY)
    metric_csv_cols = [
        array_to_csv(name).alias(name) for name in HOST_ACTIVITY.measures
    ]
    return spark.table(table).select(MONTH_START_COL, "host", *metric_csv_cols)


HOST_ACTIVITY_REDUCED_STEP_SQL = """
    WITH daily AS (
        SELECT host, event_time::DATE AS day, count(*) AS hits, count(DISTINCT user_id) AS visitors
        FROM web_events WHERE host IS NOT NULL AND event_time::DATE <= DATE '2023-03-31' GROUP BY ALL),
    months AS (SELECT DISTINCT host, date_trunc('month', day)::DATE AS month_start FROM daily),
    spine AS (SELECT *, month_start + unnest(range(day(last_day(month_start))))::INT AS day FROM months)
    SELECT month_start, host, string_agg(coalesce(hits, 0), ',' ORDER BY day) AS hit_array,
        string_agg(coalesce(visitors, 0), ',' ORDER BY day) AS unique_visitors
    FROM spine LEFT JOIN daily USING (host, day) GROUP BY month_start, host
"""
