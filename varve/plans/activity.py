"""Activity date lists and bitmaps by user, browser and host."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.arrays import array_to_csv
from varve.functions.bitmaps import format_bitmap
from varve.functions.times import ONE_DAY
from varve.jobs.activity import (
    HOSTS,
    USER_BROWSERS,
    USERS,
    get_browser_activity_dates,
    catch_up_user_tables,
    load_browser_datelists,
    load_growth_states,
    load_host_datelists,
    load_user_bitmaps,
    load_user_datelists,
)
from varve.operators.datelists import (
    BITMAP_COL,
    ACTIVE_DATES_COL,
    SNAPSHOT_DATE_COL,
    DateListSpec,
    compute_activity_metrics,
    datelist_backfill,
    datelist_map_to_bits,
    datelist_to_bits,
    datelists_to_map,
)
from varve.scratch import create_scratch_database
from varve.session import run_concurrently
from varve.sources.raw import read_raw
from varve.sources.tables import SnapshotTable

# The last complete day of web events.
LAST_DAY = date(2023, 3, 31)

# SQL fragments shared by the DuckDB reference queries below.
VISITS_CTE = """
    visits AS (
        SELECT DISTINCT user_id, event_time::DATE AS day FROM web_events
        WHERE user_id IS NOT NULL AND event_time::DATE <= DATE '2023-03-31')
"""
BROWSER_VISITS_CTE = """
    visits AS (
        SELECT DISTINCT user_id, coalesce(browser_type, 'unknown') AS browser_type, event_time::DATE AS day
        FROM web_events JOIN devices USING (device_id)
        WHERE user_id IS NOT NULL AND event_time::DATE <= DATE '2023-03-31')
"""
# One row per user per day from their first visit onward, with the number of days since their previous visit.
USER_DAYS_CTE = f"""
    {VISITS_CTE},
    calendar AS (
        SELECT unnest(generate_series(min(day), DATE '2023-03-31', INTERVAL 1 DAY))::DATE AS snapshot_date
        FROM visits),
    user_days AS (
        SELECT user_id, snapshot_date, min(day) AS first_day, max(day) AS last_day, count(*) AS num_days,
            last_day = snapshot_date AS active, snapshot_date - max(day) FILTER (day < snapshot_date) AS gap,
            CASE WHEN gap IS NULL THEN 'New' WHEN active THEN if(gap = 1, 'Retained', 'Resurrected')
                 ELSE if(gap = 1, 'Churned', 'Stale') END AS daily,
            CASE WHEN gap IS NULL THEN 'New' WHEN gap <= 7 THEN 'Retained' WHEN active THEN 'Resurrected'
                 ELSE if(gap = 8, 'Churned', 'Stale') END AS weekly
        FROM visits JOIN calendar ON day <= snapshot_date GROUP BY user_id, snapshot_date)
"""
ACTIVITY_BITMAP_EXPR = """
    sum(if(DATE '2023-03-31' - day BETWEEN 1 AND 31, 2 ** (32 - (DATE '2023-03-31' - day)), 0))::BIGINT
"""


def _build_user_datelists(spark: SparkSession, data_dir: str) -> DataFrame:
    return datelist_backfill(read_raw(spark, data_dir, "web_events"), USERS, LAST_DAY)


def _flatten_datelists(snapshot: DataFrame, spec: DateListSpec) -> DataFrame:
    dates_csv = array_to_csv(spec.dates)
    num_days = F.size(spec.dates)
    return snapshot.select(
        *spec.keys,
        dates_csv.alias(spec.dates),
        num_days.alias("num_active_days"),
        SNAPSHOT_DATE_COL,
    )


def users_cumulated_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest snapshot of each user's active dates incrementally from the previous day's snapshot."""
    table = f"{create_scratch_database(spark)}.users_cumulated"
    events = read_raw(spark, data_dir, "web_events")
    load_user_datelists(events, table, LAST_DAY - ONE_DAY, rebuild=True)
    load_user_datelists(events, table, LAST_DAY)
    return _flatten_datelists(SnapshotTable(spark, table).read(LAST_DAY), USERS)


USERS_CUMULATED_STEP_SQL = f"""
    WITH {VISITS_CTE}
    SELECT user_id, string_agg(day, ',' ORDER BY day) AS dates_active, count(*)::INT AS num_active_days,
        DATE '2023-03-31' AS snapshot_date
    FROM visits GROUP BY user_id
"""


def hosts_cumulated_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest snapshot of each host's active dates incrementally from the previous day's snapshot."""
    table = f"{create_scratch_database(spark)}.hosts_cumulated"
    events = read_raw(spark, data_dir, "web_events")
    load_host_datelists(events, table, LAST_DAY - ONE_DAY, rebuild=True)
    load_host_datelists(events, table, LAST_DAY)
    return _flatten_datelists(SnapshotTable(spark, table).read(LAST_DAY), HOSTS)


HOSTS_CUMULATED_STEP_SQL = """
    WITH days AS (SELECT DISTINCT host, event_time::DATE AS day FROM web_events WHERE host IS NOT NULL)
    SELECT host, string_agg(day, ',' ORDER BY day) AS host_activity_datelist,
        count(*)::INT AS num_active_days, DATE '2023-03-31' AS snapshot_date
    FROM days WHERE day <= DATE '2023-03-31' GROUP BY host
"""


def user_devices_cumulated_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest snapshot of active dates per user and browser incrementally from the previous day's."""
    table = f"{create_scratch_database(spark)}.user_devices_cumulated"
    events = read_raw(spark, data_dir, "web_events")
    devices = read_raw(spark, data_dir, "devices")
    load_browser_datelists(events, devices, table, LAST_DAY - ONE_DAY, rebuild=True)
    load_browser_datelists(events, devices, table, LAST_DAY)
    return _flatten_datelists(
        SnapshotTable(spark, table).read(LAST_DAY), USER_BROWSERS
    ).drop("num_active_days")


USER_DEVICES_CUMULATED_STEP_SQL = f"""
    WITH {BROWSER_VISITS_CTE}
    SELECT user_id, browser_type, string_agg(day, ',' ORDER BY day) AS device_activity_datelist,
        DATE '2023-03-31' AS snapshot_date
    FROM visits GROUP BY user_id, browser_type
"""


def user_datelist_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and store each user's activity in the month before ``LAST_DAY`` as a 32-bit bitmap."""
    table = f"{create_scratch_database(spark)}.user_datelist_int"
    load_user_bitmaps(_build_user_datelists(spark, data_dir), table, LAST_DAY)
    return spark.table(table).select(
        "user_id",
        BITMAP_COL,
        format_bitmap(BITMAP_COL).alias("datelist_bits"),
        SNAPSHOT_DATE_COL,
    )


USER_DATELIST_INT_SQL = f"""
    WITH {VISITS_CTE}
    SELECT user_id, {ACTIVITY_BITMAP_EXPR} AS datelist_int, lpad(bin(datelist_int), 32, '0') AS datelist_bits,
        DATE '2023-03-31' AS snapshot_date
    FROM visits GROUP BY user_id
"""


def user_devices_datelist_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode activity per user and browser in the month before ``LAST_DAY`` as a 32-bit bitmap."""
    activity = get_browser_activity_dates(
        read_raw(spark, data_dir, "web_events"), read_raw(spark, data_dir, "devices")
    )
    return datelist_to_bits(
        datelist_backfill(activity, USER_BROWSERS, LAST_DAY), USER_BROWSERS
    )


USER_DEVICES_DATELIST_INT_SQL = f"""
    WITH {BROWSER_VISITS_CTE}
    SELECT user_id, browser_type, {ACTIVITY_BITMAP_EXPR} AS datelist_int, DATE '2023-03-31' AS snapshot_date
    FROM visits GROUP BY user_id, browser_type
"""


def user_browser_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's browser-to-bitmap map as JSON, with the number of browsers used in the past month."""
    activity = get_browser_activity_dates(
        read_raw(spark, data_dir, "web_events"), read_raw(spark, data_dir, "devices")
    )
    datelist_maps = datelists_to_map(
        datelist_backfill(activity, USER_BROWSERS, LAST_DAY), USER_BROWSERS
    )
    num_recent_browsers = F.size(
        F.map_filter(BITMAP_COL, lambda _, bitmap: bitmap != 0)
    )
    return datelist_map_to_bits(datelist_maps, USER_BROWSERS).select(
        "user_id",
        F.to_json(BITMAP_COL).alias("bitmaps"),
        num_recent_browsers.alias("recent_browsers"),
        SNAPSHOT_DATE_COL,
    )


USER_BROWSER_PROFILE_SQL = f"""
    SELECT user_id,
        to_json(map_from_entries(list((browser_type, datelist_int) ORDER BY browser_type)))::VARCHAR
            AS bitmaps,
        count(*) FILTER (datelist_int > 0)::INT AS recent_browsers, snapshot_date
    FROM ({USER_DEVICES_DATELIST_INT_SQL}) GROUP BY user_id, snapshot_date
"""


def user_activity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's active-day counts and activity flags for the past month, past week and prior week."""
    return compute_activity_metrics(
        datelist_to_bits(_build_user_datelists(spark, data_dir), USERS), USERS.keys
    )


USER_ACTIVITY_METRICS_SQL = f"""
    WITH {VISITS_CTE}, aged AS (SELECT user_id, DATE '2023-03-31' - day AS age FROM visits)
    SELECT user_id, count(*) FILTER (age BETWEEN 1 AND 31)::INT AS l32, l32 > 0 AS monthly_active,
        count(*) FILTER (age BETWEEN 1 AND 7)::INT AS l7, l7 > 0 AS weekly_active,
        bool_or(age BETWEEN 8 AND 14) AS weekly_active_previous_week
    FROM aged GROUP BY user_id
"""


def daily_models_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a missed week of the user tables, simulating a restart midway, and return daily totals."""
    database = create_scratch_database(spark)
    events = read_raw(spark, data_dir, "web_events")
    datelists_table = f"{database}.users_cumulated"
    states_table = f"{database}.users_growth_accounting"
    first_day = LAST_DAY - timedelta(days=6)
    restart_day = LAST_DAY - timedelta(days=3)
    run_concurrently(
        spark,
        partial(
            load_user_datelists,
            events,
            datelists_table,
            first_day - ONE_DAY,
            rebuild=True,
        ),
        partial(
            load_growth_states, events, states_table, first_day - ONE_DAY, rebuild=True
        ),
    )
    catch_up_user_tables(events, datelists_table, states_table, first_day, restart_day)
    catch_up_user_tables(events, datelists_table, states_table, first_day, LAST_DAY)

    state = F.col("daily_active_state")
    activity_totals = (
        spark.table(datelists_table)
        .groupBy(SNAPSHOT_DATE_COL)
        .agg(
            F.count("*").alias("num_users"),
            F.sum(F.size(ACTIVE_DATES_COL)).alias("total_active_days"),
        )
    )
    growth_counts = (
        spark.table(states_table)
        .groupBy(SNAPSHOT_DATE_COL)
        .agg(
            F.count_if(state == "New").alias("new_users"),
            F.count_if(F.col("last_active_date") == F.col(SNAPSHOT_DATE_COL)).alias(
                "active_users"
            ),
            F.count_if(state == "Churned").alias("churned_users"),
        )
    )
    return activity_totals.join(growth_counts, SNAPSHOT_DATE_COL).filter(
        F.col(SNAPSHOT_DATE_COL) >= first_day
    )


DAILY_MODELS_CATCH_UP_SQL = f"""
    WITH {USER_DAYS_CTE}
    SELECT snapshot_date, count(*) AS num_users, sum(num_days)::BIGINT AS total_active_days,
        count(*) FILTER (daily = 'New') AS new_users, count(*) FILTER (active) AS active_users,
        count(*) FILTER (daily = 'Churned') AS churned_users
    FROM user_days WHERE snapshot_date >= DATE '2023-03-25' GROUP BY snapshot_date
"""
