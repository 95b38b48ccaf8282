"""Plans for growth accounting, retention, engagement and user return prediction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.arrays import array_to_csv
from varve.functions.times import ONE_DAY, in_date_range
from varve.jobs.activity import (
    USERS,
    backfill_growth_states,
    load_growth_states,
    rebuild_growth_report,
    repair_growth_states,
)
from varve.jobs.returns import train_return_model
from varve.operators.datelists import (
    ACTIVE_DATES_COL,
    SNAPSHOT_DATE_COL,
    datelist_backfill,
)
from varve.operators.growth import (
    active_users,
    compute_cohort_activity,
    compute_retention_by_age,
)
from varve.operators.return_model import HORIZON_DAYS
from varve.plans.activity import LAST_DAY, USER_DAYS_CTE, VISITS_CTE
from varve.scratch import create_scratch_database, new_scratch_path
from varve.sources.raw import read_raw
from varve.sources.tables import SnapshotTable

# The host whose hits arrived late, and the inclusive date range of the outage.
LATE_HOST = "www.quillfen.example"
OUTAGE_DATE_RANGE = date(2023, 3, 25), date(2023, 3, 27)


def _build_user_datelists(spark: SparkSession, data_dir: str) -> DataFrame:
    return datelist_backfill(read_raw(spark, data_dir, "web_events"), USERS, LAST_DAY)


def growth_accounting_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's daily and weekly growth state for the last day from the previous day's snapshot."""
    table = f"{create_scratch_database(spark)}.users_growth_accounting"
    hits = read_raw(spark, data_dir, "web_events")
    load_growth_states(hits, table, LAST_DAY - ONE_DAY, rebuild=True)
    load_growth_states(hits, table, LAST_DAY)
    return (
        SnapshotTable(spark, table)
        .read(LAST_DAY)
        .withColumn(ACTIVE_DATES_COL, array_to_csv(ACTIVE_DATES_COL))
    )


GROWTH_ACCOUNTING_STEP_SQL = f"""
    WITH {USER_DAYS_CTE},
    lists AS (SELECT user_id, string_agg(day, ',' ORDER BY day) AS dates_active FROM visits GROUP BY user_id)
    SELECT user_id::VARCHAR AS user_id, first_day AS first_active_date, last_day AS last_active_date,
        daily AS daily_active_state, weekly AS weekly_active_state, dates_active, snapshot_date
    FROM user_days JOIN lists USING (user_id) WHERE snapshot_date = DATE '2023-03-31'
"""


def growth_states_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the last week of user growth states in one run instead of seven incremental loads."""
    table = f"{create_scratch_database(spark)}.users_growth_accounting"
    hits = read_raw(spark, data_dir, "web_events")
    backfill_growth_states(hits, table, LAST_DAY - timedelta(days=6), LAST_DAY)
    return spark.table(table).drop(ACTIVE_DATES_COL)


GROWTH_STATES_BACKFILL_SQL = f"""
    WITH {USER_DAYS_CTE}
    SELECT user_id::VARCHAR AS user_id, first_day AS first_active_date, last_day AS last_active_date,
        daily AS daily_active_state, weekly AS weekly_active_state, snapshot_date
    FROM user_days WHERE snapshot_date >= DATE '2023-03-25'
"""


def late_hits_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three days of late-arriving hits from one host and return the restated growth states."""
    table = f"{create_scratch_database(spark)}.users_growth_accounting"
    hits = read_raw(spark, data_dir, "web_events")
    is_late = (
        (F.col("host") == LATE_HOST) & in_date_range("event_time", *OUTAGE_DATE_RANGE)
    ).eqNullSafe(True)
    backfill_growth_states(
        hits.filter(~is_late), table, OUTAGE_DATE_RANGE[0] - ONE_DAY, LAST_DAY
    )
    return repair_growth_states(hits.filter(is_late), table).withColumn(
        "user_id", F.col("user_id").cast("bigint")
    )


LATE_HITS_REPAIR_SQL = f"""
    WITH complete AS (WITH {USER_DAYS_CTE} FROM user_days),
    on_time AS (
        WITH web_events AS (
            FROM main.web_events
            WHERE (host = '{LATE_HOST}' AND event_time::DATE BETWEEN '2023-03-25' AND '2023-03-27') IS NOT TRUE),
        {USER_DAYS_CTE} FROM user_days)
    SELECT user_id, snapshot_date, coalesce(o.num_days, 0)::INT AS old_active_days,
        c.num_days::INT AS new_active_days, o.daily AS old_state, c.daily AS new_state
    FROM complete c LEFT JOIN on_time o USING (user_id, snapshot_date) WHERE old_active_days != new_active_days
"""


def growth_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users in each daily and weekly growth state for every day of the full history."""
    table = f"{create_scratch_database(spark)}.growth_state_report"
    rebuild_growth_report(_build_user_datelists(spark, data_dir), table, LAST_DAY)
    return spark.table(table)


GROWTH_STATE_REPORT_SQL = f"""
    WITH {USER_DAYS_CTE}
    SELECT snapshot_date, cadence, state, count(*) AS num_users
    FROM user_days UNPIVOT (state FOR cadence IN (daily, weekly)) GROUP BY ALL
"""


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user retention rate by number of days since first activity."""
    return compute_retention_by_age(_build_user_datelists(spark, data_dir))


RETENTION_CURVE_SQL = f"""
    WITH {USER_DAYS_CTE}
    SELECT (snapshot_date - first_day)::INT AS days_since_first_active, count(*) AS num_users,
        count(*) FILTER (active) AS num_active, num_active / num_users AS pct_active
    FROM user_days GROUP BY 1
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for user cohorts grouped by week of first activity."""
    cohorts = compute_cohort_activity(
        _build_user_datelists(spark, data_dir), weekly=True
    )
    return cohorts.withColumnsRenamed({"cohort": "cohort_week", "age": "weeks_since"})


COHORT_RETENTION_SQL = f"""
    WITH {USER_DAYS_CTE}
    SELECT date_trunc('week', first_day)::DATE AS cohort_week,
        ((snapshot_date - date_trunc('week', first_day)::DATE) // 7)::INT AS weeks_since,
        count(DISTINCT user_id) AS cohort_size, count(DISTINCT user_id) FILTER (active) AS num_active,
        num_active / cohort_size AS pct_active
    FROM user_days GROUP BY 1, 2
"""


def engagement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active users and stickiness (DAU/MAU) for each day."""
    report = active_users(_build_user_datelists(spark, data_dir)).withColumnRenamed(
        SNAPSHOT_DATE_COL, "report_date"
    )
    return report.withColumn("stickiness", F.try_divide("daily_users", "monthly_users"))


ENGAGEMENT_REPORT_SQL = f"""
    WITH {VISITS_CTE},
    calendar AS (
        SELECT unnest(generate_series(min(day), DATE '2023-03-31', INTERVAL 1 DAY))::DATE AS report_date
        FROM visits)
    SELECT report_date, count(DISTINCT user_id) FILTER (day = report_date) AS daily_users,
        count(DISTINCT user_id) FILTER (day > report_date - 7) AS weekly_users,
        count(DISTINCT user_id) AS monthly_users, daily_users / nullif(monthly_users, 0) AS stickiness
    FROM calendar LEFT JOIN visits ON day BETWEEN report_date - 30 AND report_date GROUP BY report_date
"""


def user_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's probability of being active in the last week, training only on earlier hits."""
    predictions = train_return_model(
        read_raw(spark, data_dir, "web_events"),
        model_path=new_scratch_path(spark, "return-model"),
        quality_table=f"{create_scratch_database(spark)}.return_model_quality",
        day=LAST_DAY - timedelta(days=HORIZON_DAYS),
    )
    return predictions.drop(SNAPSHOT_DATE_COL)
