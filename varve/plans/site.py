"""Reports on the site's page hits: funnels, trends, top pages, devices and visitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.arrays import array_to_csv
from varve.functions.classify import classify_patterns
from varve.functions.nulls import all_not_null
from varve.jobs.hits import (
    count_hits_per_user_and_device,
    rebuild_device_dashboard,
    stage_user_devices,
    store_visitor_sketches,
    with_event_date,
)
from varve.operators.funnels import count_ordered_page_pairs, compute_page_conversion
from varve.operators.joins import join_dimension
from varve.operators.ranking import top_k
from varve.operators.rollups import aggregate_member_lists
from varve.operators.sketches import estimate_distinct_by_period
from varve.operators.trends import (
    fill_missing_dates,
    with_period_shares,
    with_rolling_sums,
)
from varve.plans.activity import LAST_DAY
from varve.scratch import materialize, create_scratch_database
from varve.sources.raw import read_raw
from varve.sources.sql import run_table_sql

SIGN_UP_PAGE = "/signup"
SIGN_UP_CALL = "/api/v1/user"

# Maps referrer patterns to traffic sources. The first match wins.
TRAFFIC_SOURCES = (
    ("%linkedin%", "Linkedin"),
    ("%t.co%", "Twitter"),
    ("%google%", "Google"),
    ("%lnkd%", "Linkedin"),
    ("%quillfen%", "On Site"),
    ("%tavrino%", "On Site"),
)
SERIES_KEYS = ("referrer", "url")
MIN_SERIES_HITS = 500

# Shared by the DuckDB statements below.
HITS_WITH_SOURCE_CTE = """
    sourced AS (
        SELECT url, device_id, event_time::DATE AS event_date,
            CASE WHEN contains(referrer, 'linkedin') THEN 'Linkedin'
                 WHEN contains(referrer, 't.co') THEN 'Twitter'
                 WHEN contains(referrer, 'google') THEN 'Google'
                 WHEN contains(referrer, 'lnkd') THEN 'Linkedin'
                 WHEN regexp_matches(referrer, 'quillfen|tavrino') THEN 'On Site'
                 ELSE referrer END AS referrer
        FROM web_events WHERE referrer IS NOT NULL AND event_time IS NOT NULL)
"""


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each high-traffic page's hits followed by the user's sign-up call on the same day."""
    return compute_page_conversion(
        read_raw(spark, data_dir, "web_events"), SIGN_UP_CALL
    )


FUNNEL_CONVERSION_SQL = """
    WITH hits AS (SELECT DISTINCT user_id, event_time::DATE AS day, event_time, url FROM web_events),
    followed AS (
        SELECT a.url, bool_or(b.url = '/api/v1/user') AS converted
        FROM hits a JOIN hits b USING (user_id, day) WHERE b.event_time > a.event_time
        GROUP BY user_id, a.event_time, a.url)
    SELECT url, count(*) AS num_hits, count(*) FILTER (converted) AS num_converted,
        num_converted / num_hits AS conversion_rate
    FROM followed GROUP BY url HAVING num_hits > 100 AND num_converted > 0
"""


def funnel_with_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sign-up funnel including exit hits, so that exit pages' conversion rates are not inflated."""
    return compute_page_conversion(
        read_raw(spark, data_dir, "web_events"), SIGN_UP_CALL, count_exits=True
    )


FUNNEL_WITH_EXITS_SQL = """
    WITH hits AS (
        SELECT DISTINCT user_id, event_time::DATE AS day, event_time, url FROM web_events
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
    outcomes AS (
        SELECT url, EXISTS (
            FROM hits b WHERE b.user_id = a.user_id AND b.day = a.day
                AND b.event_time > a.event_time AND b.url = '/api/v1/user') AS converted
        FROM hits a)
    SELECT url, count(*) AS num_hits, count(*) FILTER (converted) AS num_converted,
        num_converted / num_hits AS conversion_rate
    FROM outcomes GROUP BY url HAVING num_hits > 100 AND num_converted > 0
"""


def later_page_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and distinct users for each ordered pair of pages a user visits on the same day."""
    return count_ordered_page_pairs(read_raw(spark, data_dir, "web_events"))


LATER_PAGE_PAIRS_SQL = """
    WITH hits AS (
        SELECT DISTINCT user_id, event_time::DATE AS day, event_time, url
        FROM web_events WHERE url IS NOT NULL)
    SELECT a.url, b.url AS later_url, count(*) AS num_pairs, count(DISTINCT user_id) AS num_users
    FROM hits a JOIN hits b USING (user_id, day) WHERE b.event_time > a.event_time GROUP BY ALL
"""


def _aggregate_daily_traffic(weighted_hits: DataFrame) -> DataFrame:
    hits = with_event_date(weighted_hits.filter(all_not_null("referrer", "event_time")))
    classified_hits = hits.withColumn(
        "referrer", classify_patterns(F.col("referrer"), TRAFFIC_SOURCES)
    )
    return classified_hits.groupBy(*SERIES_KEYS, "event_date").agg(
        F.sum("weight").alias("num_hits")
    )


def traffic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily hits from known devices per high-traffic page and source, with rolling sums and period shares.

    The weekly window frames are row-based, and the previous week's frame spans eight rows and overlaps the
    current one by a row. See ``traffic_week_over_week`` for the calendar-based version.
    """
    device_weights = (
        read_raw(spark, data_dir, "devices")
        .groupBy("device_id")
        .agg(F.count("*").alias("weight"))
    )
    hits = read_raw(spark, data_dir, "web_events").select(
        *SERIES_KEYS, "device_id", "event_time"
    )
    daily = _aggregate_daily_traffic(
        join_dimension(
            hits.filter(all_not_null("referrer")),
            materialize(device_weights),
            ["device_id"],
        )
    )
    shares = with_period_shares(daily, SERIES_KEYS, "event_date", "num_hits")
    high_traffic = shares.filter(F.col("series_total") > MIN_SERIES_HITS)
    frames = {
        "weekly_rolling_count": (-6, 0),
        "previous_weekly_rolling_count": (-13, -6),
    }
    rolling_sums = with_rolling_sums(
        high_traffic, SERIES_KEYS, "event_date", "num_hits", frames
    )
    return rolling_sums.select(*daily.columns, *frames, "pct_of_month", "pct_of_total")


TRAFFIC_TRENDS_SQL = f"""
    WITH {HITS_WITH_SOURCE_CTE},
    daily AS (
        SELECT referrer, url, event_date, count(*) AS num_hits
        FROM sourced JOIN devices USING (device_id) GROUP BY ALL)
    SELECT *, sum(num_hits) OVER (by_date ROWS 6 PRECEDING)::BIGINT AS weekly_rolling_count,
        sum(num_hits) OVER (by_date ROWS BETWEEN 13 PRECEDING AND 6 PRECEDING)::BIGINT
            AS previous_weekly_rolling_count,
        num_hits / sum(num_hits) OVER (PARTITION BY referrer, url, last_day(event_date)) AS pct_of_month,
        num_hits / sum(num_hits) OVER series AS pct_of_total
    FROM daily
    WINDOW series AS (PARTITION BY referrer, url), by_date AS (PARTITION BY referrer, url ORDER BY event_date)
    QUALIFY sum(num_hits) OVER series > 500
"""


def traffic_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hits per page and source in the trailing seven calendar days with the previous seven."""
    daily = _aggregate_daily_traffic(
        read_raw(spark, data_dir, "web_events").withColumn("weight", F.lit(1))
    )
    frames = {"week_hits": (-6, 0), "previous_week_hits": (-13, -7)}
    weekly_sums = with_rolling_sums(
        daily, SERIES_KEYS, "event_date", "num_hits", frames, calendar=True
    )
    week_change = F.try_divide("week_hits", "previous_week_hits") - 1
    return weekly_sums.fillna({"previous_week_hits": 0}).withColumn(
        "week_change", week_change
    )


TRAFFIC_WEEK_OVER_WEEK_SQL = f"""
    WITH {HITS_WITH_SOURCE_CTE},
    daily AS (SELECT referrer, url, event_date, count(*) AS num_hits FROM sourced GROUP BY ALL)
    SELECT a.*, sum(if(a.event_date - b.event_date < 7, b.num_hits, 0))::BIGINT AS week_hits,
        sum(b.num_hits)::BIGINT - week_hits AS previous_week_hits,
        week_hits / nullif(previous_week_hits, 0) - 1 AS week_change
    FROM daily a JOIN daily b ON a.referrer = b.referrer AND a.url IS NOT DISTINCT FROM b.url
    WHERE a.event_date - b.event_date BETWEEN 0 AND 13 GROUP BY 1, 2, 3, 4
"""


def host_daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row for every host and calendar day, so that outages and days without hits show as zeros."""
    hits = with_event_date(
        read_raw(spark, data_dir, "web_events").filter(
            all_not_null("host", "event_time")
        )
    )
    daily = hits.groupBy("host", "event_date").agg(F.count("*").alias("num_hits"))
    gap_filled = fill_missing_dates(daily, ["host"], "event_date", "num_hits")
    return gap_filled.withColumnRenamed("days_idle", "days_since_last_hit")


HOST_DAILY_CALENDAR_SQL = """
    WITH daily AS (
        SELECT host, event_time::DATE AS day, count(*) AS hits FROM web_events
        WHERE host IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL),
    calendar AS (
        SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS event_date FROM daily)
    SELECT host, event_date, sum(if(day = event_date, hits, 0))::BIGINT AS num_hits,
        (event_date - max(day) FILTER (day <= event_date))::INT AS days_since_last_hit
    FROM daily, calendar GROUP BY host, event_date
"""


def top_pages_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pages by unique visitors for each host and month."""
    hits = read_raw(spark, data_dir, "web_events").filter(
        all_not_null("host", "url", "event_time")
    )
    page_counts = hits.groupBy(
        "host", F.trunc("event_time", "month").alias("month_start"), "url"
    ).agg(
        F.count_distinct("user_id").alias("num_users"), F.count("*").alias("num_hits")
    )
    return top_k(
        page_counts,
        [F.desc("num_users"), F.desc("num_hits"), "url"],
        10,
        per=["host", "month_start"],
    )


TOP_PAGES_PER_HOST_SQL = """
    WITH pages AS (
        SELECT host, date_trunc('month', event_time)::DATE AS month_start, url,
            count(DISTINCT user_id) AS num_users, count(*) AS num_hits
        FROM web_events WHERE host IS NOT NULL AND url IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL)
    SELECT host, month_start, row_number() OVER ranking::INT AS place, url, num_users, num_hits
    FROM pages WINDOW ranking AS (PARTITION BY host, month_start ORDER BY num_users DESC, num_hits DESC, url)
    QUALIFY place <= 10
"""


def latest_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent hits as a data freshness check."""
    tiebreakers = [
        F.asc_nulls_last(name)
        for name in ("user_id", "device_id", "host", "url", "referrer")
    ]
    return top_k(
        read_raw(spark, data_dir, "web_events"),
        [F.desc_nulls_last("event_time"), *tiebreakers],
        5,
    )


LATEST_HITS_SQL = """
    SELECT row_number() OVER (ORDER BY event_time DESC, user_id, device_id, host, url, referrer)::INT
        AS place, *
    FROM web_events QUALIFY place <= 5
"""

MONTHLY_HOST_REPORT_QUERY = """
    WITH visitors AS (
        SELECT host, trunc(event_time, 'month') AS month_start, user_id, count(*) AS hits,
            bool_or(array_contains(:goal_urls, url)) AS reached_goal,
            min(event_time) AS first_hit, max(event_time) AS last_hit
        FROM {hits}
        WHERE host IS NOT NULL AND event_time IS NOT NULL
        GROUP BY ALL)
    SELECT host, month_start, sum(hits) AS num_hits, sum(if(user_id IS NULL, hits, 0)) AS anonymous_hits,
        count(user_id) AS num_users, count(user_id) FILTER (WHERE reached_goal) AS goal_users,
        min(first_hit) AS first_hit, max(last_hit) AS last_hit
    FROM visitors
    GROUP BY ALL
    HAVING num_hits > :min_hits
"""


def table_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly traffic and sign-up visitors per high-traffic host using a parameterised Spark SQL query."""
    return run_table_sql(
        spark,
        MONTHLY_HOST_REPORT_QUERY,
        tables={"hits": read_raw(spark, data_dir, "web_events")},
        parameters={"goal_urls": [SIGN_UP_PAGE, SIGN_UP_CALL], "min_hits": 100},
    )


TABLE_SQL_REPORT_SQL = """
    SELECT host, date_trunc('month', event_time)::DATE AS month_start, count(*) AS num_hits,
        count(*) - count(user_id) AS anonymous_hits, count(DISTINCT user_id) AS num_users,
        count(DISTINCT user_id) FILTER (url IN ('/signup', '/api/v1/user')) AS goal_users,
        min(event_time) AS first_hit, max(event_time) AS last_hit
    FROM web_events WHERE host IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2 HAVING num_hits > 100
"""


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each host's daily, monthly and overall unique visitors from stored daily sketches."""
    table = f"{create_scratch_database(spark)}.host_visitor_sketches"
    store_visitor_sketches(read_raw(spark, data_dir, "web_events"), table)
    estimates = estimate_distinct_by_period(spark.table(table), ["host"], "event_date")
    return estimates.withColumnRenamed("estimate", "approx_visitors")


def device_hits_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard table of hits grouped by OS, device and browser, both combined and individually."""
    table = f"{create_scratch_database(spark)}.device_hits_dashboard"
    hits = read_raw(spark, data_dir, "web_events")
    devices = read_raw(spark, data_dir, "devices")
    rebuild_device_dashboard(hits, devices, table)
    return spark.table(table)


DEVICE_HITS_DASHBOARD_SQL = """
    WITH pairs AS (
        SELECT coalesce(COLUMNS('_type$'), 'unknown') FROM web_events JOIN devices USING (device_id))
    SELECT 'os_type__device_type__browser' AS aggregation_level, os_type, device_type, browser_type,
        count(*) AS number_of_hits FROM pairs GROUP BY ALL
    UNION ALL SELECT 'os_type', os_type, '(overall)', '(overall)', count(*) FROM pairs GROUP BY 2
    UNION ALL SELECT 'device_type', '(overall)', device_type, '(overall)', count(*) FROM pairs GROUP BY 3
    UNION ALL SELECT 'browser_type', '(overall)', '(overall)', browser_type, count(*) FROM pairs GROUP BY 4
"""


def user_device_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table of hits and hosts per user and device, which feeds the user and device tables."""
    database = create_scratch_database(spark)
    staging_table = f"{database}.events_aggregated_staging"
    hits = read_raw(spark, data_dir, "web_events")
    devices = read_raw(spark, data_dir, "devices")
    user_table = f"{database}.user_devices"
    device_table = f"{database}.device_users"
    stage_user_devices(hits, devices, staging_table, user_table, device_table, LAST_DAY)
    host_columns = {"hosts": array_to_csv("hosts"), "num_hosts": F.size("hosts")}
    return spark.table(staging_table).drop("ds").withColumns(host_columns)


USER_DEVICE_STAGING_JOB_SQL = """
    SELECT user_id, device_id, count(*) AS event_counts,
        coalesce(string_agg(DISTINCT host, ',' ORDER BY host), '') AS hosts,
        count(DISTINCT host)::INT AS num_hosts
    FROM web_events WHERE user_id IS NOT NULL GROUP BY ALL
"""


def user_device_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's device list, total hits and maximum hits on a single device."""
    hit_counts = count_hits_per_user_and_device(read_raw(spark, data_dir, "web_events"))
    hits = hit_counts.withColumns(
        {"max_device_hits": F.col("event_counts"), "total_hits": F.col("event_counts")}
    )
    return aggregate_member_lists(
        hits,
        ["user_id"],
        "device_id",
        "devices",
        ["total_hits"],
        maxima=["max_device_hits"],
    )


USER_DEVICE_ROLLUP_SQL = """
    WITH pairs AS (
        SELECT user_id, device_id, count(*) AS hits FROM web_events WHERE user_id IS NOT NULL GROUP BY ALL)
    SELECT user_id, max(hits) AS max_device_hits, sum(hits)::BIGINT AS total_hits,
        coalesce(string_agg(device_id, ',' ORDER BY device_id), '') AS devices,
        count(device_id) AS num_devices
    FROM pairs GROUP BY user_id
"""


def device_user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each known device's users into a single row. ``stage_user_devices`` stores them paginated."""
    hits = read_raw(spark, data_dir, "web_events").filter(
        all_not_null("device_id", "user_id")
    )
    device_user_pairs = hits.select("device_id", "user_id").distinct()
    user_lists = aggregate_member_lists(
        device_user_pairs, ["device_id"], "user_id", "users"
    )
    device_types = (
        read_raw(spark, data_dir, "devices")
        .select("device_id", "device_type")
        .distinct()
    )
    return device_types.join(user_lists, "device_id")


DEVICE_USER_ROLLUP_SQL = """
    WITH seen AS (
        SELECT DISTINCT device_id, device_type, user_id
        FROM web_events JOIN devices USING (device_id) WHERE user_id IS NOT NULL)
    SELECT device_id, device_type, string_agg(user_id, ',' ORDER BY user_id) AS users, count(*) AS num_users
    FROM seen GROUP BY ALL
"""
