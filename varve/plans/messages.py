"""Batch reports on the site's archived event topic: sessions, late arrivals, geolocation and headers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.nulls import all_not_null
from varve.functions.text import is_in_domain
from varve.operators.enrich import (
    enrich_with_udf,
    extract_json_fields,
    register_scalar_udf,
)
from varve.operators.event_time import (
    SESSION_GAP,
    count_late_arrivals,
    compute_session_stats,
    sessionize,
    count_by_window,
)
from varve.operators.geo import LOCATION_COLS, geolocate
from varve.operators.sketches import estimate_percentiles
from varve.sources.raw import read_raw
from varve.streaming.messages import decode_valid_hits

HOST_DOMAIN = "tavrino.example"
HEADER_COLUMNS = {
    "accept": "accept",
    "accept-language": "accept_language",
    "connection": "connection",
}

# Shared by the DuckDB statements below.
HITS_CTE = r"""
    bodies AS (
        SELECT *,
            CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS body
        FROM web_traffic),
    decoded AS (
        SELECT message_id, received_at, body, body ->> 'url' AS url, body ->> 'referrer' AS referrer,
            body ->> 'user_agent' AS user_agent, body ->> 'host' AS host, body ->> 'ip' AS ip,
            body ->> 'headers' AS headers, body ->> 'event_time' AS event_time,
            if(regexp_full_match(event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}Z'),
               try_strptime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ'), NULL) AS event_timestamp
        FROM bodies),
    hits AS (
        SELECT *, time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start
        FROM decoded WHERE event_timestamp IS NOT NULL)
"""
SESSIONS_CTE = f"""
    {HITS_CTE},
    spaced AS (
        SELECT *, event_timestamp - lag(event_timestamp) OVER (
            PARTITION BY ip, host ORDER BY event_timestamp) > INTERVAL 5 MINUTE AS after_pause
        FROM hits),
    numbered AS (
        SELECT *,
            count(*) FILTER (after_pause) OVER (PARTITION BY ip, host ORDER BY event_timestamp) AS pauses
        FROM spaced),
    sessions AS (
        SELECT ip, host, min(event_timestamp) AS session_start,
            max(event_timestamp) + INTERVAL 5 MINUTE AS session_end, count(*) AS num_events
        FROM numbered GROUP BY ip, host, pauses)
"""
GEOLOCATED_HITS_CTE = rf"""
    {HITS_CTE},
    dotted AS (
        SELECT *, if(regexp_full_match(ip, '((0|[1-9]\d?\d?)\.){{3}}(0|[1-9]\d?\d?)'),
            try_cast(split(ip, '.') AS BIGINT[]), NULL) AS part,
            if(list_max(part) < 256, ((part[1] * 256 + part[2]) * 256 + part[3]) * 256 + part[4], NULL) AS n
        FROM hits),
    matched AS (
        SELECT *, if(ip_from IS NULL, NULL, struct_pack(country := coalesce(country_code, ''),
            state := coalesce(region_name, ''), city := coalesce(city_name, ''))) AS place
        FROM dotted LEFT JOIN ip_ranges ON n BETWEEN ip_from AND ip_to
        QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY ip_from DESC) = 1),
    located AS (SELECT *, coalesce(to_json(place)::VARCHAR, '{{}}') AS geodata, place.* FROM matched)
"""


def _hits(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return decode_valid_hits(read_raw(spark, data_dir, "web_traffic"), fields)


def _build_host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessionize(
        _hits(spark, data_dir, "ip", "host").filter(all_not_null("host")),
        ["ip", "host"],
    )


def archived_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize hits by IP address and host, including late arrivals, to reconcile the streaming table."""
    return sessionize(_hits(spark, data_dir, "ip", "host"), ["ip", "host"])


ARCHIVED_SESSIONS_SQL = f"WITH {SESSIONS_CTE} SELECT * FROM sessions"


def archived_window_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per five-minute window, host and referrer, including late arrivals, to reconcile the streaming table."""
    return count_by_window(
        _hits(spark, data_dir, "host", "referrer"), ["host", "referrer"]
    )


ARCHIVED_WINDOW_HITS_SQL = f"""
    WITH {HITS_CTE} SELECT window_start, host, referrer, count(host) AS num_hits FROM hits GROUP BY ALL
"""


def session_stats_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average events per session for each host, plus a rollup of all hosts in ``HOST_DOMAIN``."""
    parent_domain = F.when(is_in_domain(F.col("host"), HOST_DOMAIN), HOST_DOMAIN)
    sessions = _build_host_sessions(spark, data_dir).withColumn("family", parent_domain)
    unpivoted = sessions.unpivot(
        "num_events", ["host", "family"], "scope", "host"
    ).filter(all_not_null("host"))
    return compute_session_stats(unpivoted, ["scope", "host"])


SESSION_STATS_BY_HOST_SQL = f"""
    WITH {SESSIONS_CTE},
    scoped AS (
        SELECT 'host' AS scope, host, num_events AS size FROM sessions WHERE host IS NOT NULL
        UNION ALL SELECT 'family', 'tavrino.example', num_events FROM sessions
        WHERE '.' || host LIKE '%.tavrino.example')
    SELECT scope, host, count(*) AS num_sessions, sum(size)::BIGINT AS num_events,
        avg(size) AS avg_events_per_session
    FROM scoped GROUP BY ALL
"""


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of session size and duration per host, which are robust to outliers."""
    duration_ms = F.unix_millis(F.col("session_end") - SESSION_GAP) - F.unix_millis(
        "session_start"
    )
    sessions = _build_host_sessions(spark, data_dir).withColumn(
        "duration_ms", duration_ms
    )
    percentiles = estimate_percentiles(
        sessions, ["host"], ["num_events", "duration_ms"]
    )
    return percentiles.withColumnRenamed("num_rows", "num_sessions")


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits that missed the streaming watermark per window and host, to help tune the watermark delay."""
    return count_late_arrivals(_hits(spark, data_dir, "host"), ["host"])


LATE_ARRIVAL_AUDIT_SQL = f"""
    WITH {HITS_CTE},
    arrivals AS (
        SELECT *, max(event_timestamp) OVER (
            ORDER BY received_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) >= window_start + INTERVAL 315 SECOND AS late
        FROM hits)
    SELECT window_start, host, count(*) FILTER (late IS NOT TRUE) AS on_time_hits,
        count(*) FILTER (late) AS late_hits,
        floor(max(epoch_us(received_at) - epoch_us(event_timestamp)) / 1000)::BIGINT AS max_delay_ms
    FROM arrivals GROUP BY ALL
"""


def traffic_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and distinct IPs per location, pre-aggregating by IP so each is looked up only once."""
    ip_counts = _hits(spark, data_dir, "ip").groupBy("ip").count()
    geolocated = geolocate(ip_counts, read_raw(spark, data_dir, "ip_ranges"))
    return geolocated.groupBy(*LOCATION_COLS).agg(
        F.sum("count").alias("num_hits"), F.count("ip").alias("num_ips")
    )


TRAFFIC_BY_LOCATION_SQL = f"""
    WITH {GEOLOCATED_HITS_CTE}
    SELECT country, state, city, count(*) AS num_hits, count(DISTINCT ip) AS num_ips FROM located GROUP BY ALL
"""


def header_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract three request headers from each valid message, defaulting missing ones to an empty string."""
    extracted = extract_json_fields(
        _hits(spark, data_dir, "headers"), "headers", HEADER_COLUMNS
    )
    return extracted.select("message_id", *HEADER_COLUMNS.values(), "headers_ok")


HEADER_FIELDS_SQL = f"""
    WITH {HITS_CTE},
    checked AS (
        SELECT message_id,
            CASE WHEN json_valid(headers) THEN if(json_type(headers) = 'OBJECT', headers, NULL) END AS fields
        FROM hits)
    SELECT message_id, coalesce(fields ->> 'accept', '') AS accept,
        coalesce(fields ->> 'accept-language', '') AS accept_language,
        coalesce(fields ->> 'connection', '') AS connection, fields IS NOT NULL AS headers_ok
    FROM checked
"""


def _make_prefix_extractor(separator: str, default: str) -> Callable[[str | None], str]:
    # Closures are serialized by value, so executors do not need this package installed.
    return lambda text: (text or "").partition(separator)[0] or default


def user_function_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the browser name to each valid message using a Python UDF registered for SQL as ``browser_name``."""
    register_scalar_udf(
        spark, "browser_name", _make_prefix_extractor("/", default="unknown"), "string"
    )
    hits = _hits(spark, data_dir, "user_agent").select("message_id", "user_agent")
    return enrich_with_udf(
        hits, "user_agent", function="browser_name", result="browser_name"
    )


USER_FUNCTION_ENRICH_SQL = f"""
    WITH {HITS_CTE}
    SELECT message_id, user_agent,
        coalesce(nullif(split_part(user_agent, '/', 1), ''), 'unknown') AS browser_name
    FROM hits
"""
