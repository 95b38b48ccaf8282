"""Event-time tumbling windows and sessionization.

``count_by_window`` and ``sessionize`` return the same rows for batch and watermarked streaming input.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.times import ntz_to_unix_micros
from varve.operators.sequences import with_running_totals
from varve.scratch import materialize

EVENT_TIME_COL = "event_timestamp"
WINDOW_DURATION = timedelta(minutes=5)
SESSION_GAP = timedelta(minutes=5)
WATERMARK_DELAY = timedelta(seconds=15)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def shift_timestamps(
    df: DataFrame, columns: Sequence[str], offset: timedelta
) -> DataFrame:
    """Shift timestamp columns by an exact duration, regardless of the session time zone."""
    return df.withColumns(
        {
            name: F.timestamp_micros(F.unix_micros(name) + to_micros(offset))
            for name in columns
        }
    )


def window_end_micros(size: timedelta) -> Column:
    """Return the end of each hit's tumbling window, in microseconds since the Unix epoch."""
    return (
        F.unix_micros(EVENT_TIME_COL)
        - F.pmod(F.unix_micros(EVENT_TIME_COL), F.lit(to_micros(size)))
        + to_micros(size)
    )


def count_by_window(
    hits: DataFrame, keys: Sequence[str], size: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Count hits per ``window_start`` and key. Null keys form their own group.

    ``num_hits`` counts non-null values of the first key, so it is 0 for groups where that key is null.
    """
    counts_df = hits.groupBy(
        F.window(EVENT_TIME_COL, format_interval(size)), *keys
    ).agg(F.count(keys[0]).alias("num_hits"))
    return counts_df.select(
        F.col("window.start").alias("window_start"), *keys, "num_hits"
    )


def sessionize(
    hits: DataFrame, keys: Sequence[str], gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Group each key's hits into sessions, starting a new one after more than ``gap`` of inactivity.

    Returns ``session_start``, ``session_end`` (the last hit plus the gap) and ``num_events``.
    """
    if hits.isStreaming:
        sessions_df = hits.groupBy(
            *keys, F.session_window(EVENT_TIME_COL, format_interval(gap))
        ).count()
        return sessions_df.select(*keys, "session_window.*", "count").toDF(
            *keys, "session_start", "session_end", "num_events"
        )

    # Hits in the same gap-sized tumbling window always share a session. Pre-aggregating them before the
    # shuffle leaves one row per key and window, even for a hot key such as a gateway with a third of all hits.
    preaggregated_df = hits.groupBy(
        *keys, F.window(EVENT_TIME_COL, format_interval(gap))
    ).agg(
        F.min(F.unix_micros(EVENT_TIME_COL)).alias("_start"),
        (F.max(F.unix_micros(EVENT_TIME_COL)) + to_micros(gap)).alias("_end"),
        F.count("*").alias("num_events"),
    )
    window_spec = Window.partitionBy(*keys).orderBy("_start")
    is_new_session = F.coalesce(
        F.col("_start") > F.lag("_end").over(window_spec), F.lit(True)
    )
    session_start_micros = F.max(F.when(F.col("_opens"), F.col("_start"))).over(
        window_spec
    )
    return (
        preaggregated_df.withColumn("_opens", is_new_session)
        .withColumn("session_start", F.timestamp_micros(session_start_micros))
        .groupBy(*keys, "session_start")
        .agg(
            F.timestamp_micros(F.max("_end")).alias("session_end"),
            F.sum("num_events").alias("num_events"),
        )
    )


def compute_session_stats(sessions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the session count, event count and average events per session for each group."""
    return sessions.groupBy(*group_cols).agg(
        F.count("*").alias("num_sessions"),
        F.sum("num_events").alias("num_events"),
        F.avg("num_events").alias("avg_events_per_session"),
    )


def count_late_arrivals(
    hits: DataFrame,
    keys: Sequence[str],
    size: timedelta = WINDOW_DURATION,
    watermark_delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Count on-time and late hits per window and key in stored data, for a given ``watermark_delay``.

    Arrival order is defined by ``received_at`` and ``message_id``. A hit is late if an earlier arrival has
    an event time at least ``watermark_delay`` past the end of the hit's window. ``max_delay_ms`` is the
    maximum delay between event time and arrival.
    """
    order_cols = ["received_at", "message_id"]
    projected_df = materialize(hits.select(*order_cols, *keys, EVENT_TIME_COL))
    running_max_df = with_running_totals(
        projected_df, [], order_cols, maxima={"_clock": F.unix_micros(EVENT_TIME_COL)}
    )
    is_late = F.col("_clock") >= F.unix_micros("window.end") + to_micros(
        watermark_delay
    )
    delay_micros = ntz_to_unix_micros(F.col("received_at")) - F.unix_micros(
        EVENT_TIME_COL
    )
    windowed_df = running_max_df.select(
        "*", F.window(EVENT_TIME_COL, format_interval(size))
    )
    return windowed_df.groupBy(F.col("window.start").alias("window_start"), *keys).agg(
        F.count_if(~is_late).alias("on_time_hits"),
        F.count_if(is_late).alias("late_hits"),
        F.floor(F.max(delay_micros).cast("decimal(19,0)") / 1000)
        .cast("bigint")
        .alias("max_delay_ms"),
    )
