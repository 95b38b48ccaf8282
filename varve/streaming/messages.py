"""Decode messages from the site's event topic, whether streamed or archived.

A message has a ``message_id`` and a ``received_at`` from the broker, and a JSON ``payload`` from the site.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.nulls import all_not_null
from varve.functions.times import parse_utc
from varve.operators.enrich import with_parsed_json
from varve.operators.event_time import EVENT_TIME_COL

# The declared payload fields other than event_time. All are strings.
PAYLOAD_FIELDS = ("url", "referrer", "user_agent", "host", "ip", "headers")


def decode_messages(
    messages_df: DataFrame, members: Sequence[str] = PAYLOAD_FIELDS
) -> DataFrame:
    """Parse each payload, adding ``status``, the fields listed in ``members`` and ``event_timestamp``.

    The status is ``bad_json`` if the payload is not a single complete JSON object, ``bad_time`` if
    its event time is not a valid timestamp in the topic's format, and ``ok`` otherwise.
    """
    body = F.col("_body")
    parsed_df = with_parsed_json(
        messages_df, "payload", [*members, "event_time"], "_body"
    )
    status = (
        F.when(body.isNull(), "bad_json")
        .when(F.isnull(EVENT_TIME_COL), "bad_time")
        .otherwise("ok")
    )
    return parsed_df.withColumn(EVENT_TIME_COL, parse_utc(body["event_time"])).select(
        *messages_df.columns,
        status.alias("status"),
        *[body[name].alias(name) for name in members],
        EVENT_TIME_COL
    )


def decode_valid_hits(
    messages_df: DataFrame, members: Sequence[str] = PAYLOAD_FIELDS
) -> DataFrame:
    """Decode messages and keep the valid ones."""
    return (
        decode_messages(messages_df, members)
        .filter(all_not_null(EVENT_TIME_COL))
        .drop("payload", "status")
    )


def get_invalid_messages(messages_df: DataFrame) -> DataFrame:
    """Return the messages that ``decode_valid_hits`` drops, with their original columns and a ``status``."""
    return (
        decode_messages(messages_df, members=())
        .filter(F.isnull(EVENT_TIME_COL))
        .drop(EVENT_TIME_COL)
    )
