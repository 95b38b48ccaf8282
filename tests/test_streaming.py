import json
import random
from datetime import timedelta
from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    at,
    day,
    create_df,
    payload,
    get_physical_plan,
    create_raw_df,
    rows,
)
from varve.operators.event_time import count_late_arrivals, sessionize
from varve.sources.raw import read_raw
from varve.streaming.clock import read_watermarked_hits
from varve.streaming.messages import decode_valid_hits


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def crash(tmp_path):
    """Return a function that simulates a crash after the sink wrote the last batch but before its checkpoint commit."""

    def delete_last_commit():
        for commits_dir in (tmp_path / "checkpoint").glob("*/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            for file in (
                commits_dir / str(last_batch_id),
                commits_dir / f".{last_batch_id}.crc",
            ):
                file.unlink(missing_ok=True)

    return delete_last_commit


def test_payload_is_parsed_once_regardless_of_filters(spark, tiny_dir):
    hits_df = decode_valid_hits(read_raw(spark, tiny_dir, "web_traffic")).filter(
        "host = 'a' AND ip IS NOT NULL"
    )
    assert get_physical_plan(hits_df).count("from_json") == 1


def test_event_time_beyond_watermark_delay_is_clamped_to_received_or_current_time(
    spark,
):
    timings = [(NOON, 15), (NOON, 15.001), (None, 7), (None, 10**11)]
    records = [
        (n, received_at, payload(second, url=str(n)))
        for n, (received_at, second) in enumerate(timings)
    ]
    messages_df = create_raw_df(spark, "web_traffic", records)
    hits_df = read_watermarked_hits(
        spark,
        SimpleNamespace(read=lambda _: messages_df),
        ["url"],
        timedelta(seconds=15),
        None,
    )
    assert rows(hits_df.filter("event_timestamp != current_timestamp()")) == [
        ("0", at(15)),
        ("1", NOON),
        ("2", at(7)),
    ]
    assert hits_df.count() == 4


def test_batch_sessionize_matches_spark_session_window(spark):
    rng = random.Random(13)
    records = [
        (rng.choice(["a", "a", "b", None]), at(rng.randrange(400) * 100))
        for _ in range(500)
    ]
    hits_df = create_df(spark, "ip string, event_timestamp timestamp", records)
    expected_df = hits_df.groupBy(
        "ip", F.session_window("event_timestamp", "5 minutes")
    ).count()
    assert rows(sessionize(hits_df, ["ip"])) == rows(
        expected_df, "ip", "session_window.*", "count"
    )


def test_hit_is_late_from_exactly_fifteen_seconds_after_window_end(spark):
    arrivals = enumerate([314.999, 1, 315, 2, 300])
    messages_df = create_raw_df(
        spark,
        "web_traffic",
        [(message_id, at(0.0005), payload(second)) for message_id, second in arrivals],
    )
    assert rows(count_late_arrivals(decode_valid_hits(messages_df), [])) == [
        (NOON, 1, 1, -1000),
        (at(300), 3, 0, -300_000),
    ]
