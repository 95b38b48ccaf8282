"""Control how a stream's watermark advances: correct future timestamps and signal the end of bounded streams."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.times import ntz_to_unix_micros
from varve.operators.event_time import EVENT_TIME_COL, to_micros
from varve.streaming.messages import decode_valid_hits
from varve.streaming.runner import Source

# Event time of the end-of-stream marker. It falls in the year 20983, later than any valid payload timestamp.
END_OF_STREAM_SECONDS = 600_000_000_000


@dataclass(frozen=True)
class BoundedSource:
    """A source that can emit an end-of-stream marker to close its final windows and sessions.

    The marker is a record in the ``control`` directory. Messages are never written there, so they cannot spoof it.
    """

    messages: Source
    control: str

    def read(self, spark: SparkSession) -> DataFrame:
        return self.messages.read(spark)

    def announce_end(self, spark: SparkSession) -> None:
        """Write the end-of-stream marker. The next batch must read all remaining messages, or they will be late."""
        marker_df = spark.range(0, 1, numPartitions=1).select(
            F.lit(END_OF_STREAM_SECONDS).alias("seconds")
        )
        marker_df.write.parquet(f"{self.control}/end", mode="append")

    def ticks(self, spark: SparkSession) -> DataFrame:
        """Return the stream of marker timestamps. The path is a glob, so the directory need not exist yet."""
        markers_df = spark.readStream.schema("seconds bigint").parquet(
            f"{self.control}/{{end}}"
        )
        return markers_df.select(F.timestamp_seconds("seconds").alias(EVENT_TIME_COL))


def read_watermarked_hits(
    spark: SparkSession,
    source: Source,
    fields: Sequence[str],
    watermark_delay: timedelta,
    max_clock_skew: timedelta | None,
) -> DataFrame:
    """Read the ``fields`` and event times of valid messages, plus any end-of-stream marker, whose window never closes.

    A single future-dated hit would make all others late. So an event time more than ``max_clock_skew`` after the
    receive time is replaced by the receive time, or by the batch time if there is none. The skew defaults to
    ``watermark_delay``, which keeps the watermark from passing the broker's clock. A ``BoundedSource`` has no
    limit by default, because a replay must count every hit at its archived event time.
    """
    hits_df = decode_valid_hits(source.read(spark), fields)
    if max_clock_skew is None and not isinstance(source, BoundedSource):
        max_clock_skew = watermark_delay
    if max_clock_skew is not None:
        received_micros = F.coalesce(
            ntz_to_unix_micros(F.col("received_at")),
            F.unix_micros(F.current_timestamp()),
        )
        exceeds_skew = F.unix_micros(EVENT_TIME_COL) > received_micros + to_micros(
            max_clock_skew
        )
        hits_df = hits_df.withColumn(
            EVENT_TIME_COL,
            F.when(exceeds_skew, F.timestamp_micros(received_micros)).otherwise(
                F.col(EVENT_TIME_COL)
            ),
        )
    hits_df = hits_df.select(*fields, EVENT_TIME_COL)
    return (
        hits_df.unionByName(source.ticks(spark), allowMissingColumns=True)
        if isinstance(source, BoundedSource)
        else hits_df
    )
