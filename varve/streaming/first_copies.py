"""Deduplicate a stream, keeping the first occurrence of each row no matter how late its duplicates arrive.

Streaming state without expiry would grow without bound. Since duplicates share an event time, the digests of emitted
rows are instead stored in an index partitioned by event-time slot. A batch reads only the slots that its own rows
fall into, and a Bloom filter of its digests discards most index entries before the join.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from varve.files import FileSystem
from varve.operators.bloom import build_bloom_predicate
from varve.operators.event_time import EVENT_TIME_COL, to_micros
from varve.operators.sets import deduplicate
from varve.scratch import intermediates, stage
from varve.sources.tables import TableLayout
from varve.streaming.delivery import Ledger
from varve.streaming.runner import StreamOutput, StreamConfig, Sink

DIGEST_COLUMN = "digest"
SLOT_DURATION = timedelta(hours=1)
SLOT_LAYOUT = TableLayout(("slot",))

# Slots wrap around every eleven years. This caps the partitions that a batch reads, even with outlier timestamps.
MAX_SLOTS = 100_000


@dataclass(frozen=True)
class DeduplicatingSink:
    """Wraps ``sink`` to deduplicate rows on ``DIGEST_COLUMN``, keeping the first as ordered by ``arrival``."""

    sink: Sink
    arrival: Sequence[str]

    def start(self, output: StreamOutput, config: StreamConfig) -> StreamingQuery:
        ledger = Ledger(output.rows.sparkSession, f"{config.checkpoint}/ledger")
        index_dir = f"{config.checkpoint}/seen"
        self.sink.open(output, config)

        @intermediates()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            deduplicated_df = deduplicate(
                batch_df,
                [DIGEST_COLUMN],
                [F.asc_nulls_last(name) for name in self.arrival],
            )
            slot = F.pmod(
                F.expr(f"unix_micros({EVENT_TIME_COL}) div {to_micros(SLOT_DURATION)}"),
                F.lit(MAX_SLOTS),
            )
            unseen_df = _filter_unseen_rows(
                stage(deduplicated_df.withColumn("slot", slot)), index_dir, batch_id
            )
            if not unseen_df.isEmpty():
                ledger.deliver(
                    replace(output, rows=unseen_df, sink=self.sink), batch_id
                )
                digests_df = unseen_df.select(
                    DIGEST_COLUMN, F.lit(batch_id).cast("bigint").alias("batch"), "slot"
                )
                SLOT_LAYOUT.writer(SLOT_LAYOUT.arrange(digests_df)).save(
                    index_dir, mode="append"
                )

        return config.writer(output.rows).foreachBatch(process_batch).start()


def _filter_unseen_rows(df: DataFrame, index_dir: str, batch_id: int) -> DataFrame:
    """Return rows that no earlier batch emitted. A retried batch ignores its own digests, so its result is the same."""
    spark = df.sparkSession
    slots = df.agg(F.collect_set("slot")).first()[0]
    fs = FileSystem(spark, index_dir)
    if not (
        slot_dirs := list(
            filter(fs.exists, [f"{index_dir}/slot={slot}" for slot in slots])
        )
    ):
        return df
    digests_df = spark.read.schema(f"{DIGEST_COLUMN} binary, batch bigint").parquet(
        *slot_dirs
    )
    seen_df = digests_df.filter(F.col("batch") < batch_id).filter(
        build_bloom_predicate(df, [DIGEST_COLUMN])
    )
    return stage(df.join(seen_df, DIGEST_COLUMN, "anti"))
