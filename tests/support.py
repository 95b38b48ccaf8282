"""Helpers for building small inputs and comparing results."""

import json
import math
from collections.abc import Callable
from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varve.operators.joins import BROADCAST_BYTES_KEY
from varve.operators.skew import MIN_HOT_ROWS_KEY
from varve.sources.raw import SCHEMAS, get_raw_path

NOON = datetime(2023, 3, 31, 12)

# Force small inputs onto the large-scale code paths: no broadcast joins or partition coalescing, and hot key handling.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES_KEY: "0",
    MIN_HOT_ROWS_KEY: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def create_df(spark, schema: str, records) -> DataFrame:
    """Create a DataFrame from tuples in schema order, or from dicts where missing columns default to null."""
    struct = StructType.fromDDL(schema)
    records = [
        record if isinstance(record, dict) else dict(zip(struct.names, record))
        for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_raw_df(spark, table_name: str, records) -> DataFrame:
    return create_df(spark, SCHEMAS[table_name], records)


def write_raw(spark, folder, **tables) -> str:
    """Write the given records as raw Parquet tables for a plan to read, and return the directory path."""
    for table_name, records in tables.items():
        create_raw_df(spark, table_name, records).write.parquet(
            get_raw_path(folder, table_name)
        )
    return str(folder)


def day(day_number: int) -> date:
    """Return the given day of March 2023. Out-of-range values roll over into earlier or later months."""
    return date(2023, 3, 1) + timedelta(days=day_number - 1)


def make_hit(user, day_number, offset_seconds=0.0, **overrides) -> dict:
    event_time = datetime.combine(day(day_number), datetime.min.time()) + timedelta(
        seconds=offset_seconds
    )
    return {
        "user_id": user,
        "event_time": event_time,
        "host": "a.example",
        "url": "/",
    } | overrides


def at(offset_seconds: float) -> datetime:
    return NOON + timedelta(seconds=offset_seconds)


def payload(offset_seconds: float, **overrides) -> str:
    event_time = at(offset_seconds).isoformat(timespec="milliseconds") + "Z"
    return json.dumps({"host": "a.example", "event_time": event_time} | overrides)


def rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as sorted tuples, nulls last, with timestamps converted to naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    naive_timestamp = pa.timestamp("us")
    arrays = [
        array.cast(naive_timestamp) if pa.types.is_timestamp(array.type) else array
        for array in table
    ]
    return sorted_rows(zip(*[array.to_pylist() for array in arrays]))


def sorted_rows(records) -> list[tuple]:
    def sort_key(value):
        return value is None, (
            float(f"{value:.6g}") if isinstance(value, float) else value
        )

    return sorted(
        map(tuple, records), key=lambda record: [sort_key(value) for value in record]
    )


def run_sql(data_dir: str, query: str):
    """Run DuckDB SQL over a directory of raw tables and return the cursor."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{get_raw_path(data_dir, name)}'"
        )
    return connection.execute(query)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    cursor = run_sql(data_dir, query)
    assert df.columns == [column[0] for column in cursor.description]
    actual = rows(df)
    expected = sorted_rows(cursor.fetchall())
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Run a query and return the number of records written by each shuffle."""
    return [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in collect_plan_nodes(df, "Exchange")
    ]


def collect_plan_nodes(df: DataFrame, node_name: str) -> list:
    """Run a query and return the nodes with the given name from its final physical plan."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    matches = []
    while stack:
        node = stack.pop()
        if node.nodeName() == node_name:
            matches.append(node)
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))
    return matches


def collect_stage_metrics(spark, action: Callable[[], object]) -> list:
    """Run an action and return the metrics for each stage of the jobs it triggers."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.addJobTag(tag := uuid4().hex)
    try:
        action()
    finally:
        spark.sparkContext.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, context.statusTracker().getJobIdsForTag(tag))
    return [
        context.statusStore().lastStageAttempt(stage)
        for stage in {id for job in jobs for id in job.stageIds}
    ]


def list_data_files(df) -> list[Path]:
    return sorted(Path(urlparse(uri).path) for uri in df.inputFiles())


def is_ascending_with_nulls_first(records) -> bool:
    sort_keys = [[(value is not None, value) for value in record] for record in records]
    return sort_keys == sorted(sort_keys)
