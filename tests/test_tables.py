from concurrent.futures import ThreadPoolExecutor
from threading import Event
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    list_data_files,
    day,
    create_df,
    make_hit,
    create_raw_df,
    rows,
    collect_shuffle_row_counts,
)
from varve.jobs.dimensions import load_career_spans
from varve.jobs.hits import restate_day, stage_user_devices, store_hits_by_day
from varve.operators.quality import ConstraintError, find_key_violations
from varve.scratch import get_checkpoint_dir
from varve.session import session_settings
from varve.sources import upsert
from varve.sources.sql import run_table_sql
from varve.sources.tables import (
    TableLayout,
    SnapshotTable,
    append_table,
    get_current_version_table,
    get_table_layout,
    list_editions,
    overwrite_partition,
    replace_table,
    replacing,
)
from varve.sources.upsert import SHARD_BYTES, replace_keyed_table, upsert_table

STOCK_SCHEMA = "shop string, item int, added int, price int"


def test_replace_and_append_create_missing_database_and_table(spark, database):
    table = f"{database}_new.numbers"
    append_table(spark.range(2), table)
    append_table(spark.range(1), table)
    assert rows(spark.table(table)) == [(0,), (0,), (1,)]
    replace_table(spark.range(5, 6), table)
    assert rows(spark.table(table)) == [(5,)]


def test_failed_replace_keeps_published_table_and_drops_staging_table(spark, database):
    table = f"{database}.numbers"
    replace_table(
        spark.range(2).selectExpr("id", "id AS part"), table, TableLayout(("part",))
    )
    with pytest.raises(Exception, match="made-up failure"):
        replace_table(
            spark.range(9).selectExpr(
                "if(id = 8, raise_error('made-up failure'), id) AS id"
            ),
            table,
        )
    replace_table(
        spark.table(table).selectExpr("id + 10 AS id", "part"),
        table,
        TableLayout(("part",)),
    )
    assert rows(spark.table(table)) == [(10, 0), (11, 1)]
    versions = [
        (rows(spark.table(name)), is_published)
        for name, is_published in rows(list_editions(spark, table))
    ]
    assert versions == [([(0, 0), (1, 1)], False), ([(10, 0), (11, 1)], True)]
    assert (
        sum(
            not table_info.isTemporary
            for table_info in spark.catalog.listTables(database)
        )
        == 3
    )


def test_concurrent_readers_always_see_one_complete_version(spark, database):
    table = f"{database}.numbers"
    stop_event = Event()
    reader_session = spark.newSession()

    def publish_version(version):
        replace_table(
            spark.range(0, 6, 1, 2).selectExpr(f"{version} AS n", "id % 2 AS part"),
            table,
            TableLayout(("part",)),
        )

    def poll(read_fn):
        observed = set()
        while not stop_event.is_set():
            observed.add(read_fn())
        return observed

    publish_version(0)
    in_flight_df = reader_session.table(table)
    with ThreadPoolExecutor() as pool:
        exists_future = pool.submit(
            poll, lambda: reader_session.catalog.tableExists(table)
        )
        rows_future = pool.submit(
            poll, lambda: tuple(rows(reader_session.table(table), "n"))
        )
        try:
            for version in range(1, 6):
                publish_version(version)
        finally:
            stop_event.set()
    assert exists_future.result() == {True} and rows_future.result() <= {
        ((version,),) * 6 for version in range(6)
    }
    assert (
        rows(in_flight_df, "n") == [(0,)] * 6
        and rows(reader_session.table(table), "n") == [(5,)] * 6
    )


def test_new_version_can_change_schema_and_receives_later_writes(spark, database):
    table = f"{database}.Numbers"
    replace_table(spark.range(1), table)
    replace_table(
        spark.range(2).selectExpr("'old' AS `a.b`", "id AS part"),
        table,
        TableLayout(("part",)),
    )
    overwrite_partition(spark.range(1).selectExpr("'new' AS `a.b`"), table, {"part": 1})
    assert rows(spark.table(table)) == [("new", 1), ("old", 0)] and get_table_layout(
        spark, table
    ) == TableLayout(("part",))


def test_multi_table_replace_is_all_or_nothing(spark, database):
    tables = f"{database}.one", f"{database}.other"
    for table in tables:
        replace_table(spark.range(1), table)
    with pytest.raises(AnalysisException), replacing(spark, *tables) as (
        staging_table,
        _,
    ):
        append_table(spark.range(5), staging_table)
    assert [spark.table(table).count() for table in tables] == [1, 1]


def test_empty_overwrite_clears_only_target_snapshot(spark, database):
    table = SnapshotTable(spark, f"{database}.snapshots")
    table.write(spark.range(2), day(1))
    table.write(spark.range(2), day(2))
    table.write(table.read(day(1)).filter("id > 5"), day(2))
    assert rows(spark.table(table.name)) == [(0, day(1)), (1, day(1))]
    assert rows(table.before(day(3))) == []
    assert table.before(day(1)) is None


def test_partition_values_are_not_interpreted_as_sql(spark, database):
    table = f"{database}.labelled"
    special_value = "it's a/b=c"
    for num_rows in (3, 1):
        overwrite_partition(spark.range(num_rows), table, {"label": special_value})
    assert rows(spark.table(table)) == [(0, special_value)]


def test_restate_day_does_not_rewrite_other_partitions(spark, database):
    table = f"{database}.hits"
    store_hits_by_day(
        create_raw_df(
            spark, "web_events", [make_hit(1, 1), make_hit(1, 2), {"user_id": 1}] * 2
        ),
        table,
    )
    other_day_files = {
        path for path in spark.table(table).inputFiles() if str(day(2)) not in path
    }
    restate_day(spark, table, day(2))
    assert rows(spark.table(table).groupBy("event_date").count()) == [
        (day(1), 2),
        (day(2), 1),
        (None, 2),
    ]
    assert other_day_files < set(spark.table(table).inputFiles())


@pytest.mark.parametrize("partition_by", [(), ("shop",), ("shop", "item")])
def test_upsert_inserts_full_rows_and_updates_only_listed_columns(
    spark, database, partition_by
):
    table = f"{database}.stock"
    stock_df = create_df(
        spark,
        STOCK_SCHEMA,
        [("a", 1, 2020, 10), ("a", 2, None, 20), ("b", 1, 2020, 30)],
    )
    replace_table(stock_df, table, TableLayout(partition_by))
    for _ in range(2):
        updates_df = create_df(
            spark, STOCK_SCHEMA, [("a", 2, 2024, None), ("c", 1, 2024, 5)]
        )
        upsert_table(updates_df, table, ["shop", "item"], ["price"])
    assert rows(spark.table(table), *stock_df.columns) == [
        ("a", 1, 2020, 10),
        ("a", 2, None, None),
        ("b", 1, 2020, 30),
        ("c", 1, 2024, 5),
    ]
    assert list_editions(spark, table).count() == (1 if partition_by else 2)


def test_single_key_upsert_reads_and_writes_one_shard(spark, database):
    table = f"{database}.stock"
    stock_df = spark.range(1_000).selectExpr("id AS item", "0 AS price")
    replace_keyed_table(stock_df, table, ["item"])
    files_before = set(list_data_files(spark.table(table)))
    upsert_table(
        create_df(spark, "price int, item int", [(1, 7)]), table, ["item"], ["price"]
    )
    unchanged_files = files_before & set(list_data_files(spark.table(table)))
    assert (len(files_before), len(unchanged_files)) == (16, 15)

    original_contents = {file: file.read_bytes() for file in unchanged_files}
    for file in unchanged_files:
        file.write_text("made-up damage that would fail any read")
    upsert_table(
        create_df(spark, "item bigint, price int", [(7, 2)]), table, ["item"], ["price"]
    )
    upsert_table(stock_df.limit(0), table, ["item"], ["price"])
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert rows(spark.table(table)) == [
        (item, 2 * (item == 7)) for item in range(1_000)
    ]
    with pytest.raises(AnalysisException):
        append_table(stock_df, table)


def test_oversized_table_is_resharded_once_without_losing_rows(spark, database):
    table = f"{database}.stock"
    stock_df = spark.range(2_000).selectExpr(
        "id AS item", "sha2(string(id), 256) AS label"
    )
    replace_keyed_table(stock_df, table, ["item"], shards=2)
    table_bytes = sum(
        file.stat().st_size for file in list_data_files(spark.table(table))
    )
    updates = {}
    file_sets = []
    with session_settings(spark, {SHARD_BYTES: str(table_bytes // 12 + 1)}):
        for item in (7, 2_000):
            updates[item] = "new"
            upsert_table(
                create_df(spark, "item bigint, label string", [(item, "new")]),
                table,
                ["item"],
                ["label"],
            )
            file_sets.append(set(list_data_files(spark.table(table))))
    assert (
        len(file_sets[0]),
        len(file_sets[0] & file_sets[1]),
        list_editions(spark, table).count(),
    ) == (12, 11, 2)
    assert rows(spark.table(table)) == sorted((dict(rows(stock_df)) | updates).items())


def test_upsert_joins_only_candidate_rows_and_populates_empty_shard(
    spark, database, monkeypatch
):
    table = f"{database}.stock"
    stock_df = spark.range(5_000).selectExpr("id AS item", "0 AS price")
    replace_keyed_table(stock_df.limit(0), table, ["item"], shards=1)
    upsert_table(stock_df, table, ["item"], ["price"])
    shuffle_row_counts = []
    original_overwrite = upsert.overwrite_rows

    def spy_overwrite(df, name):
        shuffle_row_counts.extend(collect_shuffle_row_counts(df))
        original_overwrite(df, name)

    monkeypatch.setattr(upsert, "overwrite_rows", spy_overwrite)
    upsert_table(
        create_df(spark, "item bigint, price int", [(7, 1)]), table, ["item"], ["price"]
    )
    assert 5_000 <= sum(shuffle_row_counts) < 5_100
    assert rows(spark.table(table)) == [(item, int(item == 7)) for item in range(5_000)]


def test_reloading_earlier_season_leaves_career_spans_unchanged(spark, database):
    records = [
        {"player_name": "a", "season": season, "pts": pts}
        for season, pts in [(2021, 5), (2022, 9)]
    ]
    for season in (2021, 2022, 2021):
        load_career_spans(
            create_raw_df(spark, "player_seasons", records),
            f"{database}.careers",
            season,
        )
    assert rows(spark.table(f"{database}.careers")) == [("a", 2021, 2022, 9)]


def test_upsert_does_not_read_unaffected_partitions(spark, database, as_if_large):
    table = f"{database}.stock"
    replace_table(
        create_df(spark, STOCK_SCHEMA, [("a", 1, 2020, 10), ("b", 1, 2020, 30)]),
        table,
        TableLayout(("shop",)),
    )
    list_data_files(spark.table(table))[-1].write_text(
        "made-up damage that would fail any read"
    )
    upsert_table(
        create_df(spark, STOCK_SCHEMA, [("a", 1, 2024, 11)]),
        table,
        ["shop", "item"],
        ["price"],
    )
    assert rows(spark.table(table).filter("shop = 'a'"), "added", "price") == [
        (2020, 11)
    ]


def test_upsert_rejects_duplicate_keys_before_writing(spark, database):
    table = f"{database}.stock"
    stock_df = create_df(spark, STOCK_SCHEMA, [("a", 1, 2020, 10)])
    replace_table(stock_df, table)
    with pytest.raises(ConstraintError, match=r"a\|1"):
        upsert_table(stock_df.union(stock_df), table, ["shop", "item"], ["price"])
    assert rows(spark.table(table)) == rows(stock_df)


def test_failed_upsert_preserves_existing_rows_and_succeeds_on_retry(
    spark, database, monkeypatch
):
    table = f"{database}.stock"
    stock_df = create_df(
        spark, STOCK_SCHEMA, [("a", item, 2020, 10) for item in range(9)]
    )
    upsert_table(stock_df, table, ["shop", "item"], ["price"])
    updates_df = stock_df.withColumn("price", stock_df.price + 1)

    def simulate_crash(*_):
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(upsert, "publish", simulate_crash)
        upsert_table(updates_df, table, ["shop", "item"], ["price"])
    for file in set(
        list_data_files(spark.table(get_current_version_table(spark, table)))
    ) - set(list_data_files(spark.table(table))):
        file.write_text("made-up remains of a write that was cut off")
    assert rows(spark.table(table)) == rows(stock_df)
    upsert_table(updates_df, table, ["shop", "item"], ["price"])
    assert rows(spark.table(table)) == rows(updates_df)


def test_key_violations_prioritize_null_keys_then_duplicates_then_null_values(spark):
    records = [
        ("a", 1, 0, 0),
        ("b", 1, 0, None),
        ("c", 1, 0, None),
        ("c", 1, 0, 0),
        *[(None, 1, 0, 0)] * 2,
    ]
    assert rows(
        find_key_violations(
            create_df(spark, STOCK_SCHEMA, records),
            ["shop", "item"],
            required=["price"],
        )
    ) == [
        ("<null>|1", "null_key", 2),
        ("b|1", "null_value", 1),
        ("c|1", "duplicate_key", 2),
    ]


def test_staged_aggregate_feeds_user_and_device_rollups(spark, database):
    records = [make_hit(1, 1, device_id=7)] * 3 + [
        make_hit(1, 1),
        make_hit(2, 1, device_id=7),
        make_hit(2, 1, device_id=9),
    ]
    hits_df = create_raw_df(spark, "web_events", records)
    devices_df = create_raw_df(
        spark, "devices", [{"device_id": 7, "device_type": "Phone"}] * 2
    )
    staging, by_user, by_device = (
        f"{database}.{name}" for name in ("staging", "by_user", "by_device")
    )
    stage_user_devices(hits_df, devices_df, staging, by_user, by_device, day(1))
    assert rows(spark.table(by_user), "user_id", "devices") == [(1, [7]), (2, [7, 9])]
    assert rows(spark.table(f"{by_user}_totals").drop("ds")) == [(1, 3, 4), (2, 1, 2)]
    assert rows(spark.table(by_device), "device_id", "device_type", "users") == [
        (7, "Phone", [1, 2])
    ]


def test_totals_are_not_duplicated_when_id_list_is_paginated(
    spark, database, monkeypatch
):
    monkeypatch.setattr("varve.jobs.hits.IDS_PER_PAGE", 2)
    hits_df = create_raw_df(
        spark,
        "web_events",
        [make_hit(1, 1, device_id=device_id) for device_id in range(10)],
    )
    tables = [f"{database}.{name}" for name in ("staging", "by_user", "by_device")]
    stage_user_devices(hits_df, create_raw_df(spark, "devices", []), *tables, day(1))
    assert spark.table(f"{database}.by_user").count() > 1
    assert rows(spark.table(f"{database}.by_user_totals"), "total_hits") == [(10,)]


def test_run_table_sql_binds_parameters_and_resolves_table_placeholders(
    spark, database
):
    # A synthetic SQL injection attempt.
    injection_value = "a' OR '1'='1"
    replace_table(
        create_df(spark, STOCK_SCHEMA, [("a", 1, 0, 0), (injection_value, 2, 0, 0)]),
        f"{database}.stock",
    )
    statement = "SELECT item FROM {stock} WHERE shop = :shop"
    assert rows(
        run_table_sql(
            spark, statement, {"stock": f"{database}.stock"}, {"shop": injection_value}
        )
    ) == [(2,)]


def test_cluster_without_shared_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_session_settings_are_restored_after_error(spark):
    with pytest.raises(KeyError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "a.b": "c"}
    ):
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("a.b", None),
    ) == ("8", None)
