from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    list_data_files,
    make_hit,
    is_ascending_with_nulls_first,
    rows,
    run_sql,
    write_raw,
)
from varve.files import FileSystem
from varve.jobs.hits import compare_hit_layouts, load_hits_from_csv
from varve.jobs.matches import analyse_matches
from varve.plans import matches
from varve.plans.loads import events_layout_comparison, events_sorted_export
from varve.session import session_settings
from varve.sources.csv import write_csv
from varve.sources.layout import compare_layouts, export_sorted
from varve.sources.raw import read_raw


def is_in_date_and_host_order(file: Path) -> bool:
    table = pq.ParquetFile(file).read(["event_date", "host"])
    return is_ascending_with_nulls_first(
        zip(table["event_date"].to_pylist(), table["host"].to_pylist())
    )


@pytest.fixture
def as_csv(spark, rough_dir, tmp_path):
    def export(name):
        write_csv(read_raw(spark, rough_dir, name), str(tmp_path / name))
        return str(tmp_path / name)

    return export


def test_loaded_hits_are_partitioned_by_year_and_sorted_within_files(
    spark, database, as_csv
):
    load_hits_from_csv(
        spark, as_csv("web_events"), as_csv("devices"), f"{database}.hits"
    )
    files = list_data_files(spark.table(f"{database}.hits"))
    assert {"event_year=2022", "event_year=2023"} < {file.parent.name for file in files}
    assert all(map(is_in_date_and_host_order, files))


def test_layout_report_matches_on_disk_sizes_with_equal_file_counts(
    spark, database, rough_dir
):
    hits = read_raw(spark, rough_dir, "web_events")
    devices = read_raw(spark, rough_dir, "devices")
    report = rows(
        compare_hit_layouts(hits, devices, f"{database}.hits"),
        "layout",
        "num_files",
        "size_bytes",
    )
    for layout, num_files, size_bytes in report:
        files = list_data_files(spark.table(f"{database}.hits_{layout}"))
        assert (num_files, size_bytes) == (
            len(files),
            sum(file.stat().st_size for file in files),
        )
        assert all(map(is_in_date_and_host_order, files)) == (layout == "sorted")
    assert report[0][1] == report[1][1]
    assert rows(spark.table(f"{database}.hits_sorted")) == rows(
        spark.table(f"{database}.hits_unsorted")
    )


def test_layouts_split_large_partition_into_bounded_files_with_same_rows(
    spark, database
):
    numbers = spark.range(1_100_000, numPartitions=1).select(
        "id", F.negate("id").alias("falling")
    )
    input_df = numbers.withColumn("half", F.when(F.col("id") % 2 == 0, 0))
    sort_orders = {"sorted": ["falling"], "unsorted": []}
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.sql.files.maxPartitionNum": "2",
        },
    ):
        report = compare_layouts(
            input_df, f"{database}.numbers", sort_orders, partition_by=("half",)
        )
    assert rows(report, "num_rows", "num_files") == [(1_100_000, 4)] * 2

    def read_ids_by_file(layout):
        files = list_data_files(spark.table(f"{database}.numbers_{layout}"))
        return sorted(
            (pq.ParquetFile(file).read(["id"])["id"].to_pylist() for file in files),
            key=min,
        )

    unsorted_ids = read_ids_by_file("unsorted")
    assert list(map(len, unsorted_ids)) == [500_000, 500_000, 50_000, 50_000]
    assert read_ids_by_file("sorted") == [ids[::-1] for ids in unsorted_ids]


def test_layout_scratch_space_is_less_than_twice_table_size(
    spark, database, monkeypatch
):
    removed_file_sizes = []
    original_remove = FileSystem.remove

    def measure_and_remove(fs, directory):
        removed_file_sizes.extend(
            file.stat().st_size
            for file in Path(urlparse(directory).path).rglob("part-*")
        )
        original_remove(fs, directory)

    monkeypatch.setattr(FileSystem, "remove", measure_and_remove)
    wide_df = spark.range(20_000, numPartitions=2).withColumn("label", F.lit("x" * 200))
    report = compare_layouts(wide_df, f"{database}.wide", {"unsorted": []})
    assert 0 < sum(removed_file_sizes) < 2 * report.first().size_bytes


def test_hit_layouts_contain_all_joined_rows(spark, rough_dir, as_if_large):
    counts_sql = """
        SELECT count(*), count(DISTINCT event_time::DATE) FROM web_events LEFT JOIN devices USING (device_id)
    """
    expected = run_sql(rough_dir, counts_sql).fetchall()
    assert (
        rows(events_layout_comparison(spark, rough_dir), "num_rows", "num_days")
        == expected * 2
    )


def test_match_layouts_have_equal_totals_and_smallest_is_flagged(spark, sample_dir):
    report = matches.match_layout_comparison(spark, sample_dir)
    counts_sql = "SELECT count(*), sum(player_total_kills) FROM match_details JOIN arena_matches USING (match_id)"
    assert (
        rows(report, "num_rows", "total_kills")
        == run_sql(sample_dir, counts_sql).fetchall() * 4
    )
    sizes = rows(report, "size_bytes", "is_smallest")
    assert [is_smallest for _, is_smallest in sizes] == [
        size == sizes[0][0] for size, _ in sizes
    ]


def test_layouts_keep_duplicates_and_null_timestamps_and_count_null_kills_as_zero(
    spark, tmp_path
):
    data_dir = write_raw(
        spark,
        tmp_path,
        web_events=[
            make_hit(1, 1, device_id=7),
            make_hit(1, 1, device_id=7),
            make_hit(2, 400, device_id=9),
            {},
        ],
        devices=[{"device_id": 7}, {"device_id": 7}, {}],
        arena_matches=[{"match_id": "played"}, {"match_id": "empty"}],
        match_details=[
            ("played", "a", None, 1),
            ("played", "b", None, None),
            ("unlisted", "a", 5, 0),
        ],
    )
    assert (
        rows(events_layout_comparison(spark, data_dir), "num_rows", "num_days")
        == [(6, 2)] * 2
    )
    assert (
        rows(
            matches.match_layout_comparison(spark, data_dir), "num_rows", "total_kills"
        )
        == [(2, 0)] * 4
    )


def test_export_sorts_nulls_first_and_hosts_by_code_point(spark, tmp_path):
    hosts = [None, "", "B", "a", "a", "é", "\uffee", "🙂"]
    hits = [
        {"host": "timeless"},
        *[make_hit(1, 1, host=host) for host in hosts],
        make_hit(1, 2, host="A"),
    ]
    exported = events_sorted_export(
        spark, write_raw(spark, tmp_path, web_events=hits[::-1])
    )
    assert rows(exported, "row_no", "host") == list(
        enumerate(["timeless", *hosts, "A"], start=1)
    )


def test_export_assigns_consecutive_row_numbers_in_sort_order(spark, rough_dir):
    exported = events_sorted_export(spark, rough_dir)
    hits = read_raw(spark, rough_dir, "web_events")
    numbered_rows = rows(exported, "row_no", "event_date", "host")
    assert [row_no for row_no, *_ in numbered_rows] == list(range(1, hits.count() + 1))
    assert is_ascending_with_nulls_first(sort_key for _, *sort_key in numbered_rows)
    assert rows(exported, *hits.columns) == rows(hits)


def test_export_spreads_duplicate_rows_across_files(spark, tmp_path):
    duplicates = spark.range(0, 8000, numPartitions=16).select(
        F.lit("same").alias("value")
    )
    export_sorted(duplicates, str(tmp_path / "out"), ["value"])
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "out").glob("*.parquet")
        )
        <= 2000
    )


def test_match_analysis_agrees_with_individual_queries(spark, database, sample_dir):
    table_names = ("arena_matches", "match_details", "match_medals")
    inputs = [read_raw(spark, sample_dir, name) for name in table_names]
    leaders = analyse_matches(*inputs, database, f"{database}.analysis")
    queries = {
        "most_kills_per_match": (
            matches.avg_kills_per_player,
            "player_gamertag",
            "avg_kills",
        ),
        "most_played_playlist": (
            matches.most_played_playlist,
            "playlist_id",
            "num_matches",
        ),
        "most_played_map": (matches.most_played_map, "mapid", "num_matches"),
        "most_killing_sprees": (matches.top_map_for_medal, "mapid", "total_medals"),
    }
    for question, (query, leader_col, score_col) in queries.items():
        expected = rows(
            query(spark, sample_dir).filter("is_top"), leader_col, score_col
        )
        assert (
            rows(leaders.filter(F.col("question") == question), "leader", "score")
            == expected
        )
