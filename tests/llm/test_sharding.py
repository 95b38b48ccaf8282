import random
import re
import zlib
from collections import Counter
from itertools import count, pairwise, product

import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support import create_df, get_physical_plan, rows
from varve.llm.queries import document_shards, read_table
from varve.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    compute_shard_bounds,
    write_shards,
)


def assert_balanced_and_contiguous(assignments, num_shards):
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert max(counts.values()) - min(counts[shard] for shard in range(num_shards)) <= 1


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    grid = create_df(
        spark,
        ", ".join(f"x{axis} int" for axis in range(axes)),
        product(range(2**bits), repeat=axes),
    )
    path = rows(grid, hilbert_index([grid[name] for name in grid.columns], bits), "*")
    assert [index for index, *_ in path] == list(range(2 ** (axes * bits)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1:], curr[1:])) == 1
        for prev, curr in pairwise(path)
    )


def test_filter_on_either_dimension_prunes_to_a_quarter_of_shards(spark, tmp_path):
    points = [(x**3, f"source {y:02}") for x in range(32) for y in range(32)]
    write_shards(
        assign_hilbert_shards(
            create_df(spark, "x bigint, y string", points), ["x", "y"], 16
        ),
        str(tmp_path / "shards"),
    )
    bounds = compute_shard_bounds(
        spark.read.parquet(str(tmp_path / "shards")), ["x", "y"]
    )
    assert bounds.where("1000 BETWEEN min_x AND max_x").count() == 4
    assert bounds.where("'source 20' BETWEEN min_y AND max_y").count() == 4


def test_skewed_null_and_duplicate_rows_are_evenly_distributed(spark, as_if_large):
    records = (
        [(7, "hot", None)] * 200
        + [(None, None, None)] * 30
        + [(doc_id, str(doc_id), None) for doc_id in range(101)]
    )
    df = with_conflicting_columns(
        create_df(spark, "doc_id int, source string, lang string", records)
    )
    sharded_df = assign_hilbert_shards(
        df, ["source", "lang", "doc_id"], 24, ties=["doc_id"]
    )
    assert_balanced_and_contiguous(rows(sharded_df, "shard", "slot"), 24)
    assert rows(sharded_df, "doc_id", "source", "load") == rows(
        df, "doc_id", "source", "load"
    )


def test_weighted_shards_are_balanced_within_max_row_weight(spark):
    weights = [1 + i * i % 50 for i in range(600)]
    sharded_df = assign_hilbert_shards(
        create_df(spark, "x int, w int", enumerate(weights)),
        ["x", "w"],
        7,
        weight=F.col("w"),
    )
    totals = rows(
        sharded_df.groupBy("shard").agg(
            F.sum("w"), F.count_distinct("slot") - F.max("slot")
        )
    )
    assert len(totals) == 7 and all(
        abs(total - sum(weights) / 7) < 50 and slot_diff == 1
        for _, total, slot_diff in totals
    )


def test_empty_input_produces_no_shards(spark):
    assert rows(assign_hilbert_shards(create_df(spark, "x int", []), ["x"], 3)) == []


def test_shards_sample_documents_without_python_udfs(spark, tiny_dir):
    sharded_df = document_shards(spark, tiny_dir)
    texts = rows(
        read_table(spark, tiny_dir, "documents").fillna(""),
        "doc_id",
        F.encode("text", "utf-8"),
    )
    assert rows(sharded_df, "doc_id", "size", "text_crc32") == [
        (doc_id, len(t) + 8, zlib.crc32(t)) for doc_id, t in texts
    ]
    assignments = rows(sharded_df, "shard", "slot", "curve_index")
    assert_balanced_and_contiguous([assignment[:2] for assignment in assignments], 24)
    assert all(prev[2] <= curr[2] for prev, curr in pairwise(assignments))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(sharded_df))


def reference_hilbert_index(point, bits):
    """Compute a point's Hilbert index one level at a time, inverting or swapping the lower bits at each level."""
    point, index = list(point), 0
    for level in reversed(range(bits)):
        low_mask = 2**level - 1
        for axis in range(len(point)):
            bit = point[axis] >> level & 1
            index = 2 * index + (index + bit) % 2
            swap_mask = (point[0] ^ point[axis]) & low_mask
            point[0] ^= low_mask if bit else swap_mask
            point[axis] ^= 0 if bit else swap_mask
    return index


def test_query_matches_reference_sort_and_split_on_edge_case_documents(spark, tmp_path):
    rng = random.Random(18)
    texts = [None, "", "é" * 2_000_000, *["same"] * 197]
    columns = [
        rng.choices(values, k=200)
        for values in (["de", "en", "en", None], "aaabcdé", [None, *range(99)])
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    create_df(spark, schema, zip(count(), texts, *columns)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def quantile_bucket(value, values):
        num_smaller = (
            0
            if value is None
            else sum(other is None or other < value for other in values)
        )
        return (
            0
            if value is None
            else (2 * num_smaller + values.count(value)) * 256 // (2 * len(values))
        )

    points = zip(
        *[[quantile_bucket(value, values) for value in values] for values in columns]
    )
    sorted_ids = [
        doc_id
        for _, doc_id in sorted(
            (reference_hilbert_index(point, 8), doc_id)
            for doc_id, point in enumerate(points)
        )
    ]
    shards = [rank * 24 // 200 for rank in range(200)]
    contents = [(text or "").encode() for text in texts]
    assert rows(
        document_shards(spark, str(tmp_path)),
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        "slot",
    ) == sorted(
        (
            doc_id,
            len(contents[doc_id]) + 8,
            zlib.crc32(contents[doc_id]),
            shard,
            rank - shards.index(shard),
        )
        for rank, (doc_id, shard) in enumerate(zip(sorted_ids, shards))
    )
