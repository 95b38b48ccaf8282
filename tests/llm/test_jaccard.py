import random
import re
from itertools import combinations

import pytest

from tests.llm.support import DOCS_SCHEMA, documents, with_conflicting_columns, words
from tests.support import collect_plan_nodes, create_df, sorted_rows, rows
from varve.llm import heavy_light, queries
from varve.llm.heavy_light import (
    JaccardThreshold,
    choose_size_boundary,
    link_sets,
    build_prefixes,
)
from varve.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_join
from varve.session import session_settings

SETS_SCHEMA = "set_id bigint, size bigint, shingles array<bigint>"


def shingles(text, length):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + length])
        for start in range(max(1, len(tokens) - length + 1))
    } - {()}


def reference_components(sets: dict, percent: int) -> dict:
    """Map each set's key to the smallest key in its connected component, using an all-pairs comparison."""
    labels = {key: key for key in sets}
    for (left_key, left_set), (right_key, right_set) in combinations(sets.items(), 2):
        overlap = len(left_set & right_set)
        if (
            overlap
            and 100 * overlap >= percent * (len(left_set) + len(right_set) - overlap)
            and labels[left_key] != labels[right_key]
        ):
            new_label, old_label = sorted([labels[left_key], labels[right_key]])
            labels = {
                key: new_label if label == old_label else label
                for key, label in labels.items()
            }
    return labels


def reference_jaccard_components(texts: dict, length: int, percent: int) -> list[tuple]:
    sets = {key: shingles(text, length) for key, text in texts.items()}
    return sorted_rows(
        (key, len(sets[key]), label)
        for key, label in reference_components(sets, percent).items()
    )


def make_near_duplicate_sets(rng, families: int, elements: int) -> list[frozenset]:
    """Generate families of sets by slightly mutating earlier members, so many pairs fall near the threshold."""
    sets = []
    for _ in range(families):
        family = [
            set(rng.sample(range(elements), rng.choice([2, 4, 5, 9, 14, 20, 40])))
        ]
        for _ in range(rng.choice([1, 5, 30])):
            family.append(
                rng.choice(family) ^ set(rng.sample(range(elements), rng.randint(1, 4)))
            )
        sets += family
    return list(dict.fromkeys(map(frozenset, filter(None, sets))))


def create_sets_df(spark, sets):
    return create_df(
        spark,
        SETS_SCHEMA,
        [(key, len(members), list(members)) for key, members in enumerate(sets)],
    )


@pytest.mark.parametrize("heavy_from, percent", [(0, 80), (15, 70), (1_000, 85)])
def test_components_are_independent_of_size_boundary(
    spark, monkeypatch, heavy_from, percent
):
    monkeypatch.setattr(heavy_light, "SLICE_SETS", 4)
    sets = make_near_duplicate_sets(random.Random(percent), families=50, elements=60)
    labels = dict(
        rows(
            link_sets(
                create_sets_df(spark, sets), JaccardThreshold(percent), heavy_from
            )
        )
    )
    min_key_by_label = {}
    actual = {
        key: min_key_by_label.setdefault(labels.get(key, key), key)
        for key in range(len(sets))
    }
    assert actual == reference_components(dict(enumerate(sets)), percent)


def test_size_boundary_separates_small_common_sets_from_large_near_duplicates(spark):
    rng = random.Random(3)
    threshold = JaccardThreshold(70)
    small_sets = [rng.sample(range(60), 8) for _ in range(1_500)]
    large_sets = [rng.sample(range(1_000, 1_210), 200) for _ in range(30)]
    assert (
        choose_size_boundary(
            build_prefixes(create_sets_df(spark, small_sets + large_sets), threshold),
            threshold,
        )
        == 9
    )


def test_large_near_duplicate_cluster_verifies_linear_number_of_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = heavy_light._verify

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(heavy_light, "_verify", verify_spy)
    rng = random.Random(4)
    near_duplicates = [[*rng.sample(range(100), 97), 1_000 + i] for i in range(2_000)]
    labels = rows(
        link_sets(create_sets_df(spark, near_duplicates), JaccardThreshold(85)), "label"
    )
    assert len(labels) == 2_000 and len(set(labels)) == 1
    assert sum(pair_counts) < 4_000


def test_components_match_brute_force_on_edge_cases(spark, as_if_large):
    rng = random.Random(5)
    long_words = words(rng, 60_000)
    base_words = words(rng, 23)
    passage = words(rng, 60)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE\x0b",
        "one two",
        "one two",
        "É",
        "é",
        "a a a a",
        "a a a a a a",
    ]
    texts += map(
        " ".join,
        [
            long_words,
            long_words[5_000:],
            base_words,
            base_words[:20],
            base_words[4:],
            base_words[3:] + ["tail"],
        ],
    )
    texts += [
        " ".join(passage + words(rng, suffix_length))
        for suffix_length in range(0, 40, 2)
    ]
    components_df = jaccard_components(
        with_conflicting_columns(documents(spark, texts)), words=4, percent=85
    )
    assert rows(components_df) == reference_jaccard_components(
        dict(enumerate(texts)), 4, 85
    )


def test_join_returns_all_similar_pairs_of_distinct_sets(spark):
    sets = make_near_duplicate_sets(random.Random(16), families=30, elements=60)
    texts = [" ".join(map(str, members)) for members in sets]
    records = [*enumerate(texts), (3, texts[3]), (1_000, f" {texts[5]}"), (1_001, None)]
    members_df, links_df = jaccard_join(
        create_df(spark, DOCS_SCHEMA, records), words=1, percent=75
    )
    assert rows(members_df) == sorted_rows(
        (doc_id, 5 if doc_id == 1_000 else doc_id) for doc_id, _ in records
    )
    pairs = [
        (left_id, right_id, len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(enumerate(sets), 2)
    ]
    assert rows(links_df) == [pair for pair in pairs if pair[2] >= 0.75]


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (
        " ".join(words(random.Random(seed), 50)) for seed in range(3)
    )
    expected = [(3, text_a), (3, text_b), (None, text_c), (8, None), (8, None), (9, "")]
    docs = with_conflicting_columns(
        create_df(
            spark,
            DOCS_SCHEMA,
            [
                *expected,
                (3, text_a),
                (None, text_a),
                (4, text_a + " more"),
                (None, text_c),
            ],
        )
    )
    result_df = drop_near_duplicates(docs)
    assert result_df.columns == docs.columns and rows(
        result_df, "doc_id", "text"
    ) == sorted_rows(expected)


def test_empty_input_returns_no_components(spark):
    assert rows(jaccard_components(documents(spark, []))) == []


def test_rejects_threshold_of_50_percent():
    with pytest.raises(ValueError):
        JaccardThreshold(50)


def test_query_matches_brute_force_on_sample_data(spark, tiny_dir):
    texts = dict(
        queries.read_table(spark, tiny_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert rows(
        queries.near_duplicate_components(spark, tiny_dir)
    ) == reference_jaccard_components(texts, 4, 85)


def test_skewed_shingle_is_split_across_tasks(spark, as_if_large):
    shingles_expr = "array(0L, xxhash64(id div 2), xxhash64(id, 1)) AS shingles"
    sets_df = spark.range(0, 30_000, numPartitions=16).selectExpr(
        "xxhash64(id) AS set_id", "3L AS size", shingles_expr
    )
    # AQE thresholds for splitting skewed partitions, scaled down from hundreds of megabytes.
    skew_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with session_settings(spark, skew_conf):
        shuffle_reads = collect_plan_nodes(
            build_prefixes(sets_df, JaccardThreshold(60)), "AQEShuffleRead"
        )
    (partition_specs,) = [
        read.partitionSpecs() for read in shuffle_reads if read.hasSkewedPartition()
    ]
    sizes = [partition_specs.apply(i).dataSize() for i in range(partition_specs.size())]
    sizes = [size if isinstance(size, int) else size.get() for size in sizes]
    assert max(sizes) < sum(sizes) / 20
