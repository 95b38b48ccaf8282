import random
import re
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns, words
from tests.support import create_df, rows
from varve.llm.collocations import (
    CollocationConfig,
    _score_weakest_splits,
    mine_collocations,
)
from varve.llm.prefix_free import (
    ChunkingConfig,
    build_chunk_dictionary,
    find_frequent_ngrams,
    count_words_by_group,
)
from varve.llm.queries import phrase_collocations, read_table
from varve.operators.bloom import BLOOM_BYTES_KEY
from varve.scratch import stage
from varve.session import session_settings

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TEXTS_SCHEMA = "lang string, text string"


def reference_ngram_counts(records, max_words):
    counts = defaultdict(Counter)
    for lang, text in records:
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWERCASE_MAP)
        ):
            tokens = re.findall(r"[^\x20\x09]+", clause)
            for length in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    zip(*[tokens[offset:] for offset in range(length)])
                )
    return counts


def reference_collocations(records, config):
    report = []
    for lang, counts in reference_ngram_counts(records, config.max_words).items():
        total = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = [
            phrase
            for phrase in counts
            if len(phrase) > 1 and counts[phrase] >= config.min_count
        ]
        covered = {
            longer[start:stop]
            for longer in candidates
            for stop in range(len(longer) + 1)
            for start in range(stop)
            if stop - start < len(longer)
            and 100 * counts[longer]
            >= config.covered_percent * counts[longer[start:stop]]
        }
        scored = []
        for phrase in set(candidates) - covered:
            split_counts = [
                (counts[phrase[:split]], counts[phrase[split:]])
                for split in range(1, len(phrase))
            ]
            scores = [
                1000 * counts[phrase] * total // (left * right)
                for left, right in split_counts
            ]
            scored.append(
                (
                    " ".join(phrase),
                    counts[phrase],
                    *split_counts[scores.index(min(scores))],
                    total,
                    min(scores),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        report += [
            (lang, rank, *row) for rank, row in enumerate(scored[: config.top], 1)
        ]
    return sorted(report)


def make_edge_case_corpus():
    """Generate a small-vocabulary corpus with shared passages, duplicates, nulls and one very long line."""
    rng = random.Random(3)
    vocabulary = [
        "a",
        "B",
        "é",
        "É",
        "🙂",
        "￮",
        "x\0y",
        "\xa0",
        "sameeight-one-sameeight",
        "sameeight-two-sameeight",
    ]
    separators = [" "] * 30 + [
        "\t",
        "  ",
        ". ",
        ",",
        "\n",
        "\x0b",
        "\x0c",
        "\r\n",
        "?!",
        " ; ",
    ]
    passage = " ".join(words(rng, 40))

    def random_text(length):
        return "".join(
            rng.choice(vocabulary) + rng.choice(separators) for _ in range(length)
        )

    records = [
        (
            rng.choice(["en", "und", None, ""]),
            random_text(60) + passage + random_text(9),
        )
        for _ in range(60)
    ]
    return [
        *records,
        *records[:5],
        ("en", None),
        (None, ""),
        ("de", " . "),
        ("fr", "la " * 30_000),
        ("es", "uno"),
    ]


@pytest.mark.parametrize(
    "parsing", [ChunkingConfig(), ChunkingConfig(4, 1, 1), ChunkingConfig(6, 1_000, 3)]
)
def test_counts_are_independent_of_chunking_config(spark, parsing):
    records = [(lang or "", text or "") for lang, text in make_edge_case_corpus()]
    dictionary_df = stage(
        build_chunk_dictionary(
            create_df(spark, "group string, text string", records).repartition(3),
            parsing,
        )
    )
    expected_counts = reference_ngram_counts(records, 5)
    assert rows(find_frequent_ngrams(dictionary_df, 5, 3)) == sorted(
        (lang, " ".join(phrase), count)
        for lang in expected_counts
        for phrase, count in expected_counts[lang].items()
        if count >= 3
    )
    expected_totals = {
        lang: counts.total()
        for lang, counts in reference_ngram_counts(records, 1).items()
        if counts
    }
    assert dict(rows(count_words_by_group(dictionary_df))) == expected_totals


def test_dictionary_deduplicates_repeated_passages_and_bounds_chunk_size(spark):
    rng = random.Random(5)
    passage = " ".join(words(rng, 2_000))
    records = [
        ("", " ".join([*words(rng, prefix_length), passage]))
        for prefix_length in range(50)
    ] + [("", "la " * 100_000)]
    dictionary_df = build_chunk_dictionary(
        create_df(spark, "group string, text string", records), ChunkingConfig()
    )
    chunk_sizes = [chunk.count(" ") for (chunk,) in rows(dictionary_df, "chunk")]
    assert sum(chunk_sizes) < 8_000 and max(chunk_sizes) <= 260


@pytest.mark.parametrize(
    "mining",
    [
        CollocationConfig(min_count=3, top=40),
        CollocationConfig(7, 4, covered_percent=30),
    ],
)
def test_collocations_match_reference_on_edge_cases(spark, as_if_large, mining):
    conflicting_columns = {
        name: F.lit(1)
        for name in ("group", "chunk", "phrase", "total", "score", "salt")
    }
    docs = with_conflicting_columns(
        create_df(spark, TEXTS_SCHEMA, make_edge_case_corpus())
    ).withColumns(conflicting_columns)
    # An undersized Bloom filter passes everything, which must only affect performance, not the results.
    with session_settings(spark, {BLOOM_BYTES_KEY: "8"} if mining.top == 40 else {}):
        assert rows(mine_collocations(docs, mining)) == reference_collocations(
            make_edge_case_corpus(), mining
        )


@pytest.mark.parametrize("records", [[], [(None, None), ("en", ""), ("en", "word")]])
def test_input_without_phrases_returns_no_collocations(spark, records):
    assert (
        rows(
            mine_collocations(
                create_df(spark, TEXTS_SCHEMA, records), CollocationConfig(min_count=1)
            )
        )
        == []
    )


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**15 + 7
    left_count = 3 * 10**15 + 1
    right_count = 10**16 + 3
    total = 2 * 10**17 - 1
    candidates_df = create_df(
        spark,
        "group string, phrase string, count bigint, words int",
        [("", "a b", phrase_count, 2)],
    )
    counts_df = create_df(
        spark,
        "group string, phrase string, count bigint",
        [("", "a", left_count), ("", "b", right_count)],
    )
    scored_df = _score_weakest_splits(
        candidates_df,
        counts_df,
        create_df(spark, "group string, total bigint", [("", total)]),
    )
    assert rows(scored_df, "score") == [
        (1000 * phrase_count * total // (left_count * right_count),)
    ]


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    result_df = phrase_collocations(spark, sample_dir)
    expected = reference_collocations(
        rows(read_table(spark, sample_dir, "documents"), "lang", "text"),
        CollocationConfig(),
    )
    assert result_df.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {dtype for _, dtype in result_df.drop("lang", "phrase").dtypes} == {"bigint"}
    assert rows(result_df) == expected != []
