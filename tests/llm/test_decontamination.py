import random
import re
import string
from collections import defaultdict
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import DOCS_SCHEMA, documents, with_conflicting_columns, words
from tests.support import create_df, sorted_rows, rows
from varve.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from varve.llm.queries import (
    benchmark_leaks,
    benchmark_overlaps,
    decontaminated_documents,
    read_table,
)
from varve.llm.suffix_array import SuffixArray, SuffixSearch

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ITEMS_SCHEMA = "item_id bigint, text string"
symbols = st.lists(st.sampled_from([0, 1, 1, 1, 1, 2, 2, 2, 3]), max_size=60).map(
    lambda values: [*values, 0]
)


def tokens(text):
    return list(
        re.finditer(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_MAP),
        )
    )


def spelled(text):
    return tuple(token[0] for token in tokens(text))


def reference_overlaps(docs, items, window):
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        item_words = spelled(text)
        for start in range(max(len(item_words) - window + 1, bool(item_words))):
            items_by_ngram[item_words[start : start + window]].add(item_id)
    lengths = {len(ngram) for ngram in items_by_ngram}
    report = []
    for doc_id, text in set(docs):
        doc_words, doc_tokens, hit_positions, matched_items = (
            spelled(text),
            tokens(text),
            set(),
            set(),
        )
        for length in lengths:
            for start in range(len(doc_words) - length + 1):
                if (ngram := doc_words[start : start + length]) in items_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_items |= items_by_ngram[ngram]
        runs = [
            list(run)
            for is_hit, run in groupby(
                range(len(doc_words)), hit_positions.__contains__
            )
            if is_hit
        ]
        spans = [
            {"start": doc_tokens[run[0]].start(), "end": doc_tokens[run[-1]].end()}
            for run in runs
        ]
        report.append(
            (
                doc_id,
                len(doc_words),
                len(hit_positions),
                sorted(map(str, matched_items - {None})),
                spans,
            )
        )
    return sorted_rows(report)


def make_edge_case_tables():
    """Generate documents and benchmark items from a tiny vocabulary to produce many kinds of overlap."""
    rng = random.Random(8)

    def random_text(length):
        sampled_words = rng.choices(["a", "B", "é", "É", "7", "🙂"], k=length)
        return "".join(
            word + rng.choice([" ", " ", ", ", "\n", "_", "\0", "--"])
            for word in sampled_words
        )

    docs = [(doc_id, random_text(rng.randrange(60))) for doc_id in range(80)]
    items = [(item_id, random_text(rng.randrange(3, 14))) for item_id in range(25)]
    docs += [
        docs[0],
        (1, items[0][1] * 9),
        (None, items[1][1]),
        (90, None),
        (91, ""),
        (92, "?!"),
        (93, "Lone word"),
    ]
    items += [
        items[0],
        (2, random_text(9)),
        (None, "lone"),
        (30, None),
        (31, ""),
        (32, "absent"),
        (33, docs[5][1]),
    ]
    return docs, items


@settings(deadline=None, max_examples=200)
@given(symbols, symbols)
def test_suffix_search_finds_longest_matches_and_all_occurrences(text, pattern):
    index = SuffixArray(np.array(text, np.int32))
    sort_keys = [
        (symbol, 0 if symbol else position) for position, symbol in enumerate(text)
    ]
    assert index.order.tolist() == sorted(
        range(len(text)), key=lambda start: sort_keys[start:]
    )
    matches = SuffixSearch(index, np.array(pattern, np.int32)).longest(
        np.arange(len(pattern))
    )
    for start, (length, low, high) in enumerate(zip(*matches)):
        query = pattern[start : pattern.index(0, start)]
        lcp_lengths = [
            len(commonprefix([query, text[position:]])) for position in range(len(text))
        ]
        assert length == max(lcp_lengths)
        assert sorted(index.order[low:high]) == [
            position for position, lcp in enumerate(lcp_lengths) if lcp == length
        ]


@pytest.mark.parametrize(
    "search",
    [ContaminationConfig(4), ContaminationConfig(4, shard_bytes=300, block_bytes=700)],
)
def test_edge_cases_match_reference_regardless_of_shard_and_block_size(spark, search):
    docs, items = make_edge_case_tables()
    input_dfs = with_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, docs)
    ).repartition(3), with_conflicting_columns(create_df(spark, ITEMS_SCHEMA, items))
    result = find_contamination(*input_dfs, search)
    expected = reference_overlaps(docs, items, 4)
    assert rows(result.by_document()) == expected

    matches = defaultdict(list)
    for item_id, item_words in [
        (item_id, spelled(text)) for item_id, text in items if item_id is not None
    ]:
        for doc_id, doc_words in [(doc_id, spelled(text)) for doc_id, text in docs]:
            for item_start in range(len(item_words)):
                for doc_start in range(len(doc_words)):
                    length = len(
                        commonprefix([item_words[item_start:], doc_words[doc_start:]])
                    )
                    if length >= min(4, len(item_words)):
                        matches[str(item_id)].append(
                            (
                                -length,
                                item_start,
                                doc_id is None,
                                doc_id or 0,
                                doc_start,
                                doc_id,
                            )
                        )
    assert rows(result.by_item()) == sorted(
        (
            item_id,
            -length,
            item_start,
            doc_id,
            doc_start,
            sum(item_id in row[3] for row in expected),
        )
        for item_id in matches
        for length, item_start, _, _, doc_start, doc_id in [min(matches[item_id])]
    )


def test_drop_contaminated_preserves_clean_rows_duplicates_and_columns(
    spark, as_if_large
):
    texts = ["One two, THREE!", "one two", "one two", None, "", "x one two three"]
    docs = with_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, [(None, text) for text in texts])
    ).withColumn("_digest", F.lit(1))
    clean_df = drop_contaminated(
        docs, create_df(spark, ITEMS_SCHEMA, [(1, "one two three")])
    )
    assert clean_df.columns == docs.columns
    assert rows(clean_df, "text") == [("",), ("one two",), ("one two",), (None,)]


def test_long_repetitive_texts_are_searched_without_truncation(spark):
    passage = " ".join(words(random.Random(1), 5_000))
    docs = documents(spark, ["la " * 400_000 + passage, "la " * 9])
    result = find_contamination(
        docs, create_df(spark, ITEMS_SCHEMA, [(1, "la " * 2_000), (2, passage)])
    )
    assert rows(result.by_document().drop("spans")) == [
        (0, 405_000, 405_000, ["1", "2"]),
        (1, 9, 0, []),
    ]
    assert rows(result.by_item()) == [
        ("1", 2_000, 0, 0, 0, 1),
        ("2", 5_000, 0, 0, 400_000, 1),
    ]


def test_handles_empty_documents_or_benchmark_table(spark):
    docs = documents(spark, ["a b", None])
    items = create_df(spark, ITEMS_SCHEMA, [(1, "a")])
    assert rows(find_contamination(docs, items.limit(0)).by_document()) == [
        (0, 2, 0, [], []),
        (1, 0, 0, [], []),
    ]
    assert rows(find_contamination(docs.limit(0), items).by_document()) == []


def test_queries_match_reference_on_sample_data(spark, sample_dir):
    docs = rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = reference_overlaps(
        docs, rows(read_table(spark, sample_dir, "benchmark")), 10
    )
    assert rows(benchmark_overlaps(spark, sample_dir).drop("spans")) == [
        (
            doc_id,
            token_count,
            hit_count,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            hit_count > 0,
        )
        for doc_id, token_count, hit_count, item_ids, _ in expected
    ]
    leaked_items = {(item_id,) for *_, item_ids, _ in expected for item_id in item_ids}
    assert (
        rows(benchmark_leaks(spark, sample_dir), "item") == sorted(leaked_items) != []
    )
    clean_ids = {doc_id for doc_id, _, hit_count, *_ in expected if not hit_count}
    all_rows = rows(read_table(spark, sample_dir, "documents"))
    assert (
        rows(decontaminated_documents(spark, sample_dir))
        == [row for row in all_rows if row[0] in clean_ids]
        != all_rows
    )
