import random
import zlib
from collections import defaultdict
from itertools import accumulate
from math import ceil

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import DOCS_SCHEMA, documents, with_conflicting_columns, words
from tests.support import create_df, rows
from varve.llm.differencing import Piece, alone, balance_partitions, pack_lengths
from varve.llm.packing import PackingConfig, assemble_sequences, pack_documents
from varve.llm.pieces import read_tokenizer
from varve.llm.queries import BYTE_TOKENIZER_FILE, packed_sequences, read_table


def check_contiguous_lengths(segments) -> dict:
    """Assert that each key's (key, start, length) segments are contiguous from 0 and return the total length per key."""
    ends = defaultdict(int)
    for key, start, length in sorted(segments):
        assert start == ends[key] and length > 0
        ends[key] += length
    return ends


def reference_token_ids(texts: dict) -> dict:
    tokenizer = Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER_FILE))
    return {
        doc_id: np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text in texts.items()
    }


def test_differencing_matches_textbook_example():
    singletons = [
        alone(Piece(item, 0, length)) for item, length in enumerate([8, 7, 6, 5, 4])
    ]
    assert sorted(window.load for window in balance_partitions(singletons, 2)) == [
        14,
        16,
    ]
    assert sorted(window.load for window in balance_partitions(singletons, 3)) == [
        8,
        11,
        11,
    ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 70), min_size=1, max_size=40), st.integers(1, 8))
def test_differencing_matches_dense_reference(lengths, num_windows):
    partitions = [[0] * (num_windows - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        first, second, *rest = sorted(
            partitions, key=lambda loads: loads[0] - loads[-1]
        )
        partitions = [*rest, sorted(map(sum, zip(first, reversed(second))))]
    balanced = balance_partitions(
        [alone(Piece(item, 0, length)) for item, length in enumerate(lengths)],
        num_windows,
    )
    assert sorted(window.load for window in balanced) == [
        load for load in partitions[0] if load
    ]


def test_adds_windows_before_splitting_items():
    assert sorted(pack_lengths([6, 6, 6], 10, max_padding=1)) == [
        [(item, 0, 6)] for item in range(3)
    ]
    assert len(pack_lengths([6, 6, 6], 10, max_padding=0)) == 2


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(1, 70), max_size=60),
    st.integers(1, 40),
    st.sampled_from([0, 0.05, 1]),
)
def test_packs_all_tokens_within_capacity_and_padding_limits(
    lengths, capacity, max_padding
):
    windows = pack_lengths(lengths, capacity, max_padding)
    assert check_contiguous_lengths(
        piece for window in windows for piece in window
    ) == dict(enumerate(lengths))
    assert all(
        0 < sum(piece.length for piece in window) <= capacity for window in windows
    )
    assert len(windows) <= ceil(sum(lengths) / capacity) * (1 + max_padding)


def test_pieces_reconstruct_documents_regardless_of_partitioning(spark):
    rng = random.Random(6)
    tokenizer_json = read_tokenizer(BYTE_TOKENIZER_FILE)
    texts = [
        None,
        "",
        "a <|endoftext|>  é\n",
        *(" ".join(words(rng, count)) for count in [9_000, *range(120)]),
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    config = PackingConfig(end_id=1, capacity=128, lane_bytes=4_000)
    pieces = rows(pack_documents(docs, tokenizer_json, config))
    expected = reference_token_ids(dict(enumerate(texts)))
    for doc_id, ids in expected.items():
        assert (
            b"".join(piece[3] for piece in pieces if piece[0] == doc_id)
            == ids.tobytes()
        )
    assert (
        max(
            check_contiguous_lengths(
                (*piece[5:], piece[2]) for piece in pieces
            ).values()
        )
        == 128
    )
    assert rows(pack_documents(docs.repartition(5), tokenizer_json, config)) == pieces


def test_sequences_contain_ordered_pieces_followed_by_padding(spark):
    rng = random.Random(7)
    config = PackingConfig(end_id=1, capacity=64, lane_bytes=300)
    docs = documents(
        spark, [" ".join(words(rng, count)) for count in [*range(40), *[0, 1] * 40]]
    )
    pieces = pack_documents(
        docs, read_tokenizer(BYTE_TOKENIZER_FILE), config
    ).repartition(5)
    ids = defaultdict(list)
    offsets = defaultdict(list)
    for sequence_id, offset, token_ids in rows(pieces, "sequence_id", "offset", "ids"):
        ids[sequence_id] += np.frombuffer(token_ids, "<u4").tolist()
        offsets[sequence_id].append(offset)

    assert min(map(len, ids.values())) < 64
    assert rows(assemble_sequences(pieces, config, pad_id=50_256)) == [
        (
            sequence_id,
            np.array(token_ids + [50_256] * (64 - len(token_ids)), "<u4").tobytes(),
            len(token_ids),
            offsets[sequence_id],
        )
        for sequence_id, token_ids in ids.items()
    ]
    assert rows(assemble_sequences(pieces.limit(0), config, pad_id=0)) == []


def test_packs_rows_with_duplicate_and_null_ids(spark):
    def pack(records):
        return pack_documents(
            create_df(spark, DOCS_SCHEMA, records),
            read_tokenizer(BYTE_TOKENIZER_FILE),
            PackingConfig(end_id=1),
        )

    pieces = rows(
        pack([(1, "a"), (1, "a"), (None, None)]), "offset", "length", "doc_id"
    )
    assert sorted((piece[1:] for piece in pieces), key=str) == [
        (1, None),
        (2, 1),
        (2, 1),
    ]
    assert [piece[0] for piece in pieces[1:]] == list(
        accumulate(piece[1] for piece in pieces[:-1])
    )
    assert rows(pack([])) == []


def test_heavily_duplicated_row_is_distributed_across_lanes(spark, as_if_large):
    docs = spark.range(0, 800, numPartitions=8).selectExpr(
        "7L AS doc_id", "'the same' AS text"
    )
    pieces = pack_documents(
        docs,
        read_tokenizer(BYTE_TOKENIZER_FILE),
        PackingConfig(end_id=1, lane_bytes=900),
    )
    assert rows(pieces.groupBy(F.shiftright("sequence_id", 32)).sum("length")) == [
        (lane, 300) for lane in range(8)
    ]


def test_packs_sample_documents_with_high_utilization(spark, sample_dir):
    expected = reference_token_ids(
        dict(
            read_table(spark, sample_dir, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )
    pieces = rows(packed_sequences(spark, sample_dir))
    assert check_contiguous_lengths(piece[:3] for piece in pieces) == {
        doc_id: len(ids) for doc_id, ids in expected.items()
    }
    for doc_id, start, length, checksum, total_tokens, *_ in pieces:
        assert (checksum, total_tokens) == (
            zlib.crc32(expected[doc_id][start : start + length]),
            len(expected[doc_id]),
        )
    sequence_lengths = list(
        check_contiguous_lengths((*piece[5:], piece[2]) for piece in pieces).values()
    )
    assert max(sequence_lengths) <= 2_048 and np.mean(sequence_lengths) > 0.99 * 2_048
