import json
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import DOCS_SCHEMA, column, documents, with_conflicting_columns
from tests.support import create_df, sorted_rows, get_physical_plan, rows
from varve.llm.bpe import (
    BpeDecoder,
    BpeEncoder,
    decode_ids,
    encode_texts,
    apply_bpe_merges,
    round_trip_texts,
)
from varve.llm.pieces import PieceCache, read_tokenizer
from varve.llm.queries import (
    BYTE_TOKENIZER_FILE,
    WORD_TOKENIZER_FILE,
    bpe_round_trip,
    read_table,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x00\x85\xa0 　́",
    *["  ", "'s", "'LL", "<|endoftext|>", "ΑΣ", "İ", "é", "ab", "7", ".", ","],
]
TEXT_STRATEGY = st.lists(
    st.one_of(st.sampled_from(EDGE_CASE_FRAGMENTS), st.characters(codec="utf-8")),
    max_size=25,
).map("".join)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER_FILE, BYTE_TOKENIZER_FILE])
def codec(request):
    tokenizer_json = read_tokenizer(request.param)
    return (
        Tokenizer.from_str(tokenizer_json),
        PieceCache(BpeEncoder(tokenizer_json), capacity=2_000),
        BpeDecoder(tokenizer_json),
    )


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_encode_and_decode_match_reference_tokenizer(codec, texts):
    reference_tokenizer, cache, decode = codec
    ids = cache.encode(pa.array(["skipped", *texts])[1:])
    assert ids.to_pylist() == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert decode(ids).to_pylist() == [
        reference_tokenizer.decode(row_ids, skip_special_tokens=False)
        for row_ids in ids.to_pylist()
    ]


def test_merges_apply_by_rank_then_position_and_skip_stale_entries():
    assert apply_bpe_merges([1, 1, 1], {(1, 1): 0}, [2]) == [2, 1]
    assert apply_bpe_merges([1, 2, 3], {(2, 3): 0, (1, 2): 1}, [23, 12]) == [1, 23]
    assert apply_bpe_merges(
        [1, 2, 3, 4], {(2, 3): 0, (1, 2): 1, (23, 4): 2, (1, 23): 3}, [23, 12, 234, 123]
    ) == [1, 234]


def test_round_trip_handles_edge_case_rows(spark):
    tokenizer_json = read_tokenizer(BYTE_TOKENIZER_FILE)
    records = [(1, None), (2, ""), (3, "a" * 100_000), (4, "héllo  wörld\n" * 250_000)]
    records += [(5, "x"), (5, "x"), (None, " ")]
    decoded_df = decode_ids(
        encode_texts(
            with_conflicting_columns(create_df(spark, DOCS_SCHEMA, records)),
            tokenizer_json,
        ),
        tokenizer_json,
    )
    assert rows(decoded_df, "doc_id", "decoded") == sorted_rows(
        (doc_id, text or "") for doc_id, text in records
    )
    assert (
        rows(
            decode_ids(
                encode_texts(documents(spark, []), tokenizer_json), tokenizer_json
            )
        )
        == []
    )


def test_single_udf_round_trip_matches_encode_then_decode(spark):
    tokenizer_json = read_tokenizer(WORD_TOKENIZER_FILE)
    records = [
        (1, None),
        (2, ""),
        (3, "It's <|endoftext|>  Größe 12\n" * 20_000),
        (5, "x"),
        (5, "x"),
        (None, " "),
    ]
    docs = with_conflicting_columns(create_df(spark, DOCS_SCHEMA, records))
    round_trip_df = round_trip_texts(docs, tokenizer_json, output="ids").select(
        "doc_id", "ids.ids", "ids.decoded"
    )
    assert get_physical_plan(round_trip_df).count("ArrowEvalPython") == 1
    assert rows(round_trip_df) == rows(
        decode_ids(encode_texts(docs, tokenizer_json), tokenizer_json),
        "doc_id",
        "ids",
        "decoded",
    )
    assert rows(round_trip_texts(documents(spark, []), tokenizer_json)) == []


def test_decode_skips_unknown_and_null_ids(spark):
    ids_df = create_df(
        spark,
        "doc_id int, ids array<int>",
        [(0, None), (1, [0, None, -1, 10**6, 1]), (2, [127])],
    )
    assert column(
        decode_ids(ids_df, read_tokenizer(BYTE_TOKENIZER_FILE)), "decoded"
    ) == ["", '!"', "�"]


@pytest.mark.parametrize(
    "option, value", [("add_prefix_space", True), ("use_regex", False)]
)
def test_rejects_tokenizer_incompatible_with_piecewise_encoding(
    tmp_path, option, value
):
    config = json.loads(read_tokenizer(BYTE_TOKENIZER_FILE))
    config["pre_tokenizer"][option] = value
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        read_tokenizer("changed.json", str(tmp_path))


def test_query_digests_match_reference_on_sample_data(spark, tiny_dir):
    reference_tokenizer = Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER_FILE))
    expected = []
    for doc_id, text in (
        read_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert rows(bpe_round_trip(spark, tiny_dir)) == sorted_rows(expected)
