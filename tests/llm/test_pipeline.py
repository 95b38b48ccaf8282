import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import with_conflicting_columns, words
from tests.support import create_df, sorted_rows, rows
from varve.llm.pieces import read_tokenizer
from varve.llm.queries import BYTE_TOKENIZER_FILE

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus(spark, data_dir, records, labels) -> str:
    with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, records)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_drops_toxic_and_duplicate_texts_and_masks_secrets(
    spark, tmp_path, leftovers
):
    # The insult and the password are synthetic.
    rng = random.Random(14)
    vocabulary = words(rng, 300)
    texts = {doc_id: " ".join(rng.choices(vocabulary, k=80)) for doc_id in range(160)}
    toxic = {
        doc_id: f"grumpkin {text[:99]} grumpkin {text[99:]}"
        for doc_id, text in texts.items()
        if doc_id % 4 == 0
    }
    edge_cases = {
        200: texts[1],
        201: texts[2] + " more",
        202: None,
        203: "",
        204: "set password=hunter22 now",
        None: "hi",
    }
    long_text = " ".join(rng.choices(vocabulary, k=100_000))
    edge_cases[205] = f'{long_text} pwd = "x9!Tq2"'
    records = [*(texts | toxic | edge_cases).items(), (3, texts[3])]
    data_dir = write_corpus(
        spark, tmp_path, records, [(doc_id, int(doc_id in toxic)) for doc_id in texts]
    )

    ids_by_doc = {}
    tokenizer = Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER_FILE))
    for doc_id, _, piece in rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "start", "ids"
    ):
        ids_by_doc.setdefault(doc_id, []).extend(np.frombuffer(piece, "<u4").tolist())
    expected = {doc_id: text for doc_id, text in texts.items() if doc_id not in toxic}
    expected |= {
        202: "",
        203: "",
        204: "set password=[SECRET] now",
        205: f'{long_text} pwd = "[SECRET]"',
        None: "hi",
    }
    assert len(leftovers()) == 1
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    } == expected


def test_masking_preserves_schema_and_updates_n_chars(spark):
    # The token is synthetic.
    records = [(1, "token=abc123", "en", "a", 12), (2, None, None, None, 5), (3, "x")]
    docs = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, records))
    masked_df = corpus_pipeline.mask_secrets(spark, docs, "")
    assert masked_df.dtypes == docs.dtypes
    assert rows(masked_df, "text", "n_chars") == sorted_rows(
        [("token=[SECRET]", 14), (None, 5), ("x", None)]
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))) == []


def test_rerun_executes_only_missing_or_stale_stages(
    spark, database, tmp_path, monkeypatch
):
    calls, failing_stages = [], {2}

    def make_filter_stage(doc_id):
        def apply(_spark, docs, _data_dir):
            calls.append(doc_id)
            return docs.filter(
                "boolean(raise_error('crash'))"
                if doc_id in failing_stages
                else f"doc_id != {doc_id}"
            )

        return f"without_{doc_id}", apply

    def run_pipeline(data_dir):
        calls.clear()
        return rows(
            corpus_pipeline.run_with_checkpoints(spark, data_dir, database)[
                "without_3"
            ],
            "doc_id",
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_filter_stage(doc_id) for doc_id in (1, 2, 3)]
    )
    first_dir, second_dir = (
        write_corpus(spark, tmp_path / str(doc_id), [(1,), (2,), (3,), (doc_id,)], [])
        for doc_id in (4, 5)
    )
    with pytest.raises(Exception, match="crash"):
        run_pipeline(first_dir)
    failing_stages.clear()
    assert (run_pipeline(first_dir), calls) == ([(4,)], [2, 3])
    assert (run_pipeline(first_dir), calls) == ([(4,)], [])
    spark.sql(f"DROP VIEW {database}.after_without_2")
    assert (run_pipeline(first_dir), calls) == ([(4,)], [2, 3])
    assert (run_pipeline(second_dir), calls) == ([(5,)], [1, 2, 3])


def test_cli_prints_row_count_per_stage(spark, database, tmp_path, capsys):
    data_dir = write_corpus(
        spark, tmp_path, [(1, "one text"), (2, "One  text"), (3, "another")], []
    )
    corpus_pipeline.main(["--data-dir", data_dir, "--database", database])
    assert (
        capsys.readouterr().out
        == "toxicity: 3 rows\nnear_duplicates: 2 rows\nsecrets: 2 rows\npacking: 2 rows\n"
    )
