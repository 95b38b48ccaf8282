import random
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCS_SCHEMA,
    column,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import create_df, sorted_rows, rows
from varve.llm import toxicity
from varve.llm.queries import (
    HOLDOUT_PREDICATE,
    read_table,
    train_toxicity_model,
    toxicity_scores,
)
from varve.llm.tokens import tokenize
from varve.llm.toxicity import (
    TrainingLimits,
    ToxicityModel,
    drop_toxic,
    fit_on_documents,
    fit_on_spans,
    score_toxicity,
)

# Synthetic insults used as toxic tokens in these tests.
INSULTS = ["grumpkin", "grumpface", "snarkwit"]
VOCABULARY = words(random.Random(9), 400)
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_text(seed: int, insults: int = 0, length: int = 60) -> str:
    rng = random.Random(seed)
    tokens = rng.choices(VOCABULARY, k=length) + rng.choices(INSULTS, k=insults)
    return " ".join(rng.sample(tokens, len(tokens)))


TRAINING_TEXTS = [make_text(seed, insults=2 * (seed % 4 == 0)) for seed in range(240)]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(242)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (4, 1),
    ]
    return fit_on_documents(
        with_conflicting_columns(documents(spark, [*TRAINING_TEXTS, None, ""])),
        create_df(spark, LABELS_SCHEMA, labels),
    )


def test_learns_toxic_spans_from_document_labels(spark, model):
    texts = [
        make_text(1_000),
        "😀 "
        + make_text(1_001)
        + "\nGRUMPKIN, snarkwit! "
        + make_text(1_002)
        + " grumpface",
    ]
    clean, toxic = column(score_toxicity(documents(spark, texts), model), "toxicity")
    assert clean["score"] < 0.1 and clean["spans"] == [] and toxic["score"] > 0.9
    assert [texts[1][span["start"] : span["end"]] for span in toxic["spans"]] == [
        "GRUMPKIN, snarkwit",
        "grumpface",
    ]


def test_drops_only_toxic_rows_from_edge_case_input(spark, model):
    long_text = "\n".join(make_text(seed) for seed in range(4_000))
    clean_records = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (None, make_text(7)),
        (5, make_text(8)),
        (5, make_text(8)),
    ]
    docs = with_conflicting_columns(
        create_df(
            spark,
            DOCS_SCHEMA,
            [
                *clean_records,
                (6, long_text + "\n" + make_text(1, 6)),
                (None, make_text(9, 2)),
            ],
        )
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and rows(
        filtered_df, "doc_id", "text"
    ) == sorted_rows(clean_records)
    assert column(
        score_toxicity(docs.filter("doc_id < 4"), model), "toxicity.score"
    ) == [0, 0, 0]
    assert rows(drop_toxic(documents(spark, []), model)) == []


def reference_score_and_spans(model, text):
    """Compute a text's score and spans with a naive token-by-token forward-backward pass over each line."""
    transitions = np.exp(model.tagger.transitions.astype(float))
    marginals = []
    spans = []
    (tokens,) = tokenize([text])
    scores = model.tagger.scores(toxicity._extract_features(tokens)).astype(float)
    for line in re.finditer(".+", text):
        first, stop = tokens.start.searchsorted(line.span())
        emissions = np.exp(scores[first:stop])
        forward, backward = [np.array([1.0, 0.0])], [np.ones(2)]
        for forward_emission, backward_emission in zip(emissions, emissions[::-1]):
            forward.append(
                forward[-1] @ transitions * forward_emission / forward[-1].sum()
            )
            backward.append(
                transitions @ (backward_emission * backward[-1]) / backward[-1].sum()
            )
        line_marginals = [
            alpha[1] * beta[1] / (alpha @ beta)
            for alpha, beta in zip(forward[1:], backward[-2::-1])
        ]
        runs = [
            list(run)
            for is_toxic, run in groupby(
                range(len(line_marginals)), lambda i: line_marginals[i] >= 0.5
            )
            if is_toxic
        ]
        spans += [
            (tokens.start[first + run[0]], tokens.end[first + run[-1]]) for run in runs
        ]
        marginals += line_marginals
    sum_of_squares = np.square(marginals).sum()
    features = [
        1,
        max(marginals, default=0),
        np.log1p(sum_of_squares),
        np.log1p(100 * sum_of_squares / max(len(marginals), 100)),
    ]
    return (
        pytest.approx(bool(marginals) / (1 + np.exp(-model.calibration @ features))),
        spans,
    )


def test_query_matches_reference_forward_backward(spark, tiny_dir):
    model = train_toxicity_model(spark, tiny_dir)
    texts = column(read_table(spark, tiny_dir, "documents"), "text")
    expected = [reference_score_and_spans(model, text or "") for text in texts]
    assert any(spans for _, spans in expected)
    assert [
        row[1:]
        for row in rows(toxicity_scores(spark, tiny_dir), "doc_id", "score", "spans")
    ] == [
        (score, ",".join(f"{start}:{end}" for start, end in spans))
        for score, spans in expected
    ]


def test_predictions_are_independent_of_chunk_size(model, monkeypatch):
    texts = [
        make_text(1, 9, 200),
        "",
        f"{make_text(2, 30)}\n{make_text(3, 30)}".replace(" ", ","),
        "x" * 99 + " grumpkin",
    ]
    expected = [reference_score_and_spans(model, text) for text in texts]
    monkeypatch.setattr("varve.llm.tokens.SLAB_CHARACTERS", 13)
    monkeypatch.setattr("varve.llm.crf.BLOCK_TOKENS", 3)
    results = model(pa.array(texts)).to_pylist()
    assert [
        (result["score"], [(span["start"], span["end"]) for span in result["spans"]])
        for result in results
    ] == expected


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    texts = pa.array(TRAINING_TEXTS[:20])
    assert ToxicityModel.load(spark, f"{tmp_path}/model")(texts) == model(texts)


def test_learns_from_span_labels(spark):
    examples = [
        (text, [match.span() for match in re.finditer("|".join(INSULTS), text)])
        for text in TRAINING_TEXTS
    ]
    examples_df = create_df(
        spark,
        "text string, spans array<struct<start: int, end: int>>",
        [*examples, (None, []), ("a", None)],
    )
    model = fit_on_spans(examples_df, TrainingLimits(documents=50))
    scores = column(
        score_toxicity(documents(spark, [make_text(500), make_text(501, 2)]), model),
        "toxicity.score",
    )
    assert scores[0] < 0.3 < scores[1]


def test_near_duplicate_toxic_documents_do_not_bias_benign_words(spark):
    rare_words = " ".join(words(random.Random(10), 40))
    texts = TRAINING_TEXTS + [f"{rare_words} snarkwit {i}" for i in range(60)]
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id % 4 == 0 or doc_id >= 240)) for doc_id in range(300)],
    )
    model = fit_on_documents(documents(spark, texts), labels)
    assert (
        column(score_toxicity(documents(spark, [rare_words]), model), "toxicity.score")[
            0
        ]
        < 0.3
    )


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(1, 0)]])
def test_drops_nothing_when_training_labels_lack_a_class(spark, labels):
    docs = documents(spark, TRAINING_TEXTS[:2])
    assert (
        drop_toxic(
            docs, fit_on_documents(docs, create_df(spark, LABELS_SCHEMA, labels))
        ).count()
        == 2
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = read_table(spark, sample_dir, "labels")
    scores = toxicity_scores(spark, sample_dir)
    outcomes = rows(
        scores.filter("held_out").join(labels, "doc_id"), "toxic", "predicted"
    )
    true_positives = outcomes.count((1, 1))
    misclassified = outcomes.count((1, 0)) + outcomes.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + misclassified) > 0.8

    read_table(spark, sample_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels.withColumn(
        "toxic", F.expr(f"if({HOLDOUT_PREDICATE}, 1 - toxic, toxic)")
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert column(toxicity_scores(spark, str(tmp_path)), "score") == pytest.approx(
        column(scores, "score")
    )
