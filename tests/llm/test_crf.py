import re
from itertools import pairwise, product

import numpy as np
import pytest

from varve.llm import crf, tokens
from varve.llm.crf import Crf, train_crf

SEQUENCE_LENGTHS = np.array([3, 1, 5, 3, 2])


@pytest.fixture
def model():
    rng = np.random.default_rng(7)
    return Crf(
        np.arange(6, dtype=np.uint64), rng.normal(size=(7, 3)), rng.normal(size=(3, 3))
    )


@pytest.mark.parametrize("block_tokens", [512, 2, 1])
def test_marginals_and_viterbi_match_brute_force(model, monkeypatch, block_tokens):
    monkeypatch.setattr(crf, "BLOCK_TOKENS", block_tokens)
    monkeypatch.setattr(crf, "BATCH_TOKENS", 3 * block_tokens)
    features = np.random.default_rng(8).integers(
        9, size=(2, SEQUENCE_LENGTHS.sum()), dtype=np.uint64
    )
    marginals = model.marginals(model.scores(features), SEQUENCE_LENGTHS)
    best_labels = model.viterbi(model.scores(features), SEQUENCE_LENGTHS)
    for start, stop in pairwise([0, *np.cumsum(SEQUENCE_LENGTHS)]):
        emissions = model.weights[np.minimum(features[:, start:stop], 6)].sum(axis=0)
        paths = np.array(list(product(range(3), repeat=stop - start)))
        transition_scores = model.transitions[
            np.pad(paths, ((0, 0), (1, 0)))[:, :-1], paths
        ]
        path_weights = np.exp(
            (emissions[np.arange(stop - start), paths] + transition_scores).sum(axis=1)
        )
        assert best_labels[start:stop].tolist() == paths[path_weights.argmax()].tolist()
        assert np.allclose(
            marginals[:, start:stop],
            [
                path_weights @ (paths == label) / path_weights.sum()
                for label in range(3)
            ],
        )


def test_long_sequence_does_not_overflow_or_underflow(model):
    scores = model.scores(np.zeros((4, 20_000), np.uint64))
    assert np.allclose(model.marginals(scores, np.array([20_000])).sum(axis=0), 1)


def test_viterbi_breaks_ties_consistently_across_blocks_and_respects_allowed_transitions():
    alternating_model = Crf(
        np.zeros(0, np.uint64),
        np.zeros((1, 3)),
        np.where([[0, 1, 1], [0, 0, 1], [0, 1, 0]], 0, -np.inf),
    )
    labels = alternating_model.viterbi(np.zeros((2_001, 3)), np.array([2_001]))
    assert labels.all() and np.diff(labels).all()


def test_training_learns_transitions_when_features_are_uninformative():
    features = np.zeros((1, 120), np.uint64)
    labels = np.tile([1, 2, 0], 40)
    lengths = np.full(20, 6)
    trained_model = train_crf(features, labels, lengths, 3, 0.1)
    assert (
        trained_model.viterbi(trained_model.scores(features), lengths).tolist()
        == labels.tolist()
    )


@pytest.mark.parametrize(
    "fine, pattern", [(False, r"[^\W_]+"), (True, r"[^\W\d_]+|\d+|\S")]
)
def test_token_offsets_are_preserved_across_batches(fine, pattern):
    texts = [
        "",
        "Ünï 😀b2b, x_y\n\n7..",
        "word 42 " * (tokens.SLAB_CHARACTERS // 7) + "end",
        " ",
        "ÜNÏ",
    ]
    batches = list(tokens.tokenize(texts, fine))
    spans = [
        token for batch in batches for token in zip(batch.row, batch.start, batch.end)
    ]
    assert spans == [
        (row, *match.span())
        for row, text in enumerate(texts)
        for match in re.finditer(pattern, text)
    ]
    assert len(batches) == 3 and batches[0].hashes()[0] == batches[-1].hashes()[-1]
    lengths = [
        length
        for lines in tokens.tokenize_lines(texts, tokens.Tokens.hashes, fine)
        for length in lines.lengths
    ]
    assert lengths == [
        count
        for line in "\n".join(texts).split("\n")
        if (count := len(re.findall(pattern, line)))
    ]
