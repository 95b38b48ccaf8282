"""A linear-chain conditional random field (CRF), vectorized over batches of sequences.

Features are a matrix of 64-bit keys with one row per template and one column per token. Label 0 is the
background label and the implicit start state of every sequence. See Lafferty, McCallum and Pereira (ICML 2001).

Decoding takes one array operation per token position, so long sequences are split into blocks and decoded in
parallel. Transfer matrices give each block its left and right context, so splitting does not change the result.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from varve.llm.hashing import mix64
from varve.llm.runtime import lengths_to_offsets, ranges

BLOCK_TOKENS = 512

# Approximate number of tokens per decoding batch.
BATCH_TOKENS = 1 << 18


def feature_keys(templates: Sequence[np.ndarray]) -> np.ndarray:
    """Stack 64-bit feature values, salted per template so equal values get different keys across templates."""
    keys = np.stack(templates)
    keys ^= mix64(np.arange(len(templates), dtype=np.uint64))[:, None]
    return keys


class PackedSequences:
    """A time-major layout of concatenated sequences, so that one step advances all of them.

    Sequences are sorted by descending length. The tokens at each position form a contiguous slice, and their
    predecessors are a prefix of the previous slice. ``slots`` maps each token to its packed index, and ``ranks``
    maps each sequence to its sorted index.
    """

    def __init__(self, lengths: np.ndarray):
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        offsets = lengths_to_offsets(batch_sizes)
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        positions = np.arange(offsets[-1]) - np.repeat(
            lengths_to_offsets(lengths)[:-1], lengths
        )
        self.slots = offsets[positions] + np.repeat(ranks, lengths)
        self.tokens = np.empty_like(self.slots)
        self.tokens[self.slots] = np.arange(len(self.slots))
        self.heads = slice(0, len(lengths))
        self.ranks = ranks
        self._offsets = offsets.tolist()

    def steps(self, backwards: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield the (previous, current) slot slices for each position after the first."""
        positions = range(1, len(self._offsets) - 1)
        for position in reversed(positions) if backwards else positions:
            prev_start, start, stop = self._offsets[position - 1 : position + 2]
            yield slice(prev_start, prev_start + stop - start), slice(start, stop)


class SequenceBlocks:
    """The ``scores`` of concatenated sequences, split into blocks. ``runs`` lists each split sequence's blocks."""

    def __init__(self, scores: np.ndarray, lengths: np.ndarray):
        block_counts = -(-lengths // BLOCK_TOKENS)
        offsets = lengths_to_offsets(block_counts)
        self.scores = scores
        self.lengths = np.full(offsets[-1], BLOCK_TOKENS)
        self.lengths[offsets[1:] - 1] = (lengths - 1) % BLOCK_TOKENS + 1
        self.starts = lengths_to_offsets(self.lengths)
        self.runs = [
            range(*offsets[seq : seq + 2]) for seq in np.flatnonzero(block_counts > 1)
        ]

    def batches(
        self, block_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, PackedSequences, np.ndarray, np.ndarray]]:
        """Yield batches of ``block_ids`` with their packed layout and the token index and scores of each slot."""
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(self.lengths[block_ids]) // BATCH_TOKENS))
            + 1
        )
        for batch_ids in filter(len, np.split(block_ids, split_points)):
            packed = PackedSequences(self.lengths[batch_ids])
            tokens = ranges(self.starts[batch_ids], self.lengths[batch_ids])[
                packed.tokens
            ]
            yield batch_ids, packed, tokens, np.ascontiguousarray(
                self.scores.take(tokens, axis=0).T
            )


@dataclass(frozen=True)
class Crf:
    """The parameters and inference routines of a linear-chain CRF.

    ``weights`` has one column per label, one row per ``vocabulary`` key and a final row for out-of-vocabulary
    keys. ``transitions[i, j]`` is the score of moving from label ``i`` to label ``j``.
    """

    vocabulary: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute the probability of each label (row) at each token (column) using forward-backward."""
        marginals = np.empty(scores.shape)
        for packed, tokens, emissions, entries in self._in_context(
            SequenceBlocks(scores.astype(float), lengths), np.logaddexp
        ):
            marginals[tokens] = self.forward_backward(emissions, packed, entries)[0].T
        return marginals.T

    def viterbi(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's label on the most likely path through its sequence."""
        decoded = np.empty(len(scores), np.int32)
        for packed, tokens, trellis, entries in self._in_context(
            SequenceBlocks(scores, lengths), np.maximum
        ):
            trellis[:, packed.heads] += entries
            for prev, curr in packed.steps():
                trellis[:, curr] += (
                    trellis[:, None, prev] + self.transitions[:, :, None]
                ).max(axis=0)
            labels = trellis.argmax(axis=0)
            for prev, curr in packed.steps(backwards=True):
                labels[prev] = (
                    trellis[:, prev] + self.transitions[:, labels[curr]]
                ).argmax(axis=0)
            decoded[tokens] = labels
        return decoded

    def _in_context(
        self, blocks: SequenceBlocks, reduce_op: np.ufunc
    ) -> Iterator[tuple]:
        """Yield independently decodable batches as (packed layout, token indices, emissions, entry scores)."""
        entries, exits = self._borders(blocks, reduce_op)
        for block_ids, packed, tokens, emissions in blocks.batches(
            np.arange(len(blocks.lengths))
        ):
            emissions[
                :, packed.slots[np.cumsum(blocks.lengths[block_ids]) - 1]
            ] += exits[block_ids].T
            yield packed, tokens, emissions, entries[
                block_ids[np.argsort(packed.ranks)]
            ].T

    def _borders(
        self, blocks: SequenceBlocks, reduce_op: np.ufunc
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the entry and exit scores that the rest of a sequence adds to each block's first and last token.

        ``reduce_op`` either sums over paths or takes the maximum. For the maximum, the label at each block boundary
        is fixed here so that adjacent blocks cannot break a tie differently.
        """
        log_one_hot = np.where(np.eye(len(self.transitions)), 0, -np.inf)
        entries = np.tile(self.transitions[0].astype(float), (len(blocks.lengths), 1))
        exits = np.zeros_like(entries)
        transfers = dict(self._transfers(blocks, reduce_op))
        for run in blocks.runs:
            for block in reversed(run[1:]):
                backward = reduce_op.reduce(transfers[block] + exits[block], axis=1)
                exits[block - 1] = backward - backward.max()
            forward = log_one_hot[0]
            for block in run[:-1]:
                forward = reduce_op.reduce(forward[:, None] + transfers[block])
                forward -= forward.max()
                if reduce_op is np.maximum:
                    forward = exits[block] = log_one_hot[
                        (forward + exits[block]).argmax()
                    ]
                entries[block + 1] = reduce_op.reduce(
                    forward[:, None] + self.transitions
                )
        return entries, exits

    def _transfers(
        self, blocks: SequenceBlocks, reduce_op: np.ufunc
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (block id, transfer matrix) for each block of a split sequence.

        The matrix holds the score from the label preceding the block (row) to the block's last label (column).
        """
        transitions = self.transitions[:, :, None]
        for block_ids, packed, _, emissions in blocks.batches(
            np.fromiter(chain(*blocks.runs), int)
        ):
            transfers = transitions + emissions[:, packed.heads]
            for _, curr in packed.steps():
                active = transfers[:, :, : curr.stop - curr.start]
                active[:] = (
                    reduce_op.reduce(active[:, :, None] + transitions, axis=1)
                    + emissions[:, curr]
                )
            yield from zip(
                block_ids.tolist(), transfers.transpose(2, 0, 1)[packed.ranks]
            )

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Compute the emission score for each token (row) and label (column)."""
        return self._summed(self.look_up(features))

    def look_up(self, features: np.ndarray) -> np.ndarray:
        """Map each feature key to its row index in ``weights``."""
        rows = pc.index_in(features.ravel(), pa.array(self.vocabulary)).fill_null(
            len(self.vocabulary)
        )
        return rows.to_numpy().reshape(features.shape)

    def emissions(self, weight_rows: np.ndarray, packed: PackedSequences) -> np.ndarray:
        """Compute the emission score for each label (row) and packed slot (column)."""
        return np.ascontiguousarray(
            self._summed(weight_rows).take(packed.tokens, axis=0).T
        )

    def _summed(self, weight_rows: np.ndarray) -> np.ndarray:
        scores = self.weights.take(weight_rows[0], axis=0)
        for rows in weight_rows[1:]:
            scores += self.weights.take(rows, axis=0)
        return scores

    def forward_backward(
        self,
        emissions: np.ndarray,
        packed: PackedSequences,
        entries: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the per-slot marginals, the expected transition counts and the summed log partition function."""
        max_scores = emissions.max(axis=0)
        exp_emissions = np.exp(emissions - max_scores, dtype=float)
        exp_transitions = np.exp(self.transitions, dtype=float)
        forward = exp_emissions.copy()
        scales = np.empty(exp_emissions.shape[1])
        exp_entries = (
            exp_transitions[0][:, None] if entries is None else np.exp(entries)
        )
        for prev, curr in chain([(None, packed.heads)], packed.steps()):
            forward[:, curr] *= (
                exp_entries if prev is None else exp_transitions.T @ forward[:, prev]
            )
            scales[curr] = forward[:, curr].sum(axis=0)
            forward[:, curr] /= scales[curr]

        exp_emissions /= scales
        backward = np.ones_like(exp_emissions)
        pair_sums = np.zeros_like(exp_transitions)
        for prev, curr in packed.steps(backwards=True):
            message = exp_emissions[:, curr] * backward[:, curr]
            backward[:, prev] = exp_transitions @ message
            pair_sums += forward[:, prev] @ message.T
        marginals = forward * backward
        expected_transitions = pair_sums * exp_transitions
        expected_transitions[0] += marginals[:, packed.heads].sum(axis=1)
        return marginals, expected_transitions, np.log(scales).sum() + max_scores.sum()


def train_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    classes: int,
    penalty: float,
) -> Crf:
    """Fit a CRF by maximizing the log-likelihood minus the L2 term ``penalty / 2 * ||weights||^2``."""
    packed = PackedSequences(lengths)
    vocabulary, weight_rows = np.unique(features, return_inverse=True)
    prev_labels = np.roll(labels, 1)
    prev_labels[lengths_to_offsets(lengths)[:-1]] = 0

    def count_features(label_probs: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        by_label = [
            np.bincount(weight_rows.ravel(), np.tile(probs, len(features)))
            for probs in label_probs
        ]
        return np.vstack([np.column_stack(by_label), transitions])

    observed_transitions = np.bincount(
        prev_labels * classes + labels, minlength=classes**2
    ).astype(float)
    observed = count_features(
        np.eye(classes)[:, labels], observed_transitions.reshape(classes, classes)
    )

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = Crf(vocabulary, params[:-classes], params[-classes:])
        marginals, expected_transitions, log_partition = model.forward_backward(
            model.emissions(weight_rows, packed), packed
        )
        expected = count_features(
            marginals.take(packed.slots, axis=1), expected_transitions
        )
        return (
            log_partition + np.vdot(params, penalty / 2 * params - observed),
            expected - observed + penalty * params,
        )

    # Precondition by feature frequency; otherwise the weights of rare features would barely be updated.
    fitted = minimize_lbfgs(
        loss,
        np.zeros_like(observed),
        1 / np.sqrt(1 + observed.sum(axis=1, keepdims=True)),
    )
    weights, transitions = np.split(fitted.astype(np.float32), [-classes])
    return Crf(vocabulary, np.pad(weights, ((0, 1), (0, 0))), transitions)


def minimize_lbfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    preconditioner: np.ndarray | float = 1.0,
    max_iterations: int = 60,
) -> np.ndarray:
    """Minimize a smooth convex ``loss`` returning (value, gradient), using L-BFGS with backtracking line search."""
    value, gradient = loss(params)
    history = deque(maxlen=5)
    step_scale = 1 / max(1.0, np.abs(preconditioner * gradient).max())
    for _ in range(max_iterations):
        direction, alphas = -gradient, []
        for step, grad_diff, curvature in reversed(history):
            alphas.append(np.vdot(step, direction) / curvature)
            direction -= alphas[-1] * grad_diff
        direction *= preconditioner * step_scale
        for (step, grad_diff, curvature), alpha in zip(history, reversed(alphas)):
            direction += (alpha - np.vdot(grad_diff, direction) / curvature) * step

        if -np.vdot(gradient, direction) < 1e-6 * max(1.0, abs(value)):
            break
        while not (trial := loss(params + direction))[0] <= value + 1e-4 * np.vdot(
            gradient, direction
        ):
            direction /= 2
        grad_diff = trial[1] - gradient
        if (curvature := np.vdot(direction, grad_diff)) > 0:
            history.append((direction, grad_diff, curvature))
            step_scale = curvature / np.vdot(grad_diff, preconditioner * grad_diff)
        params, (value, gradient) = params + direction, trial
    return params
