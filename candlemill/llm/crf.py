"""A batched linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) in NumPy.

A batch is a flat array of tokens. `features` has one column of feature indices per token, and `is_start` marks the
first token of each sequence. Sequences may have any length: each step of a recursion advances all active sequences.
"""

from dataclasses import dataclass

import numpy as np

_TOKENS_PER_CHUNK = 1024


class _PackedSequences:
    """A packed token layout, ordered by time step and then by descending sequence length.

    `order` and `place` convert to and from the packed order. Each entry of `links` is a pair of slices, where the
    second holds the successors of the tokens in the first.
    """

    def __init__(self, is_start: np.ndarray):
        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(is_start))
        active_counts = len(starts) - np.cumsum(np.bincount(lengths))[:-1]
        offsets = np.append(0, np.cumsum(active_counts))
        rank = np.argsort(np.argsort(-lengths, kind="stable"))
        self.place = offsets[
            np.arange(len(is_start)) - np.repeat(starts, lengths)
        ] + np.repeat(rank, lengths)
        self.order = np.empty_like(self.place)
        self.order[self.place] = np.arange(len(is_start))
        offsets = offsets.tolist()
        self.links = [
            (slice(a, a + c - b), slice(b, c))
            for a, b, c in zip(offsets, offsets[1:], offsets[2:])
        ]


@dataclass(frozen=True)
class ChainCRF:
    """A CRF with emission scores `weights[feature, label]` and transition scores `transitions[prev_label, label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Compute the probability of each label (rows) at each token (columns) with the forward-backward algorithm."""
        packed = _PackedSequences(is_start)
        return self._forward_backward(features, packed)[1].take(packed.place, axis=1)

    def decode(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return each token's label in the most likely labelling of its sequence, using the Viterbi algorithm.

        Ties go to the lower label, from the last token backwards. A sequence skips the recursion if, at every token,
        label 0 leads by a margin that the two adjacent transitions cannot offset.
        """
        scores = self._scores(features)
        sequence_ids = np.cumsum(is_start)
        margin = 2 * (self.transitions.max() - self.transitions[0, 0])
        needs_viterbi = np.isin(
            sequence_ids,
            sequence_ids[np.nonzero(scores[:, 1:] + margin >= scores[:, :1])[0]],
        )
        labels = np.zeros(len(is_start), np.int64)
        labels[needs_viterbi] = self._viterbi(
            scores[needs_viterbi], _PackedSequences(is_start[needs_viterbi])
        )
        return labels

    def _viterbi(self, scores: np.ndarray, packed: _PackedSequences) -> np.ndarray:
        path_scores = np.ascontiguousarray(scores.take(packed.order, axis=0).T)
        for prev, curr in packed.links:
            path_scores[:, curr] += (
                path_scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
        labels = path_scores.argmax(axis=0)
        for prev, curr in reversed(packed.links):
            labels[prev] = (
                path_scores[:, prev] + self.transitions.take(labels[curr], axis=1)
            ).argmax(axis=0)
        return labels[packed.place]

    def surplus(
        self, features: np.ndarray, is_start: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the loss gradient: expected minus observed counts of each label per token and of each transition."""
        packed = _PackedSequences(is_start)
        forward, marginals = (
            array.take(packed.place, axis=1)
            for array in self._forward_backward(features, packed)
        )
        curr = np.flatnonzero(~is_start)
        exp_transitions = np.exp(self.transitions, dtype=float)
        prev_forward = forward[:, curr - 1]
        transition_grad = exp_transitions * (
            prev_forward @ (marginals[:, curr] / (exp_transitions.T @ prev_forward)).T
        )
        np.subtract.at(transition_grad, (labels[curr - 1], labels[curr]), 1)
        marginals[labels, np.arange(len(labels))] -= 1
        return marginals, transition_grad

    def _scores(self, features: np.ndarray) -> np.ndarray:
        scores = np.empty(
            (features.shape[1], self.weights.shape[1]), self.weights.dtype
        )
        for start in range(0, len(scores), _TOKENS_PER_CHUNK):
            chunk = slice(start, start + _TOKENS_PER_CHUNK)
            scores[chunk] = self.weights.take(features[:, chunk], axis=0).sum(axis=0)
        return scores

    def _forward_backward(
        self, features: np.ndarray, packed: _PackedSequences
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward messages and marginals in packed order.

        Each message is normalized to avoid underflow and overflow on long sequences.
        """
        scores = np.ascontiguousarray(
            self._scores(features).take(packed.order, axis=0).T
        )
        emissions = np.exp(scores - scores.max(axis=0), dtype=float)
        exp_transitions = np.exp(self.transitions, dtype=float)
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        for prev, curr in packed.links:
            message = (exp_transitions.T @ forward[:, prev]) * emissions[:, curr]
            forward[:, curr] = message / message.sum(axis=0)
        for prev, curr in reversed(packed.links):
            message = exp_transitions @ (emissions[:, curr] * backward[:, curr])
            backward[:, prev] = message / message.sum(axis=0)
        joint = forward * backward
        return forward, joint / joint.sum(axis=0)


def fit_crf(
    features: np.ndarray,
    is_start: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    epochs: int,
    num_batches: int = 40,
    learning_rate: float = 0.5,
    damping: float = 1.0,
) -> ChainCRF:
    """Maximise the likelihood of `labels` with AdaGrad. `shape` is (number of features, number of labels).

    Each epoch splits the sequences into `num_batches` random mini-batches, with a fixed seed for reproducibility.
    `damping` initializes the squared-gradient accumulators, so that the weights of features that rarely contribute to
    errors stay near zero.
    """
    model = ChainCRF(
        np.zeros(shape, np.float32), np.zeros((shape[1], shape[1]), np.float32)
    )
    weight_accum = np.full_like(model.weights, damping)
    transition_accum = np.full_like(model.transitions, damping)
    sequence_ids = np.cumsum(is_start) - 1
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        batch_ids = rng.integers(num_batches, size=is_start.sum(), dtype=np.int16)[
            sequence_ids
        ]
        for batch_id in range(num_batches):
            tokens = np.flatnonzero(batch_ids == batch_id)
            emission_grad, transition_grad = model.surplus(
                features[:, tokens], is_start[tokens], labels[tokens]
            )
            feature_ids, inverse = np.unique(
                features[:, tokens].ravel(), return_inverse=True
            )
            weight_grad = np.array(
                [
                    np.bincount(inverse, np.tile(row, len(features)), len(feature_ids))
                    for row in emission_grad
                ]
            ).T
            weight_accum[feature_ids] += weight_grad**2
            model.weights[feature_ids] -= (
                learning_rate * weight_grad / np.sqrt(weight_accum[feature_ids])
            )
            transition_accum += transition_grad**2
            model.transitions[:] -= (
                learning_rate * transition_grad / np.sqrt(transition_accum)
            )
    return model
