"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Token sequences are concatenated into flat arrays, and each time step is vectorized over all sequences that
are still active. Label 0 is the background label, which is also the start and end state of every sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Relative positions of the tokens whose features contribute to a token's label.
CONTEXT_OFFSETS = (-3, -2, -1, 0, 1, 2)
# Regularize the current token's features less, so that context only decides when token shape is ambiguous.
_CURRENT_TOKEN_PENALTY_FACTOR = 0.1


class TokenSequences:
    """A batch of token sequences. Token i maps to row `type_ids[i]` of the feature matrix; row 0 is padding."""

    def __init__(self, type_ids: np.ndarray, lengths: np.ndarray):
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        starts_by_length = self.starts[np.argsort(-lengths)]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self.steps = [
            starts_by_length[:count] + step
            for step, count in enumerate(active_counts.tolist())
        ]

        pad_width = max(map(abs, CONTEXT_OFFSETS))
        positions = np.arange(len(type_ids)) + np.repeat(
            pad_width * np.arange(1, len(lengths) + 1), lengths
        )
        padded = np.zeros(
            len(type_ids) + pad_width * (len(lengths) + 1), type_ids.dtype
        )
        padded[positions] = type_ids
        self.neighbours = [padded[positions + offset] for offset in CONTEXT_OFFSETS]


@dataclass(frozen=True)
class Crf:
    """A CRF with `weights` indexed by (context offset, feature, label) and label-to-label `transitions`."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        sequences: TokenSequences,
        labels: np.ndarray,
        *,
        penalty: float,
        epochs: int,
    ) -> Crf:
        """Maximise the log-likelihood of `labels` with an L2 `penalty`, using full-batch Adam."""
        n_labels = int(labels.max(initial=0)) + 1
        shapes = (len(CONTEXT_OFFSETS), features.shape[1], n_labels), (
            n_labels,
            n_labels,
        )
        params, first_moments, second_moments = (
            [np.zeros(shape, np.float32) for shape in shapes] for _ in range(3)
        )
        penalties = (
            penalty
            * np.where(
                np.array(CONTEXT_OFFSETS) == 0, _CURRENT_TOKEN_PENALTY_FACTOR, 1
            )[:, None, None],
            penalty,
        )
        for epoch in range(1, epochs + 1):
            grads = cls(*params).gradients(features, sequences, labels)
            for param, grad, l2_penalty, m, v in zip(
                params, grads, penalties, first_moments, second_moments
            ):
                grad += l2_penalty * param
                m += 0.2 * (grad - m)
                v += 0.1 * (grad**2 - v)
                step_size = (
                    0.2
                    * (1 - epoch / (epochs + 1))
                    * np.sqrt(1 - 0.9**epoch)
                    / (1 - 0.8**epoch)
                )
                param -= step_size * m / (np.sqrt(v) + 1e-3)
        return cls(*params)

    def emissions(self, features: np.ndarray, sequences: TokenSequences) -> np.ndarray:
        scores = np.zeros(
            (len(sequences.neighbours[0]), len(self.transitions)), np.float32
        )
        for weights, type_ids in zip(self.weights, sequences.neighbours):
            scores += (features @ weights).take(type_ids, axis=0)
        return scores

    def viterbi(self, features: np.ndarray, sequences: TokenSequences) -> np.ndarray:
        """Return each token's label on the most likely path through its sequence."""
        emissions = self.emissions(features, sequences)
        trellis = []
        for token_idx in sequences.steps:
            incoming_scores = self.transitions[0][:, None]
            if trellis:
                incoming_scores = (
                    trellis[-1][:, None, : len(token_idx)]
                    + self.transitions[:, :, None]
                ).max(axis=0)
            trellis.append(
                np.add(incoming_scores, emissions.take(token_idx, axis=0).T, order="C")
            )

        labels = np.zeros(len(emissions), np.int8)
        next_labels = np.zeros(len(sequences.ends), np.intp)
        for token_idx, scores in zip(reversed(sequences.steps), reversed(trellis)):
            active_labels = next_labels[: len(token_idx)]
            labels[token_idx] = active_labels[:] = (
                scores + self.transitions.take(active_labels, axis=1)
            ).argmax(axis=0)
        return labels

    def gradients(
        self, features: np.ndarray, sequences: TokenSequences, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the negative log-likelihood: expected minus observed feature counts."""
        emission_grad, transition_grad = self._expectations(
            self.emissions(features, sequences), sequences
        )
        emission_grad[np.arange(len(labels)), labels] -= 1
        prev_labels = np.roll(labels, 1)
        prev_labels[sequences.starts] = 0
        np.subtract.at(transition_grad, (prev_labels, labels), 1)
        np.subtract.at(transition_grad[:, 0], labels[sequences.ends - 1], 1)

        n_labels, weight_grads = len(transition_grad), []
        for type_ids in sequences.neighbours:
            flat_idx = (type_ids[:, None] * n_labels + np.arange(n_labels)).ravel()
            grad_by_type = np.bincount(
                flat_idx, emission_grad.ravel(), len(features) * n_labels
            )
            weight_grads.append(
                features.T @ grad_by_type.reshape(-1, n_labels).astype(np.float32)
            )
        return np.stack(weight_grads), transition_grad

    def _expectations(
        self, emissions: np.ndarray, sequences: TokenSequences
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to compute per-token label marginals and expected transition counts."""
        exp_emit = np.exp(
            emissions - emissions.max(axis=1, keepdims=True), dtype=np.float64
        )
        exp_trans = np.exp(self.transitions, dtype=np.float64)
        alpha = np.empty_like(exp_emit)
        beta = np.empty_like(exp_emit)
        trans_counts = np.zeros_like(exp_trans)
        for step, token_idx in enumerate(sequences.steps):
            alpha[token_idx] = _normalise_rows(
                exp_emit[token_idx]
                * (alpha[token_idx - 1] @ exp_trans if step else exp_trans[0])
            )
        beta[sequences.ends - 1] = exp_trans[:, 0]
        for token_idx in reversed(sequences.steps[1:]):
            weighted_beta = _normalise_rows(exp_emit[token_idx] * beta[token_idx])
            prev_alpha = alpha[token_idx - 1]
            beta[token_idx - 1] = prev_beta = weighted_beta @ exp_trans.T
            trans_counts += exp_trans * (
                (prev_alpha / (prev_alpha * prev_beta).sum(axis=1, keepdims=True)).T
                @ weighted_beta
            )
        marginals = _normalise_rows(alpha * beta)
        trans_counts[0] += marginals[sequences.starts].sum(axis=0)
        trans_counts[:, 0] += marginals[sequences.ends - 1].sum(axis=0)
        return marginals, trans_counts


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
