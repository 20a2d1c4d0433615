"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira 2001)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from banktremor.models.descent import ObjectiveEvaluation, invert_symmetric, minimize

_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF that scores ``weights @ features`` per label 1 and ``transitions[a, b]`` per a-to-b transition."""

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, features: np.ndarray) -> list[bool]:
        """Return the highest-scoring label sequence, breaking ties in favour of label 1."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        unary_scores = (features @ self.weights).tolist()
        if not unary_scores:
            return []
        score_0 = 0.0
        score_1 = unary_scores[0]
        backpointers = []
        for unary_score in unary_scores[1:]:
            backpointers.append(
                (
                    score_1 + trans_10 >= score_0 + trans_00,
                    score_1 + trans_11 >= score_0 + trans_01,
                )
            )
            score_0, score_1 = (
                max(score_1 + trans_10, score_0 + trans_00),
                max(score_1 + trans_11, score_0 + trans_01) + unary_score,
            )
        labels = [score_1 >= score_0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def fit_chain_crf(
    sequences: Sequence[tuple[np.ndarray, Sequence[bool]]], n_features: int
) -> ChainCrf:
    """Fit a CRF by maximising the sequence log-likelihood with an L2 penalty of half the squared parameter norm."""
    non_empty = [(features, labels) for features, labels in sequences if len(labels)]
    if not non_empty:
        return ChainCrf(np.zeros(n_features), np.zeros((2, 2)))
    features = np.concatenate([seq[0] for seq in non_empty])
    labels = np.concatenate([seq[1] for seq in non_empty]).astype(int)
    positions = np.concatenate([np.arange(len(seq[1])) for seq in non_empty])
    non_initial = np.flatnonzero(positions)
    observed = np.append(
        labels @ features,
        np.bincount(2 * labels[non_initial - 1] + labels[non_initial], minlength=4),
    )

    def objective(params: np.ndarray) -> ObjectiveEvaluation:
        log_partition, marginals, pair_marginals = _forward_backward(
            features @ params[:-4], params[-4:].reshape(2, 2), positions
        )
        approx_hessian = np.eye(len(params))
        approx_hessian[:-4, :-4] += (
            features.T * (marginals * (1 - marginals)) @ features
        )
        approx_hessian[-4:, -4:] += (
            np.diag(pair_marginals.sum(axis=0)) - pair_marginals.T @ pair_marginals
        )
        gradient = (
            np.append(marginals @ features, pair_marginals.sum(axis=0))
            - observed
            + params
        )
        return ObjectiveEvaluation(
            log_partition - observed @ params + params @ params / 2,
            gradient,
            invert_symmetric(approx_hessian).dot,
        )

    best_params = minimize(objective, np.zeros(n_features + 4), _TOLERANCE)
    return ChainCrf(best_params[:-4], best_params[-4:].reshape(2, 2))


def _forward_backward(
    unary_scores: np.ndarray, transitions: np.ndarray, positions: np.ndarray
) -> tuple:
    """Return the total log partition function, label-1 marginals and pairwise marginals of concatenated sequences."""
    emissions = np.column_stack([np.zeros(len(unary_scores)), unary_scores])
    lengths = np.diff(np.flatnonzero(positions == 0), append=len(positions))
    positions_from_end = np.repeat(lengths, lengths) - 1 - positions
    forward = _forward_log_scores(emissions, transitions, positions)
    backward = (
        _forward_log_scores(emissions[::-1], transitions.T, positions_from_end[::-1])[
            ::-1
        ]
        - emissions
    )

    log_scores = forward + backward
    non_initial = np.flatnonzero(positions)
    log_z = np.logaddexp(*log_scores.T)
    log_pair_marginals = (
        forward[non_initial - 1, :, None]
        + transitions
        + (emissions + backward - log_z[:, None])[non_initial, None, :]
    )
    return (
        log_z[positions == 0].sum(),
        np.exp(log_scores[:, 1] - log_z),
        np.exp(log_pair_marginals).reshape(-1, 4),
    )


def _forward_log_scores(
    emissions: np.ndarray, transitions: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the log-sum-exp of the scores of all label sequences ending at each position with each label.

    This is a prefix product of one matrix per position. The stride doubles each iteration, so the number of
    iterations is logarithmic in the sequence length.
    """
    products = emissions[:, None, :] + transitions * (positions > 0)[:, None, None]
    stride = 1
    while len(indices := np.flatnonzero(positions >= stride)):
        left = products[indices - stride]
        right = products[indices]
        products[indices] = np.logaddexp(
            left[:, :, :1] + right[:, :1], left[:, :, 1:] + right[:, 1:]
        )
        stride *= 2
    return products[:, 0]
