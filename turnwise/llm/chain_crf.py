"""A linear-chain conditional random field (CRF) with two labels, 0 and 1.

Based on Lafferty et al., "Conditional Random Fields" (2001). Each item is a row of feature indices.
The score of a label sequence is the sum of the feature weights of the items labelled 1, plus a
transition weight for each pair of adjacent labels.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from turnwise.llm.arrays import owners
from turnwise.llm.fitting import minimize

# Training splits longer sequences into chains of this length and vectorizes across the chains.
_CHAIN_LENGTH = 64


@dataclass(frozen=True)
class ChainCrf:
    """CRF parameters: per-feature ``weights``, and ``transitions[a, b]`` from ``a`` to ``b``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the best labels for each sequence using Viterbi decoding. Ties go to label 1."""
        scores = self.weights[features].sum(axis=1).tolist()
        (t00, t01), (t10, t11) = self.transitions.tolist()
        labels = np.zeros(len(scores), bool)
        for start, end in pairwise(np.unique(bounds).tolist()):
            best_0 = 0.0
            best_1 = scores[start]
            backpointers = []
            for score in scores[start + 1 : end]:
                to_0 = (best_0 + t00, best_1 + t10)
                to_1 = (best_0 + t01, best_1 + t11)
                backpointers.append((to_0[1] >= to_0[0], to_1[1] >= to_1[0]))
                best_0, best_1 = max(to_0), max(to_1) + score
            path = [best_1 >= best_0]
            for backpointer in reversed(backpointers):
                path.append(backpointer[path[-1]])
            labels[start:end] = path[::-1]
        return labels


def fit_chain_crf(
    features: np.ndarray,
    labels: np.ndarray,
    bounds: np.ndarray,
    feature_count: int,
    l2: float = 1.0,
    max_iter: int = 60,
) -> ChainCrf:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood of the labels."""
    labels = labels.astype(np.int64)
    active_features, indices = np.unique(features, return_inverse=True)
    positions = (np.arange(len(labels)) - bounds[owners(bounds)]) % _CHAIN_LENGTH
    timesteps = [
        np.flatnonzero(positions == position) for position in range(1, _CHAIN_LENGTH)
    ]
    non_initial = np.flatnonzero(positions > 0)
    observed = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = params[4:][indices].sum(axis=1)
        log_z, probs, expected = _forward_backward(
            scores, params[:4].reshape(2, 2), timesteps
        )
        weight_grad = np.bincount(
            indices.ravel(), np.repeat(probs - labels, features.shape[1])
        )
        loss = (
            log_z - scores @ labels - params[:4] @ observed + l2 * (params @ params) / 2
        )
        return loss, np.append(expected.ravel() - observed, weight_grad) + l2 * params

    params = minimize(loss_and_gradient, np.zeros(4 + len(active_features)), max_iter)
    weights = np.zeros(feature_count)
    weights[active_features] = params[4:]
    return ChainCrf(weights, params[:4].reshape(2, 2))


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, timesteps: list[np.ndarray]
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, the label 1 marginals and the expected transition counts.

    ``timesteps`` lists the item indices at each chain position after the first. The forward pass
    computes the log odds of label 1 given the items so far, and the backward pass smooths them.
    """
    log_odds, log_z = scores.copy(), 0.0
    is_last = np.ones(len(scores), bool)
    for indices in timesteps:
        messages = np.logaddexp(
            transitions[0], log_odds[indices - 1, None] + transitions[1]
        )
        log_odds[indices] += messages[:, 1] - messages[:, 0]
        log_z += messages[:, 0].sum()
        is_last[indices - 1] = False
    probs = np.exp(-np.logaddexp(0, -log_odds))
    expected_counts = np.zeros((2, 2))
    for indices in reversed(timesteps):
        marginals = np.stack([1 - probs[indices], probs[indices]], axis=1)
        log_odds_prev_0 = transitions[0] - transitions[1] - log_odds[indices - 1, None]
        joint_prev_1 = marginals * np.exp(-np.logaddexp(0, log_odds_prev_0))
        probs[indices - 1] = joint_prev_1.sum(axis=1)
        expected_counts += (marginals - joint_prev_1).sum(axis=0), joint_prev_1.sum(
            axis=0
        )
    return log_z + np.logaddexp(0, log_odds[is_last]).sum(), probs, expected_counts
