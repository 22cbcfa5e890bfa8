"""A linear-chain conditional random field with binary labels (bad, good), vectorised over a batch of chains."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_POTENTIAL = 30.0
_EPSILON = 1e-6


@dataclass(frozen=True)
class ChainBatch:
    """A batch of ``count`` concatenated chains, with per-item ``features``, ``sizes`` and chain IDs (``owners``)."""

    features: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    count: int

    def totals(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, values, self.count)

    def weighted_means(self, values: np.ndarray) -> np.ndarray:
        """Return the size-weighted mean of per-item values for each chain, or 0 for an empty chain."""
        return self.totals(values * self.sizes) / np.maximum(self.totals(self.sizes), 1)


@dataclass(frozen=True)
class ChainModel:
    """A CRF that scores ``features @ weights`` per good item, minus a ``stickiness`` penalty per label change."""

    weights: tuple[float, ...]
    stickiness: float

    def marginals(self, chains: ChainBatch) -> np.ndarray:
        """Return the marginal probability that each item is good."""
        return forward_backward(
            chains.features @ np.array(self.weights), self.stickiness, chains.owners
        )[0]


def forward_backward(
    potentials: np.ndarray, transition_penalty: float, chain_ids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return each item's marginal probability of being good and the expected label changes across all chains."""
    odds = np.exp(np.clip(potentials, -_MAX_POTENTIAL, _MAX_POTENTIAL))
    transition_factor = np.exp(
        -np.clip(transition_penalty, -_MAX_POTENTIAL, _MAX_POTENTIAL)
    )
    forward = _compute_forward_messages(odds, transition_factor, chain_ids)
    backward = _compute_forward_messages(
        odds[::-1], transition_factor, chain_ids[::-1]
    )[::-1]
    marginal_odds = forward * backward / odds
    same_chain = chain_ids[1:] == chain_ids[:-1]
    alpha = forward[:-1][same_chain]
    beta = backward[1:][same_chain]
    change_weights = transition_factor * (alpha + beta)
    return marginal_odds / (1 + marginal_odds), float(
        np.sum(change_weights / (change_weights + 1 + alpha * beta))
    )


def _compute_forward_messages(
    odds: np.ndarray, transition_factor: float, chain_ids: np.ndarray
) -> np.ndarray:
    """Compute the odds that each item is good given the chain up to that item, vectorised across chains."""
    messages = odds.copy()
    has_next = np.append(chain_ids[1:] == chain_ids[:-1], False)[: len(odds)]
    indices = np.flatnonzero(~np.roll(has_next, 1))
    while len(indices := indices[has_next[indices]] + 1):
        prev_messages = messages[indices - 1]
        messages[indices] *= (prev_messages + transition_factor) / (
            1 + prev_messages * transition_factor
        )
    return messages


def fit(chains: ChainBatch, labels: np.ndarray, l2_penalty: float = 0.1) -> ChainModel:
    """Fit the CRF from one label in [0, 1] per chain, treating item labels as latent.

    Minimises the cross-entropy between each label and its chain's size-weighted marginals, with L2
    regularisation. The gradient is the finite difference in the model's expectations when the potentials are
    perturbed along the loss gradient (Domke, 2013), so it costs one extra forward-backward pass.
    """
    item_weights = (
        chains.sizes / np.maximum(chains.totals(chains.sizes), 1)[chains.owners]
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        potentials = chains.features @ params[:-1]
        transition_penalty = params[-1]
        marginals, expected_changes = forward_backward(
            potentials, transition_penalty, chains.owners
        )
        # Smooth the scores so that a single mislabelled chain cannot dominate the loss.
        scores = 0.001 + 0.998 * chains.weighted_means(marginals)
        loss = -np.sum(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))
        marginal_grads = (
            0.998
            * item_weights
            * ((scores - labels) / (scores * (1 - scores)))[chains.owners]
        )
        perturbed_marginals, perturbed_changes = forward_backward(
            potentials + _EPSILON * marginal_grads, transition_penalty, chains.owners
        )
        gradient = (
            np.append(
                (perturbed_marginals - marginals) @ chains.features,
                expected_changes - perturbed_changes,
            )
            / _EPSILON
        )
        return loss + l2_penalty / 2 * params @ params, gradient + l2_penalty * params

    *weights, transition_penalty = _minimise(
        objective, np.zeros(chains.features.shape[1] + 1)
    ).tolist()
    return ChainModel(tuple(weights), transition_penalty)


def _minimise(
    objective: Callable, params: np.ndarray, max_iter: int = 150
) -> np.ndarray:
    """Minimise ``objective`` using BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    identity = np.eye(len(params))
    inverse_hessian = identity
    for _ in range(max_iter):
        step = -inverse_hessian @ gradient
        step /= max(1.0, np.linalg.norm(step))
        while (trial := objective(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step and step @ step > 1e-14:
            step /= 2
        if step @ step <= 1e-8:
            break
        gradient_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if (curvature := step @ gradient_delta) > 1e-12:
            projection = identity - np.outer(step, gradient_delta) / curvature
            inverse_hessian = (
                projection @ inverse_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
    return params
