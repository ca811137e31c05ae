"""A two-state linear-chain conditional random field in numpy.

Sequences are stored one after another: ``features`` has a row per item and
``bounds`` gives each sequence's first row and the end.  All sequences advance
together, one position at a time, so the cost is the number of items plus one
numpy step per position of the longest sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class ChainField:
    """``weights``: score of state 1 over state 0; ``moves[a, b]``: score of a step a to b."""

    weights: np.ndarray
    moves: np.ndarray

    def marginals(self, features: np.ndarray, bounds: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray]:
        """Probability of state 1 per item, and expected count of each step a to b."""
        scores = np.zeros((len(features), 2))
        scores[:, 1] = features @ self.weights
        return forward_backward(scores, self.moves, bounds)


def forward_backward(scores: np.ndarray, moves: np.ndarray, bounds: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray]:
    n = len(scores)
    if n == 0:
        return np.zeros(0), np.zeros((2, 2))
    first, lengths = bounds[:-1], np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = first[order], lengths[order]
    alive = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    ahead, back = np.zeros((n, 2)), np.zeros((n, 2))
    ahead[first[:alive[0]]] = scores[first[:alive[0]]]
    for t in range(1, lengths[0]):
        at = first[:alive[t]] + t
        before = ahead[at - 1]
        ahead[at] = scores[at] + np.logaddexp(before[:, :1] + moves[0], before[:, 1:] + moves[1])
    steps = np.zeros((2, 2))
    for t in range(lengths[0] - 1, 0, -1):
        at = first[:alive[t]] + t
        after = scores[at] + back[at]
        back[at - 1] = np.logaddexp(after[:, :1] + moves[:, 0], after[:, 1:] + moves[:, 1])
        joint = ahead[at - 1][:, :, None] + moves + after[:, None, :]
        joint -= joint.max(axis=(1, 2), keepdims=True)
        joint = np.exp(joint)
        steps += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    odds = (ahead + back) @ np.array([-1.0, 1.0])
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50))), steps


def fit_chain(features: np.ndarray, bounds: np.ndarray, states: np.ndarray,
              penalty: float = 1e-3, rounds: int = 150, rate: float = 0.1) -> ChainField:
    """Maximise the penalised likelihood of the given states by adaptive gradient steps."""
    inner = np.ones(len(states), dtype=bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    at = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (states[at - 1], states[at]), 1)
    params = np.zeros(features.shape[1] + 4)
    mean, square = np.zeros_like(params), np.zeros_like(params)
    size = max(1, len(states))
    for step in range(1, rounds + 1):
        field = ChainField(params[:-4], params[-4:].reshape(2, 2))
        found, steps = field.marginals(features, bounds)
        slope = np.concatenate([(states - found) @ features, (seen - steps).ravel()]) / size
        slope -= penalty * params
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        params = params + rate * (mean / (1 - 0.9**step)) / (
            np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ChainField(params[:-4], params[-4:].reshape(2, 2))
